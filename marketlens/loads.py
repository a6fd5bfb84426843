"""Ready-to-run loads: each writes its tables and returns what it reads back from them.

Like the reports in :mod:`marketlens.jobs`, every load takes ``(spark,
base_dir)``.  It writes into a new folder below the session's checkpoint
folder, so the stored tables stay as they are; the functions it calls take
any folder, and run again over the same input they add nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import persons, sales
from marketlens.plans import content_upsert, content_warehouse, order_load, purge, restate, store, upload_errors, warehouse, wechat_sync
from marketlens.session import checkpoint_root
from marketlens.sources import files
from marketlens.sources.exports import ORDER_COLUMNS
from marketlens.sources.tables import read_table


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


def ingest_order_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed export file on top of the stored orders; the ledger with one row per file."""
    root = _new_folder(spark, "orders")
    order_load.load(spark, read_table(spark, base_dir, "export_lines"), read_table(spark, base_dir, "shop_orders"), root, 0)
    return order_load.read_appended(spark, root, "ledger").select(*order_load.LEDGER_COLUMNS)


def _named_by_id(uploads: DataFrame) -> DataFrame:
    """Uploads under names that sort by file id: they order files of one time, and tell equal names apart."""
    return uploads.withColumn("file_name", F.format_string("%020d-%s", "file_id", F.coalesce("file_name", F.lit(""))))


def _file_id() -> Column:
    return F.substring("file_name", 1, 20).cast("bigint").alias("file_id")


def _load_order_uploads(spark: SparkSession, base_dir: str, root: str) -> None:
    """Decode the order uploads and load them on top of the stored orders."""
    uploads = read_table(spark, base_dir, "export_files")
    unstated = [F.lit(None).cast("string").alias(c) for c in ("expected_platform", "file_sha256")]
    names = _named_by_id(uploads).select("file_id", "file_name", "uploaded_at")
    lines = files.decode_exports(uploads).join(names, "file_id").select("*", *unstated)
    landed = spark.read.parquet(store.write_version(lines, f"{root}/landed", 0))
    order_load.load(spark, landed, read_table(spark, base_dir, "shop_orders"), root, 0)


def load_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and load export files exactly as uploaded; the orders they added, with the file each came from."""
    root = _new_folder(spark, "order-files")
    _load_order_uploads(spark, base_dir, root)
    origin = order_load.read_appended(spark, root, "raw_lineage").groupBy("order_id").agg(F.min("file_name").alias("file_name"))
    added = order_load.read_appended(spark, root, "orders").join(origin, "order_id")
    return added.select("order_id", _file_id(), "platform", "order_date", "customer_key", *ORDER_COLUMNS[3:])


def upload_report(spark: SparkSession, base_dir: str, file_id: int | None = None) -> DataFrame:
    """Load order uploads as they came; the ledger row of each, or of one, with every rejected line and its reason."""
    root = _new_folder(spark, "upload-report")
    _load_order_uploads(spark, base_dir, root)
    report = order_load.upload_report(order_load.read_appended(spark, root, "ledger"), order_load.read_appended(spark, root, "rejected_rows").drop("platform"))
    report = report.withColumn("file_id", _file_id()).withColumn("file_name", F.substr("file_name", F.lit(22)))
    counts = order_load.LEDGER_COLUMNS[4:]
    columns = ("file_id", "row_number", "file_name", "uploaded_at", "platform", "status", "error", *counts, "reason", "payload")
    return (report if file_id is None else report.where(F.col("file_id") == file_id)).select(*columns)


def _sheet_upload_rows(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Rows of the content uploads in the shape of landed sheets, files named by id."""
    uploads = read_table(spark, base_dir, "sheet_files")
    # Zhihu exports are text or workbooks, whatever their names; the others are workbooks.
    zipped = (F.col("source") != "zhihu") | F.coalesce(F.substring("content", 1, 2) == F.lit(b"PK"), F.lit(False))
    cells = files.decode_cells(uploads, zipped).drop("header").join(_named_by_id(uploads).drop("content"), "file_id")
    return spark.read.parquet(store.write_version(cells, f"{root}/landed", 0))


def load_sheet_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and load content exports exactly as uploaded; the current posts, with the file that last wrote each."""
    root = _new_folder(spark, "sheet-files")
    content_upsert.ingest_sheets(spark, _sheet_upload_rows(spark, base_dir, root), root, 0)
    posts = content_upsert.all_posts(spark, root)
    return posts.select("source", "owner", "post", "publish_date", _file_id(), "reads", "likes", "comments", "collects", "shares")


def sheet_file_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed upload of orders and content, decoded or as landed rows: its error and the rows that it held."""
    root = _new_folder(spark, "upload-errors")
    orders = files.decode_exports(read_table(spark, base_dir, "export_files")).join(_named_by_id(read_table(spark, base_dir, "export_files")).drop("content"), "file_id")
    orders = orders.select("*", *[F.lit(None).cast("string").alias(c) for c in ("expected_platform", "file_sha256")])
    by_id = [F.substr("file_name", F.lit(22)).alias("file_name"), "uploaded_at", "source", _file_id(), "error", "rows_held"]
    as_landed = ["file_name", "uploaded_at", "source", F.lit(None).cast("bigint").alias("file_id"), "error", "rows_held"]
    landings = {
        "export_files": upload_errors.order_errors(orders).select(*by_id),
        "export_lines": upload_errors.order_errors(read_table(spark, base_dir, "export_lines")).select(*as_landed),
        "sheet_files": upload_errors.sheet_errors(_sheet_upload_rows(spark, base_dir, root)).select(*by_id),
        "sheet_rows": upload_errors.sheet_errors(read_table(spark, base_dir, "sheet_rows")).select(*as_landed),
    }
    return reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("landing"), "*") for name, rows in landings.items()))


def build_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new exports and write the source, order, customer and daily sales layers; the daily sales."""
    orders = read_table(spark, base_dir, "shop_orders")
    return warehouse.build_warehouse(spark, read_table(spark, base_dir, "export_lines"), orders, _new_folder(spark, "warehouse"), 0)


def build_content_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the content of all channels and write posts, snapshots and daily gains; what each account gained per day."""
    payloads, sheets = (read_table(spark, base_dir, name) for name in ("wechat_payloads", "sheet_rows"))
    return content_warehouse.build_content_warehouse(spark, payloads, sheets, _new_folder(spark, "content-warehouse"), 0)


def restate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all orders, those of the exports included, with their newest exported amounts; every change."""
    root = _new_folder(spark, "restatement")
    orders = read_table(spark, base_dir, "shop_orders")
    classified = order_load.classify_once(spark, read_table(spark, base_dir, "export_lines"), orders, f"{root}/_staging")
    added = classified.candidates.where(F.col("status") == "inserted").withColumn("id", F.lit(None).cast("bigint"))
    columns = order_load.ORDER_TABLE_COLUMNS
    stored = orders.select(*columns).unionByName(added.select(*columns))
    return restate.changes(restate.write_restated(stored, classified.candidates, f"{root}/orders", 0))


def merge_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every stored order with its person; new customers per month and shop, and how many of them were known."""
    path = store.write_version(persons.with_persons(read_table(spark, base_dir, "shop_orders")), _new_folder(spark, "persons"), 0)
    return persons.new_customers(spark.read.parquet(path))


def clear_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every export, then empty the order tables and the audit log; rows of each table before and after."""
    root = _new_folder(spark, "clearing")
    orders = read_table(spark, base_dir, "shop_orders")
    order_load.load(spark, read_table(spark, base_dir, "export_lines"), orders, root, 0)
    return purge.clear_orders(spark, orders, read_table(spark, base_dir, "operation_log"), root, dt.datetime.now())


def export_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write orders of 50 to 500 with one to three items from three provinces as CSV; the exported rows."""
    matches = sales.matching_orders(
        read_table(spark, base_dir, "shop_orders"),
        between={"price": (50, 500), "quantity": (1, 3)},
        among={"province": ["广东省", "浙江省", "上海市"]},
    )
    files.write_csv(matches, _new_folder(spark, "order-export"))
    return matches


def _ingest(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    root = _new_folder(spark, source)
    content_upsert.ingest_source(spark, read_table(spark, base_dir, "sheet_rows"), source, root, 0)
    return content_upsert.current_posts(spark, root, source)


def ingest_xhs_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert XHS note exports into the current posts table."""
    return _ingest(spark, base_dir, "xhs")


def ingest_zhihu_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert Zhihu exports into the current posts table."""
    return _ingest(spark, base_dir, "zhihu")


def ingest_pgy_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert influencer-note exports into the current notes table, audience and components included."""
    return _ingest(spark, base_dir, "pgy").drop("audience", "components", "cells")


def sync_wechat_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge article statistics into the article and daily metric tables, and log the run; the daily metrics."""
    root = _new_folder(spark, "wechat")
    wechat_sync.sync_wechat(spark, read_table(spark, base_dir, "wechat_payloads"), root, 0)
    return wechat_sync.stored_metrics(spark, root)


def purge_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove account 13 with its posts, notes, metrics and traffic; the accounts that are left."""
    sheets, payloads = (read_table(spark, base_dir, name) for name in ("sheet_rows", "wechat_payloads"))
    tables = {name: read_table(spark, base_dir, name) for name in ("media_accounts", "article_traffic", "pipeline_runs")}
    tables |= {
        "xhs_posts": content_upsert.xhs_posts(sheets),
        "pgy_notes": content_upsert.pgy_notes(sheets),
        "wechat_posts": wechat_sync.wechat_posts_table(payloads),
        "wechat_daily_metrics": wechat_sync.daily_metrics(payloads),
    }
    paths = purge.write_purged(spark, tables, 13, _new_folder(spark, "purge"), 0)
    return spark.read.parquet(paths["media_accounts"])
