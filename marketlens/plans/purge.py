"""Removing one content account and everything it owns.

Each derived table loses exactly the rows of that account and keeps all
others; run logs keep their rows (their account name reads as NULL once the
account is gone).  Purging a missing account, or purging twice, changes
nothing.  Results are written as new versions, never over a path being read.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.common import spine
from marketlens.plans import order_load, store

# Tables keyed by the content account that owns their rows.
OWNED_TABLES = ("xhs_posts", "pgy_notes", "wechat_posts", "wechat_daily_metrics", "article_traffic")


def without_account(df: DataFrame, account_id: int) -> DataFrame:
    """Rows of ``df`` not owned by ``account_id`` (NULL owners are kept)."""
    return df.filter(~F.col("account_id").eqNullSafe(F.lit(account_id)))


def purge_account(tables: Mapping[str, DataFrame], account_id: int) -> dict[str, DataFrame]:
    """The surviving content of every table after removing ``account_id``.

    ``tables`` maps names to DataFrames: ``media_accounts`` and any of
    :data:`OWNED_TABLES`; other tables (run logs, Zhihu posts) pass through.
    """
    out = {}
    for name, df in tables.items():
        if name == "media_accounts" or name in OWNED_TABLES:
            out[name] = without_account(df, account_id)
        else:
            out[name] = df
    return out


def write_purged(
    spark: SparkSession, tables: Mapping[str, DataFrame], account_id: int, root: str, version: int
) -> dict[str, str]:
    """Purge and write each table below ``root`` as ``<name>/v=<version>``."""
    return {
        name: store.write_version(df, f"{root}/{name}", version)
        for name, df in purge_account(tables, account_id).items()
    }


# Tables that a clearing empties, with one row for each shop platform's source lines.
CLEARED_TABLES = (
    "orders",
    "customers",
    "youzan_orders",
    "jd_orders",
    "tmall_orders",
    "upload_batches",
    "upload_rejected_rows",
    "operation_log",
)


def order_table_sizes(spark: SparkSession, base_orders: DataFrame, operation_log: DataFrame, root: str) -> DataFrame:
    """(table_name, rows) of the order tables below ``root`` and the audit log, as their readers see them.

    ``operation_log`` is the log as it was before anything was written below ``root``.
    """
    customers = order_load.current_customers(spark, root)
    logged = store.read_latest(spark, f"{root}/operation_log")
    found = {
        "orders": order_load.stored_orders_view(spark, base_orders, root),
        "customers": None if customers is None else customers.filter(F.col("customer_key").isNotNull()),
        "upload_batches": order_load.read_appended(spark, root, "ledger"),
        "upload_rejected_rows": order_load.read_appended(spark, root, "rejected_rows"),
        "operation_log": operation_log if logged is None else logged,
    }
    rows = spine(spark, "table_name", CLEARED_TABLES).withColumn("n", F.lit(0))
    for name, df in found.items():
        if df is not None:
            rows = rows.union(df.select(F.lit(name), F.lit(1)))
    lineage = order_load.read_appended(spark, root, "raw_lineage")
    if lineage is not None:
        rows = rows.union(lineage.select(F.concat("platform", F.lit("_orders")), F.lit(1)))
    return rows.groupBy("table_name").agg(F.sum("n").alias("rows"))


def clear_orders(
    spark: SparkSession, base_orders: DataFrame, operation_log: DataFrame, root: str, cleared_at: dt.datetime, user_id: int | None = None
) -> DataFrame:
    """Empty the order tables below ``root`` and the audit log; (table_name, rows_before, rows_after).

    The clearing is written as a version of its own, after which every reader
    of the order tables starts.  Nothing is deleted: earlier versions stay as
    a backup.  The audit log then holds the clearing alone.  Loading the same
    exports again inserts their orders again, also those of the base table.
    """
    before = order_table_sizes(spark, base_orders, operation_log, root)
    names = spine(spark, "table_name", CLEARED_TABLES)
    loaded = store.latest_version(spark, f"{root}/ledger")
    store.write_version(names, f"{root}/clearings", -1 if loaded is None else loaded)
    entry = [(1, user_id, "clear_db", cleared_at, json.dumps({"tables": list(CLEARED_TABLES)}))]
    logged = store.latest_version(spark, f"{root}/operation_log")
    log = spark.createDataFrame(entry, "log_id bigint, user_id bigint, action string, ts timestamp_ntz, detail string")
    store.write_version(log, f"{root}/operation_log", 0 if logged is None else logged + 1)
    after = order_table_sizes(spark, base_orders, operation_log, root)
    return before.withColumnRenamed("rows", "rows_before").join(after.withColumnRenamed("rows", "rows_after"), "table_name")
