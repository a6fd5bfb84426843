"""The nightly content build: posts of all channels, their counters by day, and what each account gained.

Exports and article statistics hold running totals.  A snapshot is a post's
totals on one day; its gain is what they grew by since the post's previous
snapshot, however long ago that was, and the totals themselves in the first.
A post's gains therefore always add up to its latest totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import buckets, content_upsert, store, wechat_sync

COUNTERS = ("reads", "likes", "collects", "shares")
#: What tells posts apart; ``published`` is null where a channel has ids.
POST = ("source", "owner", "post", "published")
SNAPSHOT = (*POST, "snapshot_date")

#: Per sheet source: owner, post, publish date if it belongs to the key, and the column that counts reads.
_SHEETS = {
    "xhs": ("account_id", "title", "publish_date", "views"),
    "zhihu": ("content_type", "title", "publish_date", "reads"),
    "pgy": ("account_id", "note_id", None, "reads"),
}


def _narrow(rows: DataFrame, source: str, owner: str, post: str, published: str | None, counters: tuple[str, ...], *more: str) -> DataFrame:
    return rows.select(
        F.lit(source).alias("source"),
        F.col(owner).cast("string").alias("owner"),
        F.col(post).alias("post"),
        (F.lit(None) if published is None else F.col(published)).cast("date").alias("published"),
        *[F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(name) for name, column in zip(COUNTERS, counters, strict=True)],
        *more,
    )


def sheet_snapshots(sheet_rows: DataFrame) -> DataFrame:
    """Each post's totals by the day of upload, from the day's last valid row; ``_version`` orders rows."""
    found = []
    for source, (owner, post, published, reads) in _SHEETS.items():
        table = content_upsert.SHEET_TABLES[source]
        counters = (reads, *COUNTERS[1:])
        rows = table.parse(sheet_rows).withColumn("snapshot_date", F.to_date("uploaded_at"))
        # Notes keep their raw cells until one row a day is left.
        kept = ("cells",) if "cells" in rows.columns else counters
        last = table.derive(content_upsert.upsert_current(rows, (*table.key, "snapshot_date"), kept))
        found.append(_narrow(last, source, owner, post, published, counters, "snapshot_date", "_version"))
    return reduce(DataFrame.unionByName, found)


def merge_snapshots(incoming: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per post and day: the one with the latest version."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    last = F.max_by(F.struct(*COUNTERS, "_version"), "_version").alias("last")
    return rows.groupBy(*SNAPSHOT).agg(last).select(*SNAPSHOT, "last.*")


def article_snapshots(metrics: DataFrame) -> DataFrame:
    """The daily article metrics in the shape of snapshots."""
    counters = ("read_user_count", "like_user", "collection_user", "share_user_count")
    return _narrow(metrics.withColumnRenamed("metric_date", "snapshot_date"), "wechat", "account_id", "external_id", None, counters, "snapshot_date")


def with_gains(snapshots: DataFrame) -> DataFrame:
    """Every snapshot with ``<counter>_gain`` and whether it is its post's first."""
    before = Window.partitionBy(*POST).orderBy(F.asc_nulls_first("snapshot_date"))
    gains = {f"{name}_gain": F.col(name) - F.lag(name, 1, 0).over(before) for name in COUNTERS}
    return snapshots.withColumns(gains | {"is_first": F.row_number().over(before) == 1})


def daily_gains(snapshots: DataFrame) -> DataFrame:
    """Per account and day: posts with a snapshot, those with their first, and the summed gains."""
    return snapshots.groupBy("source", "owner", "snapshot_date").agg(
        F.count("*").alias("posts"),
        F.count_if("is_first").alias("new_posts"),
        *[F.sum(f"{name}_gain").alias(name) for name in COUNTERS],
    )


def unexplained(snapshots: DataFrame, latest: DataFrame) -> DataFrame:
    """Posts whose gains don't add up to their latest totals, with what is left of each counter."""
    gained = snapshots.select(*POST, *[F.col(f"{name}_gain").alias(name) for name in COUNTERS])
    held = latest.select(*POST, *[(-F.col(name)).alias(name) for name in COUNTERS])
    left = gained.unionByName(held).groupBy(*POST).agg(*[F.sum(name).alias(name) for name in COUNTERS])
    return left.where(" OR ".join(f"{name} != 0" for name in COUNTERS))


def build_content_warehouse(spark: SparkSession, payloads: DataFrame, sheet_rows: DataFrame, root: str, version: int) -> DataFrame:
    """Load newly landed content below ``root`` as ``version`` and return the daily gains of all that is stored.

    Writes ``posts``, ``snapshots`` (with their gains) and ``daily_gains``.
    The last is published only if every post's gains add up to the totals in
    the current tables.  Building the same version again gives the same tables.
    """
    wechat_sync.sync_wechat(spark, payloads, root, version)
    content_upsert.ingest_sheets(spark, sheet_rows, root, version)
    buckets.merge(spark, f"{root}/sheet_snapshots", version, sheet_snapshots(sheet_rows), POST, merge_snapshots)

    metrics = article_snapshots(wechat_sync.stored_metrics(spark, root))
    every = buckets.read(spark, f"{root}/sheet_snapshots").drop("_version").unionByName(metrics)
    snapshots = spark.read.parquet(store.write_version(with_gains(every), f"{root}/snapshots", version))

    newest = F.max_by(F.struct(*COUNTERS), "snapshot_date").alias("newest")
    articles = metrics.groupBy(*POST).agg(newest).select(*POST, "newest.*")
    undated = F.when(F.col("source") != "pgy", F.col("publish_date"))
    sheets = content_upsert.all_posts(spark, root).withColumn("published", undated).fillna(0, list(COUNTERS))
    if wrong := unexplained(snapshots, articles.unionByName(sheets.select(*articles.columns))).take(3):
        raise ValueError(f"Gains do not add up to the latest counters, for example of {wrong}")

    columns = ("source", "owner", "post", "publish_date")
    written = wechat_sync.stored_posts(spark, root).withColumns({"source": F.lit("wechat"), "owner": F.col("account_id").cast("string"), "post": F.col("external_id")})
    store.write_version(written.select(*columns).unionByName(sheets.select(*columns)), f"{root}/posts", version)
    return spark.read.parquet(store.write_version(daily_gains(snapshots), f"{root}/daily_gains", version))
