"""Merging article-statistics deliveries into the article and daily-metric tables.

Both merges are "latest wins" reductions keyed by article (and day), so they
are commutative and idempotent: applying the same deliveries again, in any
split or order, gives the same tables.  That is what lets the streaming
form replay a micro-batch after a failure without changing the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import buckets, store
from marketlens.sources.wechat import COUNTERS, articles, flatten_deliveries, split_responses

METRIC_COLUMNS = (
    "account_id",
    "external_id",
    "metric_date",
    "read_user_count",
    "share_user_count",
    "like_user",
    "comment_count",
    "collection_user",
    "add_to_fav_count",
    "zaikan_user",
    "read_subscribe_user",
    "praise_money",
    "read_avg_time",
    "read_delivery_rate",
    "read_finish_rate",
    "read_user_source",
)

POST_COLUMNS = ("account_id", "external_id", "title", "publish_date", "url", "first_seen")

METRIC_KEY = ("account_id", "external_id", "metric_date")
POST_KEY = ("account_id", "external_id")


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c.cast("string") != "")


def metric_candidates(payloads: DataFrame) -> DataFrame:
    """Flattened details that can become metric rows, with their version.

    Details without an article id or a date are dropped; ``add_to_fav_count``
    copies ``collection_user``.
    """
    flat = flatten_deliveries(payloads, keep_sources=True)
    flat = flat.filter(_non_empty(F.col("external_id")) & F.col("metric_date").isNotNull())
    return flat.select(
        *METRIC_KEY,
        *[dst for _, dst in COUNTERS[:5]],
        F.col("collection_user").alias("add_to_fav_count"),
        *[dst for _, dst in COUNTERS[5:]],
        "read_avg_time",
        "read_delivery_rate",
        "read_finish_rate",
        "read_user_source",
        F.struct("fetched_at", "read_user_count").alias("_version"),
    )


def merge_metrics(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per (account, article, day): the detail of the latest delivery.

    Ties on ``fetched_at`` go to the larger ``read_user_count``.  Counters
    are copied, never summed.  ``existing`` is a previous result of this
    function (it keeps the hidden ``_version`` column).
    """
    rows = candidates if existing is None else existing.unionByName(candidates)
    values = [c for c in METRIC_COLUMNS if c not in METRIC_KEY]
    best = F.max_by(F.struct(*values, "_version"), "_version").alias("m")
    return rows.groupBy(*METRIC_KEY).agg(best).select(*METRIC_KEY, *[f"m.{c}" for c in values], "m._version")


def post_candidates(payloads: DataFrame) -> DataFrame:
    """Article rows of each delivery with the version that orders deliveries."""
    rows = articles(payloads).filter(_non_empty(F.col("external_id")))
    return rows.select(
        *POST_KEY,
        "title",
        "publish_date",
        "url",
        F.col("fetched_at").alias("first_seen"),
        F.struct("fetched_at", "delivery_ref_date").alias("_version"),
    )


def merge_posts(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per article; title, publish date and URL change only to non-empty values.

    Each field takes its value from the latest delivery (by ``fetched_at``,
    then the larger delivery day) where it is non-empty.  ``existing`` is a
    previous result, which keeps one version column per field.
    """
    fields = ("title", "publish_date", "url")
    if existing is None:
        rows = candidates.select(
            *POST_KEY,
            "first_seen",
            *[F.col(f) for f in fields],
            *[F.when(_non_empty(F.col(f)), F.col("_version")).alias(f"_v_{f}") for f in fields],
        )
    else:
        fresh = candidates.select(
            *POST_KEY,
            "first_seen",
            *[F.col(f) for f in fields],
            *[F.when(_non_empty(F.col(f)), F.col("_version")).alias(f"_v_{f}") for f in fields],
        )
        rows = existing.unionByName(fresh)
    return rows.groupBy(*POST_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        *[F.max_by(f, f"_v_{f}").alias(f) for f in fields],
        *[F.max(f"_v_{f}").alias(f"_v_{f}") for f in fields],
    )


def sync_run_summary(payloads: DataFrame) -> DataFrame:
    """Per account: distinct articles and detail rows processed by a sync.

    Repeated deliveries are counted as processed again, as a sync logs them.
    """
    flat = flatten_deliveries(payloads).filter(_non_empty(F.col("external_id")))
    return flat.groupBy("account_id").agg(
        F.countDistinct("external_id").alias("posts"), F.count(F.lit(1)).alias("rows")
    )


def daily_metrics(payloads: DataFrame) -> DataFrame:
    """The daily metrics table built from all deliveries at once."""
    return merge_metrics(metric_candidates(payloads)).select(*METRIC_COLUMNS)


def wechat_posts_table(payloads: DataFrame) -> DataFrame:
    """The article table built from all deliveries at once."""
    return merge_posts(post_candidates(payloads)).select(*POST_COLUMNS)


def sync_wechat(spark: SparkSession, payloads: DataFrame, root: str, version: int) -> None:
    """Merge ``payloads`` into the stored tables below ``root`` as ``version``.

    Only the hash buckets that hold delivered articles are rewritten; running
    the same version again gives the same rows.  The run is logged per account.
    """
    buckets.merge(spark, f"{root}/wechat_posts", version, post_candidates(payloads), POST_KEY, merge_posts)
    buckets.merge(spark, f"{root}/wechat_daily_metrics", version, metric_candidates(payloads), METRIC_KEY, merge_metrics)
    store.write_version(sync_run_summary(payloads), f"{root}/sync_log", version)


def sync_responses(spark: SparkSession, responses: DataFrame, root: str, version: int) -> None:
    """Merge landed API responses, given as JSON text, into the stored tables as ``version``.

    Broken ones change nothing; they go to ``<root>/broken_responses`` with
    their text, for another attempt.
    """
    payloads, broken = split_responses(responses)
    store.write_version(broken, f"{root}/broken_responses", version)
    sync_wechat(spark, payloads, root, version)


def stored_metrics(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily metrics below ``root``, or None before the first sync."""
    found = buckets.read(spark, f"{root}/wechat_daily_metrics")
    return None if found is None else found.select(*METRIC_COLUMNS)


def stored_posts(spark: SparkSession, root: str) -> DataFrame | None:
    """The article table below ``root``, or None before the first sync."""
    found = buckets.read(spark, f"{root}/wechat_posts")
    return None if found is None else found.select(*POST_COLUMNS)
