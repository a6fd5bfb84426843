"""WeChat article reports over the article table and daily snapshots.

Daily metrics are cumulative per article, so reports pick the latest
snapshot of an article instead of summing.  Traffic sources are the one
exception: their counts are summed over all snapshots in range, as the
reports have always shown them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import contains_ci, half_even, ratio, ratio_half_even
from marketlens.operators.common import DateLike, global_row_number, in_range, with_scalars

SNAPSHOT_COUNTERS = ("read_user_count", "share_user_count", "like_user", "comment_count", "collection_user")

# Scene label of the total over all scenes, skipped when summing scenes.
ALL_SCENES = "全部"
# Label for a missing scene.
UNKNOWN_SCENE = "未知"


def latest_snapshot(metrics: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Each article's snapshot with the greatest metric date in range.

    A per-article ``max_by`` reduces on the map side, so an article with
    many days never forms one large group in a shuffle.
    """
    scoped = metrics.filter(in_range("metric_date", start, end))
    values = [*SNAPSHOT_COUNTERS, "read_finish_rate"]
    best = F.max_by(F.struct("metric_date", *values), "metric_date").alias("s")
    return scoped.groupBy("account_id", "external_id").agg(best).select(
        "account_id", "external_id", "s.metric_date", *[f"s.{c}" for c in values]
    )


def article_rows(
    posts: DataFrame,
    metrics: DataFrame,
    accounts: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    account_id: int | None = None,
    q: str | None = None,
) -> DataFrame:
    """Articles with account name and latest in-range metrics.

    Articles without a snapshot in range stay, with zero counters.
    """
    scoped = posts
    if account_id is not None:
        scoped = scoped.filter(F.col("account_id") == account_id)
    if q:
        scoped = scoped.filter(F.coalesce(contains_ci("title", q), F.lit(False)))
    names = accounts.select("account_id", F.col("name").alias("account_name"))
    # accounts are a small, fixed dimension
    joined = scoped.join(F.broadcast(names), "account_id").join(
        latest_snapshot(metrics, start, end).drop("metric_date"), ["account_id", "external_id"], "left"
    )
    return joined.select(
        "account_id",
        "account_name",
        "external_id",
        "title",
        "publish_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SNAPSHOT_COUNTERS],
        half_even("read_finish_rate", 4).alias("finish_rate"),
    )


def wechat_posts(posts: DataFrame, metrics: DataFrame, accounts: DataFrame, start: DateLike = None, end: DateLike = None, **scope) -> DataFrame:
    """The rows of :func:`article_rows` with their position by readers, most first."""
    rows = article_rows(posts, metrics, accounts, start, end, **scope)
    order = [
        F.col("read_user_count").desc(),
        F.col("publish_date").desc_nulls_last(),
        F.col("account_id").asc(),
        F.col("external_id").asc(),
    ]
    return global_row_number(rows, order, "seq").select("seq", *rows.columns)


def wechat_overview(
    metrics: DataFrame, start: DateLike = None, end: DateLike = None, account_id: int | None = None
) -> DataFrame:
    """Totals over articles with a snapshot in range, and the overall share rate."""
    snaps = latest_snapshot(metrics, start, end)
    if account_id is not None:
        snaps = snaps.filter(F.col("account_id") == account_id)
    totals = snaps.agg(
        F.count(F.lit(1)).alias("posts"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(alias)
            for c, alias in zip(
                SNAPSHOT_COUNTERS, ("readers", "sharers", "likes", "comments", "collections"), strict=True
            )
        ],
    )
    return totals.select(
        "*",
        ratio_half_even("readers", "posts", 2, 0.0).alias("readers_per_post"),
        ratio("sharers", "readers", 0.0).alias("share_rate"),
    ).withColumn("healthy", F.col("share_rate") >= 0.03)


def post_metric_series(metrics: DataFrame) -> DataFrame:
    """Every snapshot of every article in long form, five counters, as stored."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in SNAPSHOT_COUNTERS])
    return metrics.select("account_id", "external_id", "metric_date", F.inline(pairs))


def _scene_rows(metrics: DataFrame, start: DateLike, end: DateLike, account_id: int | None) -> DataFrame:
    scoped = metrics.filter(in_range("metric_date", start, end))
    if account_id is not None:
        scoped = scoped.filter(F.col("account_id") == account_id)
    entries = scoped.select("account_id", "external_id", F.inline("read_user_source"))
    scene = F.when(
        F.col("scene_desc").isNull() | (F.col("scene_desc") == ""), F.lit(UNKNOWN_SCENE)
    ).otherwise(F.col("scene_desc"))
    return entries.filter(F.col("scene_desc").isNull() | (F.col("scene_desc") != ALL_SCENES)).select(
        "account_id",
        "external_id",
        scene.alias("scene"),
        F.coalesce(F.col("user_count"), F.lit(0)).alias("user_count"),
    )


def source_breakdown(
    metrics: DataFrame, start: DateLike = None, end: DateLike = None, account_id: int | None = None
) -> DataFrame:
    """Readers by traffic scene, summed over all snapshots in range, with shares."""
    per_scene = _scene_rows(metrics, start, end, account_id).groupBy("scene").agg(
        F.sum("user_count").cast("bigint").alias("users")
    )
    total = per_scene.agg(F.coalesce(F.sum("users"), F.lit(0)).alias("_all"))
    return with_scalars(per_scene, total).select("scene", "users", ratio("users", "_all", 0.0).alias("share"))


def source_by_post(
    metrics: DataFrame, start: DateLike = None, end: DateLike = None, account_id: int | None = None
) -> DataFrame:
    """Readers by traffic scene per article, summed over all snapshots in range."""
    return (
        _scene_rows(metrics, start, end, account_id)
        .groupBy("account_id", "external_id", "scene")
        .agg(F.sum("user_count").cast("bigint").alias("users"))
    )


def article_diagnosis(post_rows: DataFrame, overview: DataFrame) -> DataFrame:
    """Traffic, sharing and liking labels of each article against account-wide means.

    ``post_rows`` is the output of :func:`wechat_posts`; ``overview`` that of
    :func:`wechat_overview` for the same range.  Rates divide by 1 when an
    article has no readers.
    """
    readers = F.col("read_user_count")
    base = F.when(readers == 0, F.lit(1)).otherwise(readers).cast("double")
    rated = post_rows.select(
        "account_id",
        "external_id",
        "read_user_count",
        (F.col("share_user_count") / base).alias("share_rate"),
        (F.col("like_user") / base).alias("like_rate"),
    )
    means = rated.agg(F.avg("share_rate").alias("_s"), F.avg("like_rate").alias("_l"))
    scalars = with_scalars(means, overview.select(F.col("readers_per_post").alias("_r")))
    r, s, l = F.col("_r"), F.col("_s"), F.col("_l")
    level = (
        F.when((r > 0) & (readers > 1.5 * r), "high")
        .when((r > 0) & (readers < 0.5 * r), "low")
        .otherwise("steady")
    )
    sharing = F.when((s > 0) & (F.col("share_rate") > F.greatest(1.2 * s, F.lit(0.03))), "viral").when(
        (s > 0) & (F.col("share_rate") < 0.5 * s) & (readers > r), "read_not_shared"
    )
    liking = F.when((l > 0) & (F.col("like_rate") > F.greatest(1.2 * l, F.lit(0.02))), "well_liked")
    labels = F.when(readers == 0, F.lit("no_traffic")).otherwise(
        F.array_join(F.array_compact(F.array(level, sharing, liking)), ",")
    )
    return with_scalars(rated, scalars).select(
        "account_id", "external_id", "read_user_count", "share_rate", "like_rate", labels.alias("labels")
    )


TRAFFIC_COUNTERS = (
    "read_user_count",
    "read_count",
    "like_user",
    "share_user_count",
    "comment_count",
    "collection_user",
)


def _traffic_scope(
    traffic: DataFrame, start: DateLike, end: DateLike, account_id: int | None, q: str | None = None
) -> DataFrame:
    scoped = traffic.filter(F.col("publish_date").isNotNull() & in_range("publish_date", start, end))
    if account_id is not None:
        scoped = scoped.filter(F.col("account_id") == account_id)
    if q:
        scoped = scoped.filter(F.coalesce(contains_ci("title", q), F.lit(False)))
    return scoped


def traffic_articles(
    traffic: DataFrame,
    accounts: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    account_id: int | None = None,
    q: str | None = None,
) -> DataFrame:
    """Lifetime traffic per article with account name, sorted by readers."""
    names = accounts.select("account_id", F.col("name").alias("account_name"))
    rows = _traffic_scope(traffic, start, end, account_id, q).join(F.broadcast(names), "account_id")
    cols = [
        "account_id",
        "account_name",
        "external_id",
        "title",
        "publish_date",
        *TRAFFIC_COUNTERS,
        "read_avg_time",
    ]
    order = [
        F.col("read_user_count").desc_nulls_last(),
        F.col("publish_date").desc_nulls_last(),
        F.col("account_id").asc(),
        F.col("external_id").asc(),
    ]
    return global_row_number(rows.select(*cols), order, "seq").select("seq", *cols)


def traffic_overview(
    traffic: DataFrame, start: DateLike = None, end: DateLike = None, account_id: int | None = None
) -> DataFrame:
    """Counts and sums over lifetime traffic in a publish-date range."""
    names = ("readers", "reads", "likes", "shares", "comments", "collections")
    totals = _traffic_scope(traffic, start, end, account_id).agg(
        F.count(F.lit(1)).alias("articles"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n)
            for c, n in zip(TRAFFIC_COUNTERS, names, strict=True)
        ],
        F.avg("read_avg_time").alias("_mean_time"),
    )
    mean_time = F.when(F.col("_mean_time") != 0, half_even("_mean_time", 2))
    return totals.select(
        "articles",
        *names,
        ratio_half_even("readers", "articles", 1, 0.0).alias("readers_per_article"),
        mean_time.alias("avg_read_time"),
    )


def traffic_monthly(traffic: DataFrame) -> DataFrame:
    """Per publish month: articles and sums of readers, sharers and likes."""
    return (
        traffic.filter(F.col("publish_date").isNotNull())
        .groupBy(F.trunc("publish_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.coalesce(F.sum("read_user_count"), F.lit(0)).cast("bigint").alias("readers"),
            F.coalesce(F.sum("share_user_count"), F.lit(0)).cast("bigint").alias("sharers"),
            F.coalesce(F.sum("like_user"), F.lit(0)).cast("bigint").alias("likes"),
        )
    )


def article_publish_trend(rows: DataFrame) -> DataFrame:
    """Per publish date: articles, and readers and sharers by each article's latest snapshot."""
    return (
        rows.filter(F.col("publish_date").isNotNull())
        .groupBy("publish_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("read_user_count").alias("readers"),
            F.sum("share_user_count").alias("sharers"),
        )
    )
