"""Content engagement reports, written once and driven by a platform profile.

A profile names the base count that rates divide by, the rates to add, the
threshold for a "qualified" post, and what a rate is when the base is 0.
XHS divides by views, Zhihu by reads and WeChat by readers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import half_even, ratio, ratio_half_even
from marketlens.operators.common import DateLike, in_range, top_k, with_scalars


@dataclass(frozen=True)
class Profile:
    """How a platform's posts are rated."""

    base: str
    rates: tuple[tuple[str, str], ...]  # (rate column, count column)
    qualified_at: int
    zero_base_divides_by_one: bool = False
    counts: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()


XHS = Profile(
    base="views",
    rates=(
        ("collect_rate", "collects"),
        ("like_rate", "likes"),
        ("comment_rate", "comments"),
        ("follower_rate", "new_followers"),
        ("engagement_rate", "engagement"),
    ),
    qualified_at=50,
    counts=("impressions", "views", "likes", "comments", "collects", "new_followers", "shares"),
    doubles=("cover_click_rate", "avg_watch_time"),
)
ZHIHU = Profile(
    base="reads",
    rates=(
        ("like_rate", "likes"),
        ("collect_rate", "collects"),
        ("comment_rate", "comments"),
        ("share_rate", "shares"),
        ("engagement_rate", "engagement"),
    ),
    qualified_at=100,
    counts=("reads", "plays", "likes", "favorites", "comments", "collects", "shares"),
)
WECHAT = Profile(
    base="read_user_count",
    rates=(("share_rate", "share_user_count"), ("like_rate", "like_user")),
    qualified_at=50,
    zero_base_divides_by_one=True,
    counts=("read_user_count", "share_user_count", "like_user", "comment_count", "collection_user"),
)


def engagement_rates(posts: DataFrame, profile: Profile = XHS) -> DataFrame:
    """Zero-fill the profile's metrics, add engagement and the rates over the base.

    Engagement is likes + comments + collects + shares where the platform
    has them.  Rates are rounded half-even to 4 decimals.
    """
    filled = posts.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in profile.counts}
        | {c: F.coalesce(F.col(c), F.lit(0.0)).cast("double") for c in profile.doubles}
    )
    parts = [c for c in ("likes", "comments", "collects", "shares") if c in profile.counts]
    if parts:
        total = F.lit(0).cast("bigint")
        for c in parts:
            total = total + F.col(c)
        filled = filled.withColumn("engagement", total)
    base = F.col(profile.base).cast("double")
    if profile.zero_base_divides_by_one:
        base = F.when(base == 0, F.lit(1.0)).otherwise(base)
    rates = {
        name: ratio_half_even(count, base, 4)
        for name, count in profile.rates
    }
    return filled.withColumns(rates)


def qualified(profile: Profile = XHS) -> Column:
    return F.col(profile.base) >= profile.qualified_at


def list_content(
    posts: DataFrame,
    owner: tuple[str, object] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    limit: int = 200,
    title: str = "title",
    key: str | None = None,
) -> DataFrame:
    """Newest posts of one owner (account or content type) in a publish range.

    Ties on the publish date go by ``title`` (code-point order), then by
    ``key`` when titles can repeat (influencer notes use the note id).
    """
    scoped = posts.filter(in_range("publish_date", start, end))
    if owner is not None:
        scoped = scoped.filter(F.col(owner[0]) == owner[1])
    order = [F.col("publish_date").desc_nulls_last(), F.col(title).asc_nulls_last()]
    if key:
        order.append(F.col(key).asc())
    ranked = top_k(scoped, order, limit, "seq")
    return ranked.withColumn("seq", F.col("seq").cast("int"))


def content_summary(rated: DataFrame, profile: Profile = XHS) -> DataFrame:
    """One-row XHS insight: totals, mean click rate, qualified means, best posts, flags."""
    q = qualified(profile)
    by_followers = F.struct((-F.col("new_followers")).alias("k"), F.col("title").alias("t"))
    by_collect = F.struct((-F.col("collect_rate")).alias("k"), F.col("title").alias("t"))
    summary = rated.agg(
        F.count(F.lit(1)).alias("posts"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("impressions", "views", "likes", "collects", "new_followers")
        ],
        F.avg("cover_click_rate").alias("mean_click_rate"),
        F.avg(F.when(q, F.col("collect_rate"))).alias("mean_collect_rate"),
        F.avg(F.when(q, F.col("like_rate"))).alias("mean_like_rate"),
        F.avg(F.when(q, F.col("engagement_rate"))).alias("mean_engagement_rate"),
        F.min_by("title", by_followers).alias("top_follower_title"),
        F.min_by(F.when(q, F.col("title")), F.when(q, by_collect)).alias("top_collect_title"),
    )
    return summary.withColumns(
        {
            "click_ok": F.coalesce(F.col("mean_click_rate") >= 0.03, F.lit(False)),
            "collect_ok": F.coalesce(F.col("mean_collect_rate") >= 0.05, F.lit(False)),
        }
    )


def conversion_funnel(rated: DataFrame) -> DataFrame:
    """Impressions → views → engagement, with step rates as ratios of sums."""
    sums = rated.agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum("engagement"), F.lit(0)).cast("bigint").alias("engagement"),
    )
    steps = F.array(
        F.struct(F.lit("impressions").alias("step"), F.col("impressions").alias("value"), F.lit(1.0).alias("rate")),
        F.struct(
            F.lit("views").alias("step"), F.col("views").alias("value"), ratio("views", "impressions", 0.0).alias("rate")
        ),
        F.struct(
            F.lit("engagement").alias("step"),
            F.col("engagement").alias("value"),
            ratio("engagement", "views", 0.0).alias("rate"),
        ),
    )
    return sums.select(F.inline(steps))


def top_posts(rated: DataFrame, k: int = 10, profile: Profile = XHS) -> DataFrame:
    """Top ``k`` XHS posts by impressions, followers, click rate and qualified rates."""
    q = qualified(profile)
    rankings = {
        "impressions": (F.col("impressions"), F.lit(True)),
        "new_followers": (F.col("new_followers"), F.lit(True)),
        "click_rate": (F.col("cover_click_rate"), F.col("impressions") >= 100),
        "collect_rate": (F.col("collect_rate"), q),
        "follower_rate": (F.col("follower_rate"), q),
    }
    keys = ["account_id", "title", "publish_date"]
    return rank_posts(rated, rankings, [F.col(key).asc() for key in keys], keys, k)


def rate_histogram(
    rated: DataFrame,
    width: float = 0.01,
    min_impressions: int = 100,
    value: str = "cover_click_rate",
    scope: Column | None = None,
) -> DataFrame:
    """Posts per fixed-width bin of a rate.

    Defaults to the XHS cover click rate of posts with at least 100
    impressions; ``value`` and ``scope`` select another rate and filter
    (for example qualified Zhihu engagement rates).
    """
    if width <= 0:
        raise ValueError("width must be positive")
    cond = scope if scope is not None else F.col("impressions") >= min_impressions
    scoped = rated.filter(cond & F.col(value).isNotNull())
    binned = scoped.select(F.floor(F.col(value) / F.lit(width)).cast("bigint").alias("bin"))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("posts")).select(
        "bin", (F.col("bin") * F.lit(width)).alias("bin_start"), "posts"
    )


def exact_sums(rows: DataFrame, *columns: str) -> DataFrame:
    """One row with the sum and count of each column, for :func:`reaches_mean`."""
    return rows.agg(
        *[F.sum(F.col(c).cast("decimal(24,10)")).alias(f"_sum_{c}") for c in columns], *[F.count(c).alias(f"_count_{c}") for c in columns]
    )


def reaches_mean(column: str) -> Column:
    """Whether a value is at least the mean: count times value against the sum.

    In decimals that is exact, so equal values are never below their own mean.
    """
    return F.col(column).cast("decimal(24,10)") * F.col(f"_count_{column}").cast("decimal(13,0)") >= F.col(f"_sum_{column}")


def rate_quadrants(
    rated: DataFrame,
    profile: Profile = XHS,
    x: tuple[str, str] = ("collect_rate", "collect"),
    y: tuple[str, str] = ("like_rate", "like"),
    scope: Column | None = None,
    keys: tuple[str, ...] = ("account_id", "title", "publish_date"),
) -> DataFrame:
    """Posts placed against the means of two rates (>= mean is high).

    Defaults to qualified XHS posts by collect and like rate; ``x``, ``y``
    name the rate columns and their labels, ``scope`` the posts placed.
    """
    cond = scope if scope is not None else qualified(profile)
    scoped = rated.filter(cond)
    quadrant = F.concat_ws("_", *[F.when(reaches_mean(rate), f"high_{label}").otherwise(f"low_{label}") for rate, label in (x, y)])
    return with_scalars(scoped, exact_sums(scoped, x[0], y[0])).select(*keys, quadrant.alias("quadrant"))


def _has_genre() -> Column:
    return F.col("genre").isNotNull() & (F.trim(F.col("genre")) != "")


def genre_performance(rated: DataFrame) -> DataFrame:
    """Per genre: posts and means of the main counters (r2)."""
    means = {
        "impressions_mean": "impressions",
        "views_mean": "views",
        "click_rate_mean": "cover_click_rate",
        "likes_mean": "likes",
        "collects_mean": "collects",
        "followers_mean": "new_followers",
    }
    return (
        rated.filter(_has_genre())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("posts"), *[half_even(F.avg(c), 2).alias(n) for n, c in means.items()])
    )


def watch_time_by_genre(rated: DataFrame) -> DataFrame:
    """Per genre, posts with watch time: count and mean watch time (r1)."""
    return (
        rated.filter(_has_genre() & (F.col("avg_watch_time") > 0))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("posts"), half_even(F.avg("avg_watch_time"), 1).alias("watch_time_mean"))
    )


def publish_trend(rated: DataFrame, first: str = "impressions", second: str = "views") -> DataFrame:
    """Per publish date: posts and sums of two counters."""
    return rated.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(first), F.lit(0)).cast("bigint").alias(first),
        F.coalesce(F.sum(second), F.lit(0)).cast("bigint").alias(second),
    )


def weekday_pattern(rated: DataFrame, first: str = "impressions", second: str = "views") -> DataFrame:
    """Per weekday (1 = Monday .. 7 = Sunday): posts and whole-number means."""
    weekday = ((F.dayofweek("publish_date") + 5) % 7 + 1).cast("int")
    return (
        rated.filter(F.col("publish_date").isNotNull())
        .groupBy(weekday.alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            half_even(F.avg(first), 0).alias(f"{first}_mean"),
            half_even(F.avg(second), 0).alias(f"{second}_mean"),
        )
    )


def rank_posts(
    rated: DataFrame,
    rankings: dict[str, tuple[Column, Column]],
    ties: list[Column],
    keys: list[str],
    k: int = 10,
    by: str | None = None,
) -> DataFrame:
    """Top ``k`` posts per ranking (optionally per ``by`` group).

    ``rankings`` maps a name to (value, filter).  Every post becomes a row for
    each ranking that it enters, so the posts are built once for all of them;
    Spark plans the window as a group limit, and only ``k`` rows per group and
    task reach the shuffle.  ``ties`` may use ``keys`` only.
    """
    groups = ["ranking", *([by] if by else [])]
    entries = [
        F.when(cond, F.struct(F.lit(name).alias("ranking"), value.cast("double").alias("value")))
        for name, (value, cond) in rankings.items()
    ]
    stacked = rated.select(*groups[1:], *keys, F.explode(F.array(*entries)).alias("_entry")).filter("_entry IS NOT NULL")
    order = Window.partitionBy(*groups).orderBy(F.col("value").desc(), *ties)
    ranked = stacked.select("_entry.ranking", *groups[1:], *keys, "_entry.value").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(*groups, "rank", *keys, "value")


def zhihu_summary(rated: DataFrame, profile: Profile = ZHIHU) -> DataFrame:
    """Per content type: posts, reads, mean reads, plays, qualified like and collect rates, top post, flags."""
    q = qualified(profile)
    by_reads = F.struct((-F.col("reads")).alias("k"), F.col("title").alias("t"))
    summary = rated.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("reads").cast("bigint").alias("reads"),
        F.avg("reads").alias("mean_reads"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.avg(F.when(q, F.col("like_rate"))).alias("mean_like_rate"),
        F.avg(F.when(q, F.col("collect_rate"))).alias("mean_collect_rate"),
        F.min_by("title", by_reads).alias("top_read_title"),
    )
    return summary.withColumns(
        {
            "like_ok": F.coalesce(F.col("mean_like_rate") >= 0.02, F.lit(False)),
            "collect_ok": F.coalesce(F.col("mean_collect_rate") >= 0.01, F.lit(False)),
        }
    )


def publish_trend_by_type(rated: DataFrame) -> DataFrame:
    """Per content type and publish date: posts, reads and likes, next to the usual figures of that weekday.

    The weekday figures are means per post over all dates.  They are summed
    from the daily rows, of which there are at most as many as days.
    """
    daily = rated.groupBy("content_type", "publish_date").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("reads").alias("reads"), F.sum("likes").alias("likes")
    )
    daily = daily.withColumn("weekday", (F.weekday("publish_date") + 1).cast("int"))
    same_day = Window.partitionBy("content_type", "weekday")
    total = F.sum("posts").over(same_day)
    return daily.select(
        "*",
        total.alias("weekday_posts"),
        ratio_half_even(F.sum("reads").over(same_day), total, 0).alias("weekday_reads_mean"),
        ratio_half_even(F.sum("likes").over(same_day), total, 0).alias("weekday_likes_mean"),
    )
