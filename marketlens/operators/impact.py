"""Content-to-sales impact: store-wide orders before and after each publication.

For a post published on day p and a window of w days, the pre-window is
[p-w, p-1] and the post-window [p, p+w-1].  Orders are first reduced to one
row per order day, and posts to their distinct publish days; each publish
day is expanded to its 2w window days and equi-joined to the daily totals.
No step pairs posts with orders, and the windowed side is bounded by the
calendar, so the cost is one scan of the orders plus small joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ratio_half_even
from marketlens.operators.common import DateLike, filter_orders, in_range, with_scalars
from marketlens.operators.content import exact_sums, rank_posts, reaches_mean

REVENUE_MODES = ("price_x_quantity", "order_total")


def daily_totals(orders: DataFrame, platform: str | None = None, revenue: str = "price_x_quantity") -> DataFrame:
    """Orders and revenue per order day.

    ``price_x_quantity`` multiplies the order total by the quantity, a NULL
    factor adding nothing; ``order_total`` sums the order totals.
    """
    if revenue not in REVENUE_MODES:
        raise ValueError(f"revenue must be one of {REVENUE_MODES}")
    amount = F.col("price") * F.col("quantity") if revenue == "price_x_quantity" else F.col("price")
    return (
        filter_orders(orders, platform=platform)
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(amount).alias("revenue"))
    )


def _lift(post, pre):
    return F.when(pre > 0, ratio_half_even((post - pre) * 100, pre, 1))


def content_impact(
    posts: DataFrame,
    orders: DataFrame,
    window_days: int = 7,
    platform: str | None = None,
    revenue: str = "price_x_quantity",
) -> DataFrame:
    """Per post: orders and revenue in the windows around its publish day, and the lifts.

    ``posts`` needs a ``publish_date`` and may come from any platform; all
    its columns are kept.  Overlapping posts each get full credit.
    """
    if not 1 <= window_days <= 30:
        raise ValueError("window_days must be between 1 and 30")
    w = window_days
    days = posts.select("publish_date").filter(F.col("publish_date").isNotNull()).distinct()
    expanded = days.select(
        "publish_date", F.explode(F.sequence(F.lit(-w), F.lit(w - 1))).alias("offset")
    ).withColumn("day", F.date_add("publish_date", F.col("offset")))
    totals = daily_totals(orders, platform, revenue)
    windowed = (
        expanded.join(totals, "day", "left")
        .groupBy("publish_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("offset") < 0, F.col("orders"))), F.lit(0)).alias("pre_orders"),
            F.coalesce(F.sum(F.when(F.col("offset") >= 0, F.col("orders"))), F.lit(0)).alias("post_orders"),
            F.coalesce(F.sum(F.when(F.col("offset") < 0, F.col("revenue"))), F.lit(0)).alias("_pre_rev"),
            F.coalesce(F.sum(F.when(F.col("offset") >= 0, F.col("revenue"))), F.lit(0)).alias("_post_rev"),
        )
    )
    # sums of two-decimal money stay exact at two decimals
    pre_rev = F.col("_pre_rev").cast("decimal(22,2)")
    post_rev = F.col("_post_rev").cast("decimal(22,2)")
    joined = posts.join(windowed, "publish_date")
    return joined.select(
        *posts.columns,
        F.col("pre_orders").cast("bigint").alias("pre_orders"),
        F.col("post_orders").cast("bigint").alias("post_orders"),
        pre_rev.alias("pre_revenue"),
        post_rev.alias("post_revenue"),
        _lift(F.col("post_orders").cast("double"), F.col("pre_orders").cast("double")).alias("order_lift"),
        _lift(F.col("_post_rev").cast("double"), F.col("_pre_rev").cast("double")).alias("revenue_lift"),
    )


def impact_posts(
    posts: DataFrame, snapshots: DataFrame, start: DateLike = None, end: DateLike = None, account_id: int | None = None
) -> DataFrame:
    """WeChat posts published in range that have a snapshot, with their readers.

    ``snapshots`` is the latest snapshot of each article over all dates.
    """
    scoped = posts.filter(F.col("publish_date").isNotNull() & in_range("publish_date", start, end))
    if account_id is not None:
        scoped = scoped.filter(F.col("account_id") == account_id)
    return scoped.select("account_id", "external_id", "publish_date").join(
        snapshots.select("account_id", "external_id", "read_user_count"), ["account_id", "external_id"]
    )


def channel_posts(wechat: DataFrame, xhs: DataFrame, zhihu: DataFrame) -> DataFrame:
    """Posts of all three platforms as (source, owner, post, publish_date, readers).

    ``wechat`` comes from :func:`impact_posts`; the others are the current
    posts.  A Zhihu post is owned by its content type, as it has no account.
    """
    parts = (
        (wechat, "wechat", "account_id", "external_id", "read_user_count"),
        (xhs, "xhs", "account_id", "title", "views"),
        (zhihu, "zhihu", "content_type", "title", "reads"),
    )
    rows = [
        df.select(
            F.lit(source).alias("source"),
            F.col(owner).cast("string").alias("owner"),
            F.col(post).alias("post"),
            "publish_date",
            F.coalesce(F.col(readers), F.lit(0)).cast("bigint").alias("readers"),
        )
        for df, source, owner, post, readers in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def impact_summary(impact: DataFrame) -> DataFrame:
    """Posts whose orders rose, did not, or had no baseline."""
    lift = F.col("order_lift")
    return impact.agg(
        F.count(F.when(lift > 0, F.lit(1))).alias("positive"),
        F.count(F.when(lift <= 0, F.lit(1))).alias("non_positive"),
        F.count(F.when(lift.isNull(), F.lit(1))).alias("no_baseline"),
    )


def impact_top_posts(impact: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` posts by order lift and by post-window orders."""
    ties = [F.col("publish_date").desc(), F.col("account_id").asc(), F.col("external_id").asc()]
    cols = ["account_id", "external_id", "order_lift", "post_orders"]
    rankings = {
        "by_lift": (F.col("order_lift"), F.col("order_lift").isNotNull()),
        "by_post_orders": (F.col("post_orders"), F.lit(True)),
    }
    return rank_posts(impact, rankings, ties, [*cols, "publish_date"], k).select("ranking", "rank", *cols)


def impact_quadrants(impact: DataFrame) -> DataFrame:
    """Readers-by-lift quadrant of each post against means over posts with a lift."""
    with_lift = impact.filter(F.col("order_lift").isNotNull())
    reads = F.when(reaches_mean("read_user_count"), "high_reads").otherwise("low_reads")
    lift = F.when(reaches_mean("order_lift"), "high_lift").otherwise("low_lift")
    quadrant = F.when(F.col("order_lift").isNull(), F.lit("no_baseline")).otherwise(F.concat_ws("_", reads, lift))
    return with_scalars(impact, exact_sums(with_lift, "read_user_count", "order_lift")).select("account_id", "external_id", quadrant.alias("quadrant"))
