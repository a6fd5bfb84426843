"""Sales figures over the unified orders table.

Every function takes the orders DataFrame (``id, order_id, order_date,
customer_key, platform, sku, quantity, price, ...``) and returns a small
result frame.  Each order row counts once, rows repeating an order_id
included; ``price`` is the order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import contains_ci_any, ratio_half_even
from marketlens.operators.common import (
    DateLike,
    filter_orders,
    mean_of_decimal,
    money_sum,
    page,
    top_k,
    with_scalars,
)

# The order columns that may be NULL, checked by field_coverage.
OPTIONAL_COLUMNS = (
    "sku",
    "quantity",
    "price",
    "receiver",
    "receiver_phone",
    "province",
    "area",
    "full_address",
    "buyer_nick",
    "coupon_name",
    "distributor",
)

# Text columns searched by browse_orders.
TEXT_COLUMNS = (
    "order_id",
    "customer_key",
    "platform",
    "sku",
    "receiver",
    "receiver_phone",
    "province",
    "area",
    "full_address",
    "buyer_nick",
    "coupon_name",
    "distributor",
)

def _headline() -> list:
    return [
        F.count(F.lit(1)).alias("orders"),
        money_sum("price").alias("revenue"),
        F.coalesce(mean_of_decimal("price"), F.lit(0.0)).alias("aov"),
        F.countDistinct("customer_key").alias("unique_customers"),
    ]


def order_overview(
    orders: DataFrame, start: DateLike = None, end: DateLike = None, platform: str | None = None
) -> DataFrame:
    """One row: orders, revenue, average order value and unique customers.

    An empty range gives one row of zeros.
    """
    return filter_orders(orders, start, end, platform).agg(*_headline())


def top_skus(orders: DataFrame, start: DateLike = None, end: DateLike = None, k: int = 5) -> DataFrame:
    """The ``k`` SKUs with the most orders; NULL is one group, texts are exact."""
    grouped = (
        filter_orders(orders, start, end)
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("price").alias("revenue"))
    )
    ranked = top_k(grouped, [F.col("orders").desc(), F.col("sku").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), "sku", "orders", "revenue")


def top_provinces(orders: DataFrame, start: DateLike = None, end: DateLike = None, k: int = 5) -> DataFrame:
    """The ``k`` non-null provinces with the most orders, with revenue."""
    grouped = (
        filter_orders(orders, start, end)
        .filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("price").alias("revenue"))
    )
    ranked = top_k(grouped, [F.col("orders").desc(), F.col("province").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "province", "orders", "revenue")


def top_provinces_by_customers(
    orders: DataFrame, start: DateLike = None, end: DateLike = None, k: int = 5
) -> DataFrame:
    """The ``k`` provinces with the most distinct customers."""
    grouped = (
        filter_orders(orders, start, end)
        .filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.countDistinct("customer_key").alias("customers"))
    )
    ranked = top_k(grouped, [F.col("customers").desc(), F.col("province").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "province", "customers")


def latest_order_date(orders: DataFrame) -> DataFrame:
    """One row with the latest order date; NULL when there are no orders."""
    return orders.agg(F.max("order_date").alias("latest_order_date"))


# Labels of the compared periods and of the two sides of each comparison.
PERIODS = ("day", "week", "month")
SIDES = ("current", "prior")
METRICS = ("orders", "revenue", "aov", "unique_customers")


def kpi_period_compare(orders: DataFrame) -> DataFrame:
    """Day, week-to-date and month-to-date figures against the prior periods.

    The anchor is the latest order date.  The anchor is attached to every
    order through a one-row broadcast, each order is labelled with the
    (period, side) windows it falls in, and one aggregate computes all six
    windows in a single pass.
    """
    spark = orders.sparkSession
    # the anchor is one scalar subquery; every window bound is an expression of it
    a = orders.agg(F.max("order_date")).scalar()
    # dayofweek is 1 for Sunday .. 7 for Saturday; days since Monday is (dow + 5) % 7
    monday = F.date_sub(a, (F.dayofweek(a) + 5) % 7)
    prior_monday = F.date_sub(monday, 7)
    first = F.trunc(a, "month")
    prior_first = F.add_months(first, -1)
    bounds = {
        ("day", "current"): (a, a),
        ("day", "prior"): (F.date_sub(a, 1), F.date_sub(a, 1)),
        ("week", "current"): (monday, a),
        ("week", "prior"): (prior_monday, F.date_add(prior_monday, F.datediff(a, monday))),
        ("month", "current"): (first, a),
        ("month", "prior"): (
            prior_first,
            F.least(F.date_add(prior_first, F.dayofmonth(a) - 1), F.last_day(prior_first)),
        ),
    }
    d = F.col("order_date")
    labels = [
        F.when((d >= lo) & (d <= hi), F.struct(F.lit(period).alias("period"), F.lit(side).alias("side")))
        for (period, side), (lo, hi) in bounds.items()
    ]
    earliest = F.least(F.date_sub(a, 1), prior_monday, prior_first)
    labelled = (
        orders.select("order_date", "customer_key", "price")
        .filter((d >= earliest) & (d <= a))
        .select("customer_key", "price", F.explode(F.array_compact(F.array(*labels))).alias("w"))
        .select("customer_key", "price", "w.period", "w.side")
    )
    per_window = labelled.groupBy("period", "side").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(mean_of_decimal("price"), F.lit(0.0)).alias("aov"),
        F.countDistinct("customer_key").cast("double").alias("unique_customers"),
    )
    grid = spark.createDataFrame([(p, s) for p in PERIODS for s in SIDES], "period string, side string")
    filled = grid.join(F.broadcast(per_window), ["period", "side"], "left").na.fill(0.0, list(METRICS))
    long = filled.select(
        "period",
        "side",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias(
            "m"
        ),
    ).select("period", "side", "m.metric", "m.value")
    wide = long.groupBy("period", "metric").agg(
        F.max(F.when(F.col("side") == "current", F.col("value"))).alias("current_value"),
        F.max(F.when(F.col("side") == "prior", F.col("value"))).alias("prior_value"),
    )
    change = F.when(
        F.col("prior_value") != 0,
        (F.col("current_value") - F.col("prior_value")) / F.col("prior_value") * 100.0,
    )
    return wide.select("period", "metric", "current_value", "prior_value", change.alias("change_pct"))


def revenue_by_platform(orders: DataFrame) -> DataFrame:
    """Orders and revenue per platform over all stored orders."""
    return orders.groupBy("platform").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("price").alias("revenue")
    )


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of order date; empty months are absent."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("price").alias("revenue"))
    )


def field_coverage(orders: DataFrame, columns: tuple[str, ...] = OPTIONAL_COLUMNS) -> DataFrame:
    """Filled share of each optional column, from one aggregate over the table."""
    counts = orders.agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(c)).alias(c) for c in columns]
    )
    long = counts.select(
        "total_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in columns])
        ).alias("c"),
    )
    return long.select(
        "c.column_name",
        "total_rows",
        "c.non_null",
        ratio_half_even("c.non_null", "total_rows", 4).alias("share"),
    )


def browse_orders(
    orders: DataFrame,
    search: str | None = None,
    price_between: tuple[float, float] | None = None,
    platforms: list[str] | None = None,
    offset: int = 0,
    limit: int = 1000,
) -> DataFrame:
    """A page of orders by order date then id, with the total match count.

    Search is a literal, case-insensitive substring over every text column;
    the range and list filters drop NULLs.
    """
    matches = orders
    if search:
        matches = matches.filter(contains_ci_any(TEXT_COLUMNS, search))
    if price_between is not None:
        lo, hi = price_between
        matches = matches.filter(F.col("price").between(F.lit(lo), F.lit(hi)))
    if platforms is not None:
        matches = matches.filter(F.col("platform").isin(list(platforms)))
    cols = ["id", "order_id", "order_date", "customer_key", "platform", "sku", "price"]
    rows = page(matches.select(*cols), [F.col("order_date").asc(), F.col("id").asc()], offset, limit)
    total = matches.agg(F.count(F.lit(1)).alias("total_matches"))
    return with_scalars(rows, total).select("seq", *cols, "total_matches")


def matching_orders(
    orders: DataFrame,
    between: dict[str, tuple[object, object]] | None = None,
    among: dict[str, list[object]] | None = None,
    search: str | None = None,
) -> DataFrame:
    """All orders that pass every filter; any column can carry one.

    ``between`` holds inclusive ranges of number columns, ``among`` allowed
    values of the others, compared exactly.  NULL passes no filter on its
    column.  ``search`` works as in :func:`browse_orders`.
    """
    matches = orders.filter(contains_ci_any(TEXT_COLUMNS, search)) if search else orders
    for name, (low, high) in (between or {}).items():
        matches = matches.filter(F.col(name).between(low, high))
    for name, values in (among or {}).items():
        matches = matches.filter(F.col(name).isin(list(values)))
    return matches
