"""New and returning customers, repurchase, purchase frequency and cohorts.

A customer is a ``customer_key``.  Its first order is the earliest
``order_date`` over all history under the same platform filter, so the date
range selects whom to look at but never cuts their history.

For scale every job first reduces orders to distinct (customer, day) or
(customer, month) pairs.  Partial aggregation collapses a hot customer to at
most one row per calendar day or month before any shuffle, and all later
per-customer work is bounded by the calendar, not by order volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import half_even, ratio_half_even
from marketlens.operators.common import (
    DateLike,
    check_range,
    filter_orders,
    in_range,
    money_sum,
    spine,
    with_scalars,
)

SEGMENTS = ("new", "old")
BUCKETS = ("1", "2", "3", "4+")
#: Months that one integer holds.
MONTH_BITS = 62


def _customer_days(orders: DataFrame, platform: str | None, start, end) -> DataFrame:
    """Distinct in-range order days of each customer, with the customer's first date.

    One aggregate per customer (map-side combined) collects its distinct
    in-range days, at most one per calendar day.
    """
    inside = in_range("order_date", start, end)
    per_customer = (
        filter_orders(orders, platform=platform)
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_date"),
            F.collect_set(F.when(inside, F.col("order_date"))).alias("days"),
        )
    )
    return per_customer.select("customer_key", "first_date", F.explode("days").alias("order_date"))


def segment_summary(
    orders: DataFrame, start: DateLike, end: DateLike, platform: str | None = None
) -> DataFrame:
    """Orders, customers and paid total of new and returning customers in range.

    One aggregate per customer carries both the first order date and the
    in-range totals, so no join is needed; both segments always appear.
    """
    s, e = check_range(start, end)
    inside = in_range("order_date", s, e)
    per_customer = (
        filter_orders(orders, platform=platform)
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_date"),
            F.count(F.when(inside, F.lit(1))).alias("orders"),
            F.sum(F.when(inside, F.col("price"))).alias("paid"),
        )
        .filter(F.col("orders") > 0)
    )
    segment = F.when(F.col("first_date") < F.lit(s), "old").otherwise("new") if s else F.lit("new")
    totals = per_customer.groupBy(segment.alias("segment")).agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        money_sum("paid").alias("paid"),
    )
    spark = orders.sparkSession
    return (
        spine(spark, "segment", SEGMENTS)
        .join(F.broadcast(totals), "segment", "left")
        .select(
            "segment",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("paid"),
        )
    )


def segment_daily(
    orders: DataFrame, start: DateLike, end: DateLike, platform: str | None = None
) -> DataFrame:
    """Distinct new and returning customers per day; empty days are absent."""
    s, e = check_range(start, end)
    days = _customer_days(orders, platform, s, e)
    segment = F.when(F.col("first_date") < F.lit(s), "old").otherwise("new") if s else F.lit("new")
    return days.groupBy(segment.alias("segment"), "order_date").agg(F.count(F.lit(1)).alias("customers"))


def segment_rows(
    orders: DataFrame, start: DateLike, end: DateLike, platform: str | None = None, cap: int = 5000
) -> DataFrame:
    """The earliest labelled orders, at most ``cap`` per segment, with a cap flag.

    The first ``2*cap`` in-range orders come out of a distributed top-k;
    only their customers' first dates are then looked up, so every later
    step works on at most ``2*cap`` rows.
    """
    s, e = check_range(start, end)
    cols = ["id", "order_id", "order_date", "customer_key", "platform", "price"]
    order = [F.col("order_date").asc(), F.col("id").asc()]
    in_scope = filter_orders(orders, s, e, platform).select(*cols)
    first_rows = in_scope.orderBy(*order).limit(2 * cap)
    # at most 2*cap distinct keys: a bounded broadcast
    keys = F.broadcast(first_rows.select("customer_key").distinct())
    firsts = (
        filter_orders(orders, platform=platform)
        .select("customer_key", "order_date")
        .join(keys, "customer_key", "left_semi")
        .groupBy("customer_key")
        .agg(F.min("order_date").alias("first_date"))
    )
    segment = F.when(F.col("first_date") < F.lit(s), "old").otherwise("new") if s else F.lit("new")
    labelled = first_rows.join(firsts, "customer_key").withColumn("segment", segment)
    per_segment = Window.partitionBy("segment").orderBy(*order)
    kept = labelled.withColumn("_n", F.row_number().over(per_segment)).filter(F.col("_n") <= cap)
    kept = kept.withColumn("capped", F.max("_n").over(Window.partitionBy("segment")) == cap)
    return kept.select("id", "segment", "order_id", "order_date", "customer_key", "platform", "price", "capped")


def _first_two_dates(orders: DataFrame, platform: str | None) -> DataFrame:
    """Per customer: first date, the next later date, and lifetime order rows.

    A single map-side-combined aggregate per customer; the set of its order
    days holds at most one element per calendar day.
    """
    dates = F.array_sort(F.collect_set("order_date"))
    return (
        filter_orders(orders, platform=platform)
        .groupBy("customer_key")
        .agg(dates.alias("dates"), F.count(F.lit(1)).alias("lifetime_orders"))
        .select(
            "customer_key",
            F.get("dates", 0).alias("first_date"),
            F.get("dates", 1).alias("second_date"),
            "lifetime_orders",
        )
    )


def repurchase_rate(
    orders: DataFrame,
    start: DateLike,
    end: DateLike,
    platform: str | None = None,
    window_days: int | None = None,
) -> DataFrame:
    """Share of customers first seen in range who order again on a later date.

    The repeat may fall after ``end``; with ``window_days`` it must come
    within that many days of the first order.
    """
    if window_days is not None and window_days < 0:
        raise ValueError("window_days must not be negative")
    s, e = check_range(start, end)
    per = _first_two_dates(orders, platform).filter(in_range("first_date", s, e))
    gap = F.datediff("second_date", "first_date")
    repeat = F.col("second_date").isNotNull()
    if window_days is not None:
        repeat = repeat & (gap <= window_days)
    totals = per.agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count(F.when(repeat, F.lit(1))).alias("repurchasers"),
        F.avg(F.when(repeat, gap)).alias("mean_gap"),
    )
    return totals.select(
        "new_customers",
        "repurchasers",
        ratio_half_even("repurchasers", "new_customers", 4, 0.0).alias("rate"),
        half_even("mean_gap", 1).alias("avg_days"),
    )


def purchase_frequency(
    orders: DataFrame, start: DateLike, end: DateLike, platform: str | None = None
) -> DataFrame:
    """New customers of the range bucketed by lifetime order count (1, 2, 3, 4+)."""
    s, e = check_range(start, end)
    per = _first_two_dates(orders, platform).filter(in_range("first_date", s, e))
    n = F.col("lifetime_orders")
    bucket = F.when(n >= 4, "4+").otherwise(n.cast("string"))
    counts = per.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))
    spark = orders.sparkSession
    filled = spine(spark, "bucket", BUCKETS).join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )
    total = counts.agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("_all"))
    return with_scalars(filled, total).select(
        "bucket", "customers", ratio_half_even("customers", "_all", 4, 0.0).alias("share")
    )


def customer_months(orders: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """Rows (customer_key, first, months): the first order month, counted from ``begin``, and the months from it on.

    ``months`` has a bit for each month with an order, the first month's being
    the lowest; it reaches 36 months or more.  No order may lie outside
    ``begin`` and ``end``; those without a date are left out.
    """
    span = (end.year - begin.year) * 12 + end.month - begin.month + 1
    month = (F.year("order_date") * 12 + F.month("order_date") - (begin.year * 12 + begin.month)).cast("int")
    dated = orders.filter(F.col("order_date").isNotNull()).select("customer_key", month.alias("month"))
    words = [f"w{n}" for n in range(-(-span // MONTH_BITS))]
    held = [F.bit_or(F.expr(f"CASE WHEN month DIV {MONTH_BITS} = {n} THEN shiftleft(1L, month % {MONTH_BITS}) ELSE 0L END")).alias(word) for n, word in enumerate(words)]
    customers = dated.groupBy("customer_key").agg(F.min("month").alias("first"), *held)
    at, places = f"array({', '.join(words)}, 0L)[first DIV {MONTH_BITS}%s]", f"first % {MONTH_BITS}"
    months = f"shiftright({at % ''}, {places}) | shiftleft({at % ' + 1'}, {MONTH_BITS} - {places})"
    return customers.select("customer_key", "first", F.expr(months).alias("months"))


def _cohort_cells(
    orders: DataFrame, start: DateLike, end: DateLike, platform: str | None, max_offset: int
) -> DataFrame:
    """One row per cohort and offset 0..max_offset with size, active and repeat counts.

    One hash aggregate per customer keeps the first order month and all months
    as bits of a few integers.  The bits from the first month on, as far as
    ``max_offset``, fit into one integer, so customers of a cohort with the
    same months are then counted together.  Every customer is active at offset
    0, so that count is the cohort size.  Cells after the latest order month of
    the platform-filtered data are flagged ``censored``.
    """
    if not 1 <= max_offset <= 36:
        raise ValueError("max_offset must be between 1 and 36")
    s, e = check_range(start, end)
    scoped = filter_orders(orders, platform=platform)
    # The span of the data says how many integers hold all months.
    earliest, latest = scoped.agg(F.min("order_date"), F.max("order_date")).first()
    begin = (earliest or dt.date(1970, 1, 1)).replace(day=1)
    customers = customer_months(scoped, begin, latest or begin).select(
        F.add_months(F.lit(begin), F.col("first")).alias("cohort"), F.col("months").bitwiseAND(2 ** (max_offset + 1) - 1).alias("months")
    )
    alike = customers.filter(in_range("cohort", s, e)).groupBy("cohort", "months").agg(F.count(F.lit(1)).alias("customers"))
    cells = alike.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(max_offset)))).filter("getbit(months, offset) = 1")
    # The first repeat is the month with only the cohort's own month before it.
    is_repeat = F.expr("offset > 0 AND months & (shiftleft(1L, offset) - 1) = 1")
    counts = cells.groupBy("cohort", "offset").agg(
        F.sum("customers").alias("active"), F.sum(F.when(is_repeat, F.col("customers")).otherwise(0)).alias("first_repeats")
    )
    sizes = counts.filter(F.col("offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("offset"))
    cells = grid.join(counts, ["cohort", "offset"], "left").na.fill(0, ["active", "first_repeats"])
    cells = cells.withColumn("censored", F.add_months("cohort", F.col("offset")) > F.lit(latest or begin))
    running = Window.partitionBy("cohort").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("repeated", F.sum("first_repeats").over(running))


def _cohort_columns(cells: DataFrame) -> DataFrame:
    censored = F.col("censored")
    return cells.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("offset").alias("month_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.when(~censored, F.col("active")).cast("bigint").alias("active"),
        F.when(~censored, ratio_half_even("active", "cohort_size", 4)).alias("retention"),
        F.when(~censored, ratio_half_even("repeated", "cohort_size", 4)).alias("cumulative"),
    )


def cohort_retention(
    orders: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    platform: str | None = None,
    max_offset: int = 12,
) -> DataFrame:
    """Share of each first-order-month cohort active at each month offset."""
    cols = _cohort_columns(_cohort_cells(orders, start, end, platform, max_offset))
    return cols.select("cohort_month", "month_offset", "cohort_size", "active", "retention")


def cohort_cumulative(
    orders: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    platform: str | None = None,
    max_offset: int = 12,
) -> DataFrame:
    """Share of each cohort whose first repeat in a later month came by each offset."""
    cols = _cohort_columns(_cohort_cells(orders, start, end, platform, max_offset))
    return cols.select("cohort_month", "month_offset", "cohort_size", "cumulative")


def cohort_report(
    orders: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    platform: str | None = None,
    max_offset: int = 12,
) -> DataFrame:
    """Retention and cumulative repeat share in one long-form table, from one plan."""
    cols = _cohort_columns(_cohort_cells(orders, start, end, platform, max_offset))
    return cols.select("cohort_month", "cohort_size", "month_offset", "retention", "cumulative")


__all__ = [
    "cohort_cumulative",
    "cohort_report",
    "cohort_retention",
    "purchase_frequency",
    "repurchase_rate",
    "segment_daily",
    "segment_rows",
    "segment_summary",
]
