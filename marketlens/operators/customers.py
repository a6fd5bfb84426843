"""Customer profiles, one customer's orders, daily spend and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import contains_ci_any
from marketlens.operators.common import (
    DateLike,
    filter_orders,
    global_row_number,
    money_sum,
    page,
    with_scalars,
)

# Contact fields of a profile; each is the minimum non-null value on its own.
PROFILE_FIELDS = (
    "receiver",
    "receiver_phone",
    "province",
    "area",
    "full_address",
    "buyer_nick",
    "coupon_name",
    "distributor",
)

# Columns that the customer search looks at.
SEARCH_FIELDS = ("customer_key", "receiver", "receiver_phone", "province", "area", "full_address", "buyer_nick")


def customer_profiles(
    orders: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    platform: str | None = None,
    search: str | None = None,
    min_orders: int = 1,
) -> DataFrame:
    """One row per customer key with dates, order count, revenue and contact fields.

    Orders are filtered (range, platform, search) before grouping.
    """
    scoped = filter_orders(orders, start, end, platform)
    if search:
        scoped = scoped.filter(contains_ci_any(SEARCH_FIELDS, search))
    profiles = scoped.groupBy("customer_key").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("price").alias("revenue"),
        *[F.min(c).alias(c) for c in PROFILE_FIELDS],
    )
    return profiles.filter(F.col("orders") >= min_orders)


def customer_summary(
    orders: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    min_orders: int = 1,
    platform: str | None = None,
    search: str | None = None,
    offset: int = 0,
    limit: int = 20000,
) -> DataFrame:
    """A page of customer profiles by revenue, with the count of all kept customers."""
    profiles = customer_profiles(orders, start, end, platform, search, min_orders)
    order = [F.col("revenue").desc(), F.col("customer_key").asc()]
    rows = page(profiles, order, offset, limit, "rank")
    total = profiles.agg(F.count(F.lit(1)).alias("total_customers"))
    cols = ["rank", "customer_key", "first_date", "last_date", "orders", "revenue", *PROFILE_FIELDS]
    return with_scalars(rows, total).select(*cols, "total_customers")


def customer_orders(
    orders: DataFrame, customer_key: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """All orders of one customer by date then id, with count and total spend.

    A single customer may own a large share of all orders, so the position
    is numbered by range partitions rather than in one task.
    """
    cols = ["id", "order_id", "order_date", "platform", "sku", "quantity", "price"]
    mine = filter_orders(orders, start, end).filter(F.col("customer_key") == customer_key).select(*cols)
    numbered = global_row_number(mine, [F.col("order_date").asc(), F.col("id").asc()], "seq")
    totals = mine.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
    )
    return with_scalars(numbered, totals).select("seq", *cols, "order_count", "total_spend")


def customer_daily_spend(orders: DataFrame) -> DataFrame:
    """Orders and spend per customer and order date (NULL price counts 0)."""
    return orders.groupBy("customer_key", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("price").alias("spend")
    )


def customers_by_province(orders: DataFrame) -> DataFrame:
    """Customers counted once each, by the minimum non-null province of their profile."""
    per_customer = orders.groupBy("customer_key").agg(F.min("province").alias("province"))
    return (
        per_customer.filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def upsert_customers(orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The customer dimension: first order date and first-ingested platform per key.

    ``platform`` comes from the key's row with the smallest ``id`` (the
    first ingested), not from its earliest order.  With ``existing`` rows
    (``customer_key, platform, first_order_date, orders, first_id``) the
    first date can only move earlier and the platform never changes.
    """
    fresh = orders.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.min_by("platform", "id").alias("platform"),
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("orders"),
    )
    if existing is not None:
        fresh = (
            existing.select("customer_key", "platform", "first_order_date", "orders", "first_id")
            .unionByName(fresh)
            .groupBy("customer_key")
            .agg(
                F.min("first_order_date").alias("first_order_date"),
                F.min_by("platform", "first_id").alias("platform"),
                F.min("first_id").alias("first_id"),
                F.sum("orders").alias("orders"),
            )
        )
    return fresh.select("customer_key", "platform", "first_order_date", "orders", "first_id")
