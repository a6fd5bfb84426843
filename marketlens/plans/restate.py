"""Bringing the amounts of stored orders up to date from later exports.

Loading keeps the first version of an order, so refunds and corrected prices
of later exports never reach the stored orders.  A restatement writes all
orders as a new version in which each changed order also carries its old
amount and the export that the new one comes from.  Orders and changes are one
table and so appear together, and restating that version again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans import store
from marketlens.plans.order_load import ORDER_TABLE_COLUMNS

ORDER_KEY = ("order_id", "platform")


def newest_amounts(candidates: DataFrame) -> DataFrame:
    """Per order id and platform, the amount of the last valid candidate that has one, with its export."""
    priced = candidates.where(F.col("valid") & F.col("price").isNotNull())
    last = F.max(F.struct("uploaded_at", "file_name", "row_number", "price")).alias("newest")
    return priced.groupBy(*ORDER_KEY).agg(last)


def restate_orders(orders: DataFrame, newest: DataFrame) -> DataFrame:
    """All ``orders`` with their newest amounts; ``restated`` holds old_price, file_name and uploaded_at, or null if nothing changed.

    A missing amount differs from any other.  Rows that repeat an order id are
    each restated; orders without a newer amount stay as they are.
    """
    joined = orders.select(*ORDER_TABLE_COLUMNS).join(newest, list(ORDER_KEY), "left")
    changed = F.col("newest").isNotNull() & ~F.col("price").eqNullSafe(F.col("newest.price"))
    change = F.struct(F.col("price").alias("old_price"), "newest.file_name", "newest.uploaded_at")
    price = F.when(changed, F.col("newest.price")).otherwise(F.col("price")).alias("price")
    columns = [price if name == "price" else F.col(name) for name in ORDER_TABLE_COLUMNS]
    return joined.select(*columns, F.when(changed, change).alias("restated"))


def changes(restated_orders: DataFrame) -> DataFrame:
    """One row per order that a restatement changed: its old and new amount, the difference and the export."""
    old, new = F.col("restated.old_price"), F.col("price")
    difference = F.coalesce(new, F.lit(0).cast("decimal(12,2)")) - F.coalesce(old, F.lit(0).cast("decimal(12,2)"))
    return restated_orders.where(F.col("restated").isNotNull()).select(
        *ORDER_KEY,
        "id",
        "order_date",
        old.alias("old_price"),
        new.alias("new_price"),
        difference.cast("decimal(13,2)").alias("change"),
        "restated.file_name",
        "restated.uploaded_at",
    )


def write_restated(orders: DataFrame, candidates: DataFrame, root: str, version: int) -> DataFrame:
    """Write the restated orders as ``version`` of the table at ``root`` and read them back.

    ``orders`` are those of an earlier version or another table, never those of
    the version written, so a repeated run writes the same rows.
    """
    path = store.write_version(restate_orders(orders, newest_amounts(candidates)), root, version)
    return orders.sparkSession.read.parquet(path)
