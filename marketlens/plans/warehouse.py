"""The nightly warehouse: source lines, orders, customers and daily sales as written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.common import money_sum
from marketlens.plans import order_load, store


def daily_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order date and platform: orders, revenue, and new and returning customers.

    A customer is new on the date of their earliest order on any platform.
    Orders are reduced to one row per date, platform and customer before
    they meet the customers, so a busy customer costs one row a day.
    """
    visits = orders.groupBy("order_date", "platform", "customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")
    )
    known = visits.join(customers.select("customer_key", "first_order_date"), "customer_key", "left")
    is_customer = F.col("customer_key").isNotNull()
    is_new = is_customer & F.col("order_date").eqNullSafe(F.col("first_order_date"))
    return known.groupBy("order_date", "platform").agg(
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
        F.count_if(is_customer).alias("customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(is_customer & ~is_new).alias("returning_customers"),
    )


def build_warehouse(spark: SparkSession, export_lines: DataFrame, base_orders: DataFrame, root: str, version: int) -> DataFrame:
    """Load new exports, write all four layers below ``root`` as ``version`` and return the daily sales.

    Daily sales are published only if their orders add up to the orders
    layer.  Building the same version again replaces it with the same rows.
    """
    order_load.load(spark, export_lines, base_orders, root, version)
    stored = order_load.stored_orders_view(spark, base_orders, root)
    orders = spark.read.parquet(store.write_version(stored, f"{root}/all_orders", version))
    firsts = orders.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(F.min("order_date").alias("first_order_date"))
    customers = spark.read.parquet(store.write_version(firsts, f"{root}/all_customers", version))
    checked = spark.read.parquet(store.write_version(daily_sales(orders, customers), f"{root}/_staging/daily_sales", version))
    counted = checked.agg(F.sum("orders")).first()[0] or 0
    if counted != (held := orders.count()):
        raise ValueError(f"Daily sales count {counted} orders, the orders layer holds {held}")
    return spark.read.parquet(store.write_version(checked, f"{root}/daily_sales", version))
