"""People behind the customers of several shops.

A shop knows a customer by its own key.  Customers that share one full phone
number are one person; every other customer is a person alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import identity

CUSTOMER = ("customer_key", "platform")


def with_persons(orders: DataFrame) -> DataFrame:
    """All ``orders`` with a ``person_id``.

    The id is a digest of the shared phone, or of the customer's key and
    platform, so it depends neither on row order nor on other people's orders.
    """
    known = identity.identity_membership(identity.customer_phones(orders)).where(F.col("confidence") == "exact")
    name = F.when(F.col("cluster_id").isNotNull(), F.array(F.lit("phone"), "cluster_id")).otherwise(F.array(F.lit("customer"), *CUSTOMER))
    return (
        orders.join(known.select(*CUSTOMER, "cluster_id"), list(CUSTOMER), "left")
        .withColumn("person_id", F.sha2(F.to_json(name), 256))
        .select(*orders.columns, "person_id")
    )


def new_customers(orders: DataFrame) -> DataFrame:
    """Per month and platform: customers who start there, and how many of them were known from another key.

    ``orders`` have a ``person_id``.  A customer starts with its earliest order;
    a person is new with the customer that starts first, ties by platform and
    key.  ``known_revenue`` is all that the known people ever spend under the
    keys that start in the month.
    """
    customers = orders.groupBy("person_id", *CUSTOMER).agg(
        F.min("order_date").alias("start"), F.coalesce(F.sum("price"), F.lit(0)).alias("revenue")
    )
    # A smallest value per person, not a window: one phone may stand for very many customers.
    firsts = customers.groupBy("person_id").agg(F.min(F.struct("start", "platform", "customer_key")).alias("first"))
    known = F.struct("start", "platform", "customer_key") != F.col("first")
    return (
        customers.join(firsts, "person_id")
        .groupBy(F.trunc("start", "month").alias("month"), "platform")
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count_if(known).alias("known_people"),
            F.count_if(~known).alias("new_people"),
            F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0)).cast("decimal(22,2)").alias("known_revenue"),
        )
    )
