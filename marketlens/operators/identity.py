"""Cross-platform customer identity from phone numbers.

Customer keys differ per shop: the phone for Youzan, the address for JD and
Tmall.  Keys that share one full phone form an exact cluster.  JD phones
are masked (``1******1234``), so a masked JD key can only be attached to an
exact cluster through the last four digits, and only when exactly one exact
cluster has them.  There is no transitive linking, so this is keyed
grouping, not a graph problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.common import DateLike, filter_orders, money_sum

FULL_PHONE = r"^1[3-9][0-9]{9}$"
MASKED_PHONE = r"^1[*]{5,7}[0-9]{4}$"


def customer_phones(orders: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per (customer_key, platform): raw and cleaned phone, its kind and fingerprint, totals.

    The phone keeps only ASCII digits and ``*``; a ``+86`` prefix therefore
    leaves 13 digits, which is neither kind.
    """
    per_key = filter_orders(orders, start, end).groupBy("customer_key", "platform").agg(
        F.max("receiver_phone").alias("raw_phone"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("price").alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    phone = F.regexp_replace("raw_phone", r"[^0-9*]", "")
    kind = F.when(F.col("phone").rlike(FULL_PHONE), "full").when(F.col("phone").rlike(MASKED_PHONE), "masked")
    return (
        per_key.withColumn("phone", phone)
        .withColumn("kind", F.coalesce(kind, F.lit("none")))
        .withColumn(
            "fingerprint",
            F.when(F.col("kind") != "none", F.concat(F.lit("1-"), F.substring("phone", -4, 4))),
        )
        .select(
            "customer_key",
            "platform",
            "raw_phone",
            "phone",
            "kind",
            "fingerprint",
            "orders",
            "revenue",
            "first_date",
            "last_date",
        )
    )


def _totals() -> list:
    return [
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _exact_rows(phones: DataFrame) -> DataFrame:
    return phones.filter((F.col("kind") == "full") & (F.col("platform") != "jd"))


def _fuzzy_rows(phones: DataFrame) -> DataFrame:
    return phones.filter((F.col("platform") == "jd") & (F.col("kind") == "masked"))


def identity_exact(phones: DataFrame) -> DataFrame:
    """Exact clusters: non-JD keys sharing one full phone (the cluster id)."""
    return (
        _exact_rows(phones)
        .groupBy(F.col("phone").alias("cluster_id"))
        .agg(
            F.array_join(F.array_sort(F.collect_set("platform")), ",").alias("platforms"),
            F.array_join(F.array_sort(F.collect_set("customer_key")), " | ").alias("keys"),
            *_totals(),
        )
    )


def _fingerprint_owners(phones: DataFrame) -> DataFrame:
    """Per fingerprint: how many exact clusters carry it and the smallest phone.

    Reduced before any join; there are at most 10,000 fingerprints
    (``1-`` plus four digits), so the result is a bounded broadcast.
    """
    return (
        _exact_rows(phones)
        .select("phone", "fingerprint")
        .distinct()
        .groupBy("fingerprint")
        .agg(F.count(F.lit(1)).alias("owners"), F.min("phone").alias("owner_phone"))
    )


def _fuzzy_cluster_id() -> tuple:
    attached = F.col("owners") == 1
    cluster = F.when(attached, F.concat(F.lit("jd-attached:"), F.col("owner_phone"))).otherwise(
        F.concat(F.lit("jd-only:"), F.col("fingerprint"))
    )
    return cluster, F.when(attached, F.col("owner_phone"))


def identity_fuzzy(phones: DataFrame) -> DataFrame:
    """Masked JD keys by fingerprint, attached only when one exact cluster matches."""
    jd = (
        _fuzzy_rows(phones)
        .groupBy("fingerprint")
        .agg(F.array_join(F.array_sort(F.collect_set("customer_key")), " | ").alias("keys"), *_totals())
    )
    cluster, attached_to = _fuzzy_cluster_id()
    return jd.join(F.broadcast(_fingerprint_owners(phones)), "fingerprint", "left").select(
        cluster.alias("cluster_id"),
        "fingerprint",
        attached_to.alias("attached_to"),
        "keys",
        "orders",
        "revenue",
        "first_date",
        "last_date",
    )


def identity_summary(phones: DataFrame) -> DataFrame:
    """Clusters, orders and revenue per tier; the tiers are never added together."""
    exact = identity_exact(phones).agg(
        F.lit("exact").alias("confidence"),
        F.count(F.lit(1)).alias("clusters"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.count(F.when(F.col("platforms").contains(","), F.lit(1))).alias("multi_platform_clusters"),
    )
    fuzzy = identity_fuzzy(phones).agg(
        F.lit("fuzzy").alias("confidence"),
        F.count(F.lit(1)).alias("clusters"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.lit(None).cast("bigint").alias("multi_platform_clusters"),
    )
    return exact.unionByName(fuzzy)


def identity_membership(phones: DataFrame) -> DataFrame:
    """Flat (customer_key, platform) → cluster table; keys in no cluster are absent.

    Unlike the cluster tables it never gathers keys into arrays, so it
    stays flat however many keys share a fingerprint.
    """
    exact = _exact_rows(phones).select(
        "customer_key", "platform", F.col("phone").alias("cluster_id"), F.lit("exact").alias("confidence")
    )
    cluster, _ = _fuzzy_cluster_id()
    fuzzy = (
        _fuzzy_rows(phones)
        .select("customer_key", "platform", "fingerprint")
        .join(F.broadcast(_fingerprint_owners(phones)), "fingerprint", "left")
        .select("customer_key", "platform", cluster.alias("cluster_id"), F.lit("fuzzy").alias("confidence"))
    )
    return exact.unionByName(fuzzy)
