"""Invariants over the full sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import identity
from marketlens.plans import content_upsert
from marketlens.sources.tables import read_table


def test_jd_rows_never_change_exact_clusters(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    with_jd = identity.identity_exact(identity.customer_phones(orders))
    without_jd = identity.identity_exact(identity.customer_phones(orders.filter(F.col("platform") != "jd")))
    assert sorted(with_jd.collect()) == sorted(without_jd.collect())


def test_reapplying_the_same_sheets_changes_nothing(spark, sf001):
    rows = read_table(spark, sf001, "sheet_rows")
    for build in (content_upsert.xhs_posts, content_upsert.zhihu_posts, content_upsert.pgy_note_rows):
        once = build(rows)
        twice = build(rows, once)
        assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_membership_is_one_cluster_per_key(spark, sf001):
    phones = identity.customer_phones(read_table(spark, sf001, "shop_orders"))
    members = identity.identity_membership(phones)
    assert members.count() == members.select("customer_key", "platform").distinct().count()
