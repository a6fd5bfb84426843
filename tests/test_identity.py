"""Cross-platform identity: exact clusters, fuzzy JD attachment, membership."""

from __future__ import annotations

from marketlens.operators import identity
from tests.rows import orders


def clusters(spark, rows):
    phones = identity.customer_phones(orders(spark, rows))
    return phones, identity.identity_exact(phones), identity.identity_fuzzy(phones)


def test_one_phone_on_two_platforms_is_one_exact_cluster(spark):
    rows = [
        {"customer_key": "13800001111", "platform": "youzan", "receiver_phone": "13800001111", "order_date": "2025-01-01", "price": 100},
        {"customer_key": "13800001111", "platform": "youzan", "receiver_phone": "13800001111", "order_date": "2025-01-02", "price": 100},
        {"customer_key": "浙江 杭州 某路1号", "platform": "tmall", "receiver_phone": "13800001111", "order_date": "2025-01-03", "price": 50},
    ]
    _, exact, fuzzy = clusters(spark, rows)
    got = exact.collect()
    assert len(got) == 1
    assert (got[0]["platforms"], got[0]["orders"], float(got[0]["revenue"])) == ("tmall,youzan", 3, 250.0)
    assert fuzzy.count() == 0


def test_masked_jd_attaches_to_the_single_exact_owner(spark):
    rows = [
        {"customer_key": "13800001111", "platform": "youzan", "receiver_phone": "13800001111", "order_date": "2025-01-01", "price": 100},
        {"customer_key": "JD addr", "platform": "jd", "receiver_phone": "1******1111", "order_date": "2025-01-05", "price": 30},
    ]
    _, exact, fuzzy = clusters(spark, rows)
    assert exact.first()["orders"] == 1
    f = fuzzy.first()
    assert (f["cluster_id"], f["attached_to"], f["orders"]) == ("jd-attached:13800001111", "13800001111", 1)


def test_ambiguous_fingerprint_stays_jd_only(spark):
    rows = [
        {"customer_key": "13800001111", "platform": "youzan", "receiver_phone": "13800001111", "order_date": "2025-01-01"},
        {"customer_key": "13900001111", "platform": "youzan", "receiver_phone": "13900001111", "order_date": "2025-01-01"},
        {"customer_key": "JD a", "platform": "jd", "receiver_phone": "1******1111", "order_date": "2025-01-05"},
        {"customer_key": "JD b", "platform": "jd", "receiver_phone": "1*****1111", "order_date": "2025-01-06"},
    ]
    phones, exact, fuzzy = clusters(spark, rows)
    assert exact.count() == 2
    f = fuzzy.collect()
    assert len(f) == 1
    assert (f[0]["cluster_id"], f[0]["attached_to"], f[0]["keys"]) == ("jd-only:1-1111", None, "JD a | JD b")
    members = identity.identity_membership(phones).collect()
    assert len(members) == 4 and len({(m["customer_key"], m["platform"]) for m in members}) == 4


def test_unusable_phones_are_in_no_cluster(spark):
    rows = [
        {"customer_key": "a", "platform": "youzan", "receiver_phone": None, "order_date": "2025-01-01"},
        {"customer_key": "b", "platform": "youzan", "receiver_phone": "", "order_date": "2025-01-01"},
        {"customer_key": "c", "platform": "youzan", "receiver_phone": "+8613800001111", "order_date": "2025-01-01"},
        {"customer_key": "d", "platform": "jd", "receiver_phone": "13800001111", "order_date": "2025-01-01"},
    ]
    phones, exact, fuzzy = clusters(spark, rows)
    kinds = {r["customer_key"]: r["kind"] for r in phones.collect()}
    assert kinds == {"a": "none", "b": "none", "c": "none", "d": "full"}
    assert exact.count() == 0 and fuzzy.count() == 0
    summary = {r["confidence"]: r for r in identity.identity_summary(phones).collect()}
    assert summary["exact"]["clusters"] == 0 and summary["fuzzy"]["multi_platform_clusters"] is None
