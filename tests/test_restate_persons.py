"""Restated order amounts, and people behind the customers of several shops."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import persons
from marketlens.plans import order_load, restate
from tests.rows import d, orders
from tests.test_order_load import T1, T2, jd_line, lines, yz_line


def test_orders_take_their_newest_amount_and_keep_the_old_one(spark, scratch):
    stored = orders(
        spark,
        [
            {"order_id": "1", "order_date": "2025-01-01", "customer_key": "a", "price": 10},
            {"order_id": "1", "order_date": "2025-01-01", "customer_key": "a", "price": 8},
            {"order_id": "2", "order_date": "2025-01-01", "customer_key": "a"},
            {"order_id": "3", "order_date": "2025-01-01", "customer_key": "a", "price": 5, "platform": "jd"},
            {"order_id": "4", "order_date": "2025-01-01", "customer_key": "a", "price": 7},
        ],
    )
    early = [yz_line("1", "2025-01-01", "9"), yz_line("2", "2025-01-01", "0"), yz_line("3", "2025-01-01", "6"), yz_line("4", "2025-01-01", "7")]
    # The last line of order 1 has no amount, the one before a negative one: both leave 8 as the newest.
    late = [yz_line("1", "2025-01-01", "8"), yz_line("1", "2025-01-01", "-1"), yz_line("1", "2025-01-01", "")]
    landed = lines(spark, [("b.csv", T1, None, early), ("a.csv", T2, None, late)])
    candidates = order_load.classify_once(spark, landed, stored, f"{scratch}/staging").candidates
    written = restate.write_restated(stored, candidates, f"{scratch}/orders", 0)

    found = {row.id: row for row in restate.changes(written).collect()}
    assert {key: (row.old_price, row.new_price, row.change, row.file_name, row.uploaded_at) for key, row in found.items()} == {
        1: (Decimal(10), Decimal(8), Decimal(-2), "a.csv", T2),
        3: (None, Decimal(0), Decimal(0), "b.csv", T1),
    }
    prices = {row.id: row.price for row in written.collect()}
    assert prices == {1: 8, 2: 8, 3: 0, 4: 5, 5: 7}
    again = restate.write_restated(written, candidates, f"{scratch}/orders", 1)
    assert restate.changes(again).count() == 0
    assert {row.id: row.price for row in again.collect()} == prices


def test_restating_without_exports_or_orders_changes_nothing(spark, scratch):
    stored = orders(spark, [{"order_id": "1", "order_date": "2025-01-01", "customer_key": "a", "price": 10}])
    none = lines(spark, [("x.csv", T1, None, [jd_line("1", "x", "1", "5")])]).limit(0)
    candidates = order_load.classify(none, stored).candidates
    assert restate.changes(restate.write_restated(stored, candidates, f"{scratch}/orders", 0)).count() == 0
    assert restate.restate_orders(stored.limit(0), restate.newest_amounts(candidates)).count() == 0


PHONE = "13800001111"
CUSTOMERS = [
    {"customer_key": "k1", "platform": "youzan", "receiver_phone": PHONE, "order_date": "2025-02-10", "price": 100},
    {"customer_key": "k1", "platform": "youzan", "order_date": "2025-03-01", "price": 20},
    {"customer_key": "k1", "platform": "tmall", "receiver_phone": f"{PHONE[:3]}-{PHONE[3:]}", "order_date": "2025-02-10", "price": 1},
    {"customer_key": "k2", "platform": "youzan", "receiver_phone": PHONE, "order_date": "2025-02-20"},
    {"customer_key": "k3", "platform": "youzan", "order_date": "2025-02-28", "price": 5},
    # The same full phone on JD merges nobody.
    {"customer_key": "k4", "platform": "jd", "receiver_phone": PHONE, "order_date": "2025-04-01", "price": 3},
]


def test_customers_with_one_phone_are_one_person_known_from_the_second_key_on(spark):
    found = persons.with_persons(orders(spark, CUSTOMERS))
    assert found.count() == len(CUSTOMERS)
    assert found.select("person_id").distinct().count() == 3
    # On 10 February both shops gain the person; tmall sorts first.
    rows = {(row.month, row.platform): tuple(row[2:]) for row in persons.new_customers(found).collect()}
    assert rows == {
        (d("2025-02-01"), "tmall"): (1, 0, 1, Decimal(0)),
        (d("2025-02-01"), "youzan"): (3, 2, 1, Decimal(120)),
        (d("2025-04-01"), "jd"): (1, 0, 1, Decimal(0)),
    }


def test_person_ids_depend_on_neither_order_nor_other_people(spark):
    def ids(rows):
        return {(row.customer_key, row.platform): row.person_id for row in persons.with_persons(rows).collect()}

    everyone = ids(orders(spark, CUSTOMERS))
    assert ids(orders(spark, CUSTOMERS[::-1])) == everyone
    assert ids(orders(spark, CUSTOMERS).where(F.col("customer_key") == "k3")) == {("k3", "youzan"): everyone["k3", "youzan"]}
    assert persons.new_customers(persons.with_persons(orders(spark, []).limit(0))).count() == 0
