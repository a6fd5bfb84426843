"""Segments, repurchase, purchase frequency and cohorts."""

from __future__ import annotations

from random import Random

import pytest

from marketlens.operators import retention
from tests.rows import orders


def test_repurchase_windows(spark):
    # March 2024 brings p, q and r; p returns after 12 days, q after 45, r only on its first day; s is older
    days = {"p": ["2024-03-05", "2024-03-17", "2024-06-01"], "q": ["2024-03-20", "2024-05-04"], "r": ["2024-03-25"] * 2, "s": ["2024-02-01", "2024-03-09"], "t": ["2024-04-02", "2024-04-03"]}
    df = orders(spark, [{"customer_key": key, "order_date": day} for key, ordered in days.items() for day in ordered])

    def run(window):
        row = retention.repurchase_rate(df, "2024-03-01", "2024-03-31", window_days=window).first()
        return row["new_customers"], row["repurchasers"], row["avg_days"]

    assert run(None) == (3, 2, 28.5)
    assert run(45) == (3, 2, 28.5)
    assert run(44) == (3, 1, 12.0)
    assert run(11) == (3, 0, None)


def test_repurchase_without_customers_is_zero(spark):
    row = retention.repurchase_rate(orders(spark, [{"customer_key": "a", "order_date": "2024-01-01"}]), "2025-01-01", "2025-01-31").first()
    assert (row["new_customers"], row["rate"], row["avg_days"]) == (0, 0.0, None)


def test_purchase_frequency_is_zero_filled_and_counts_same_day_orders(spark):
    rows = [
        {"customer_key": "a", "order_date": "2025-01-05"},
        {"customer_key": "a", "order_date": "2025-01-05"},
        {"customer_key": "b", "order_date": "2025-01-06"},
        {"customer_key": "c", "order_date": "2024-12-01"},
    ]
    got = {r["bucket"]: (r["customers"], r["share"]) for r in retention.purchase_frequency(orders(spark, rows), "2025-01-01", "2025-01-31").collect()}
    assert got == {"1": (1, 0.5), "2": (1, 0.5), "3": (0, 0.0), "4+": (0, 0.0)}


def test_segments_always_have_both_rows(spark):
    rows = [{"customer_key": "a", "order_date": "2025-07-03", "price": 10}]
    got = {r["segment"]: (r["orders"], r["customers"], float(r["paid"])) for r in retention.segment_summary(orders(spark, rows), "2025-07-01", "2025-07-31").collect()}
    assert got == {"new": (1, 1, 10.0), "old": (0, 0, 0.0)}


def test_segment_uses_history_before_start(spark):
    rows = [
        {"customer_key": "a", "order_date": "2025-06-01", "price": 5},
        {"customer_key": "a", "order_date": "2025-07-03", "price": 10},
        {"customer_key": "b", "order_date": "2025-07-04", "price": None},
    ]
    df = orders(spark, rows)
    got = {r["segment"]: (r["orders"], r["customers"], float(r["paid"])) for r in retention.segment_summary(df, "2025-07-01", "2025-07-31").collect()}
    assert got == {"new": (1, 1, 0.0), "old": (1, 1, 10.0)}
    daily = {(r["segment"], str(r["order_date"])): r["customers"] for r in retention.segment_daily(df, "2025-07-01", "2025-07-31").collect()}
    assert daily == {("old", "2025-07-03"): 1, ("new", "2025-07-04"): 1}


def test_segment_rows_cap(spark):
    rows = [{"customer_key": f"n{i}", "order_date": "2025-07-01"} for i in range(5)]
    rows += [{"customer_key": "old", "order_date": "2025-01-01"}, {"customer_key": "old", "order_date": "2025-07-02"}]
    got = retention.segment_rows(orders(spark, rows), "2025-07-01", "2025-07-31", cap=3).collect()
    new = [r for r in got if r["segment"] == "new"]
    old = [r for r in got if r["segment"] == "old"]
    # the first 6 labelled orders are the 5 new ones and the old one
    assert len(new) == 3 and all(r["capped"] for r in new)
    assert len(old) == 1 and not old[0]["capped"]


def test_cohorts_with_censoring(spark):
    # four customers begin in October 2024 and one in December; the data end in January 2025
    months = {"p": ["2024-10", "2024-12", "2025-01"], "q": ["2024-10"], "r": ["2024-10", "2024-11"], "t": ["2024-10", "2024-11", "2024-12"], "s": ["2024-12", "2025-01"]}
    rows = [{"customer_key": key, "order_date": f"{month}-{day}"} for key, ordered in months.items() for month in ordered for day in ("07", "21")]
    out = retention.cohort_report(orders(spark, rows), max_offset=4).collect()
    table = {(r["cohort_month"], r["month_offset"]): (r["retention"], r["cumulative"]) for r in out}
    assert [table[("2024-10", k)] for k in range(5)] == [(1.0, 0.0), (0.5, 0.5), (0.5, 0.75), (0.25, 0.75), (None, None)]
    assert [table[("2024-12", k)] for k in range(5)] == [(1.0, 0.0), (1.0, 1.0), (None, None), (None, None), (None, None)]
    assert {r["cohort_month"]: r["cohort_size"] for r in out} == {"2024-10": 4, "2024-12": 1}


def test_cohorts_over_many_years_match_plain_counts(spark):
    # Orders lie up to 12 years apart, so that a customer's months take several integers.
    random = Random(5)
    months = {f"c{n}": {random.choice([0, 60, 61, 62, 63, 123, 124]) + random.choice([0, 1, 2, 35, 36, 37]) for _ in range(random.randint(1, 5))} for n in range(60)}
    rows = [{"customer_key": key, "order_date": f"{2010 + month // 12}-{month % 12 + 1:02d}-28"} for key, held in months.items() for month in held for _ in range(2)]
    got = {(r["cohort_month"], r["month_offset"]): r for r in retention.cohort_report(orders(spark, [*rows, {"customer_key": "undated", "order_date": None}]), max_offset=36).collect()}
    latest = max(map(max, months.values()))
    for first in {min(held) for held in months.values()}:
        cohort = [sorted(held) for held in months.values() if min(held) == first]
        for offset in range(37):
            row = got.pop((f"{2010 + first // 12}-{first % 12 + 1:02d}", offset))
            active = sum(first + offset in held for held in cohort) / len(cohort)
            repeated = sum(len(held) > 1 and held[1] <= first + offset for held in cohort) / len(cohort)
            expected = (pytest.approx(active, abs=1e-4), pytest.approx(repeated, abs=1e-4)) if first + offset <= latest else (None, None)
            assert (row["cohort_size"], row["retention"], row["cumulative"]) == (len(cohort), *expected)
    assert not got


def test_late_order_moves_customer_to_earlier_cohort(spark):
    rows = [{"customer_key": "A", "order_date": "2025-06-15"}, {"customer_key": "A", "order_date": "2025-05-01"}]
    out = retention.cohort_retention(orders(spark, rows), max_offset=1).collect()
    assert {r["cohort_month"] for r in out} == {"2025-05"}


def test_cumulative_never_falls(spark, sf001):
    from marketlens import jobs

    rows = jobs.cohort_cumulative(spark, sf001).collect()
    by = {}
    for r in rows:
        if r["cumulative"] is not None:
            by.setdefault(r["cohort_month"], []).append((r["month_offset"], r["cumulative"]))
    for series in by.values():
        values = [v for _, v in sorted(series)]
        assert values == sorted(values)
