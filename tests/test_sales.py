"""Sales figures: overview, top-k, periods, coverage and browsing."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import sales
from tests.rows import orders

# A week of February: the range leaves out the days around it, a free sample
# has a price of zero, and one buyer orders on two platforms.
WEEK = [
    {"customer_key": "anna", "order_date": "2025-02-02", "price": 70},
    {"customer_key": "anna", "order_date": "2025-02-03", "price": "12.40"},
    {"customer_key": "anna", "order_date": "2025-02-09", "price": "7.60", "platform": "jd"},
    {"customer_key": "bela", "order_date": "2025-02-05", "price": 0},
    {"customer_key": "cleo", "order_date": "2025-02-05", "price": 35},
    {"customer_key": "cleo", "order_date": "2025-02-10", "price": 35},
]


def test_overview_counts_only_the_range(spark):
    row = sales.order_overview(orders(spark, WEEK), "2025-02-03", "2025-02-09").first()
    assert (row["orders"], row["unique_customers"], str(row["revenue"]), row["aov"]) == (4, 3, "55.00", 13.75)


def test_overview_of_empty_range_is_zeros(spark):
    row = sales.order_overview(orders(spark, WEEK), "2030-01-01", "2030-01-31").first()
    assert (row["orders"], float(row["revenue"]), row["aov"], row["unique_customers"]) == (0, 0.0, 0.0, 0)


def test_aov_ignores_null_prices(spark):
    rows = [{"customer_key": "a", "order_date": "2025-01-01", "price": 10}, {"customer_key": "a", "order_date": "2025-01-02"}]
    row = sales.order_overview(orders(spark, rows), "2025-01-01", "2025-01-31").first()
    assert row["orders"] == 2 and row["aov"] == 10.0


def test_top_skus_null_is_a_group_and_ties_break_by_sku(spark):
    rows = [
        {"customer_key": "a", "order_date": "2025-01-01", "sku": None, "price": 1},
        {"customer_key": "a", "order_date": "2025-01-01", "sku": None, "price": 1},
        {"customer_key": "a", "order_date": "2025-01-01", "sku": "b", "price": 1},
        {"customer_key": "a", "order_date": "2025-01-01", "sku": "a", "price": None},
    ]
    got = [(r["rank"], r["sku"], r["orders"]) for r in sales.top_skus(orders(spark, rows), "2025-01-01", "2025-12-31").orderBy("rank").collect()]
    assert got == [(1, None, 2), (2, "a", 1), (3, "b", 1)]


def test_kpi_periods_week_and_month(spark):
    # Thursday 2025-05-15: Monday to Thursday against the week before, 1-15 May against 1-15 April
    days = ["2025-05-15", "2025-05-15", "2025-05-14", "2025-05-12", "2025-05-11", "2025-05-09", "2025-05-08", "2025-04-15", "2025-04-16"]
    rows = [{"customer_key": f"k{n}", "order_date": day, "price": 20} for n, day in enumerate(days)]
    got = {
        (r["period"], r["metric"]): (r["current_value"], r["prior_value"], r["change_pct"])
        for r in sales.kpi_period_compare(orders(spark, rows)).collect()
    }
    assert len(got) == 12
    assert got[("day", "orders")] == (2.0, 1.0, 100.0)
    assert got[("week", "orders")] == (4.0, 1.0, 300.0)
    assert got[("month", "orders")] == (7.0, 1.0, 600.0)


def test_kpi_prior_month_is_capped_at_its_length(spark):
    # 30 March of a leap year compares with all 29 days of February
    rows = [{"customer_key": f"k{n}", "order_date": day, "price": 5} for n, day in enumerate(["2024-03-30", "2024-03-02", "2024-02-29", "2024-02-01", "2024-01-31"])]
    got = {(r["period"], r["metric"]): r for r in sales.kpi_period_compare(orders(spark, rows)).collect()}
    assert (got[("month", "orders")]["current_value"], got[("month", "orders")]["prior_value"]) == (2.0, 2.0)
    assert got[("day", "orders")]["change_pct"] is None


def test_field_coverage_counts_empty_strings_as_filled(spark):
    rows = [
        {"customer_key": "a", "order_date": "2025-01-01", "sku": ""},
        {"customer_key": "b", "order_date": "2025-01-01", "sku": None},
    ]
    got = {r["column_name"]: (r["non_null"], r["share"]) for r in sales.field_coverage(orders(spark, rows)).collect()}
    assert got["sku"] == (1, 0.5)
    assert got["distributor"] == (0, 0.0)


def test_field_coverage_of_empty_table_has_no_shares(spark):
    got = sales.field_coverage(orders(spark, []).limit(0)).collect()
    assert len(got) == 11 and all(r["share"] is None and r["total_rows"] == 0 for r in got)


def test_browse_orders_pages_and_counts_all_matches(spark):
    rows = [
        {"customer_key": f"k{i}", "order_date": dt.date(2025, 1, 1) + dt.timedelta(days=i % 3), "price": 100 + i,
         "full_address": "杭州西湖区" if i % 2 else "other", "platform": "jd" if i % 4 == 1 else "youzan"}
        for i in range(40)
    ]
    rows.append({"customer_key": "n", "order_date": "2025-01-01", "price": None, "full_address": "西湖区"})
    out = sales.browse_orders(orders(spark, rows), search="西湖区", price_between=(100, 500), platforms=["youzan", "jd"], offset=5, limit=10)
    got = out.orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(6, 16))
    assert {r["total_matches"] for r in got} == {20}
    keys = [(r["order_date"], r["id"]) for r in got]
    assert keys == sorted(keys)
