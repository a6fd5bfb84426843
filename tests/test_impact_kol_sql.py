"""Content-to-sales lift, influencer reports and the read-only SQL console."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import impact, kol, sql
from tests.rows import orders


def posts(spark, rows):
    return spark.createDataFrame(rows, "account_id bigint, external_id string, publish_date date, read_user_count bigint")


def test_lifts(spark):
    p = posts(spark, [(4, "gains", dt.date(2025, 9, 17), 70), (4, "loses", dt.date(2025, 11, 4), 20), (4, "alone", dt.date(2026, 1, 15), 5)])
    sold = [("2025-09-12", 30, 1, 4), ("2025-09-17", 40, 1, 5), ("2025-09-20", 40, 1, 1), ("2025-10-29", 15, 2, 2), ("2025-11-08", 15, 1, 1)]
    rows = [{"customer_key": "k", "order_date": day, "price": price, "quantity": quantity} for day, price, quantity, times in sold for _ in range(times)]
    got = {r["external_id"]: r for r in impact.content_impact(p, orders(spark, rows), window_days=7).collect()}
    assert (got["gains"]["pre_orders"], got["gains"]["post_orders"], got["gains"]["order_lift"], got["gains"]["revenue_lift"]) == (4, 6, 50.0, 100.0)
    assert (got["loses"]["order_lift"], float(got["loses"]["pre_revenue"]), got["loses"]["revenue_lift"]) == (-50.0, 60.0, -75.0)
    assert got["alone"]["order_lift"] is None
    summary = impact.impact_summary(impact.content_impact(p, orders(spark, rows))).first()
    assert (summary["positive"], summary["non_positive"], summary["no_baseline"]) == (1, 1, 1)


def test_revenue_modes(spark):
    p = posts(spark, [(1, "x", dt.date(2025, 3, 10), 1)])
    o = orders(spark, [{"customer_key": "a", "order_date": "2025-03-09", "price": 100, "quantity": 3},
                       {"customer_key": "a", "order_date": "2025-03-09", "price": 7, "quantity": None}])
    assert float(impact.content_impact(p, o).first()["pre_revenue"]) == 300.0
    assert float(impact.content_impact(p, o, revenue="order_total").first()["pre_revenue"]) == 107.0
    with pytest.raises(ValueError):
        impact.content_impact(p, o, window_days=31)


NOTE_SCHEMA = "account_id bigint, note_id string, note_title string, note_type string, blogger_nickname string, blogger_fans bigint, cooperation_name string, blogger_quote decimal(12,2), service_fee decimal(12,2), impressions bigint, interactions bigint, cost_per_interaction double"


def test_note_tags_thresholds(spark):
    from decimal import Decimal

    rows = [
        (21, "a", "t", "图文", "b1", 1, None, Decimal("10"), None, 10000, 300, 5.0),
        (21, "b", "t", "图文", None, 1, "c", Decimal("10"), Decimal("1"), 9999, 10, 5.0),
        (21, "c", "t", "视频", "b1", 2, "c", None, None, 0, 9, 30.01),
        (21, "d", "t", None, "b2", None, "c", None, None, None, None, None),
    ]
    notes = spark.createDataFrame(rows, NOTE_SCHEMA)
    for c in ("reads", "read_uv", "likes", "collects", "comments", "shares", "follows", "organic_impressions", "paid_impressions", "boosted_impressions", "cost_per_read"):
        notes = notes.withColumn(c, notes["impressions"] * 0)
    prepared = kol.prepare_notes(notes)
    tags = {r["note_id"]: r["tags"] for r in kol.kol_note_tags(prepared).collect()}
    assert tags == {"a": "high_engagement,high_reach,cost_effective", "b": "cost_effective", "c": "needs_work", "d": "regular"}
    campaigns = {r["campaign"]: float(r["cost"]) for r in kol.kol_campaign_roi(prepared).collect()}
    assert campaigns == {"未归类项目": 10.0, "c": 11.0}
    stored = {r["cooperation_name"]: float(r["spend"]) for r in kol.kol_campaigns(notes).collect()}
    assert stored == {None: 0.0, "c": 11.0}
    kpis = kol.kol_kpis(prepared).first()
    assert float(kpis["cost"]) == 21.0 and kpis["cpe"] == 21.0 / 319


def test_percent_parsing(spark):
    df = spark.createDataFrame([("8.00%",), ("0.08",), ("8.0",), ("-",), (None,), ("abc%",)], "v string")
    got = [r["p"] for r in df.select(kol.parse_pct(df["v"]).alias("p")).collect()]
    assert got == [8.0, 8.0, 8.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize(
    "query",
    [
        "INSERT INTO shop_orders SELECT * FROM shop_orders",
        "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
        "CREATE TABLE t AS SELECT 1",
        "DROP TABLE shop_orders",
        "SET spark.sql.ansi.enabled=false",
        "CACHE TABLE shop_orders",
        "SELECT 1; SELECT 2",
        "SELECT * FROM shop_orders LIMIT 6000",
    ],
)
def test_console_refuses_anything_but_a_bounded_read(spark, query):
    with pytest.raises(sql.ReadOnlyViolation):
        sql.check_read_only(spark, query)


def test_console_runs_reads_with_a_limit(spark):
    o = orders(spark, [{"customer_key": str(i), "order_date": "2025-01-01", "price": 1} for i in range(20)])
    out = sql.run_sql(spark, "WITH t AS (SELECT * FROM shop_orders) SELECT customer_key FROM t", {"shop_orders": o}, max_rows=7)
    assert len(sql.collect_with_timeout(out, 60)) == 7


def test_console_logs_text_rows_and_errors(spark, scratch):
    tables = {"shop_orders": orders(spark, [{"customer_key": str(i), "order_date": "2025-01-01", "price": i} for i in range(4)])}
    good, slow, refused = "SELECT customer_key FROM shop_orders ORDER BY price DESC", "SELECT sum(id % 7) FROM range(1000000000000)", "DROP TABLE shop_orders"
    assert [r[0] for r in sql.run_logged(spark, good, tables, f"{scratch}/log", max_rows=3).collect()] == ["3", "2", "1"]
    with pytest.raises(sql.QueryTimeout):
        sql.run_logged(spark, slow, tables, f"{scratch}/log", seconds=2)
    with pytest.raises(sql.ReadOnlyViolation):
        sql.run_logged(spark, refused, tables, f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log").orderBy("started_at").collect()
    assert [(r["sql"], r["row_count"], r["error"]) for r in log] == [(good, 3, None), (slow, None, "QueryTimeout"), (refused, None, "ReadOnlyViolation")]


def test_console_timeout_cancels_a_long_query(spark):
    import time

    # an aggregate over a very long generated range runs far longer than the limit
    slow = spark.range(0, 10**12, 1, 8).selectExpr("sum(id % 7) AS s")
    start = time.monotonic()
    with pytest.raises(sql.QueryTimeout):
        sql.collect_with_timeout(slow, 2)
    assert time.monotonic() - start < 60
