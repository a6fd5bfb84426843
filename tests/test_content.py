"""Content sheets: parsing, upserts, engagement and topic reports."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import content, topics
from marketlens.plans import content_upsert
from marketlens.sources import sheets

SHEET_SCHEMA = "file_name string, source string, account_id bigint, content_type string, uploaded_at timestamp_ntz, row_number int, cells array<string>"
XHS_HEADER = ["笔记标题", "首次发布时间", "体裁", "曝光", "观看量", "封面点击率", "点赞", "评论", "收藏", "涨粉", "分享", "人均观看时长", "弹幕"]
T1 = dt.datetime(2025, 4, 1, 9, 0)
T2 = dt.datetime(2025, 5, 1, 9, 0)


def xhs_file(name, at, rows, account=11):
    out = [(name, "xhs", account, None, at, 0, ["banner"] + [""] * 12), (name, "xhs", account, None, at, 1, [f" {h} " for h in XHS_HEADER])]
    for i, r in enumerate(rows, start=2):
        out.append((name, "xhs", account, None, at, i, r))
    return out


def note(title, date, views, collects="1", likes="2", impressions="1000", rate="0.05"):
    return [title, date, "图文", impressions, views, rate, likes, "0", collects, "0", "-", "", "3.0"]


def test_xhs_parse_rules(spark):
    rows = xhs_file(
        "a.xlsx",
        T1,
        [
            note(" 标题一 ", "2025年04月06日18时38分54秒", "77.9"),
            note("", "2025年04月06日", "10"),
            note("无日期", "昨天", "10"),
            note("坏日期", "2025年02月30日", "10"),
            note("百分比", "2025年04月07日", "8%", rate="8.00%"),
        ],
    )
    parsed = sheets.parse_xhs(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()
    got = {r["title"]: r for r in parsed}
    assert set(got) == {"标题一", "百分比"}
    assert (got["标题一"]["views"], got["标题一"]["danmu"], got["标题一"]["shares"], got["标题一"]["avg_watch_time"]) == (77, 3, None, None)
    assert got["百分比"]["views"] is None and got["百分比"]["cover_click_rate"] is None


def test_upsert_overwrites_even_with_null_and_keeps_other_keys(spark):
    first = xhs_file("a.xlsx", T1, [note("A", "2025年04月06日", "100"), note("B", "2025年04月06日", "100")])
    second = xhs_file("b.xlsx", T2, [note("A", "2025年04月06日", "-", collects="9"), note("C", "2025年04月08日", "5")])
    stored = content_upsert.xhs_posts(spark.createDataFrame(first, SHEET_SCHEMA))
    merged = content_upsert.xhs_posts(spark.createDataFrame(second, SHEET_SCHEMA), stored)
    got = {r["title"]: r for r in merged.collect()}
    assert set(got) == {"A", "B", "C"}
    assert got["A"]["views"] is None and got["A"]["collects"] == 9
    assert (got["A"]["created_at"], got["A"]["updated_at"]) == (T1, T2)
    assert got["B"]["updated_at"] == T1
    # a single pass over both files gives the same table
    once = content_upsert.xhs_posts(spark.createDataFrame(first + second, SHEET_SCHEMA))
    assert sorted(once.drop("_version").collect()) == sorted(merged.drop("_version").collect())


def rated(spark, rows):
    schema = "account_id bigint, title string, publish_date date, genre string, impressions bigint, views bigint, cover_click_rate double, likes bigint, comments bigint, collects bigint, new_followers bigint, shares bigint, avg_watch_time double"
    return content.engagement_rates(spark.createDataFrame(rows, schema), content.XHS)


def test_engagement_rates_are_null_on_zero_views_and_zero_filled(spark):
    rows = [
        (11, "a", dt.date(2025, 4, 7), "视频", 100, 0, None, 1, None, 2, 0, 1, None),
        (11, "b", dt.date(2025, 4, 8), "视频", 100, 32, 0.05, 1, 0, 1, 0, 0, 10.0),
    ]
    got = {r["title"]: r for r in rated(spark, rows).collect()}
    assert got["a"]["collect_rate"] is None and got["a"]["comments"] == 0 and got["a"]["cover_click_rate"] == 0.0
    assert got["a"]["engagement"] == 4
    assert got["b"]["collect_rate"] == 0.0312  # 1/32, half-even


def test_qualified_threshold_and_histogram_bins(spark):
    rows = [
        (11, "q", dt.date(2025, 4, 7), "图文", 100, 50, 0.0, 5, 0, 5, 1, 0, 0.0),
        (11, "u", dt.date(2025, 4, 7), "图文", 99, 49, 0.129, 1, 0, 1, 0, 0, 0.0),
    ]
    r = rated(spark, rows)
    summary = content.content_summary(r).first()
    assert summary["mean_collect_rate"] == 0.1 and summary["top_collect_title"] == "q"
    bins = {b["bin"]: b["posts"] for b in content.rate_histogram(r).collect()}
    assert bins == {0: 1}
    quads = content.rate_quadrants(r).collect()
    assert [(q["title"], q["quadrant"]) for q in quads] == [("q", "high_collect_high_like")]


def test_weekday_is_monday_first(spark):
    rows = [(11, "m", dt.date(2025, 4, 7), "图文", 10, 10, 0.0, 0, 0, 0, 0, 0, 0.0), (11, "s", dt.date(2025, 4, 13), "图文", 10, 10, 0.0, 0, 0, 0, 0, 0, 0.0)]
    got = {r["weekday"] for r in content.weekday_pattern(rated(spark, rows)).collect()}
    assert got == {1, 7}


def test_topic_tags_are_case_insensitive_substrings_in_order(spark):
    kw = spark.createDataFrame(
        [("防晒", 1, "SPF"), ("防晒", 1, "防晒"), ("香氛", 6, "candle"), ("空", 9, "")], "topic string, topic_order int, keyword string"
    )
    posts = spark.createDataFrame(
        [(1, "a", "Candle 与 spf 测评"), (1, "b", "无关"), (1, "c", None), (1, "d", "防晒防晒")],
        "account_id bigint, external_id string, title string",
    )
    got = sorted((r["external_id"], r["topic"], r["topic_rank"]) for r in topics.tag_topics(posts, kw).collect())
    assert got == [("a", "防晒", 1), ("a", "香氛", 6), ("b", "其他", None), ("c", "其他", None), ("d", "防晒", 1)]
    empty = kw.limit(0)
    assert {r["topic"] for r in topics.tag_topics(posts, empty).collect()} == {"其他"}


def test_rankings_and_quadrants_of_equal_rates(spark):
    # (account, title, impressions, views, followers, click rate, collect rate, like rate, follower rate)
    rows = [
        (2, "a", 100, 50, 3, 0.2, 0.1, 0.3, 0.06),
        (1, "b", 99, 50, 3, 0.9, 0.1, 0.1, 0.06),
        (1, "a", 500, 49, 1, 0.2, 0.9, 0.9, 0.9),
        (1, "c", 0, 60, 0, 0.0, 0.1, 0.2, 0.0),
    ]
    schema = "account_id bigint, title string, impressions bigint, views bigint, new_followers bigint, cover_click_rate double, collect_rate double, like_rate double, follower_rate double"
    rated = spark.createDataFrame(rows, schema).selectExpr("*", "DATE'2025-01-01' AS publish_date")
    best = {}
    for r in sorted(content.top_posts(rated, k=2).collect(), key=lambda r: r["rank"]):
        best.setdefault(r["ranking"], []).append((r["account_id"], r["title"], r["value"]))
    assert best == {
        "impressions": [(1, "a", 500.0), (2, "a", 100.0)],
        "new_followers": [(1, "b", 3.0), (2, "a", 3.0)],
        "click_rate": [(1, "a", 0.2), (2, "a", 0.2)],
        "collect_rate": [(1, "b", 0.1), (1, "c", 0.1)],
        "follower_rate": [(1, "b", 0.06), (2, "a", 0.06)],
    }
    # Three rates of 0.1 have a mean of 0.1, though not as a sum of doubles; so have 0.1, 0.2 and 0.3 one of 0.2.
    placed = {(r["account_id"], r["title"]): r["quadrant"] for r in content.rate_quadrants(rated).collect()}
    assert placed == {(2, "a"): "high_collect_high_like", (1, "b"): "high_collect_low_like", (1, "c"): "high_collect_high_like"}
