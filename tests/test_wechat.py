"""Article-statistics deliveries: flattening, merging, snapshots and sources."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import articles
from marketlens.plans import wechat_sync
from marketlens.sources.wechat import flatten_deliveries
from marketlens.streaming.ingest import PAYLOAD_SCHEMA


def detail(stat_date, readers, sources=None, **kw):
    base = dict(
        stat_date=stat_date, read_user=readers, share_user=kw.get("share", 1), like_user=1, comment_count=None,
        collection_user=2, zaikan_user=0, read_subscribe_user=0, praise_money=0, read_avg_activetime=None,
        read_delivery_rate=None, read_finish_rate=kw.get("finish"), read_jump_position=None,
        read_user_source=sources,
    )
    return base


def article(msgid, details, title="标题", ref="2026-01-05", url="https://example.invalid/a"):
    return dict(msgid=msgid, ref_date=ref, title=title, content_url=url, publish_type=1, detail_list=details)


def payloads(spark, deliveries):
    rows = [(acc, dt.date.fromisoformat(ref), at, arts) for acc, ref, at, arts in deliveries]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


T1 = dt.datetime(2026, 1, 10, 8, 0)
T2 = dt.datetime(2026, 1, 20, 8, 0)


def test_snapshots_are_picked_not_summed(spark):
    p = payloads(
        spark,
        [(1, "2026-01-05", T1, [article("m1", [detail("2026-01-05", 80), detail("2026-01-06 00:00:00", 150)])])],
    )
    metrics = wechat_sync.daily_metrics(p)
    snap = articles.latest_snapshot(metrics, "2026-01-01", "2026-01-31").first()
    assert (snap["metric_date"], snap["read_user_count"]) == (dt.date(2026, 1, 6), 150)
    assert metrics.filter("comment_count = 0").count() == 2


def test_later_delivery_overwrites_and_sources_sum_over_snapshots(spark):
    first = [article("m1", [detail("2026-01-05", 80, [{"scene_desc": "朋友圈", "user_count": 50}])])]
    fix = [article("m1", [detail("2026-01-05", 90, [{"scene_desc": "朋友圈", "user_count": 50}]),
                          detail("2026-01-06", 95, [{"scene_desc": "朋友圈", "user_count": 15},
                                                    {"scene_desc": "全部", "user_count": 95},
                                                    {"scene_desc": None, "user_count": None}])])]
    p = payloads(spark, [(1, "2026-01-05", T1, first), (1, "2026-01-05", T2, fix)])
    metrics = wechat_sync.daily_metrics(p)
    got = {str(r["metric_date"]): r["read_user_count"] for r in metrics.collect()}
    assert got == {"2026-01-05": 90, "2026-01-06": 95}
    scenes = {r["scene"]: r["users"] for r in articles.source_breakdown(metrics, "2026-01-01", "2026-01-31").collect()}
    assert scenes == {"朋友圈": 65, "未知": 0}


def test_flatten_keeps_every_copy_and_fills_defaults(spark):
    arts = [article("m1", [detail("2026-01-05", None), detail(None, 5)], title=None)]
    p = payloads(spark, [(1, "2026-01-05", T1, arts), (1, "2026-01-05", T2, arts)])
    flat = flatten_deliveries(p).collect()
    assert len(flat) == 2
    assert {r["title"] for r in flat} == {"Untitled"}
    assert {r["read_user_count"] for r in flat} == {0}
    assert all(r["read_avg_time"] is None for r in flat)


def test_post_fields_change_only_to_non_empty_values(spark):
    p = payloads(
        spark,
        [
            (1, "2026-01-05", T1, [article("m1", [], title="原标题", url="https://example.invalid/1")]),
            (1, "2026-01-05", T2, [article("m1", [], title="", url=None, ref="bad")]),
        ],
    )
    post = wechat_sync.wechat_posts_table(p).first()
    assert (post["title"], post["url"], post["publish_date"], post["first_seen"]) == (
        "原标题",
        "https://example.invalid/1",
        dt.date(2026, 1, 5),
        T1,
    )


def test_merging_in_two_parts_equals_merging_at_once(spark):
    d1 = (1, "2026-01-05", T1, [article("m1", [detail("2026-01-05", 80)])])
    d2 = (1, "2026-01-05", T2, [article("m1", [detail("2026-01-05", 70), detail("2026-01-06", 99)])])
    whole = wechat_sync.daily_metrics(payloads(spark, [d1, d2]))
    part = wechat_sync.merge_metrics(wechat_sync.metric_candidates(payloads(spark, [d2])))
    both = wechat_sync.merge_metrics(wechat_sync.metric_candidates(payloads(spark, [d1])), part)
    assert sorted(whole.collect()) == sorted(both.select(*whole.columns).collect())


def test_posts_without_snapshots_stay_with_zeros(spark):
    p = payloads(spark, [(1, "2026-01-05", T1, [article("m1", [detail("2025-01-05", 10)]), article("m2", [detail("2026-01-05", 0)])])])
    accounts = spark.createDataFrame([(1, "wechat", "app", "号", True)], "account_id bigint, platform string, app_id string, name string, enabled boolean")
    rows = articles.wechat_posts(wechat_sync.wechat_posts_table(p), wechat_sync.daily_metrics(p), accounts, "2026-01-01", "2026-01-31")
    got = {r["external_id"]: (r["read_user_count"], r["finish_rate"]) for r in rows.collect()}
    assert got == {"m1": (0, None), "m2": (0, None)}
    overview = articles.wechat_overview(wechat_sync.daily_metrics(p), "2026-01-01", "2026-01-31").first()
    assert (overview["posts"], overview["share_rate"], overview["readers_per_post"]) == (1, 0.0, 0.0)
    labels = {r["external_id"]: r["labels"] for r in articles.article_diagnosis(rows, overview_df(spark)).collect()}
    assert labels == {"m1": "no_traffic", "m2": "no_traffic"}


def overview_df(spark):
    return spark.createDataFrame([(0.0,)], "readers_per_post double")


def test_diagnosis_labels(spark):
    post_rows = spark.createDataFrame(
        [(1, "a", 300, 30, 10), (1, "b", 100, 1, 0), (1, "c", 50, 1, 3)],
        "account_id bigint, external_id string, read_user_count bigint, share_user_count bigint, like_user bigint",
    )
    overview = spark.createDataFrame([(150.0,)], "readers_per_post double")
    got = {r["external_id"]: r["labels"] for r in articles.article_diagnosis(post_rows, overview).collect()}
    # S = mean(0.1, 0.01, 0.02) = 0.0433; L = mean(0.0333, 0, 0.06) = 0.0311,
    # so liking needs more than max(1.2 L, 0.02) = 0.0373
    assert got["a"] == "high,viral"
    assert got["b"] == "steady"
    assert got["c"] == "low,well_liked"
