"""API responses as JSON text, and the buckets of stored order ids that loads look into."""

from __future__ import annotations

import datetime as dt
import json

from marketlens.plans import order_load, store, wechat_sync
from marketlens.sources.wechat import RESPONSES
from marketlens.streaming import ingest
from tests.rows import orders
from tests.test_order_load import T1, T2, lines, yz_line


def body(msgid: str, day: str, readers: int) -> str:
    detail = {"stat_date": day, "read_user": readers, "read_finish_rate": 0.25, "read_user_source": [{"scene_desc": "朋友圈", "user_count": 3}]}
    return json.dumps({"list": [{"msgid": msgid, "ref_date": day, "title": "晚霜", "detail_list": [detail]}]}, ensure_ascii=False)


def test_broken_responses_change_nothing_and_keep_their_text(spark, scratch):
    good = body("m1", "2026-02-01", 5)
    broken = [good[: len(good) // 2], f"{good} {good}", f"{good}, {good}", f"[{good}]", "", "null", "7", None, f"{good}]"]
    rows = [(1, T2, good), (1, T1, body("m1", "2026-02-01", 9)), (2, T1, '{"errcode": 1}'), (3, T1, body("m2", "2026-02-02", 1))]
    rows += [(1, T2 + dt.timedelta(hours=1), text) for text in broken]
    frame = spark.createDataFrame(rows, RESPONSES)
    wechat_sync.sync_responses(spark, frame, f"{scratch}/batch", 0)
    metrics = wechat_sync.stored_metrics(spark, f"{scratch}/batch").collect()
    assert sorted((r.account_id, r.external_id, r.read_user_count, r.share_user_count, r.read_finish_rate, r.read_user_source[0].user_count) for r in metrics) == [
        (1, "m1", 5, 0, 0.25, 3),
        (3, "m2", 1, 0, 0.25, 3),
    ]
    kept = store.read_latest(spark, f"{scratch}/batch/broken_responses").collect()
    assert sorted(str(r.body) for r in kept) == sorted(map(str, broken))

    frame.repartition(3).write.option("ignoreNullFields", "false").json(f"{scratch}/landing")
    ingest.start_response_sync(spark, f"{scratch}/landing", f"{scratch}/stream", f"{scratch}/progress", max_files_per_trigger=1).awaitTermination()
    assert sorted(wechat_sync.stored_metrics(spark, f"{scratch}/stream").collect()) == sorted(metrics)
    assert sorted(wechat_sync.stored_posts(spark, f"{scratch}/stream").collect()) == sorted(wechat_sync.stored_posts(spark, f"{scratch}/batch").collect())


def test_ids_of_a_load_that_stopped_half_way_hide_no_order(spark, scratch):
    base = orders(spark, [{"order_id": "a", "order_date": "2025-01-01", "customer_key": "c"}])
    landed = lines(spark, [("x.csv", T1, None, [yz_line("b", "2025-01-02", "5")])])
    # A load that ended before its ledger was written.
    appended = orders(spark, [{"id": 2, "order_id": "b", "order_date": "2025-01-02", "customer_key": "c"}])
    order_load.StoredIds(spark, scratch, base, []).add(appended, 0)
    order_load.load(spark, landed, base, scratch, 1)
    assert sorted((r.id, r.order_id) for r in order_load.stored_orders_view(spark, base, scratch).collect()) == [(1, "a"), (2, "b")]
