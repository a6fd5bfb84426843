"""Streams equal their batch form; purge; plan shape checks at scale."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import customers
from marketlens.plans import order_load, purge, wechat_sync
from marketlens.sources.tables import read_table
from marketlens.streaming import ingest
from tests.rows import orders
from tests.test_order_load import T1, T2, empty_orders, jd_line, lines, yz_line
from tests.test_wechat import article, detail, payloads


def land(df, folder, name):
    """One Parquet file per arrival in its own sub-folder, named in arrival order."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_order_stream_equals_batch_across_a_restart(spark, scratch):
    files = [
        ("a.csv", T1, None, [yz_line("1", "2025-01-01", "10"), yz_line("2", "", "10")]),
        ("b.csv", T1 + dt.timedelta(hours=1), None, [jd_line("7", "x", "1", "5"), jd_line("7", "y", "2", "5")]),
        ("c.csv", T2, None, [yz_line("1", "2025-01-01", "11"), yz_line("3", "2025-01-02", "10")]),
    ]
    landing = os.path.join(scratch, "landing")
    base = empty_orders(spark)

    def start():
        return ingest.start_order_ingest(spark, landing, base, f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)

    land(lines(spark, files[:1]), landing, "arrival=1")
    start().awaitTermination()
    for i, f in enumerate(files[1:], start=2):
        land(lines(spark, [f]), landing, f"arrival={i}")
        os.utime(landing, None)
    start().awaitTermination()
    # a third start finds nothing new and must not ledger anything twice
    start().awaitTermination()
    streamed = ingest.order_ledger(spark, f"{scratch}/out")
    batch = order_load.ledger(order_load.classify(lines(spark, files), base))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_metric_stream_equals_batch(spark, scratch):
    d1 = (1, "2026-01-05", T1, [article("m1", [detail("2026-01-05", 80)])])
    d2 = (1, "2026-01-05", T2, [article("m1", [detail("2026-01-05", 70), detail("2026-01-06", 99)])])
    d3 = (2, "2026-01-06", T2, [article("m9", [detail("2026-01-06", 5)])])
    landing = os.path.join(scratch, "landing")
    for i, d in enumerate((d2, d1, d3), start=1):  # late and out of order
        land(payloads(spark, [d]), landing, f"arrival={i}")
    q = ingest.start_metric_sync(spark, landing, f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    streamed = ingest.current_metrics(spark, f"{scratch}/out")
    batch = wechat_sync.daily_metrics(payloads(spark, [d1, d2, d3]))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    posts = ingest.current_posts(spark, f"{scratch}/out")
    assert sorted(posts.collect()) == sorted(wechat_sync.wechat_posts_table(payloads(spark, [d1, d2, d3])).collect())


def test_compacted_logs_merge_later_batches(spark, scratch):
    d1 = (1, "2026-01-05", T1, [article("m1", [detail("2026-01-05", 80)], title="一")])
    d2 = (1, "2026-01-05", T2, [article("m1", [detail("2026-01-05", 70), detail("2026-01-06", 99)], title="")])
    d3 = (1, "2026-01-05", T1 + dt.timedelta(days=1), [article("m1", [detail("2026-01-06", 50)], title="二")])
    root = f"{scratch}/out"
    ingest.append_metric_batch(payloads(spark, [d1]), root, 0)
    ingest.append_metric_batch(payloads(spark, [d2]), root, 1)
    assert ingest.compact_logs(spark, root) == 1
    ingest.append_metric_batch(payloads(spark, [d3]), root, 2)
    all_three = payloads(spark, [d1, d2, d3])
    assert sorted(ingest.current_metrics(spark, root).collect()) == sorted(wechat_sync.daily_metrics(all_three).collect())
    assert sorted(ingest.current_posts(spark, root).collect()) == sorted(wechat_sync.wechat_posts_table(all_three).collect())


def test_purge_removes_exactly_one_account(spark):
    accounts = spark.createDataFrame([(11, "xhs"), (13, "xhs")], "account_id bigint, platform string")
    posts = spark.createDataFrame([(11, "a"), (13, "b"), (None, "c")], "account_id bigint, title string")
    runs = spark.createDataFrame([(1, 13)], "run_id bigint, account_id bigint")
    out = purge.purge_account({"media_accounts": accounts, "xhs_posts": posts, "pipeline_runs": runs}, 13)
    assert [r["account_id"] for r in out["media_accounts"].collect()] == [11]
    assert sorted(r["title"] for r in out["xhs_posts"].collect()) == ["a", "c"]
    assert out["pipeline_runs"].count() == 1
    twice = purge.purge_account(out, 13)
    assert sorted(twice["xhs_posts"].collect(), key=str) == sorted(out["xhs_posts"].collect(), key=str)
    missing = purge.purge_account({"xhs_posts": posts}, 99)
    assert missing["xhs_posts"].count() == 3


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_python_in_report_plans(spark, sf001):
    for name in ("kpi_period_compare", "tag_topics", "content_impact", "article_diagnosis", "identity_fuzzy", "cohort_report"):
        text = plan_of(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text, name
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_date_filters_reach_the_scan(spark, sf001):
    df = jobs.order_overview(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
    assert "ReadSchema: struct<order_date:date,customer_key:string,price:decimal(12,2)>" in text


def test_one_customer_is_numbered_without_a_single_task_window(spark):
    days = ["2025-03-04", "2025-03-01", "2025-03-04", "2025-03-02"]
    rows = [{"order_id": f"o{n}", "customer_key": "k", "order_date": day, "price": n} for n, day in enumerate(days)]
    frame = customers.customer_orders(orders(spark, [*rows, {"customer_key": "other", "order_date": "2025-03-01"}]), "k")
    assert sorted((r["seq"], r["order_id"]) for r in frame.collect()) == [(1, "o1"), (2, "o3"), (3, "o0"), (4, "o2")]
    windows = [line for line in plan_of(frame).splitlines() if "Window [" in line]
    assert all("_part" in line for line in windows)


def test_hot_customer_is_reduced_before_the_shuffle(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    hot = orders.groupBy("customer_key").count().orderBy(F.desc("count")).first()
    assert hot["count"] > 50  # the data has a hot buyer
    text = plan_of(jobs.repurchase_rate(spark, sf001))
    # (customer, day) pairs are aggregated on the map side first
    assert "partial_count" in text


def test_cohorts_keep_hash_aggregation_for_many_customers(spark, sf001):
    # Collected months would make Spark sort once a task has many customers.
    text = plan_of(jobs.cohort_report(spark, sf001))
    assert "bit_or" in text and "ObjectHashAggregate" not in text and "SortAggregate" not in text
