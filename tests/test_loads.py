"""Loads that write their tables: orders and their clearing, sheets, the sync log, files and the warehouse."""

from __future__ import annotations

import datetime as dt

from marketlens import loads
from marketlens.operators import articles, content, impact, sales, topics
from marketlens.plans import content_upsert, order_load, purge, store, warehouse, wechat_sync
from marketlens.streaming.ingest import SHEET_ROW_SCHEMA
from tests.rows import orders
from tests.test_files import write_xlsx
from tests.test_order_load import T1, T2, jd_line, lines, yz_line
from tests.test_wechat import article, detail, payloads

LOG = "log_id bigint, user_id bigint, action string, ts timestamp_ntz, detail string"


def test_clearing_empties_every_reader_and_later_loads_start_anew(spark, scratch):
    root = f"{scratch}/orders"
    base = orders(spark, [{"id": 7, "order_id": "1", "customer_key": "a"}])
    log = spark.createDataFrame([(1, 2, "login", T1, "{}"), (2, 2, "run_sql", T2, "{}")], LOG)
    landed = lines(spark, [("a.csv", T1, None, [yz_line("1", "2025-01-01", "10"), yz_line("2", "2025-01-02", "10"), yz_line("3", "", "1")])])
    order_load.load(spark, landed, base, root, 0)
    assert sorted(r.order_id for r in order_load.stored_orders_view(spark, base, root).collect()) == ["1", "2"]

    def cleared():
        rows = purge.clear_orders(spark, base, log, root, T2).collect()
        return {r.table_name: (r.rows_before, r.rows_after) for r in rows}

    assert cleared() == {
        "orders": (2, 0),
        "customers": (2, 0),
        "youzan_orders": (1, 0),
        "jd_orders": (0, 0),
        "tmall_orders": (0, 0),
        "upload_batches": (1, 0),
        "upload_rejected_rows": (1, 0),
        "operation_log": (2, 1),
    }
    assert set(cleared().values()) == {(0, 0), (1, 1)}
    assert order_load.stored_orders_view(spark, base, root).count() == 0
    assert order_load.read_appended(spark, root, "raw_lineage") is None
    assert spark.read.parquet(store.version_path(f"{root}/orders", 0)).count() == 1

    order_load.load(spark, landed, base, root, 1)
    again = order_load.stored_orders_view(spark, base, root).collect()
    assert sorted((r.id, r.order_id) for r in again) == [(1, "1"), (2, "2")]
    assert order_load.current_customers(spark, root).count() == 1


def test_a_second_load_of_the_same_files_inserts_nothing(spark, scratch):
    base = orders(spark, []).limit(0)
    landed = lines(spark, [("j.csv", T1, None, [jd_line("5", "x", "1", "5"), jd_line("5", "y", "1", "5")]), ("bad.csv", T2, None, [{"a": "b"}])])
    for batch in (0, 1):
        order_load.load(spark, landed, base, scratch, batch)
    ledger = order_load.read_appended(spark, scratch, "ledger").collect()
    assert sorted((r.file_name, r.status, r.inserted_orders, r.duplicate_rows) for r in ledger) == [
        ("bad.csv", "failed", 0, 0),
        ("bad.csv", "failed", 0, 0),
        ("j.csv", "completed", 0, 2),
        ("j.csv", "completed", 1, 0),
    ]
    assert order_load.stored_orders_view(spark, base, scratch).count() == 1


def test_sheet_ingest_keeps_old_posts_and_marks_files_without_valid_rows(spark, scratch):
    schema = "source string, account_id bigint, file_name string, uploaded_at timestamp_ntz, row_number int, cells array<string>"
    header = ["笔记标题", "首次发布时间", "点赞"]

    def sheet(name, at, *rows):
        return [("xhs", 4, name, at, n, cells) for n, cells in enumerate([["banner"], header, *rows])]

    first = sheet("one.xlsx", T1, ["晨间护肤", "2025年3月4日08时", "12"])
    second = sheet("two.xlsx", T2, ["夜间护肤", "2025年3月9日", "-"]) + sheet("none.xlsx", T2, ["", "2025年3月9日", "1"])
    for version, rows in enumerate((first, second)):
        content_upsert.ingest_source(spark, spark.createDataFrame(rows, schema), "xhs", scratch, version)
    assert sorted((r.title, r.publish_date, r.likes) for r in content_upsert.current_posts(spark, scratch, "xhs").collect()) == [
        ("夜间护肤", dt.date(2025, 3, 9), None),
        ("晨间护肤", dt.date(2025, 3, 4), 12),
    ]
    status = store.read_latest(spark, f"{scratch}/xhs_posts_files").collect()
    assert sorted((r.file_name, r.valid_rows, r.status) for r in status) == [("none.xlsx", 0, "failed"), ("two.xlsx", 1, "ok")]


def test_a_sync_is_logged_and_changes_nothing_when_repeated(spark, scratch):
    sent = payloads(spark, [(3, "2026-02-01", T1, [article("m1", [detail("2026-02-01", 5), detail("2026-02-02", 9)])])])
    metrics = []
    for version in (0, 1):
        wechat_sync.sync_wechat(spark, sent, scratch, version)
        metrics.append(sorted(wechat_sync.stored_metrics(spark, scratch).collect()))
    assert len(metrics[0]) == 2 and metrics[0] == metrics[1]
    assert [tuple(r) for r in store.read_latest(spark, f"{scratch}/sync_log").collect()] == [(3, 1, 2)]


UPLOADS = "file_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
YOUZAN = "订单号,买家付款时间,收货人手机号/提货人手机号,订单实付金额"


def workbook(scratch, rows, dates=()) -> bytes:
    write_xlsx(f"{scratch}/book.xlsx", rows, dates)
    with open(f"{scratch}/book.xlsx", "rb") as file:
        return file.read()


def test_uploads_fail_alone_and_say_why(spark, scratch):
    # Made-up exports: one order date is midnight, one order id a long number.
    book = workbook(scratch, [YOUZAN.split(","), [123456789012345678, 45658, "13800001111", 1.5e-3], ["A2", "2025-01-02", None, 7]], {(1, 1)})
    damaged = bytearray(book)
    damaged[len(book) // 2] ^= 0xFF
    rows = [
        ("book.XLSX", book),
        ("lines.csv", ("\ufeff" + YOUZAN + ',订单号\r\nA1,2025-01-03,"1,\n""2""",5,zz\r\nA3,2025-01-03,139\r\n').encode()),
        ("bare.csv", YOUZAN.encode()),
        ("wide.csv", f"{YOUZAN}\n1,2,3,4,5\n".encode()),
        ("bytes.csv", b"a,b\n\xff\xfe,2\n"),
        ("text.xlsx", b"not a workbook"),
        ("cut.xlsx", book[: len(book) // 2]),
        ("damaged.xlsx", bytes(damaged[:-40])),
        ("empty.csv", b""),
        ("other.csv", b"a,b\n1,2\n3,4\n"),
    ]
    uploads = spark.createDataFrame([(n, name, T1, content) for n, (name, content) in enumerate(rows)], UPLOADS)
    uploads.write.parquet(f"{scratch}/export_files.parquet")
    orders(spark, [{"id": 4, "order_id": "old", "customer_key": "k"}]).write.parquet(f"{scratch}/shop_orders.parquet")

    added = loads.load_order_files(spark, scratch).collect()
    assert sorted((r.order_id, r.file_id, str(r.order_date), r.customer_key, str(r.price)) for r in added) == [
        ("123456789012345678", 0, "2025-01-01", "13800001111", "0.00"),
        ("A1", 1, "2025-01-03", '1,\n"2"', "5.00"),
        ("A3", 1, "2025-01-03", "139", "None"),
    ]
    report = {(r.file_id, r.row_number): r for r in loads.upload_report(spark, scratch).collect()}
    assert {key[0]: r.error for key, r in report.items() if r.error} == dict.fromkeys(range(3, 8), "unreadable") | {8: "unknown_platform", 9: "unknown_platform"}
    assert len(report) == 10 and (report[2, None].status, report[2, None].total_rows) == ("completed", 0)
    rejected = report[0, 2]
    assert (rejected.file_name, rejected.total_rows, rejected.invalid_rows) == ("book.XLSX", 2, 1)
    assert "customer_key" in rejected.reason and rejected.payload == dict(zip(YOUZAN.split(","), ["A2", "2025-01-02", None, "7"], strict=True))


def test_sheet_uploads_give_posts_and_errors(spark, scratch):
    # Made-up sheets: the same Zhihu posts come as text and as a workbook.
    zhihu = [["标题", "发布时间", "阅读"], ["护手霜", "2025-03-04", "12"], ["", "2025-03-04", "1"]]
    text = "\ufeff" + "\n".join(",".join(row) for row in zhihu)
    xhs = [["notes"], ["笔记标题", "首次发布时间", "观看量"], ["面膜", "2025年3月5日", 30]]
    files = [
        ("zhihu", None, "qa", "a.xls", T1, text.encode()),
        ("zhihu", None, "qa", "b.xls", T1, workbook(scratch, zhihu)),
        ("xhs", 3, None, "c.xlsx", T1, workbook(scratch, xhs)),
        ("xhs", 3, None, "d.xlsx", T2, workbook(scratch, xhs[:2])),
        ("pgy", 3, None, "e.xlsx", T2, workbook(scratch, xhs)),
        ("pgy", 3, None, "f.xlsx", T2, b"PK"),
    ]
    schema = "file_id bigint, source string, account_id bigint, content_type string, file_name string, uploaded_at timestamp_ntz, content binary"
    frame = spark.createDataFrame([(n, *file) for n, file in enumerate(files)], schema)
    frame.write.parquet(f"{scratch}/sheet_files.parquet")
    posts = loads.load_sheet_files(spark, scratch).collect()
    assert sorted((r.source, r.owner, r.post, r.file_id, r.reads, r.likes) for r in posts) == [("xhs", "3", "面膜", 2, 30, None), ("zhihu", "qa", "护手霜", 1, 12, None)]

    spark.createDataFrame([(0, "x.csv", T1, b"a\n1\n")], UPLOADS).write.parquet(f"{scratch}/export_files.parquet")
    lines(spark, [("y.csv", T1, "jd", [yz_line("1", "2025-01-01", "1")] * 2)]).write.parquet(f"{scratch}/export_lines.parquet")
    rows = [("s.xlsx", "xhs", 1, None, T1, n, ["x"]) for n in (0, 1, 2, 2, 3)] + [("s.xlsx", "mail", 1, None, T1, 0, ["x"])]
    spark.createDataFrame(rows, SHEET_ROW_SCHEMA).write.parquet(f"{scratch}/sheet_rows.parquet")
    errors = loads.sheet_file_errors(spark, scratch).collect()
    assert sorted((r.landing, r.file_name, r.source, r.file_id, r.error, r.rows_held) for r in errors) == [
        ("export_files", "x.csv", None, 0, "unknown_platform", 1),
        ("export_lines", "y.csv", None, None, "wrong_platform", 2),
        ("sheet_files", "d.xlsx", "xhs", 3, "no_valid_rows", 0),
        ("sheet_files", "e.xlsx", "pgy", 4, "no_valid_rows", 0),
        ("sheet_files", "f.xlsx", "pgy", 5, "unreadable", None),
        ("sheet_rows", "s.xlsx", "xhs", None, "no_valid_rows", 2),
    ]


def test_warehouse_counts_new_customers_once_over_all_platforms(spark, scratch):
    day, next_day = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    rows = [(1, "u", day, "jd", "10"), (2, "u", day, "youzan", None), (3, "u", next_day, "jd", "5"), (4, "v", next_day, "jd", "1.5")]
    base = orders(spark, [{"id": i, "order_id": str(i), "customer_key": c, "order_date": d, "platform": p, "price": price} for i, c, d, p, price in rows])
    for version in (0, 1):
        daily = warehouse.build_warehouse(spark, lines(spark, [("x.csv", T1, None, [{"a": "b"}])]), base, scratch, version)
        assert sorted((str(r.order_date), r.platform, r.orders, str(r.revenue), r.customers, r.new_customers, r.returning_customers) for r in daily.collect()) == [
            ("2025-05-01", "jd", 1, "10.00", 1, 1, 0),
            ("2025-05-01", "youzan", 1, "0.00", 1, 1, 0),
            ("2025-05-02", "jd", 2, "6.50", 2, 1, 1),
        ]


def test_filters_on_any_column_drop_nulls(spark):
    rows = [{"id": 1, "price": "50", "province": "湖南省"}, {"id": 2, "price": None, "province": "湖南省"}, {"id": 3, "price": "60", "province": None}]
    found = sales.matching_orders(orders(spark, rows), between={"price": (50, 70)}, among={"province": ["湖南省", "湖北省"]})
    assert [r.id for r in found.collect()] == [1]


def test_posts_of_all_platforms_share_the_windows_of_their_day(spark):
    day = dt.date(2025, 8, 10)
    wechat = spark.createDataFrame([(1, "m", day, 90)], "account_id bigint, external_id string, publish_date date, read_user_count bigint")
    xhs = spark.createDataFrame([(2, "t", day, None)], "account_id bigint, title string, publish_date date, views bigint")
    zhihu = spark.createDataFrame([("answer", "z", dt.date(2024, 1, 1), 5)], "content_type string, title string, publish_date date, reads bigint")
    sold = [{"id": n, "order_date": day + dt.timedelta(days=n), "price": "4", "quantity": 2} for n in (-8, -7, -1, 0, 6, 7)] + [{"id": 9, "order_date": day, "price": "1", "quantity": None}]
    found = impact.content_impact(impact.channel_posts(wechat, xhs, zhihu), orders(spark, sold)).collect()
    assert sorted((r.source, r.owner, r.post, r.readers, r.pre_orders, r.post_orders, str(r.post_revenue), r.order_lift, r.revenue_lift) for r in found) == [
        ("wechat", "1", "m", 90, 2, 3, "16.00", 50.0, 0.0),
        ("xhs", "2", "t", 0, 2, 3, "16.00", 50.0, 0.0),
        ("zhihu", "answer", "z", 5, 0, 0, "0.00", None, None),
    ]


def test_publish_trends_and_topics_by_platform(spark):
    monday, next_monday = dt.date(2025, 9, 1), dt.date(2025, 9, 8)
    rated = spark.createDataFrame(
        [("answer", "Serum", monday, 10, 1, 0, 4), ("answer", "x", monday, 5, 0, 0, 0), ("answer", "serum x", next_monday, 6, 4, 3, 0)],
        "content_type string, title string, publish_date date, reads bigint, likes bigint, collects bigint, shares bigint",
    )
    trend = content.publish_trend_by_type(rated).collect()
    assert sorted((r.publish_date, r.posts, r.reads, r.likes, r.weekday, r.weekday_posts, r.weekday_reads_mean, r.weekday_likes_mean) for r in trend) == [
        (monday, 2, 15, 1, 1, 3, 7.0, 2.0),
        (next_monday, 1, 6, 4, 1, 3, 7.0, 2.0),
    ]
    seen = spark.createDataFrame(
        [("SERUM", monday, 8, 2, 1, 1), ("SERUM", None, 1, 1, 1, 1)],
        "title string, publish_date date, read_user_count bigint, share_user_count bigint, like_user bigint, collection_user bigint",
    )
    assert [tuple(r) for r in articles.article_publish_trend(seen).collect()] == [(monday, 1, 8, 2)]
    words = spark.createDataFrame([("精华", 1, "serum")], "topic string, topic_order int, keyword string")
    no_posts = rated.limit(0).withColumn("views", rated.reads)
    found = topics.channel_topics(seen, no_posts, rated, words).collect()
    assert sorted((r.source, r.content_type or "", r.topic, r.posts, r.reads_sum, r.reads_mean, r.shares_mean) for r in found) == [
        ("wechat", "", "精华", 2, 9, 4.5, 1.5),
        ("zhihu", "answer", "其他", 1, 5, 5.0, 0.0),
        ("zhihu", "answer", "精华", 2, 16, 8.0, 2.0),
    ]
