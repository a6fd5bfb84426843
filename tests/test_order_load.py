"""Order exports: detection, normalisation, validation, dedup, lineage and the load."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from marketlens.plans import order_load
from marketlens.sources import exports
from tests.rows import orders

LINE_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, uploaded_by string, expected_platform string, "
    "file_sha256 string, row_number int, cells map<string,string>"
)
T1 = dt.datetime(2026, 1, 1, 10, 0, 0)
T2 = dt.datetime(2026, 1, 2, 10, 0, 0)

# Headers of made-up export files; the values are invented for the tests.
JD_HEADERS = ("订单号", "商品名称", "订购数量", "京东价", "订单金额", "下单时间", "客户姓名", "联系电话", "客户地址")
YZ_HEADERS = ("订单号", "买家付款时间", "全部商品名称", "商品种类数", "订单实付金额", "收货人/提货人", "收货人手机号/提货人手机号", "详细收货地址/提货地址")


def jd_line(oid, sku, qty, amount, date="2025-06-01 10:00:00", addr="北京市朝阳区某路1号"):
    return dict(zip(JD_HEADERS, (oid, sku, qty, "10", amount, date, "张三", "1******1234", addr), strict=True))


def yz_line(oid, date, price, phone="13800001111"):
    return dict(zip(YZ_HEADERS, (oid, date, "面霜", "1", price, "李四", phone, "某路2号"), strict=True))


def lines(spark, files):
    rows = []
    for name, at, expected, cells_list in files:
        for i, cells in enumerate(cells_list, start=1):
            rows.append((name, at, "tester", expected, f"sha-{name}", i, cells))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def empty_orders(spark):
    return orders(spark, []).limit(0)


def test_detection_rules_and_mismatch(spark):
    df = lines(
        spark,
        [
            ("a.csv", T1, None, [yz_line("1", "2025-01-01", "10")]),
            ("b.csv", T1, "youzan", [jd_line("2", "x", "1", "5")]),
            ("c.csv", T1, None, [{"单号": "3"}]),
            ("d.csv", T1, None, [{"订单编号": "4", "收货地址": "王五，86-13800001111，浙江 杭州 某路"}]),
        ],
    )
    got = {r["file_name"]: (r["platform"], r["status"]) for r in exports.detect_platforms(df).collect()}
    assert got == {"a.csv": ("youzan", "ok"), "b.csv": ("jd", "failed"), "c.csv": (None, "failed"), "d.csv": ("tmall", "ok")}


def test_jd_lines_of_one_order_collapse(spark):
    df = lines(spark, [("j.csv", T1, None, [jd_line("9", "面霜", "1", "500"), jd_line("9", "眼霜", "2", "500")])])
    c = order_load.classify(df, empty_orders(spark))
    cand = c.candidates.collect()
    assert len(cand) == 1
    assert (cand[0]["sku"], cand[0]["quantity"], float(cand[0]["price"]), cand[0]["line_count"]) == ("面霜、眼霜", 3, 500.0, 2)
    ledger = order_load.ledger(c).first()
    assert (ledger["inserted_orders"], ledger["raw_rows_inserted"], ledger["total_rows"]) == (1, 2, 2)
    assert order_load.raw_lineage(c).count() == 2


def test_stored_new_and_invalid_lines(spark):
    stored = orders(spark, [{"order_id": "100", "customer_key": "k", "order_date": "2025-01-01"}])
    df = lines(
        spark,
        [("y.csv", T1, None, [yz_line("100", "2025-02-01", "10"), yz_line("101", "2025-02-02", "10"), yz_line("102", "", "10")])],
    )
    c = order_load.classify(df, stored)
    row = order_load.ledger(c).first()
    assert (row["duplicate_rows"], row["inserted_orders"], row["invalid_rows"], row["total_rows"]) == (1, 1, 1, 3)
    reasons = [r["reason"] for r in c.verdicts.filter(~F.col("valid")).collect()]
    assert reasons == ["Missing or invalid required field(s): order_date"]


def test_changed_copies_never_update_and_first_wins_across_files(spark):
    stored = orders(spark, [{"order_id": str(i), "customer_key": "k", "order_date": "2025-01-01", "price": 10} for i in range(1, 5)])
    df = lines(
        spark,
        [
            ("first.csv", T1, None, [yz_line("1", "2025-01-01", "10"), yz_line("2", "2025-01-01", "99"), yz_line("5", "2025-01-03", "10")]),
            ("second.csv", T2, None, [yz_line("5", "2025-01-03", "10"), yz_line("6", "2025-01-04", "10")]),
        ],
    )
    c = order_load.classify(df, stored)
    got = {(r["file_name"], r["order_id"]): r["status"] for r in c.candidates.collect()}
    assert got == {
        ("first.csv", "1"): "duplicate",
        ("first.csv", "2"): "duplicate",
        ("first.csv", "5"): "inserted",
        ("second.csv", "5"): "duplicate",
        ("second.csv", "6"): "inserted",
    }
    new = order_load.inserted_orders(c, stored).orderBy("id").collect()
    assert [(r["id"], r["order_id"]) for r in new] == [(5, "5"), (6, "6")]


def test_negative_price_reason_and_tmall_address(spark):
    df = lines(
        spark,
        [
            ("y.csv", T1, None, [yz_line("7", "2025-01-01", "-12.5")]),
            (
                "t.csv",
                T1,
                None,
                [
                    {"订单编号": "8", "订单创建时间": "2025/01/02 10:00:00", "商品标题": "x", "总金额": "9.90",
                     "收货地址": " 王五，86-13800001111，浙江省 杭州市, 西湖区 某路 ，"},
                    {"订单编号": "9", "订单创建时间": "2025-01-02", "商品标题": "x", "总金额": "9.90", "收货地址": "王五，13800001111"},
                ],
            ),
        ],
    )
    c = order_load.classify(df, empty_orders(spark))
    v = {r["order_id"]: r["reason"] for r in c.verdicts.collect()}
    assert v["7"] == "Negative price (-12.50)"
    assert v["8"] is None
    assert v["9"] == "Missing or invalid required field(s): customer_key"
    t = {r["order_id"]: r for r in c.candidates.filter(F.col("platform") == "tmall").collect()}
    assert (t["8"]["receiver"], t["8"]["receiver_phone"], t["8"]["customer_key"]) == ("王五", "13800001111", "浙江省 杭州市，西湖区 某路")
    assert t["8"]["quantity"] is None and t["9"]["receiver"] is None


def test_id_less_jd_lines_stand_alone_and_reject_their_group(spark):
    df = lines(spark, [("j.csv", T1, None, [jd_line("", "a", "1", "5"), jd_line("", "b", "1", "5"), jd_line("3", "c", "x", "5")])])
    c = order_load.classify(df, empty_orders(spark))
    assert c.candidates.count() == 3
    row = order_load.ledger(c).first()
    assert (row["invalid_rows"], row["inserted_orders"]) == (2, 1)
    bad_qty = c.candidates.filter(F.col("order_id") == "3").first()
    assert bad_qty["quantity"] == 0


def test_row_hash_is_sorted_compact_json(spark):
    cells = {"b": "2", "a": "", "中": " x\t"}
    df = lines(spark, [("y.csv", T1, None, [{**yz_line("1", "2025-01-01", "1"), **cells}])])
    c = order_load.classify(df, empty_orders(spark))
    got = order_load.raw_lineage(c).first()
    raw = {k: (v if v != "" else None) for k, v in got["payload"].items()}
    text = json.dumps({"platform": "youzan", "row": raw}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert got["row_hash"] == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_copies_of_a_line_count_once(spark):
    df = lines(spark, [("y.csv", T1, None, [yz_line("1", "2025-01-01", "1")])])
    c = order_load.classify(df.unionByName(df), empty_orders(spark))
    assert order_load.ledger(c).first()["total_rows"] == 1


def test_lines_are_aggregated_only_where_copies_landed(spark, scratch):
    df = lines(spark, [("y.csv", T1, None, [yz_line("1", "2025-01-01", "1"), yz_line("2", "2025-01-01", "1")])])
    once = order_load.classify_once(spark, df, empty_orders(spark), f"{scratch}/once")
    twice = order_load.classify_once(spark, df.unionByName(df), empty_orders(spark), f"{scratch}/twice")
    assert (once.copies, twice.copies) == (False, True)
    assert order_load.raw_lineage(once).count() == order_load.raw_lineage(twice).count() == 2
    narrow = exports.order_lines(exports.detected_lines(df, once.manifest), once.copies)
    assert "Aggregate" not in narrow._jdf.queryExecution().executedPlan().toString()


def test_ids_follow_load_order_across_blocks_of_rows(spark, monkeypatch):
    monkeypatch.setattr(order_load, "BLOCK_ROWS", 2)
    late = [yz_line(f"b{i}", "2025-01-01", "1") for i in range(3)]
    early = [yz_line(f"a{i}", "2025-01-01", "1") for i in range(5)]
    c = order_load.classify(lines(spark, [("a.csv", T2, None, late), ("b.csv", T1, None, early)]), empty_orders(spark))
    new = order_load.inserted_orders(c, empty_orders(spark)).orderBy("id").collect()
    assert [(r["id"], r["order_id"]) for r in new] == list(enumerate(["a0", "a1", "a2", "a3", "a4", "b0", "b1", "b2"], start=1))


def test_only_blank_cells_are_hashed_as_null(spark):
    # Made-up cells with quotes and colons that look like blank cells in JSON.
    raw = yz_line("1", "2025-01-01", "1") | {"备注": 'x:"",":""', ":": ":", "空": "", '"': '"'}
    got = order_load.raw_lineage(order_load.classify(lines(spark, [("y.csv", T1, None, [raw])]), empty_orders(spark))).first()
    row = {title: cell or None for title, cell in raw.items()}
    text = json.dumps({"platform": "youzan", "row": row}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert got["row_hash"] == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_load_writes_tables_and_a_rerun_inserts_nothing(spark, scratch):
    stored = orders(spark, [{"order_id": "1", "customer_key": "13800001111", "order_date": "2025-06-15", "price": 5}])
    first = lines(spark, [("y.csv", T1, None, [yz_line("2", "2025-05-01", "10"), yz_line("3", "2025-07-01", "10", phone="13900002222")])])
    order_load.load(spark, first, stored, scratch, batch_id=0)
    again = lines(spark, [("y2.csv", T2, None, [yz_line("2", "2025-05-01", "10"), yz_line("3", "2025-07-01", "10", phone="13900002222")])])
    order_load.load(spark, again, stored, scratch, batch_id=1)
    # retrying batch 1 rewrites the same folders
    order_load.load(spark, again, stored, scratch, batch_id=1)
    ledger = {r["file_name"]: (r["inserted_orders"], r["duplicate_rows"]) for r in order_load.read_appended(spark, scratch, "ledger").collect()}
    assert ledger == {"y.csv": (2, 0), "y2.csv": (0, 2)}
    assert order_load.read_appended(spark, scratch, "orders").count() == 2
    customers = {r["customer_key"]: r["first_order_date"] for r in spark.read.parquet(f"{scratch}/customers/v=1").collect()}
    # a late order moves the first date earlier
    assert str(customers["13800001111"]) == "2025-05-01"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from marketlens.sources.tables import read_table

    raw = read_table(spark, sf001, "export_lines")
    stored = read_table(spark, sf001, "shop_orders")
    a = order_load.ledger(order_load.classify(raw, stored))
    b = order_load.ledger(order_load.classify(raw.repartition(13, "row_number"), stored.repartition(5)))
    assert sorted(a.collect()) == sorted(b.collect())
