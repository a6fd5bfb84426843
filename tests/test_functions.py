"""Column helpers: trimming, number and date parsing, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import (
    contains_ci_any,
    half_even,
    iso_date,
    order_date,
    parse_decimal,
    parse_long,
    pgy_date,
    ratio_half_even,
    strip_header,
    tidy,
    xhs_date,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_tidy_strips_tabs_ideographic_space_and_bom(spark):
    assert one(spark, tidy, "\t 13800001111　") == "13800001111"
    # a byte-order mark is not white space; only header cells drop it
    assert one(spark, tidy, "\ufeff标题") == "\ufeff标题"
    assert one(spark, strip_header, "\ufeff标题 ") == "标题"
    assert one(spark, tidy, " \t ") is None
    assert one(spark, tidy, "a b") == "a b"


def test_parse_long_truncates_through_double(spark):
    assert one(spark, parse_long, "3.0") == 3
    assert one(spark, parse_long, "7.9") == 7
    assert one(spark, parse_long, "-7.9") == -7
    for bad in ("-", "", "8%", "nan", "NaN", "Infinity", "1.5d", "1,234", None):
        assert one(spark, parse_long, bad) is None, bad


def test_parse_decimal_rejects_currency_prefix(spark):
    assert str(one(spark, parse_decimal, "199.01")) == "199.01"
    assert one(spark, parse_decimal, "¥199.01") is None
    assert str(one(spark, parse_decimal, "-12.5")) == "-12.50"


def test_order_dates(spark):
    assert one(spark, order_date, "2025-07-20 16:42:54") == dt.date(2025, 7, 20)
    assert one(spark, order_date, "2025/07/20") == dt.date(2025, 7, 20)
    assert one(spark, order_date, "2025-07-20") == dt.date(2025, 7, 20)
    assert one(spark, order_date, "待付款") is None
    assert one(spark, order_date, "2026-02-30") is None
    assert one(spark, order_date, "2026") is None


def test_xhs_dates_found_inside_text(spark):
    assert one(spark, xhs_date, "2026年06月01日12时00分00秒") == dt.date(2026, 6, 1)
    assert one(spark, xhs_date, "发布于 2025年4月6日") == dt.date(2025, 4, 6)
    assert one(spark, xhs_date, "2025年02月30日") is None
    assert one(spark, xhs_date, "昨天") is None


def test_iso_and_pgy_dates(spark):
    assert one(spark, iso_date, "2025-03-12") == dt.date(2025, 3, 12)
    assert one(spark, iso_date, "2025-3-12") is None
    assert one(spark, iso_date, "昨天") is None
    assert one(spark, pgy_date, "2025/3/31") == dt.date(2025, 3, 31)
    assert one(spark, pgy_date, "2025-10-21") == dt.date(2025, 10, 21)
    assert one(spark, pgy_date, "-") is None


def test_half_even_rounding(spark):
    # 1/32 = 0.03125 is a tie at four places and rounds to the even digit
    row = spark.range(1).select(
        ratio_half_even(F.lit(1), F.lit(32), 4).alias("a"),
        ratio_half_even(F.lit(3), F.lit(32), 4).alias("b"),
        ratio_half_even(F.lit(1), F.lit(0), 4, 0.0).alias("z"),
        half_even(F.lit(2.5), 0).alias("c"),
    ).first()
    assert row["a"] == 0.0312
    assert row["b"] == 0.0938
    assert row["z"] == 0.0
    assert row["c"] == 2.0


def test_literal_search_treats_wildcards_as_text(spark):
    df = spark.createDataFrame([("50%off",), ("50off",), (None,)], "t string")
    got = [r["t"] for r in df.filter(contains_ci_any(["t"], "0%O")).collect()]
    assert got == ["50%off"]
