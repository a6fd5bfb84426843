"""Property checks: number and date parsing agree with plain Python on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import order_date, parse_long, tidy
from marketlens.functions.text import WHITESPACE

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
cells = st.text(alphabet="0123456789.-+eE%¥ \t　abc", max_size=8)


def python_long(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    if math.isinf(value) or abs(value) >= 9.2e18:
        return None
    return int(value)


def python_date(text):
    m = re.fullmatch(r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_parse_long_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["p"] for r in df.select(parse_long(F.col("v")).alias("p")).collect()]
    assert got == [python_long(v) for v in values]


dates = st.builds(
    lambda y, m, d, sep, t: f"{y:04d}{sep}{m}{sep}{d}{t}",
    st.integers(1990, 2030),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["-", "/", "."]),
    st.sampled_from(["", " 10:00:00", "T1:2", " x"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(dates, min_size=1, max_size=30))
def test_order_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["p"] for r in df.select(order_date(F.col("v")).alias("p")).collect()]
    assert got == [python_date(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=" \t　 ab中\n", max_size=6), min_size=1, max_size=30))
def test_tidy_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["p"] for r in df.select(tidy(F.col("v")).alias("p")).collect()]
    assert got == [(v.strip(WHITESPACE) or None) for v in values]
