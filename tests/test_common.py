"""Generic building blocks: distributed numbering, scalar attachment, top-k and pages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators import common
from marketlens.operators.common import global_row_number, page, top_k, with_scalars


def test_global_row_number_matches_a_sorted_enumeration(spark):
    rng = random.Random(7)
    # skewed made-up keys: one value holds a third of the rows
    rows = [(rng.choice([0, 0, 0, 1, 2, 3, 4, 5]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(11)
    got = global_row_number(df, [F.col("k"), F.col("id")], "seq").collect()
    want = {(k, i): n for n, (k, i) in enumerate(sorted(rows), start=1)}
    assert len(got) == len(rows)
    assert all(want[(r["k"], r["id"])] == r["seq"] for r in got)


def test_global_row_number_is_exact_beyond_the_range_sample(spark):
    # with few partitions each holds far more rows than the sample that sets the ranges
    df = spark.range(200_000).select(F.xxhash64("id").alias("k"), "id").repartition(7)
    seq = global_row_number(df, [F.col("k")], "seq").agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert tuple(seq) == (1, 200_000, 200_000)


def test_with_scalars_attaches_one_row_without_a_join(spark):
    df = spark.range(5)
    one = spark.range(10).agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n"))
    out = with_scalars(df, one)
    assert {(r["m"], r["n"]) for r in out.collect()} == {(9, 10)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_top_k_and_page_break_ties_by_the_given_order(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(20)], "v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    top = [(r["rank"], r["id"]) for r in top_k(df, order, 4).orderBy("rank").collect()]
    assert top == [(1, 2), (2, 5), (3, 8), (4, 11)]
    rows = page(df, order, offset=3, limit=2).orderBy("seq").collect()
    assert [(r["seq"], r["id"]) for r in rows] == [(4, 11), (5, 14)]


def test_checkpoint_root_comes_from_the_session(spark):
    from marketlens.session import checkpoint_root

    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == named


def test_deep_pages_are_those_of_a_sorted_list(spark, monkeypatch):
    monkeypatch.setattr(common, "TOP_K_ROWS", 50)
    rows = [(n * 7919 % 1000, n) for n in range(2000)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(5)
    order = [F.col("k").desc(), F.col("id")]
    want = sorted(rows, key=lambda row: (-row[0], row[1]))
    for offset, limit in ((45, 6), (700, 300), (1995, 10), (2000, 5)):
        got = page(df, order, offset, limit)
        assert got.columns == ["k", "id", "seq"]
        assert [tuple(r) for r in got.orderBy("seq").collect()] == [(*row, offset + n) for n, row in enumerate(want[offset : offset + limit], start=1)]
