"""The content build: gains between snapshots, its written tables, reruns and later nights."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.plans import content_warehouse, store
from marketlens.sources.wechat import ARTICLES
from marketlens.streaming.ingest import SHEET_ROW_SCHEMA

DAY = dt.datetime(2025, 6, 1, 9)
HEADER = [["notes"], ["笔记标题", "首次发布时间", "观看量", "点赞"]]


def on(day: int, hour: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day - 1, hours=hour)


def sheet(spark, files):
    """Sheet rows of made-up exports: (source, account, content type, file, uploaded at, rows)."""
    rows = [(name, source, account, kind, at, n, cells) for source, account, kind, name, at, lines in files for n, cells in enumerate(lines)]
    return spark.createDataFrame(rows, SHEET_ROW_SCHEMA)


def delivery(spark, rows):
    """One delivery per (account, fetched at, article, [(day, reads, likes)])."""
    out = []
    for account, fetched, article, days in rows:
        details = [{"stat_date": day, "read_user": reads, "like_user": likes} for day, reads, likes in days]
        out.append((account, dt.date(2025, 6, 1), fetched, [{"msgid": article, "ref_date": "2025-06-01", "title": "t", "detail_list": details}]))
    return spark.createDataFrame(out, f"account_id bigint, ref_date date, fetched_at timestamp_ntz, articles {ARTICLES}")


def note(note_id: str, reads: str) -> list[str]:
    cells = [""] * 40
    cells[8], cells[10], cells[21] = "2025/6/1", note_id, reads
    return cells


FIRST = [
    ("xhs", 4, None, "a.xlsx", on(1), [*HEADER, ["眼霜", "2025年6月1日", "10", "1"], ["防晒", "2025年6月1日", "5", "-"]]),
    # The later upload of a day counts, and the last of its rows.
    ("xhs", 4, None, "b.xlsx", on(1, 3), [*HEADER, ["眼霜", "2025年6月1日", "99", "9"], ["眼霜", "2025年6月1日", "30", "2"]]),
    ("xhs", None, None, "c.xlsx", on(1), [*HEADER, ["眼霜", "2025年6月1日", "7", "0"]]),
    ("zhihu", None, "qa", "z.csv", on(2), [["标题", "发布时间", "阅读"], ["眼霜", "2025-06-01", "70"]]),
    ("pgy", 7, None, "k.xlsx", on(2), [["h"], ["h"], ["h"], note("n1", "40"), note("-", "9")]),
]
LATER = [
    # Four days on, one post lost readers and the other has no figure any more.
    ("xhs", 4, None, "d.xlsx", on(5), [*HEADER, ["眼霜", "2025年6月1日", "28", "6"], ["防晒", "2025年6月1日", "", "3"]]),
    ("pgy", 7, None, "l.xlsx", on(3), [["h"], ["h"], ["h"], note("n1", "45"), note("n2", "1")]),
]
ARTICLE = [(1, on(3), "m1", [("2025-06-01", 100, 1), ("2025-06-03", 180, 4)]), (1, on(4), "m1", [("2025-06-03", 190, 4)])]
#: (source, owner, day, posts, new posts, reads, likes)
GAINS = [
    ("pgy", "7", 2, 1, 1, 40, 0),
    ("pgy", "7", 3, 2, 1, 6, 0),
    ("wechat", "1", 1, 1, 1, 100, 1),
    ("wechat", "1", 3, 1, 0, 90, 3),
    ("xhs", None, 1, 1, 1, 7, 0),
    ("xhs", "4", 1, 2, 2, 35, 2),
    ("xhs", "4", 5, 2, 0, -7, 7),
    ("zhihu", "qa", 2, 1, 1, 70, 0),
]


def gains_of(rows) -> list[tuple]:
    found = [(r.source, r.owner, r.snapshot_date.day, r.posts, r.new_posts, r.reads, r.likes) for r in rows.collect()]
    return sorted(found, key=lambda row: tuple("" if v is None else str(v) for v in row[:3]))


def test_gains_are_the_same_in_one_night_or_two_and_after_a_rerun(spark, scratch):
    whole = content_warehouse.build_content_warehouse(spark, delivery(spark, ARTICLE), sheet(spark, FIRST + LATER), f"{scratch}/whole", 0)
    assert gains_of(whole) == GAINS
    root = f"{scratch}/nights"
    # The later sheets land first: nights may bring files in any order.
    content_warehouse.build_content_warehouse(spark, delivery(spark, ARTICLE[1:]), sheet(spark, LATER), root, 0)
    for _ in range(2):
        night = content_warehouse.build_content_warehouse(spark, delivery(spark, ARTICLE[:1]), sheet(spark, FIRST), root, 1)
        assert gains_of(night) == GAINS
    posts = store.read_latest(spark, f"{root}/posts").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in posts} == {"wechat": 1, "xhs": 3, "zhihu": 1, "pgy": 2}


def test_nothing_landed_gives_empty_tables(spark, scratch):
    none = content_warehouse.build_content_warehouse(spark, delivery(spark, []), sheet(spark, []), scratch, 0)
    assert none.count() == 0


def test_gains_that_miss_the_latest_totals_are_not_published(spark, scratch, monkeypatch):
    forgetful = content_warehouse.with_gains
    monkeypatch.setattr(content_warehouse, "with_gains", lambda rows: forgetful(rows).withColumn("reads_gain", F.col("reads")))
    with pytest.raises(ValueError, match="眼霜|n1|m1"):
        content_warehouse.build_content_warehouse(spark, delivery(spark, ARTICLE), sheet(spark, FIRST + LATER), scratch, 0)
    assert store.versions(spark, f"{scratch}/daily_gains") == []
