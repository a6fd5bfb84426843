"""Current tables in hash buckets, and the stream of content export sheets that feeds them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import content_upsert
from marketlens.streaming import ingest

NOON = dt.datetime(2025, 6, 1, 12)
XHS = [["notes"], ["笔记标题", "首次发布时间", "点赞"]]
ZHIHU = [["﻿标题", "发布时间", "阅读"]]


def at(hour: int) -> dt.datetime:
    return NOON + dt.timedelta(hours=hour)


def note(note_id: str, title: str) -> list[str]:
    return ["", "", "", "", "", title, "", "", "2025/6/1", "", note_id]


#: (source, account, content type, file, hours after noon, rows); every sheet is made up.
SHEETS = [
    ("xhs", 4, None, "b.xlsx", 1, [*XHS, ["脸部按摩", "2025年6月1日", "1"], ["眼霜", "2025年6月2日", "2"], ["眼霜", "2025年6月2日", "3"]]),
    ("xhs", 4, None, "a.xlsx", 2, [*XHS, ["眼霜", "2025年6月2日", "9"], ["防晒", "2025年6月3日", "-"], ["", "2025年6月3日", "1"]]),
    ("xhs", 4, None, "none.xlsx", 3, [*XHS, ["防晒", "soon", "1"]]),
    ("xhs", None, None, "a.xlsx", 1, [*XHS, ["眼霜", "2025年6月2日", "5"]]),
    ("zhihu", None, "qa", "a.xlsx", 2, [*ZHIHU, ["眼霜", "2025-06-02", "70"]]),
    ("pgy", 7, None, "k.xlsx", 1, [["h"], ["h"], ["h"], note("n1", "x"), note("-", "y"), note("n1", "z")]),
    ("other", 7, None, "o.xlsx", 1, [["x"], ["y"]]),
]
#: (file, hours after noon, source, status, valid rows, new posts, updated posts)
LEDGER = [
    ("a.xlsx", 1, "xhs", "completed", 1, 1, 0),
    ("a.xlsx", 2, "xhs", "completed", 2, 1, 1),
    ("a.xlsx", 2, "zhihu", "completed", 1, 1, 0),
    ("b.xlsx", 1, "xhs", "completed", 3, 2, 0),
    ("k.xlsx", 1, "pgy", "completed", 2, 1, 0),
    ("none.xlsx", 3, "xhs", "failed", 0, 0, 0),
]


def land(spark, folder, sheets):
    rows = [(name, source, account, kind, at(hour), n, cells) for source, account, kind, name, hour, lines in sheets for n, cells in enumerate(lines)]
    # The last row lands twice, as a copy.
    spark.createDataFrame([*rows, rows[-1]], ingest.SHEET_ROW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_sheet_stream_is_the_same_for_any_split_and_across_restarts(spark, scratch):
    for name, parts in (("late", [SHEETS[4:], SHEETS[1:4], SHEETS[:1]]), ("whole", [SHEETS])):
        root = f"{scratch}/{name}"
        for part in parts:
            land(spark, f"{root}/landing", part)
            ingest.start_sheet_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/progress", max_files_per_trigger=2).awaitTermination()
        ledger = content_upsert.sheet_ledger(spark, f"{root}/out").collect()
        assert sorted(map(tuple, ledger)) == [(file, at(hour), *rest) for file, hour, *rest in LEDGER]
        posts = content_upsert.current_posts(spark, f"{root}/out", "xhs").collect()
        assert sorted((r.account_id or 0, r.title, r.likes, r.created_at, r.updated_at) for r in posts) == [
            (0, "眼霜", 5, at(1), at(1)),
            (4, "眼霜", 9, at(1), at(2)),
            (4, "脸部按摩", 1, at(1), at(1)),
            (4, "防晒", None, at(2), at(2)),
        ]
        assert [(r.note_id, r.note_title) for r in content_upsert.current_posts(spark, f"{root}/out", "pgy").collect()] == [("n1", "z")]


def total(incoming, stored):
    rows = incoming if stored is None else stored.unionByName(incoming)
    return rows.groupBy("k").agg(F.sum("v").alias("v"))
