"""Content export sheets (XHS notes, Zhihu posts, influencer notes) to typed rows.

Sheets land as one row per sheet row: ``file_name, source, account_id,
content_type, uploaded_at, row_number, cells``.  XHS and Zhihu cells are
found by header name; influencer (PGY) rows are positional.  Parsing is
column expressions only; each parsed row carries ``_version`` =
(uploaded_at, file_name, row_number), the order in which rows apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    iso_date,
    parse_decimal,
    parse_double,
    parse_long,
    pgy_date,
    strip_header,
    tidy,
    xhs_date,
)

# XHS export headers and the fields they fill.
XHS_FIELDS = {
    "title": "笔记标题",
    "publish_date": "首次发布时间",
    "genre": "体裁",
    "impressions": "曝光",
    "views": "观看量",
    "cover_click_rate": "封面点击率",
    "likes": "点赞",
    "comments": "评论",
    "collects": "收藏",
    "new_followers": "涨粉",
    "shares": "分享",
    "avg_watch_time": "人均观看时长",
    "danmu": "弹幕",
}

# Zhihu export headers and the fields they fill.
ZHIHU_FIELDS = {
    "title": "标题",
    "publish_date": "发布时间",
    "url": "链接",
    "reads": "阅读",
    "plays": "播放",
    "likes": "点赞",
    "favorites": "喜欢",
    "comments": "评论",
    "collects": "收藏",
    "shares": "分享",
}
ZHIHU_COUNTS = ("reads", "plays", "likes", "favorites", "comments", "collects", "shares")

# Influencer sheet: 0-based cell positions of the stored fields.
PGY_TEXT = {
    "blogger_nickname": 1,
    "blogger_url": 2,
    "note_title": 5,
    "note_url": 6,
    "note_type": 7,
    "note_id": 10,
    "cooperation_name": 13,
}
PGY_DATES = {"data_date": 0, "publish_date": 8}
PGY_LONGS = {
    "blogger_fans": 3,
    "impressions": 20,
    "reads": 21,
    "read_uv": 22,
    "interactions": 28,
    "likes": 30,
    "collects": 31,
    "comments": 32,
    "shares": 33,
    "follows": 34,
    "organic_impressions": 35,
    "paid_impressions": 37,
    "boosted_impressions": 39,
}
PGY_MONEY = {"blogger_quote": 16, "service_fee": 17}
PGY_DOUBLES = {"cost_per_read": 53, "cost_per_interaction": 54}

# Component slots: (name, first cell, kind).  Text-like slots hold six
# cells (type, text, impressions, clicks, click_users, ctr); the interactive
# slot holds five (type, title, impression_users, participants,
# participation_rate).
PGY_SLOTS = (
    ("text_component", 55, "text"),
    ("bottom_bar", 61, "text"),
    ("interactive", 67, "interactive"),
    ("comment_area", 72, "text"),
)
# Audience cells: gender shares (labelled 女 and 男, as the export's audience panel shows them),
# age bands, and (name, share) pairs.
PGY_GENDER = (("女", 79), ("男", 80))
PGY_AGES = (("<18", 81), ("18~24", 82), ("25~34", 83), ("35~44", 84), (">44", 85))
PGY_PAIRS = (("device", 86), ("region", 92), ("interest", 98))

PGY_COLUMNS = (
    "account_id",
    "note_id",
    "data_date",
    "blogger_nickname",
    "blogger_url",
    "blogger_fans",
    "note_title",
    "note_url",
    "note_type",
    "publish_date",
    "cooperation_name",
    "blogger_quote",
    "service_fee",
    "impressions",
    "reads",
    "read_uv",
    "interactions",
    "likes",
    "collects",
    "comments",
    "shares",
    "follows",
    "organic_impressions",
    "paid_impressions",
    "boosted_impressions",
    "cost_per_read",
    "cost_per_interaction",
)



def version() -> Column:
    """The order in which sheet rows apply: upload time, file, row."""
    return F.struct("uploaded_at", "file_name", "row_number")


def _headers(rows: DataFrame, header_row: int) -> DataFrame:
    """One header per file (trimmed cells, byte-order mark removed)."""
    return (
        rows.filter(F.col("row_number") == header_row)
        .select("file_name", "uploaded_at", F.transform("cells", strip_header).alias("header"))
        .dropDuplicates(["file_name", "uploaded_at"])
    )


def _by_header(name: str) -> Column:
    """The cleaned cell under header ``name`` (NULL when the file lacks it)."""
    pos = F.array_position("header", name)
    return F.when(pos > 0, F.get(F.col("_clean"), (pos - 1).cast("int")))


def _with_headers(rows: DataFrame, header_row: int) -> DataFrame:
    """Data rows below the header, each with its file's header array.

    One header row per file; adaptive execution broadcasts that side when
    small, and splits a very large file on the data side when it is skewed.
    """
    data = rows.filter(F.col("row_number") > header_row)
    # trim every cell once (blank is NULL); fields then only index into it
    data = data.withColumn("_clean", F.transform("cells", tidy))
    return data.join(_headers(rows, header_row), ["file_name", "uploaded_at"])


def parse_xhs(sheet_rows: DataFrame) -> DataFrame:
    """Typed XHS note rows; rows without a title or a valid date are skipped."""
    rows = _with_headers(sheet_rows.filter(F.col("source") == "xhs"), header_row=1)
    cell = {field: _by_header(header) for field, header in XHS_FIELDS.items()}
    parsed = rows.select(
        "account_id",
        cell["title"].alias("title"),
        xhs_date(cell["publish_date"]).alias("publish_date"),
        cell["genre"].alias("genre"),
        *[parse_long(cell[c]).alias(c) for c in ("impressions", "views")],
        parse_double(cell["cover_click_rate"]).alias("cover_click_rate"),
        *[parse_long(cell[c]).alias(c) for c in ("likes", "comments", "collects", "new_followers", "shares")],
        parse_double(cell["avg_watch_time"]).alias("avg_watch_time"),
        parse_long(cell["danmu"]).alias("danmu"),
        "file_name",
        "uploaded_at",
        version().alias("_version"),
    )
    return parsed.filter(F.col("title").isNotNull() & F.col("publish_date").isNotNull())


def parse_zhihu(sheet_rows: DataFrame) -> DataFrame:
    """Typed Zhihu article and answer rows; ``plays`` only for answers (qa)."""
    rows = _with_headers(sheet_rows.filter(F.col("source") == "zhihu"), header_row=0)
    cell = {field: _by_header(header) for field, header in ZHIHU_FIELDS.items()}
    counts = {c: parse_long(cell[c]) for c in ZHIHU_COUNTS}
    counts["plays"] = F.when(F.col("content_type") == "qa", counts["plays"])
    parsed = rows.select(
        "content_type",
        cell["title"].alias("title"),
        iso_date(cell["publish_date"]).alias("publish_date"),
        cell["url"].alias("url"),
        *[counts[c].alias(c) for c in ZHIHU_COUNTS],
        "file_name",
        "uploaded_at",
        version().alias("_version"),
    )
    return parsed.filter(F.col("title").isNotNull() & F.col("publish_date").isNotNull())


def _pgy_clean(v: Column) -> Column:
    """Trimmed cell text; ``-`` and blank are NULL."""
    t = tidy(v)
    return F.when(t != "-", t)


def pgy_cell(i: int, column: str = "_clean") -> Column:
    """Positional cell ``i`` of the cleaned cell array."""
    return F.get(F.col(column), i)


def _pgy_audience() -> Column:
    pairs = {
        dim: F.array(
            *[
                F.struct(pgy_cell(start + 2 * k).alias("name"), pgy_cell(start + 2 * k + 1).alias("ratio"))
                for k in range(3)
            ]
        )
        for dim, start in PGY_PAIRS
    }
    return F.struct(
        pgy_cell(78).alias("fan_ratio"),
        F.array(*[F.struct(F.lit(n).alias("name"), pgy_cell(i).alias("ratio")) for n, i in PGY_GENDER]).alias(
            "gender"
        ),
        F.array(*[F.struct(F.lit(n).alias("name"), pgy_cell(i).alias("ratio")) for n, i in PGY_AGES]).alias("age"),
        *[pairs[dim].alias(dim) for dim, _ in PGY_PAIRS],
    )


def _pgy_components() -> Column:
    slots = []
    for name, start, kind in PGY_SLOTS:
        if kind == "text":
            slots.append(
                F.struct(
                    F.lit(name).alias("slot"),
                    pgy_cell(start).alias("type"),
                    pgy_cell(start + 1).alias("text"),
                    pgy_cell(start + 2).alias("impressions"),
                    pgy_cell(start + 3).alias("clicks"),
                    pgy_cell(start + 4).alias("click_users"),
                    pgy_cell(start + 5).alias("rate"),
                )
            )
        else:
            slots.append(
                F.struct(
                    F.lit(name).alias("slot"),
                    pgy_cell(start).alias("type"),
                    pgy_cell(start + 1).alias("text"),
                    pgy_cell(start + 2).alias("impressions"),
                    pgy_cell(start + 3).alias("clicks"),
                    F.lit(None).cast("string").alias("click_users"),
                    pgy_cell(start + 4).alias("rate"),
                )
            )
    return F.array(*slots)


def pgy_rows(sheet_rows: DataFrame) -> DataFrame:
    """Influencer data rows (row 3 on) keyed by account and note id, cells kept raw.

    Rows without a note id are skipped.  Typed fields are parsed later by
    :func:`pgy_fields`, after the upsert has picked one row per note, so the
    reduction moves one array instead of dozens of parsed columns.
    """
    rows = sheet_rows.filter((F.col("source") == "pgy") & (F.col("row_number") >= 3))
    return rows.select(
        "account_id",
        _pgy_clean(F.get(F.col("cells"), PGY_TEXT["note_id"])).alias("note_id"),
        "cells",
        "file_name",
        "uploaded_at",
        version().alias("_version"),
    ).filter(F.col("note_id").isNotNull())


def pgy_fields(notes: DataFrame) -> DataFrame:
    """Parse the kept cells of each note into typed fields, audience and components."""
    fields = {}
    fields.update({k: pgy_cell(i) for k, i in PGY_TEXT.items()})
    fields.update({k: pgy_date(pgy_cell(i)) for k, i in PGY_DATES.items()})
    fields.update({k: parse_long(pgy_cell(i)) for k, i in PGY_LONGS.items()})
    fields.update({k: parse_decimal(pgy_cell(i)) for k, i in PGY_MONEY.items()})
    fields.update({k: parse_double(pgy_cell(i)) for k, i in PGY_DOUBLES.items()})
    extra = [c for c in notes.columns if c not in ("account_id", "note_id", "cells")]
    # clean every cell once; the fields below only index into the result
    notes = notes.withColumn("_clean", F.transform("cells", _pgy_clean))
    return notes.select(
        "account_id",
        "note_id",
        *[fields[c].alias(c) for c in PGY_COLUMNS if c not in ("account_id", "note_id")],
        _pgy_audience().alias("audience"),
        _pgy_components().alias("components"),
        "cells",
        *extra,
    )


def file_status(sheet_rows: DataFrame, parsed: DataFrame, source: str) -> DataFrame:
    """Per landed file of ``source``: valid rows and ``ok`` / ``failed`` (no valid row)."""
    files = (
        sheet_rows.filter(F.col("source") == source).select("file_name", "uploaded_at").distinct()
    )
    # copies of a landed row count once
    valid = parsed.groupBy("file_name", "uploaded_at").agg(F.countDistinct("_version.row_number").alias("valid_rows"))
    return files.join(valid, ["file_name", "uploaded_at"], "left").select(
        "file_name",
        "uploaded_at",
        F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
        F.when(F.coalesce("valid_rows", F.lit(0)) > 0, "ok").otherwise("failed").alias("status"),
    )
