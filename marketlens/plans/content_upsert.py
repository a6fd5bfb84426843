"""Current-state content tables: XHS posts, Zhihu posts and influencer notes.

An upload inserts new keys and overwrites matched ones field by field, even
with NULL; ``created_at`` keeps the first upload that wrote the key and
``updated_at`` follows the last.  Keys absent from a new file are kept.

Expressed as union-and-reduce: per key, ``max_by`` picks the latest row by
(uploaded_at, file_name, row_number).  The reduction is partial on the map
side, so repeated keys and re-uploaded files shrink before the shuffle, and
running it again over the same input yields the same table.  Stored tables lie
in hash buckets, and an upload rewrites only those of its own posts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import buckets, store
from marketlens.sources import sheets

XHS_KEY = ("account_id", "title", "publish_date")
ZHIHU_KEY = ("content_type", "title", "publish_date")
PGY_KEY = ("account_id", "note_id")

XHS_COLUMNS = (
    "account_id",
    "title",
    "publish_date",
    "genre",
    "impressions",
    "views",
    "cover_click_rate",
    "likes",
    "comments",
    "collects",
    "new_followers",
    "shares",
    "avg_watch_time",
    "danmu",
)
ZHIHU_COLUMNS = (
    "content_type",
    "title",
    "publish_date",
    "url",
    "reads",
    "plays",
    "likes",
    "favorites",
    "comments",
    "collects",
    "shares",
)
PGY_COLUMNS = ("account_id", "note_id", "cells")


def upsert_current(
    incoming: DataFrame, key: tuple[str, ...], columns: tuple[str, ...], existing: DataFrame | None = None, origin: bool = False
) -> DataFrame:
    """Latest row per key wins every field; created/updated times follow the uploads.

    ``incoming`` rows carry ``uploaded_at`` and ``_version``; ``existing`` is
    a previous result of this function (it keeps ``_version``).  With
    ``origin``, ``_origin`` names the earliest file that holds the key.
    """
    values = [c for c in columns if c not in key]
    file = [F.struct("uploaded_at", "file_name").alias("_origin")] if origin else []
    fresh = incoming.select(
        *key,
        *values,
        F.col("uploaded_at").alias("created_at"),
        F.col("uploaded_at").alias("updated_at"),
        "_version",
        *file,
    )
    rows = fresh if existing is None else existing.select(*fresh.columns).unionByName(fresh)
    best = F.max_by(F.struct(*values, "updated_at", "_version"), "_version").alias("w")
    return (
        rows.groupBy(*key)
        .agg(best, F.min("created_at").alias("created_at"), *[F.min("_origin").alias("_origin") for _ in file])
        .select(*key, *[f"w.{c}" for c in values], "created_at", "w.updated_at", "w._version", *["_origin" for _ in file])
    )


def xhs_posts(sheet_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return upsert_current(sheets.parse_xhs(sheet_rows), XHS_KEY, XHS_COLUMNS, existing)


def zhihu_posts(sheet_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return upsert_current(sheets.parse_zhihu(sheet_rows), ZHIHU_KEY, ZHIHU_COLUMNS, existing)


def pgy_note_rows(sheet_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stored form of the notes table: the winning raw row of each note."""
    return upsert_current(sheets.pgy_rows(sheet_rows), PGY_KEY, PGY_COLUMNS, existing)


def pgy_notes(sheet_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Current influencer notes with typed fields, audience and components."""
    return sheets.pgy_fields(pgy_note_rows(sheet_rows, existing))


@dataclass(frozen=True)
class SheetTable:
    """The current table of one source: its name, key and columns, the rows that count as valid, and derived fields."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    columns: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def combine(self, incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
        return self.derive(upsert_current(incoming, self.key, self.columns, existing, origin=True))


SHEET_TABLES = {
    "xhs": SheetTable("xhs_posts", sheets.parse_xhs, XHS_KEY, XHS_COLUMNS),
    "zhihu": SheetTable("zhihu_posts", sheets.parse_zhihu, ZHIHU_KEY, ZHIHU_COLUMNS),
    "pgy": SheetTable("pgy_notes", sheets.pgy_rows, PGY_KEY, PGY_COLUMNS, sheets.pgy_fields),
}


def ingest_source(spark: SparkSession, sheet_rows: DataFrame, source: str, root: str, version: int) -> None:
    """Upsert newly landed sheets of one source into its current table as ``version``.

    ``<table>_files`` gets a row for each file with its valid rows and distinct
    posts; a file without a valid row is marked failed there and changes
    nothing.  Rows may carry the ``error`` of a file that could not be decoded.
    Running a version again gives the same tables.
    """
    table = SHEET_TABLES[source]
    parsed = table.parse(sheet_rows)
    posts = parsed.groupBy("file_name", "uploaded_at").agg(F.countDistinct(F.struct(*table.key)).alias("posts"))
    status = sheets.file_status(sheet_rows, parsed, source).join(posts, ["file_name", "uploaded_at"], "left")
    damaged = sheet_rows.where("error IS NOT NULL") if "error" in sheet_rows.columns else sheet_rows.limit(0)
    damaged = damaged.select("file_name", "uploaded_at", F.lit("unreadable").alias("error")).distinct()
    empty = F.when(F.col("valid_rows") == 0, F.coalesce("error", F.lit("no_valid_rows")))
    status = status.join(damaged, ["file_name", "uploaded_at"], "left").withColumn("error", empty)
    store.write_version(status.fillna(0, ["posts"]), f"{root}/{table.name}_files", version)
    buckets.merge(spark, f"{root}/{table.name}", version, parsed, table.key, table.combine)


def ingest_sheets(spark: SparkSession, sheet_rows: DataFrame, root: str, version: int) -> None:
    """Upsert newly landed sheets of every source; rows of other sources are ignored."""
    for source in SHEET_TABLES:
        ingest_source(spark, sheet_rows, source, root, version)


def current_posts(spark: SparkSession, root: str, source: str) -> DataFrame | None:
    """The current table of a source below ``root``, or None before its first upload."""
    found = buckets.read(spark, f"{root}/{SHEET_TABLES[source].name}")
    return None if found is None else found.drop("_version", "_origin")


def all_posts(spark: SparkSession, root: str) -> DataFrame | None:
    """Current posts of all sources in one shape, with the name of the file that last wrote each.

    ``owner`` is the account, for Zhihu the content type; ``post`` is the title,
    for influencer notes the note id.
    """
    found = None
    for source, (owner, post, reads) in {"xhs": ("account_id", "title", "views"), "zhihu": ("content_type", "title", "reads"), "pgy": ("account_id", "note_id", "reads")}.items():
        rows = buckets.read(spark, f"{root}/{SHEET_TABLES[source].name}")
        if rows is None:
            continue
        rows = rows.select(
            F.lit(source).alias("source"),
            F.col(owner).cast("string").alias("owner"),
            F.col(post).alias("post"),
            "publish_date",
            F.col("_version.file_name").alias("file_name"),
            F.col(reads).alias("reads"),
            "likes",
            "comments",
            "collects",
            "shares",
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def sheet_ledger(spark: SparkSession, root: str, errors: bool = False) -> DataFrame | None:
    """One row per landed file of any source: status, valid rows, and the posts that it brought or updated.

    A post is new in the earliest file, by upload time and name, that holds it.
    As that is read from the current tables, files may arrive in any order and
    in any batches.  A file that landed twice has one row.  With ``errors``,
    failed files say why: ``unreadable`` or ``no_valid_rows``.
    """
    found = None
    for source, table in SHEET_TABLES.items():
        versions = store.versions(spark, f"{root}/{table.name}_files")
        if not versions:
            continue
        files = spark.read.parquet(*[store.version_path(f"{root}/{table.name}_files", version) for version in versions])
        files = files.groupBy("file_name", "uploaded_at").agg(*[F.max(name).alias(name) for name in ("valid_rows", "posts", "error")])
        brought = buckets.read(spark, f"{root}/{table.name}").groupBy("_origin.file_name", "_origin.uploaded_at").agg(F.count("*").alias("new_posts"))
        new = F.coalesce("new_posts", F.lit(0))
        rows = files.join(brought, ["file_name", "uploaded_at"], "left").select(
            "file_name",
            "uploaded_at",
            F.lit(source).alias("source"),
            F.when(F.col("valid_rows") > 0, "completed").otherwise("failed").alias("status"),
            "valid_rows",
            new.alias("new_posts"),
            (F.col("posts") - new).alias("updated_posts"),
            *(["error"] if errors else []),
        )
        found = rows if found is None else found.unionByName(rows)
    return found
