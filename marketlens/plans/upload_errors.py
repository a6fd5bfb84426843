"""Why uploads fail: orders whose shop is unknown, sheets without a valid row, and files that can't be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.content_upsert import SHEET_TABLES
from marketlens.sources import exports

#: Rows above the data of each source's sheets.
HEADER_ROWS = {"xhs": 2, "zhihu": 1, "pgy": 3}


def order_errors(lines: DataFrame) -> DataFrame:
    """Failed order files: file_name, uploaded_at, source (null), error, rows_held (null if unreadable)."""
    failed = exports.detect_platforms(lines).where("status = 'failed'")
    held = F.when(F.col("error") != "unreadable", F.col("line_count")).alias("rows_held")
    return failed.select("file_name", "uploaded_at", F.lit(None).cast("string").alias("source"), "error", held)


def sheet_errors(sheet_rows: DataFrame) -> DataFrame:
    """Failed content files, in the columns of :func:`order_errors`; rows of unknown sources are ignored.

    Copies of a row count once, and rows of headers not at all.
    """
    key = ["file_name", "uploaded_at"]
    damaged = F.max(F.col("error").isNotNull()) if "error" in sheet_rows.columns else F.lit(False)

    def failed(source: str) -> DataFrame:
        data = F.when(F.col("row_number") >= HEADER_ROWS[source], F.col("row_number"))
        held = sheet_rows.where(F.col("source") == source).groupBy(*key).agg(damaged.alias("damaged"), F.countDistinct(data).alias("held"))
        without = held.join(SHEET_TABLES[source].parse(sheet_rows).select(*key).distinct(), key, "left_anti")
        error = F.when(F.col("damaged"), "unreadable").otherwise("no_valid_rows").alias("error")
        return without.select(*key, F.lit(source).alias("source"), error, F.when(~F.col("damaged"), F.col("held")).alias("rows_held"))

    return reduce(DataFrame.unionByName, map(failed, SHEET_TABLES))
