"""Reading the stored tables.

Every table is one Parquet dataset below a base folder.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Stored tables the jobs read, by name.
TABLES = (
    "export_lines",
    "shop_orders",
    "wechat_payloads",
    "sheet_rows",
    "article_traffic",
    "media_accounts",
    "pipeline_runs",
    "app_users",
    "operation_log",
    "topic_keywords",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
