"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: ANSI semantics stay on (the jobs use try_*
# functions), adaptive execution re-plans joins and skewed partitions at
# run time, and times are naive wall-clock values.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that every executor can reach.
    Where a session names none, a folder in its warehouse is set for it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root
