"""Versioned Parquet tables for merged state.

Parquet has no MERGE, so a merged table is written whole as a new version
folder ``<root>/v=<n>`` and readers take the newest version that finished
(Spark writes ``_SUCCESS`` last).  A version is never written over a path
being read, and rewriting version ``n`` from version ``n-1`` gives the same
bytes-for-rows result, which makes each step idempotent.

Paths go through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def versions(spark: SparkSession, root: str) -> list[int]:
    """Finished versions of the table at ``root``, oldest first."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                found.append(int(name[len(VERSION_PREFIX) :]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    found = versions(spark, root)
    return found[-1] if found else None


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version (older than ``before`` when given), or None."""
    found = [v for v in versions(spark, root) if before is None or v < before]
    if not found:
        return None
    return spark.read.parquet(version_path(root, found[-1]))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version``; rewriting the same version replaces it."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
