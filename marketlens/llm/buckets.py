"""Comparing the members of hash buckets in groups of bounded size, whatever the largest bucket holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of one bucket that are compared in one task; larger buckets are dealt to several.
BLOCK_ROWS = 4096
#: Rows that a group of buckets holds on average.
GROUP_ROWS = 4000
#: Columns that name a group.
GROUP = ("slot", "low", "high")


def deal(members: DataFrame) -> DataFrame:
    """Add the columns of ``GROUP`` and ``part`` to rows (node, band, key, members).

    Rows of one bucket are dealt into parts by their node, and every two parts
    meet in one group, as each part does with itself.
    """
    groups = members.count() // GROUP_ROWS + 1
    parts = members.withColumn("parts", F.ceil(F.col("members") / BLOCK_ROWS).cast("int")).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    slot = F.pmod(F.xxhash64("band", "key"), F.lit(groups)).alias("slot")
    return met.select(*members.columns, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), slot)


def buckets(band: np.ndarray, key: np.ndarray, node: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of each bucket of a group that has several, in ascending order of nodes."""
    order = np.lexsort((node, key, band))
    bounds = np.flatnonzero((np.diff(band[order]) != 0) | (np.diff(key[order]) != 0)) + 1
    return (rows for rows in np.split(order, bounds) if len(rows) > 1)
