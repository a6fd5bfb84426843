"""Building blocks shared by the operators: filters, top-k, spines, numbering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

MONEY = "decimal(22,2)"

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_range(start: DateLike, end: DateLike) -> tuple[dt.date | None, dt.date | None]:
    s, e = as_date(start), as_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def in_range(c: Column | str, start: DateLike, end: DateLike) -> Column:
    """Inclusive range test on a date column; an open bound is not checked."""
    c = F.col(c) if isinstance(c, str) else c
    s, e = check_range(start, end)
    cond = F.lit(True)
    if s is not None:
        cond = cond & (c >= F.lit(s))
    if e is not None:
        cond = cond & (c <= F.lit(e))
    return cond


def filter_orders(
    orders: DataFrame, start: DateLike = None, end: DateLike = None, platform: str | None = None
) -> DataFrame:
    """Orders in an inclusive order_date range, optionally of one platform.

    Written as plain predicates so the scan receives them as pushed filters.
    """
    out = orders
    s, e = check_range(start, end)
    if s is not None or e is not None:
        out = out.filter(in_range("order_date", s, e))
    if platform is not None:
        out = out.filter(F.col("platform") == platform)
    return out


def money_sum(c: Column | str) -> Column:
    """Sum of a decimal money column, 0 instead of NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def mean_of_decimal(c: Column | str) -> Column:
    """Mean of non-null decimals as a double (sum as double over count)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("double")) / F.count(c)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k; the rank is then
    numbered over at most ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


#: Rows up to which a page is taken from one task's top rows.
TOP_K_ROWS = 100_000


def page(
    df: DataFrame, order: Sequence[Column], offset: int, limit: int, seq_name: str = "seq"
) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order``, numbered by position.

    Near the start, ``offset + limit`` rows leave the distributed top-k.  For a
    deep page the rows are dealt by ranges of ``order``, and only the ranges
    that hold the page are sorted and numbered.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    if offset + limit > TOP_K_ROWS:
        numbered = global_row_number(df, order, seq_name, offset, offset + limit)
        return numbered.filter((F.col(seq_name) > offset) & (F.col(seq_name) <= offset + limit))
    numbered = top_k(df, order, offset + limit, seq_name)
    return numbered.filter(F.col(seq_name) > offset).withColumn(seq_name, F.col(seq_name).cast("bigint"))


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "seq", after: int = 0, until: int | None = None
) -> DataFrame:
    """Number every row 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned on the sort key, each range is numbered in
    its own task, and a prefix sum over the per-range counts (one row per
    partition) shifts the numbers.  ``order`` must be a total order for the
    numbering to be repeatable.  The ranges depend on a sample, so the ranged
    rows are written once and both the counts and the numbers come from them.
    Ranges without a number above ``after`` and up to ``until`` are left out.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if after or until is not None:
        offsets = offsets.filter((F.col("_base") + F.col("_n") > after) & (F.lit(until is None) | (F.col("_base") < until)))
    within = Window.partitionBy("_part").orderBy(*order)
    # one row per shuffle partition: a bounded broadcast
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_base") + F.row_number().over(within)).cast("bigint"))
        .drop("_part", "_n", "_base")
    )


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The row becomes one struct-valued scalar subquery: Spark computes it
    once, reuses it wherever it is referenced, and uses its fields as
    constants, so no join of any kind is planned.
    """
    row = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.withColumns({c: row[c] for c in one_row.columns})


def spine(spark: SparkSession, column: str, values: Sequence[object], dtype: str = "string") -> DataFrame:
    """A small fixed list of labels, used to zero-fill grouped results."""
    return spark.createDataFrame([(v,) for v in values], f"{column} {dtype}")
