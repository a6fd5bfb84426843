"""Read-only ad-hoc SQL over the engine's tables.

A query is parsed by Spark's own parser before anything runs; only plans
made of relational query nodes pass, so INSERT, CREATE, SET, CACHE and any
other command is refused (also when hidden behind WITH).  The result gets
an outer row limit, a query asking for more rows is refused, and one that
takes too long is cancelled; :func:`run_logged` also logs it.  This
prevents accidents; it is not a security sandbox.  The parser check uses
the classic (non-Connect) session.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

DEFAULT_LIMIT = 5000
DEFAULT_TIMEOUT_S = 10.0
LOG_SCHEMA = "started_at timestamp_ntz, sql string, row_count bigint, error string"

# Logical plan nodes a read-only query may contain.
QUERY_NODES = frozenset(
    {
        "Aggregate",
        "CTERelationDef",
        "CTERelationRef",
        "Deduplicate",
        "Distinct",
        "Except",
        "Expand",
        "Filter",
        "Generate",
        "GlobalLimit",
        "Intersect",
        "Join",
        "LateralJoin",
        "LocalLimit",
        "LocalRelation",
        "Offset",
        "OneRowRelation",
        "Pivot",
        "Project",
        "Range",
        "RepartitionByExpression",
        "Sample",
        "Sort",
        "SubqueryAlias",
        "Tail",
        "Union",
        "UnresolvedHaving",
        "UnresolvedHint",
        "UnresolvedInlineTable",
        "UnresolvedRelation",
        "UnresolvedSubqueryColumnAliases",
        "UnresolvedTableValuedFunction",
        "UnresolvedWith",
        "Unpivot",
        "Window",
        "WithCTE",
        "WithWindowDefinition",
    }
)


class ReadOnlyViolation(ValueError):
    """The SQL text is not a single read-only query."""


def _node_names(plan) -> list[str]:
    names = [plan.getClass().getSimpleName()]
    children = plan.children()
    for i in range(children.size()):
        names.extend(_node_names(children.apply(i)))
    inner = getattr(plan, "cteRelations", None)
    if inner is not None and plan.getClass().getSimpleName() == "UnresolvedWith":
        relations = plan.cteRelations()
        for i in range(relations.size()):
            names.extend(_node_names(relations.apply(i)._2()))
    return names


def check_read_only(spark: SparkSession, query: str, max_rows: int = DEFAULT_LIMIT) -> None:
    """Raise :class:`ReadOnlyViolation` unless ``query`` is one read-only SELECT/WITH."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        plan = parser.parsePlan(query)
    except Exception as exc:
        raise ReadOnlyViolation(f"not a valid query: {exc}") from exc
    bad = sorted({n for n in _node_names(plan) if n not in QUERY_NODES})
    if bad:
        raise ReadOnlyViolation(f"only read-only queries are allowed; found {', '.join(bad)}")
    limit = plan.maxRows()
    if limit.isDefined() and int(limit.get()) > max_rows:
        raise ReadOnlyViolation(f"LIMIT {int(limit.get())} exceeds the maximum of {max_rows} rows")


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame] | None = None,
    max_rows: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Check and plan one read-only query; at most ``max_rows`` rows come back."""
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    if tables:
        register_views(spark, tables)
    check_read_only(spark, query, max_rows)
    return spark.sql(query).limit(max_rows)


class QueryTimeout(TimeoutError):
    """A query was cancelled because it took too long."""


def collect_with_timeout(df: DataFrame, seconds: float = DEFAULT_TIMEOUT_S) -> list[Row]:
    """Collect a bounded result, or cancel its jobs after ``seconds`` and raise :class:`QueryTimeout`."""
    sc = df.sparkSession.sparkContext
    tag = f"sql-{uuid.uuid4().hex}"
    late = threading.Event()

    def cancel() -> None:
        late.set()
        sc.cancelJobsWithTag(tag)

    # jobs started by this thread carry the tag
    sc.addJobTag(tag)
    timer = threading.Timer(seconds, cancel)
    timer.start()
    try:
        return df.collect()
    except Exception as exc:
        if late.is_set():
            raise QueryTimeout(f"the query took more than {seconds:g} seconds") from exc
        raise
    finally:
        timer.cancel()
        sc.removeJobTag(tag)


def run_logged(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    log: str,
    max_rows: int = DEFAULT_LIMIT,
    seconds: float = DEFAULT_TIMEOUT_S,
) -> DataFrame:
    """Run one read-only query once, within its time, and append what became of it to the table at ``log``.

    The log gets the text of every query, with the rows it returned or the kind
    of error that ended it: refused, too slow or failed queries are logged too.
    """
    started = dt.datetime.now()
    rows, error = None, None
    try:
        result = run_sql(spark, query, tables, max_rows)
        rows = collect_with_timeout(result, seconds)
        return spark.createDataFrame(rows, result.schema)
    except Exception as exc:
        error = type(exc).__name__
        raise
    finally:
        entry = (started, query, None if rows is None else len(rows), error)
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
