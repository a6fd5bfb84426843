"""Operational reports: user actions, pipeline runs and pipeline freshness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import contains_ci
from marketlens.operators.common import top_k

PIPELINES = ("wechat_sync", "xhs_collector", "zhihu_collector", "pgy_collector")


def audit_log(
    operation_log: DataFrame,
    users: DataFrame,
    user_id: int | None = None,
    email: str | None = None,
    action: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Newest user actions with the user's email; actions of unknown users drop out."""
    logs = operation_log
    if user_id is not None:
        logs = logs.filter(F.col("user_id") == user_id)
    if action is not None:
        logs = logs.filter(F.col("action") == action)
    people = users.select("user_id", "email")
    if email:
        people = people.filter(contains_ci("email", email))
    joined = logs.join(people, "user_id")
    ranked = top_k(joined, [F.col("ts").desc(), F.col("log_id").desc()], limit, "seq")
    return ranked.select(F.col("seq").cast("int"), "log_id", "ts", "user_id", "email", "action", "detail")


def run_history(runs: DataFrame, accounts: DataFrame, limit: int = 50) -> DataFrame:
    """Newest pipeline runs with account names; runs of deleted accounts keep a NULL name."""
    names = accounts.select("account_id", F.col("name").alias("account_name"))
    joined = runs.join(F.broadcast(names), "account_id", "left")
    ranked = top_k(joined, [F.col("started_at").desc(), F.col("run_id").desc()], limit, "seq")
    return ranked.select(
        F.col("seq").cast("int"),
        "run_id",
        "pipeline",
        "account_id",
        "account_name",
        "started_at",
        "finished_at",
        "status",
        "rows_upserted",
    )


def collector_freshness(
    runs: DataFrame,
    as_of: dt.datetime,
    stale_hours: float = 30,
    pipelines: Sequence[str] = PIPELINES,
) -> DataFrame:
    """Per pipeline: hours since its latest run start at ``as_of`` and its state.

    Any status counts; the WeChat sync counts only runs started through the
    API.  The time is an argument: no clock is read.
    """
    spark = runs.sparkSession
    # a wall-clock literal: no session or machine time zone takes part
    at = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    counted = runs.filter(
        (F.col("started_at") <= at) & ((F.col("pipeline") != "wechat_sync") | (F.col("source") == "api"))
    )
    latest = counted.groupBy("pipeline").agg(F.max("started_at").alias("last_started"))
    names = spark.createDataFrame([(p,) for p in pipelines], "pipeline string")
    joined = names.join(F.broadcast(latest), "pipeline", "left")
    age = F.timestamp_diff("MICROSECOND", F.col("last_started"), at) / F.lit(3_600_000_000.0)
    state = (
        F.when(F.col("last_started").isNull(), "never_ran")
        .when(F.col("age_hours") > stale_hours, "stale")
        .otherwise("ok")
    )
    return joined.withColumn("age_hours", age).select("pipeline", "last_started", "age_hours", state.alias("state"))
