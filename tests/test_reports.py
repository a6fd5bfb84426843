"""Operational reports: freshness states, run history names, audit filters."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import reports

RUNS = "run_id bigint, pipeline string, account_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string, rows_upserted bigint, source string"
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def test_freshness_states_at_the_threshold(spark):
    runs = spark.createDataFrame(
        [
            (1, "xhs_collector", 11, AS_OF - dt.timedelta(hours=30), None, "failed", 0, "collector"),
            (2, "zhihu_collector", None, AS_OF - dt.timedelta(hours=30, seconds=1), None, "success", 1, "collector"),
            (3, "wechat_sync", 1, AS_OF - dt.timedelta(hours=1), None, "success", 1, "manual"),
            (4, "wechat_sync", 1, AS_OF - dt.timedelta(hours=50), None, "success", 1, "api"),
            (5, "pgy_collector", 21, AS_OF + dt.timedelta(hours=1), None, "running", None, "collector"),
        ],
        RUNS,
    )
    got = {r["pipeline"]: (r["state"], r["age_hours"]) for r in reports.collector_freshness(runs, AS_OF).collect()}
    assert got["xhs_collector"] == ("ok", 30.0)
    assert got["zhihu_collector"][0] == "stale"
    assert got["wechat_sync"] == ("stale", 50.0)
    assert got["pgy_collector"] == ("never_ran", None)


def test_run_history_keeps_runs_of_deleted_accounts(spark):
    runs = spark.createDataFrame(
        [(1, "xhs_collector", 99, AS_OF, None, "success", 3, "collector"), (2, "xhs_collector", 11, AS_OF, None, "success", 3, "collector")],
        RUNS,
    )
    accounts = spark.createDataFrame([(11, "xhs", "a", "号", True)], "account_id bigint, platform string, app_id string, name string, enabled boolean")
    got = [(r["seq"], r["run_id"], r["account_name"]) for r in reports.run_history(runs, accounts).orderBy("seq").collect()]
    assert got == [(1, 2, "号"), (2, 1, None)]


def test_audit_log_filters_by_email_substring_and_drops_unknown_users(spark):
    logs = spark.createDataFrame(
        [(1, 1, "login", AS_OF, "{}"), (2, 2, "run_sql", AS_OF, None), (3, 99, "login", AS_OF, "{}")],
        "log_id bigint, user_id bigint, action string, ts timestamp_ntz, detail string",
    )
    users = spark.createDataFrame([(1, "Analyst.Wu@Example.com", "analyst"), (2, "ops@example.com", "operator")], "user_id bigint, email string, role string")
    assert [r["log_id"] for r in reports.audit_log(logs, users).collect()] == [2, 1]
    assert [r["log_id"] for r in reports.audit_log(logs, users, email="analyst.wu").collect()] == [1]
    assert [r["log_id"] for r in reports.audit_log(logs, users, action="run_sql").collect()] == [2]
