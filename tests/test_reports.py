"""Batch report, dashboard snapshot, scoreboard and SQL over views."""

from __future__ import annotations

import datetime as dt

from helpers import duck, rows_of
from pulseboard.operators import team
from pulseboard.plans import batch_jobs as jobs
from pulseboard.plans.reports import BATCH_TEAM_REPORT_SQL, DashboardSnapshot
from pulseboard.schemas import TABLE_SCHEMAS


def test_batch_report_matches_sql_in_order(spark, table_dirs):
    for folder in table_dirs:
        assert rows_of(jobs.batch_team_report_job(spark, folder)) == duck(BATCH_TEAM_REPORT_SQL, folder)


def test_scoreboard_matches_sql(spark, table_dirs):
    for folder in table_dirs:
        assert rows_of(jobs.team_scoreboard_job(spark, folder)) == duck(team.TEAM_SCOREBOARD_SQL, folder)


def test_dashboard_copy_changes_only_on_refresh(spark):
    t0 = dt.datetime(2026, 3, 6, 10)
    state = {"n": 1}

    def load():
        # Tables made up for the test; `state` controls how many commits load.
        commits = spark.createDataFrame([("t1", "m1", "x", t0)] * state["n"], TABLE_SCHEMAS["commits"])
        return {
            "commits": commits,
            "messages": spark.createDataFrame([("t1", "m1", "hi", "positive", t0)], TABLE_SCHEMAS["messages"]),
            "submissions": spark.createDataFrame([("t1", None, "failed", t0)], TABLE_SCHEMAS["submissions"]),
        }

    snap = DashboardSnapshot(spark, load)
    first = rows_of(snap.summaries())
    state["n"] = 5
    assert rows_of(snap.summaries()) == first
    snap.refresh()
    after = {r[0]: r[4] for r in snap.summaries().collect()}
    assert after["summary_commits"] == 5 and after["summary_contributors"] == 5
    assert ("summary_sentiment", "t1", None, "positive", 1) in rows_of(snap.summaries())


def test_sql_over_views(spark, sf001):
    got = rows_of(jobs.sql_over_views_job(spark, sf001, "SELECT count(*) FROM commits JOIN "
                                          "(SELECT DISTINCT team_id FROM submissions) s USING (team_id)"))
    want = duck("SELECT count(*) FROM commits JOIN (SELECT DISTINCT team_id FROM submissions) s "
                "USING (team_id)", sf001)
    assert got == want


def test_member_activity_matches_sql(spark, table_dirs):
    for folder in table_dirs:
        assert rows_of(jobs.member_activity_job(spark, folder)) == duck(team.MEMBER_ACTIVITY_SQL, folder)


def test_team_peak_windows_matches_sql(spark, table_dirs):
    from pulseboard.operators import windows

    for folder in table_dirs:
        assert rows_of(jobs.team_peak_windows_job(spark, folder)) == duck(windows.TEAM_PEAK_WINDOWS_SQL, folder)
