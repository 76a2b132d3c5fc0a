"""Grouped counts over the stored tables: values, NULL keys and order."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import bag, duck, plan_text, rows_of
from pulseboard.operators import counts
from pulseboard.plans import batch_jobs as jobs
from pulseboard.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 6, 10, 0, 0)


@pytest.fixture(scope="module")
def commits(spark):
    # Rows made up for the test, with the kinds of key variants the store holds.
    rows = [
        ("team-1", "team-1.m1", "a", T0),
        ("team-1", "team-1.m1", "a", T0),  # stored twice: counts twice
        ("team-1", "team-1.m2", None, None),
        ("TEAM-1", "TEAM-1.M1", "b", T0),
        (" team-1", "team-1.m1", "c", T0),
        ("7", None, "d", T0),
        (None, "team-2.m1", "e", T0),
        ("", "", "f", T0),
        ("team-2", "team-2.m1", "g", T0),
        ("team-2", "team-2.m1", "g", T0),
        ("team-2", None, "h", None),
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["commits"])


def test_commits_per_team_order_and_null_group(commits):
    got = rows_of(counts.commits_per_team(commits))
    assert got == [
        ("team-1", 3), ("team-2", 3), (None, 1), ("", 1), (" team-1", 1), ("7", 1), ("TEAM-1", 1)
    ]
    assert sum(n for _, n in got) == commits.count()


def test_summary_commits_leaves_out_null_team(commits):
    got = rows_of(counts.summary_commits(commits))
    assert got == [("", 1), (" team-1", 1), ("7", 1), ("TEAM-1", 1), ("team-1", 3), ("team-2", 3)]


def test_top_contributors_and_summary(commits):
    top = rows_of(counts.top_contributors(commits))
    assert top[0] == ("team-1.m1", 3)
    assert top[1] == ("team-2.m1", 3)
    assert top[2] == (None, 2)
    summary = rows_of(counts.summary_contributors(commits))
    assert summary == [r for r in top if r[0] is not None]


def test_top_k_ranks_and_cuts_ties_by_key(commits):
    got = rows_of(counts.top_k_contributors(commits, k=3))
    assert got == [(1, "team-1.m1", 3), (2, "team-2.m1", 3), (3, None, 2)]
    assert rows_of(counts.top_k_contributors(commits, k=0)) == []
    everything = rows_of(counts.top_k_contributors(commits, k=100))
    assert [r[0] for r in everything] == list(range(1, len(everything) + 1))


STORE_QUERIES = [
    ("commits_per_team", jobs.commits_per_team_job, counts.COMMITS_PER_TEAM_SQL),
    ("top_contributors", jobs.top_contributors_job, counts.TOP_CONTRIBUTORS_SQL),
    ("submissions_per_team", jobs.submissions_per_team_job, counts.SUBMISSIONS_PER_TEAM_SQL),
    ("sentiment_per_team", jobs.sentiment_per_team_job, counts.SENTIMENT_PER_TEAM_SQL),
    ("submission_status_per_team", jobs.submission_status_per_team_job,
     counts.SUBMISSION_STATUS_PER_TEAM_SQL),
    ("top_k_contributors", jobs.top_k_contributors_job, counts.TOP_K_CONTRIBUTORS_SQL),
    ("summary_commits", jobs.summary_commits_job, counts.SUMMARY_COMMITS_SQL),
    ("summary_submissions", jobs.summary_submissions_job, counts.SUMMARY_SUBMISSIONS_SQL),
    ("summary_sentiment", jobs.summary_sentiment_job, counts.SUMMARY_SENTIMENT_SQL),
    ("summary_contributors", jobs.summary_contributors_job, counts.SUMMARY_CONTRIBUTORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", STORE_QUERIES, ids=[q[0] for q in STORE_QUERIES])
def test_store_metric_matches_sql_in_value_and_order(spark, table_dirs, name, job, sql):
    for folder in table_dirs:
        got = rows_of(job(spark, folder))
        want = duck(sql, folder)
        assert got == want, f"{name} differs over {folder}"


def test_counts_sum_to_table_rows(spark, sf001):
    from pulseboard.sources.store import read_table

    for table, job, col in [
        ("commits", jobs.commits_per_team_job, "total_commits"),
        ("submissions", jobs.submissions_per_team_job, "submission_count"),
        ("messages", jobs.sentiment_per_team_job, "count"),
    ]:
        total = sum(r[col] for r in job(spark, sf001).collect())
        assert total == read_table(spark, sf001, table).count()


def test_store_metric_plans_read_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.commits_per_team_job(spark, sf001))
    assert "ReadSchema: struct<team_id:string>" in plan


def test_summaries_bag_equals_sql(spark, sf001):
    from pulseboard.plans.reports import DASHBOARD_SUMMARIES_SQL

    got = rows_of(jobs.dashboard_summaries_job(spark, sf001))
    assert got == duck(DASHBOARD_SUMMARIES_SQL, sf001)
    assert bag(got)


def test_counts_pre_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.commits_per_team_job(spark, sf001))
    partial = plan.index("partial_count")
    assert partial < plan.rindex("Exchange")
    assert "Functions [1]: [partial_count(1)]" in plan
