"""Sliding-window counts: boundaries, laws, SQL agreement and time zones."""

from __future__ import annotations

import datetime as dt

import pytest

import brute_force as bf
from helpers import bag, duck, feed_rows, rows_of
from pulseboard.operators import windows
from pulseboard.plans import batch_jobs as jobs
from pulseboard.schemas import TABLE_SCHEMAS
from pulseboard.sources.store import read_table


def t(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def edge_commits(spark):
    # Commits made up for the test around window boundaries.
    rows = [
        ("Team1", "u1", None, t("2024-01-01T00:00:29.999999")),
        ("Team1", "u1", None, t("2024-01-01T00:00:30")),
        ("Team1", "u1", None, t("2024-01-01T00:00:30")),
        (None, "u2", None, t("2024-01-01T00:00:30")),
        ("Team2", "u3", None, None),
        ("7", "u4", None, t("2024-01-01T00:00:30")),
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["commits"])


def test_commit_windows_at_boundaries(edge_commits):
    got = {(r.window_start.second, r.team_id): r["count"] for r in windows.sliding_commits(edge_commits).collect()}
    assert {k: v for k, v in got.items() if k[1] == "Team1"} == {
        (0, "Team1"): 1, (10, "Team1"): 3, (20, "Team1"): 3, (30, "Team1"): 2,
    }
    assert {k for k in got if k[1] is None} == {(10, None), (20, None), (30, None)}
    assert len(got) == 10 and sum(got.values()) == 15
    assert all(r.event_type == "commit" for r in windows.sliding_commits(edge_commits).collect())


WINDOW_QUERIES = [
    ("stored_sliding_commits", jobs.stored_sliding_commits_job, windows.STORED_SLIDING_COMMITS_SQL, "commits", 3),
    ("stored_sliding_submissions", jobs.stored_sliding_submissions_job,
     windows.STORED_SLIDING_SUBMISSIONS_SQL, "submissions", 2),
    ("stored_sliding_sentiment", jobs.stored_sliding_sentiment_job,
     windows.STORED_SLIDING_SENTIMENT_SQL, "messages", 2),
]


@pytest.mark.parametrize("name,job,sql,table,per_row", WINDOW_QUERIES, ids=[q[0] for q in WINDOW_QUERIES])
def test_stored_windows_match_sql_and_law(spark, table_dirs, name, job, sql, table, per_row):
    for folder in table_dirs:
        got = rows_of(job(spark, folder))
        assert bag(got) == bag(duck(sql, folder))
        timed = read_table(spark, folder, table).where("timestamp IS NOT NULL").count()
        assert sum(r[-2] for r in got) == per_row * timed


def test_windows_do_not_depend_on_session_zone(spark, sf001):
    """The event spans a daylight-saving change in US zones."""
    utc = bag(jobs.tagged_window_union_job(spark, sf001).collect())
    hourly_utc = bag(jobs.hourly_activity_trend_job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert bag(jobs.tagged_window_union_job(spark, sf001).collect()) == utc
        assert bag(jobs.hourly_activity_trend_job(spark, sf001).collect()) == hourly_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hourly_trend_matches_sql(spark, table_dirs):
    for folder in table_dirs:
        got = rows_of(jobs.hourly_activity_trend_job(spark, folder))
        assert bag(got) == bag(duck(windows.HOURLY_ACTIVITY_TREND_SQL, folder))


def test_tagged_union_keeps_tags_apart(spark, sf001):
    union = rows_of(jobs.tagged_window_union_job(spark, sf001))
    parts = [
        rows_of(jobs.stored_sliding_commits_job(spark, sf001)),
        rows_of(jobs.stored_sliding_submissions_job(spark, sf001)),
        rows_of(jobs.stored_sliding_sentiment_job(spark, sf001)),
    ]
    assert len(union) == sum(len(p) for p in parts)
    keys = [(r[0], r[1], r[3], r[4]) for r in union]
    assert len(set(keys)) == len(keys)


def test_feed_windows_match_plain_python(spark, sf001):
    from pulseboard.sources.feed import read_feed
    from pulseboard.streaming.live import window_count_stream

    rows = feed_rows(sf001)
    feed = read_feed(spark, f"{sf001}/activity_feed.parquet")
    dc = bf.decoded(rows, "commits")
    want = [(*k, n, "commit") for k, n in bf.window_counts([(r[-1], r[2]) for r in dc], 30, 10).items()]
    assert bag(window_count_stream(feed, windows.COMMIT_WINDOWS).collect()) == bag(want)


def test_snapshot_limit_orders_by_window_then_team(spark, edge_commits):
    snap = windows.sliding_commits(edge_commits)
    got = rows_of(windows.snapshot_limit(snap, 4))
    assert [r[0] for r in got] == [1, 2, 3, 4]
    assert [(r[1].second, r[3]) for r in got] == [(0, "Team1"), (10, None), (10, "7"), (10, "Team1")]


def test_tagged_union_matches_sql(spark, table_dirs):
    for folder in table_dirs:
        got = rows_of(jobs.tagged_window_union_job(spark, folder))
        assert bag(got) == bag(duck(windows.TAGGED_WINDOW_UNION_SQL, folder))


def test_tag_event_type_adds_a_constant(spark, edge_commits):
    tagged = windows.tag_event_type(edge_commits.select("team_id"), "commit")
    assert {r.event_type for r in tagged.collect()} == {"commit"}
