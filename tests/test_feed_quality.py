"""Feed health reports against plain-Python statements of their rules."""

from __future__ import annotations

import collections

import pytest

import brute_force as bf
from helpers import bag, duck, feed_rows, rows_of
from pulseboard.operators import feed_quality
from pulseboard.plans import batch_jobs as jobs
from pulseboard.sources.feed import read_feed


def test_lateness_and_out_of_order(spark, table_dirs):
    for folder in table_dirs:
        rows = feed_rows(folder)
        assert bag(jobs.feed_lateness_profile_job(spark, folder).collect()) == bag(bf.lateness(rows))
        assert bag(jobs.out_of_order_records_job(spark, folder).collect()) == bag(bf.out_of_order(rows))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_out_of_order_blocks_do_not_change_the_answer(spark, sf001, block):
    feed = read_feed(spark, f"{sf001}/activity_feed.parquet")
    got = bag(feed_quality.out_of_order_records(feed, block_size=block).collect())
    assert got == bag(bf.out_of_order(feed_rows(sf001)))


def test_out_of_order_records_never_rise_with_threshold(spark, sf001):
    per_topic = collections.defaultdict(list)
    for r in rows_of(jobs.out_of_order_records_job(spark, sf001)):
        per_topic[r[0]].append(r[2])
    for counts in per_topic.values():
        assert counts == sorted(counts, reverse=True)


def test_redelivery_matches_sql(spark, table_dirs):
    for folder in table_dirs:
        got = rows_of(jobs.redelivery_report_job(spark, folder))
        assert got == duck(feed_quality.REDELIVERY_REPORT_SQL, folder)
        assert all(r[1] >= r[2] >= r[3] for r in got)


def test_reject_counts_sum_to_quarantine(spark, sf001):
    rows = feed_rows(sf001)
    q = bf.quarantine(rows)
    want = collections.Counter((x[0], x[3]) for x in q)
    got = {(r.topic, r.reason): r.records for r in jobs.reject_reason_counts_job(spark, sf001).collect()}
    assert got == dict(want)


def test_feed_counts_match_plain_python(spark, table_dirs):
    for folder in table_dirs:
        rows = feed_rows(folder)
        dc = bf.decoded(rows, "commits")
        dm = bf.decoded(rows, "messages")
        ds = bf.decoded(rows, "submissions", alias=True)
        assert rows_of(jobs.feed_commits_per_team_job(spark, folder)) == sorted(
            collections.Counter(r[2] for r in dc).items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or "")
        )
        assert bag(jobs.feed_top_contributors_job(spark, folder).collect()) == bag(
            collections.Counter(r[3] for r in dc).items())
        assert bag(jobs.feed_submissions_per_team_job(spark, folder).collect()) == bag(
            collections.Counter(r[2] for r in ds).items())
        assert bag(jobs.feed_sentiment_per_team_job(spark, folder).collect()) == bag(
            (*k, n) for k, n in collections.Counter((r[2], r[5]) for r in dm).items())
        groups = collections.defaultdict(list)
        for r in ds:
            groups[(r[3], r[4])].append(r[2])
        assert bag(jobs.submissions_per_challenge_job(spark, folder).collect()) == bag(
            (*k, len(v), len({x for x in v if x is not None})) for k, v in groups.items())


def test_feed_store_drift_matches_plain_python(spark, table_dirs):
    from pulseboard.sources.store import read_table

    for folder in table_dirs:
        rows = feed_rows(folder)
        want = collections.Counter()
        for table, kind in (("commits", "commit"), ("messages", "message"), ("submissions", "submission")):
            for r in read_table(spark, folder, table).select("team_id").collect():
                want[(kind, r.team_id, "s")] += 1
            for r in bf.decoded(rows, table):
                want[(kind, r[2], "f")] += 1
        keys = {(k, t) for k, t, _ in want}
        expected = [(k, t, want[(k, t, "s")], want[(k, t, "f")], want[(k, t, "s")] - want[(k, t, "f")])
                    for k, t in keys]
        assert bag(jobs.feed_store_drift_job(spark, folder).collect()) == bag(expected)
