"""Counts by send time, the report's history, filled challenges and the work behind submissions."""

from __future__ import annotations

import collections
import datetime as dt

import brute_force as bf
from helpers import bag, duck, feed_rows, rows_of
from pulseboard.__main__ import main
from pulseboard.operators import history
from pulseboard.plans import batch_jobs, periodic, store_jobs
from pulseboard.schemas import FEED_SCHEMA
from pulseboard.session import run_folder
from pulseboard.sources.feed import read_feed
from pulseboard.sources.store import read_table

UTC = dt.timezone.utc


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-06T{text}")


def sent(record):
    time = record["timestamp"]
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def accepted(folder):
    """(topic, send time, event time, team, user, sentiment) of each accepted record."""
    for (topic, _, _), record in bf.records(feed_rows(folder)).items():
        reason, obj = bf.classify(record)
        if reason is None:
            member = bf.field(obj, "user_id") if topic != "submissions" else None
            label = bf.field(obj, "sentiment") if topic == "messages" else None
            yield topic, sent(record), bf.event_time(bf.field(obj, "timestamp"))[0], bf.field(obj, "team_id"), member, label


def test_counts_at_close(spark, table_dirs):
    kinds = {"commits": ("commit", 30, 10), "submissions": ("submission", 60, 30), "messages": ("message_sentiment", 60, 30)}
    for folder in table_dirs:
        times = collections.defaultdict(list)
        for topic, send, event, team, _, label in accepted(folder):
            kind, size, slide = kinds[topic]
            for start, end in bf.window_counts([(event,)], size, slide):
                times[kind, start, end, team, label].append(send)
        expected = [(*key, sum(t < key[2] for t in own), len(own), max(own)) for key, own in times.items()]
        assert bag(batch_jobs.live_counts_at_close_job(spark, folder).collect()) == bag(expected)


def expected_history(folder, hours):
    period, added = dt.timedelta(hours=hours), collections.Counter()
    for topic, send, _, team, user, label in accepted(folder):
        run = send - (send - bf.EPOCH) % period + period
        groups = {"commits": [("commits_per_team", team, None, None), ("top_contributors", None, user, None)],
                  "submissions": [("submissions_per_team", team, None, None)], "messages": [("sentiment_per_team", team, None, label)]}
        added.update((run, *group) for group in groups[topic])
    totals, rows = collections.Counter(), []
    for (run, *group), n in sorted(added.items(), key=lambda item: item[0][0]):
        totals[tuple(group)] += n
        rows.append((run, *group, n, totals[tuple(group)]))
    return bag(rows)


def test_report_history(spark, table_dirs):
    for folder in table_dirs:
        assert bag(periodic.periodic_team_report_job(spark, folder).collect()) == expected_history(folder, 6)


def test_runs_one_by_one_and_again(spark, sf0001):
    feed, folder = read_feed(spark, f"{sf0001}/activity_feed.parquet"), run_folder(spark, "history-test")
    times = sorted(sent(r).replace(tzinfo=UTC) for r in feed_rows(sf0001))
    assert periodic.read_history(spark, folder).count() == 0
    middle = times[len(times) // 2]
    for now in (times[0], middle, middle, times[len(times) // 3], times[-1] + dt.timedelta(hours=5)):
        periodic.extend_history(spark, feed, folder, now, 5)
    # A run that was cut short leaves a folder that no list names.
    periodic.read_history(spark, folder).write.parquet(f"{folder}/run-cut-short")
    assert bag(periodic.read_history(spark, folder).collect()) == expected_history(sf0001, 5)
    assert main(["report-history", "--feed", f"{sf0001}/activity_feed.parquet", "--history", f"{folder}/new", "--period-hours", "5"]) == 0
    assert bag(periodic.read_history(spark, f"{folder}/new").collect()) == expected_history(sf0001, 5)


def test_filled_challenges(spark, table_dirs):
    for folder in table_dirs:
        named = collections.defaultdict(set)
        for _, _, team, challenge, status, time in bf.decoded(feed_rows(folder), "submissions", alias=True):
            if None not in (team, challenge, status, time):
                named[team, status, time].add(challenge)
        expected = []
        for team, challenge, status, time in rows_of(read_table(spark, folder, "submissions")):
            found = named.get((team, status, time), ()) if challenge is None else ()
            expected.append((team, *found, status, time, True) if len(found) == 1 else (team, challenge, status, time, False))
        run = run_folder(spark, "fill-test")
        feed = read_feed(spark, f"{folder}/activity_feed.parquet")
        assert bag(store_jobs.repair_submissions(spark, feed, folder, run).collect()) == bag(expected)
        assert bag(rows_of(read_table(spark, run, "submissions"))) == bag(r[:4] for r in expected)
        assert store_jobs.repair_submissions(spark, feed, run, f"{run}-again").where("filled").count() == 0


def test_only_a_single_challenge_fills(spark):
    # Submissions made up for the test: one challenge under either name, two for the same event, and none.
    payloads = ['"team_id":"a","track":" X"', '"team_id":"a","challenge_id":" X"', '"team_id":"b","track":"x"', '"team_id":"b","track":"X"', '"team_id":"c"', '"track":"x"']
    feed = spark.createDataFrame([("submissions", 0, k, at("09:00:00"), 0, None, f'{{{p},"status":"s","timestamp":"2026-03-06T10:00:00.000001"}}'.encode())
                                  for k, p in enumerate(payloads)], FEED_SCHEMA)
    time = at("10:00:00.000001")
    stored = [("a", None, "s", time), ("a", None, "s", time), ("a", "own", "s", time), ("a", None, "s", at("10:00:00")),
              ("b", None, "s", time), ("c", None, "s", time), (None, None, "s", time), ("a", None, None, time)]
    rows = spark.createDataFrame(stored, "team_id string, challenge_id string, status string, timestamp timestamp_ntz")
    found = store_jobs.fill_challenges(rows, feed)
    assert bag(found.collect()) == bag([("a", " X", "s", time, True)] * 2 + [(*r, False) for r in stored[2:]])


def test_work_behind_submissions(spark, table_dirs):
    for folder in table_dirs:
        assert bag(batch_jobs.work_behind_submissions_job(spark, folder).collect()) == bag(duck(history.WORK_BEHIND_SUBMISSIONS_SQL, folder))


def test_commits_at_the_time_of_a_submission(spark):
    submissions = [("a", t) for t in ("10:00:10", "10:00:10", "10:00:40", "10:07:00")] + [("b", "10:00:00"), (None, "10:00:00"), ("a", None)]
    commits = [("a", "u", "09:00:00"), ("a", "u", "10:00:10"), ("a", "v", "10:00:10"), ("a", None, "10:00:10.000001"), ("a", "u", "10:00:41"),
               ("a", "u", "10:03:00"), ("a", "u", "10:07:01"), ("c", "u", "10:00:00"), (None, "u", "09:00:00"), ("a", "u", None)]
    time = lambda t: t and at(t)
    found = history.work_behind_submissions(
        spark.createDataFrame([(team, time(t)) for team, t in submissions], "team_id string, timestamp timestamp_ntz"),
        spark.createDataFrame([(team, user, time(t)) for team, user, t in commits], "team_id string, user_id string, timestamp timestamp_ntz"))
    assert bag(found.collect()) == bag([
        ("a", at("10:00:10"), None, 2, 3, 2), ("a", at("10:00:40"), at("10:00:10"), 1, 1, 0),
        ("a", at("10:07:00"), at("10:00:40"), 1, 2, 1), ("b", at("10:00:00"), None, 1, 0, 0)])
