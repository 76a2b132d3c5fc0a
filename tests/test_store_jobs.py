"""Repairing, moving and standardizing a store, and the reports over its history."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import brute_force as bf
from helpers import bag, duck, feed_rows, rows_of
from pulseboard.__main__ import main
from pulseboard.operators import history, spelling
from pulseboard.plans import batch_jobs, store_jobs
from pulseboard.schemas import FEED_SCHEMA, TABLE_SCHEMAS, TOPICS
from pulseboard.session import run_folder
from pulseboard.sources.feed import read_feed
from pulseboard.sources.store import create_tables, read_tables
from pulseboard.streaming.ingest import read_quarantine

EVENTS = {"commits": "commit", "messages": "message", "submissions": "submission"}


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-06T{text}")


def table_bags(spark, store):
    return {t: bag(rows.collect()) for t, rows in read_tables(spark, store).items()}


def test_backfill_appends_what_the_store_lacks_once(spark, sf0001):
    store = f"{run_folder(spark, 'backfill-test')}/store"
    store_jobs.copy_store(read_tables(spark, sf0001), store)
    before = table_bags(spark, store)
    fed = {t: collections.Counter(r[2:] for r in bf.decoded(feed_rows(sf0001), t)) for t in TOPICS}
    feed = read_feed(spark, f"{sf0001}/activity_feed.parquet")
    found = store_jobs.backfill_store(spark, feed, store).collect()
    after = table_bags(spark, store)
    for t in TOPICS:
        assert after[t] == before[t] | fed[t]  # each event as often as on the side that has it more often
    assert sum(r.missing for r in found) == sum(after[t].total() - before[t].total() for t in TOPICS) > 0
    bad = bag(read_quarantine(spark, store).collect())
    assert store_jobs.backfill_store(spark, feed, store).count() == 0
    assert table_bags(spark, store) == after and bag(read_quarantine(spark, store).collect()) == bad


def test_backfill_tells_null_from_text_and_counts_repeats(spark):
    run = run_folder(spark, "backfill-small")
    # Commit records made up for the test: the same event twice, and two that differ in a NULL only.
    payloads = [b'{"team_id":"a","user_id":"u"}'] * 3 + [b'{"team_id":"a"}', b'{"user_id":"a"}', b'{"team_id":"null"}']
    feed = spark.createDataFrame([("commits", 0, k, dt.datetime(2026, 3, 6), 0, None, p) for k, p in enumerate(payloads)], FEED_SCHEMA)
    create_tables(spark, f"{run}/store")
    spark.createDataFrame([("a", "u", None, None), (None, None, None, None)], TABLE_SCHEMAS["commits"]).write.mode("append").parquet(f"{run}/store/commits.parquet")
    found = store_jobs.backfill_store(spark, feed, f"{run}/store").select("team_id", "user_id", "fed", "stored", "missing")
    assert bag(found.collect()) == bag([("a", "u", 3, 1, 2), ("a", None, 1, 0, 1), (None, "a", 1, 0, 1), ("null", None, 1, 0, 1)])


def test_backfill_reads_the_feed_once(spark):
    # Records made up for the test: copies, places without an offset, an empty object, and three that can't be stored.
    landed = [("commits", 1, b'{"team_id":"a"}')] * 2 + [("commits", None, b'{"team_id":"b"}'), ("commits", None, b'{"team_id":"c"}'),
              ("submissions", 1, b"{}"), ("messages", 1, None), ("messages", 2, b'{"timestamp":"noon"}')] + [("other", 1, b"{}")] * 2
    read = spark.sparkContext.accumulator(0)

    def envelope(row):
        read.add(1)
        topic, offset, value = row
        return topic, 0, offset, dt.datetime(2026, 3, 6), 0, None, value

    feed = spark.createDataFrame(spark.sparkContext.parallelize(landed, 3).map(envelope), FEED_SCHEMA)
    store = f"{run_folder(spark, 'backfill-once')}/store"
    create_tables(spark, store)
    found = store_jobs.backfill_store(spark, feed, store).select("kind", "team_id", "fed", "stored", "missing")
    assert bag(found.collect()) == bag([("commit", t, 1, 0, 1) for t in "abc"] + [("submission", None, 1, 0, 1)])
    assert bag(read_quarantine(spark, store).collect()) == bag([
        ("messages", 0, 1, "malformed_payload", None), ("messages", 0, 2, "bad_timestamp", b'{"timestamp":"noon"}'), ("other", 0, 1, "unknown_topic", b"{}")])
    assert read.value == len(landed)


def test_migrated_store_equals_its_source(spark, sf0001, tmp_path):
    assert main(["migrate-store", "--store", sf0001, "--topics", f"{tmp_path}/topics", "--target", f"{tmp_path}/new",
                 "--checkpoint", f"{tmp_path}/checkpoint"]) == 0
    assert table_bags(spark, f"{tmp_path}/new") == table_bags(spark, sf0001)
    assert read_quarantine(spark, f"{tmp_path}/new").count() == 0


def test_migrated_times_keep_years_and_microseconds(spark, tmp_path):
    times = [dt.datetime(1, 1, 1, 0, 0, 0, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999), dt.datetime(1883, 11, 18, 12), None]
    store = f"{tmp_path}/store"
    create_tables(spark, store)
    spark.createDataFrame([("t", None, " x\n", t) for t in times] * 2, TABLE_SCHEMAS["commits"]).write.mode("append").parquet(f"{store}/commits.parquet")
    store_jobs.migrate_store(spark, store, f"{tmp_path}/topics", f"{tmp_path}/new", f"{tmp_path}/checkpoint")
    assert table_bags(spark, f"{tmp_path}/new") == table_bags(spark, store)


def test_standard_store(spark, table_dirs, tmp_path):
    for folder in table_dirs:
        assert bag(store_jobs.standardize_store_job(spark, folder).collect()) == bag(duck(spelling.STANDARD_STORE_SQL, folder))
    assert main(["standardize-store", "--store", table_dirs[0], "--target", f"{tmp_path}/once"]) == 0
    store_jobs.standardize_store(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert table_bags(spark, f"{tmp_path}/once") == table_bags(spark, f"{tmp_path}/twice")


def test_standard_spellings(spark):
    rows = [(" 417\t", "in_progress"), ("TEAM-7", None), ("12345678", ""), ("", " Ä_B "), ("\xa0x", "_")]
    found = spelling.standardize(spark.createDataFrame(rows, "team_id string, status string"))
    assert rows_of(found) == [("team-0000417", "in-progress"), ("team-7", None), ("12345678", ""), ("", "Ä-b"), ("\xa0x", "-")]


def test_history_matches_sql(spark, table_dirs):
    for folder in table_dirs:
        assert bag(batch_jobs.work_sessions_job(spark, folder).collect()) == bag(duck(history.WORK_SESSIONS_SQL, folder))
        assert bag(batch_jobs.leaderboard_history_job(spark, folder).collect()) == bag(duck(history.LEADERBOARD_HISTORY_SQL, folder))


def test_sessions_at_exactly_the_pause(spark):
    times = ["10:00:00", "10:29:59.999999", "10:59:59.999998", "11:29:59.999998", "11:29:59.999998", "12:00:00"]
    commits = spark.createDataFrame([("u", at(t)) for t in times[::2]] + [("u", None), (None, at("10:00:00"))], "user_id string, timestamp timestamp_ntz")
    messages = spark.createDataFrame([("u", at(t)) for t in times[1::2]], "user_id string, timestamp timestamp_ntz")
    assert bag(history.work_sessions(commits, messages).collect()) == bag([
        ("u", at(times[0]), at(times[2]), 2, 1), ("u", at(times[3]), at(times[3]), 1, 1), ("u", at(times[5]), at(times[5]), 0, 1)])


def test_teams_stay_ranked_without_new_commits(spark):
    made = [("b", 9, 3), ("a", 9, 3), ("c", 9, 1), ("c", 12, 1), ("d", 12, 9), ("e", 13, 1)]
    commits = spark.createDataFrame([(team, at(f"{hour:02d}:30:00")) for team, hour, n in made for _ in range(n)], "team_id string, timestamp timestamp_ntz")
    found = sorted(rows_of(history.leaderboard_history(commits, 3)))
    nine, noon, one = at("09:00:00"), at("12:00:00"), at("13:00:00")
    assert found == [(nine, 1, "a", 3), (nine, 2, "b", 3), (nine, 3, "c", 1), (noon, 1, "d", 9), (noon, 2, "a", 3), (noon, 3, "b", 3),
                     (one, 1, "d", 9), (one, 2, "a", 3), (one, 3, "b", 3)]
    assert history.leaderboard_history(commits.where("false")).count() == 0


@pytest.mark.parametrize("reverse", [False, True])
def test_challenge_entries(spark, reverse):
    send = dt.datetime(2026, 3, 6, 9)
    # (team, challenge, status, event time, send time, partition, offset), made up for the test.
    rows = [("Team-7", "Civic Data", "submitted", at("10:00:00"), send, 0, 1), ("7", "civic data ", "failed", at("10:00:00"), send, 1, 0),
            ("team-0000007", "civic data", "SUBMITTED", at("09:00:00"), send, 9, 9), ("team-0000007", "civic data", "in_progress", None, send, 9, 10),
            (None, None, None, None, send, 0, 2)]
    df = spark.createDataFrame(rows[::-1] if reverse else rows, "team_id string, challenge_id string, status string, timestamp timestamp_ntz, "
                               "send_time timestamp, partition int, offset long")
    assert bag(spelling.challenge_entries(df).collect()) == bag([
        ("team-7", "civic data", 1, "submitted", at("10:00:00"), at("10:00:00")),
        ("team-0000007", "civic data", 3, "failed", at("10:00:00"), at("09:00:00")), (None, None, 1, None, None, None)])
