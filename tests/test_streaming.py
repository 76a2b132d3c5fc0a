"""Streaming jobs: triggers, late records, replays, restarts and sinks."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest

import brute_force as bf
from helpers import bag, feed_rows, rows_of
from pulseboard.__main__ import main
from pulseboard.operators.windows import COMMIT_WINDOWS, SENTIMENT_WINDOWS, SUBMISSION_WINDOWS
from pulseboard.plans import stream_jobs
from pulseboard.schemas import FEED_SCHEMA
from pulseboard.session import run_folder
from pulseboard.sources.feed import feed_stream, read_feed
from pulseboard.sources.store import read_tables
from pulseboard.streaming import live
from pulseboard.streaming.ingest import StoreWriter, ingest_rows, read_quarantine, read_stored_records, start_ingest
from pulseboard.streaming.sinks import EpochSnapshotSink, UpsertSink, last_epoch, read_epochs

SEND = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ONCE = {"availableNow": True}


def land_files(spark, folder, batches):
    """Write each list of feed rows as its own file, oldest first."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/piece-{i:03d}")
        time.sleep(1.1)
    return folder


def commit(offset, ts, team="Team1"):
    # A commit record made up for the test.
    payload = '{"team_id":"%s","user_id":"u1","timestamp":"%s"}' % (team, ts)
    return ("commits", 0, offset, SEND, 0, None, payload.encode())


@pytest.fixture(scope="module")
def late_feed(spark):
    run = run_folder(spark, "late-feed")
    times = ["2024-01-01T00:00:05", "2024-01-01T00:10:05", "2024-01-01T00:20:05", "2024-01-01T00:00:06"]
    return land_files(spark, run, [[commit(i, t)] for i, t in enumerate(times)])


def epoch_sizes(spark, target, schema):
    return {r.epoch_id: r["count"] for r in read_epochs(spark, target, schema).groupBy("epoch_id").count().collect()}


def test_complete_mode_re_emits_all_windows_and_counts_late_records(spark, late_feed):
    run = run_folder(spark, "late-complete")
    feed = feed_stream(spark, f"{late_feed}/*", topics=["commits"], max_files_per_trigger=1)
    q = live.start_window_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/ckpt", ONCE)
    live.await_all([q])
    schema = live.snapshot_schema(COMMIT_WINDOWS)
    assert [epoch_sizes(spark, f"{run}/out", schema)[e] for e in range(4)] == [3, 6, 9, 9]
    last = {r.window_start: r["count"] for r in read_epochs(spark, f"{run}/out", schema).where("epoch_id = 3").collect()}
    for start in ("2023-12-31T23:59:40", "2023-12-31T23:59:50", "2024-01-01T00:00:00"):
        assert last[dt.datetime.fromisoformat(start)] == 2


def test_update_mode_with_watermark_drops_the_late_record(spark, late_feed):
    run = run_folder(spark, "late-update")
    feed = feed_stream(spark, f"{late_feed}/*", topics=["commits"], max_files_per_trigger=1)
    q = live.start_upsert_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/ckpt", ONCE, watermark="1 minute")
    live.await_all([q])
    merged = {r.window_start: r["count"] for r in live.merged_counts(spark, f"{run}/out").collect()}
    assert len(merged) == 9 and set(merged.values()) == {1}


def test_append_mode_emits_final_windows_once(spark, late_feed):
    run = run_folder(spark, "late-append")
    feed = feed_stream(spark, f"{late_feed}/*", topics=["commits"], max_files_per_trigger=1)
    q = live.start_append_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/ckpt", "1 minute", ONCE)
    live.await_all([q])
    sizes = epoch_sizes(spark, f"{run}/out", live.snapshot_schema(COMMIT_WINDOWS))
    assert [sizes.get(e, 0) for e in range(4)] == [0, 0, 3, 3]
    emitted = rows_of(live.appended_counts(spark, f"{run}/out"))
    starts = [r[0] for r in emitted]
    assert len(starts) == len(set(starts)) == 6
    assert all(r[3] == 1 for r in emitted)


def test_store_writer_replay_of_an_epoch_adds_no_rows(spark, sf0001):
    run = run_folder(spark, "replay")
    batch = ingest_rows(read_feed(spark, f"{sf0001}/activity_feed.parquet"))
    writer = StoreWriter(f"{run}/store", f"{run}/ckpt")
    writer(batch, 0)
    first = bag(read_stored_records(spark, f"{run}/store").collect())
    writer(batch, 0)
    assert bag(read_stored_records(spark, f"{run}/store").collect()) == first
    rows = feed_rows(sf0001)
    assert read_quarantine(spark, f"{run}/store").count() == len(bf.quarantine(rows))


def _stored_expected(rows):
    out = []
    for t in bf.TOPICS:
        for r in bf.decoded(rows, t):
            row = dict(zip(bf.FIELDS[t], r[2:-1]))
            out.append((t, r[0], r[1], row.get("team_id"), row.get("user_id"), row.get("commit_msg"),
                        row.get("message_text"), row.get("sentiment"), row.get("challenge_id"),
                        row.get("status"), r[-1]))
    return out


def test_ingest_resumes_after_a_stop_inside_a_batch(spark, sf0001):
    run = run_folder(spark, "ingest-restart")
    source = f"{run}/feed"
    read_feed(spark, f"{sf0001}/activity_feed.parquet").repartition(3).write.parquet(source)
    store, ckpt = f"{run}/store", f"{run}/ckpt"
    real = StoreWriter(store, ckpt)

    def crash_inside_epoch_1(batch, epoch_id):
        if epoch_id == 1:
            real.write_part(batch.where("reason IS NULL AND topic = 'commits'")
                        .select("team_id", "user_id", "commit_msg", "timestamp", "topic", "partition", "offset"),
                        "commits", epoch_id)
            raise RuntimeError("stopped inside epoch 1")
        real(batch, epoch_id)

    q = start_ingest(spark, source, store, ckpt, glob="*.parquet", trigger=ONCE, max_files_per_trigger=1,
                     writer=crash_inside_epoch_1)
    with pytest.raises(Exception):
        q.awaitTermination()
    for _ in range(2):
        q = start_ingest(spark, source, store, ckpt, glob="*.parquet", trigger=ONCE, max_files_per_trigger=1)
        live.await_all([q])
    got = bag(read_stored_records(spark, store).collect())
    assert got == bag(_stored_expected(feed_rows(sf0001)))


def test_snapshot_sink_replaces_a_repeated_epoch(spark):
    run = run_folder(spark, "sink")
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, team_id string, count bigint, event_type string"
    t = dt.datetime(2024, 1, 1)
    sink = EpochSnapshotSink(run)
    sink(spark.createDataFrame([(t, t, "a", 1, "commit"), (t, t, "b", 1, "commit")], schema), 7)
    sink(spark.createDataFrame([(t, t, "a", 2, "commit")], schema), 7)
    got = rows_of(read_epochs(spark, run, live.snapshot_schema(COMMIT_WINDOWS)))
    assert got == [(t, t, "a", 2, "commit", 7)]


def test_upsert_merge_matches_null_keys(spark):
    run = run_folder(spark, "upsert")
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, team_id string, count bigint, event_type string"
    t = dt.datetime(2024, 1, 1)
    sink = UpsertSink(run, live.snapshot_schema(COMMIT_WINDOWS), ["window_start", "team_id"])
    sink(spark.createDataFrame([(t, t, None, 1, "commit"), (t, t, "a", 1, "commit")], schema), 0)
    for _ in range(2):  # an epoch may run again
        sink(spark.createDataFrame([(t, t, None, 3, "commit")], schema), 1)
    got = bag(live.merged_counts(spark, run).collect())
    assert got == bag([(t, t, None, 3, "commit"), (t, t, "a", 1, "commit")])


def test_stream_equals_batch_and_each_record_once(spark, sf0001):
    rec = rows_of(stream_jobs.stream_batch_reconciliation_job(spark, sf0001))
    assert rec and all(r[-1] == 0 for r in rec)
    live_rows = rows_of(stream_jobs.live_team_metrics_job(spark, sf0001))
    assert len(live_rows) == len(rec)
    envelopes = rows_of(stream_jobs.topic_stream_job(spark, sf0001, "commits"))
    keys = [(r[0], r[1], r[2]) for r in envelopes]
    assert len(keys) == len(set(keys)) == sum(1 for k in bf.records(feed_rows(sf0001)) if k[0] == "commits")


def test_ingest_into_a_database(spark, sf0001):
    from pulseboard.sources.store import read_jdbc_table
    from pulseboard.streaming.ingest import JdbcStoreWriter, reset_jdbc_store

    url = "jdbc:derby:memory:pulseboard_ingest;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    run = run_folder(spark, "jdbc-ingest")
    q = start_ingest(spark, sf0001, "", f"{run}/ckpt", glob="activity_feed.parquet", trigger=ONCE,
                     writer=JdbcStoreWriter(url, props, quarantine_table="quarantine"))
    live.await_all([q])
    rows = feed_rows(sf0001)
    read_props = {**props, "pushDownPredicate": "false"}
    for t in bf.TOPICS:
        got = bag(read_jdbc_table(spark, url, t, read_props).collect())
        want = bag(r[2:] for r in bf.decoded(rows, t))
        assert got == want, t
    in_pieces = read_jdbc_table(spark, url, "commits", {**read_props, "preferTimestampNTZ": "true"}, num_partitions=3)
    assert in_pieces.rdd.getNumPartitions() == 3
    reset_jdbc_store(spark, url, props)
    assert read_jdbc_table(spark, url, "commits", read_props).count() == 0


def test_stream_jobs_read_a_feed_written_as_a_folder(spark, sf0001):
    run = run_folder(spark, "folder-feed")
    read_feed(spark, f"{sf0001}/activity_feed.parquet").repartition(3).write.parquet(
        f"{run}/activity_feed.parquet")
    streamed = bag(stream_jobs.sliding_commits_job(spark, run).collect())
    batch = bag(stream_jobs.sliding_commits_job(spark, sf0001).collect())
    assert streamed == batch and streamed


def test_replay_resumes_and_returns_each_record_once(spark):
    from pulseboard.streaming import replay

    run = run_folder(spark, "replay-resume")
    first = [commit(0, "2024-01-01T00:00:01"), commit(1, "2024-01-01T00:00:02"),
             ("other", 0, 5, SEND, 0, None, b"{}")]
    # The second landing repeats record 1 and adds a bad payload under a new offset.
    second = [commit(1, "2024-01-01T00:00:02"), ("commits", 0, 2, SEND, 0, None, b"{oops")]
    land_files(spark, f"{run}/feed", [first])
    q = replay.start_replay(spark, f"{run}/feed/*", f"{run}/out", f"{run}/ckpt", ["commits"], starting="earliest", trigger=ONCE)
    live.await_all([q])
    spark.createDataFrame(second, FEED_SCHEMA).coalesce(1).write.parquet(f"{run}/feed/piece-001")
    q = replay.start_replay(spark, f"{run}/feed/*", f"{run}/out", f"{run}/ckpt", ["commits"], starting="earliest", trigger=ONCE)
    live.await_all([q])
    got = sorted((r.topic, r.partition, r.offset) for r in replay.read_replayed(spark, f"{run}/out").collect())
    assert got == [("commits", 0, 0), ("commits", 0, 1), ("commits", 0, 2)]


def test_ingest_keeps_rows_that_are_stored_already(spark, sf0001):
    """Rows from before, and those of another ingest into the same store, stay."""
    run = run_folder(spark, "ingest-twice")
    before = spark.read.parquet(f"{sf0001}/commits.parquet").limit(5)
    before.write.parquet(f"{run}/store/commits.parquet")
    for k, offset in enumerate((1, 2)):
        land_files(spark, f"{run}/feed-{k}", [[commit(offset, "2024-01-01T00:00:01")]])
        live.await_all([start_ingest(spark, f"{run}/feed-{k}/*", f"{run}/store", f"{run}/ckpt-{k}", trigger=ONCE)])
    assert read_tables(spark, f"{run}/store", ["commits"])["commits"].count() == 5 + 2


def test_reset_needs_a_new_checkpoint(spark, sf0001):
    run = run_folder(spark, "reset")
    args = ["ingest-stream", "--source", f"{sf0001}/activity_feed.parque[t]", "--store", f"{run}/store",
            "--checkpoint", f"{run}/ckpt", "--once", "--reset"]
    assert main(args) == 0
    rows = read_stored_records(spark, f"{run}/store").count()
    with pytest.raises(SystemExit):
        main(args)
    assert read_stored_records(spark, f"{run}/store").count() == rows > 0


def test_waiting_looks_at_the_jobs_own_queries(spark):
    """An earlier stream that has ended doesn't stop the job; a count that fails stops the others."""
    run = run_folder(spark, "waiting")
    land_files(spark, f"{run}/feed", [[commit(1, "2024-01-01T00:00:01")]])
    feed = lambda: feed_stream(spark, f"{run}/feed/*")

    def failing(batch, epoch_id):
        time.sleep(3)
        raise RuntimeError("made to fail")

    done = feed().writeStream.foreachBatch(lambda b, e: None).trigger(**ONCE).start()
    done.awaitTermination()
    for wait in (live.await_any_then_stop, live.await_all):
        steady = feed().writeStream.foreachBatch(lambda b, e: None).start()
        broken = feed().writeStream.foreachBatch(failing).start()
        began = time.time()
        with pytest.raises(Exception, match="made to fail"):
            wait([steady, broken])
        assert time.time() - began > 2 and not steady.isActive


def test_a_new_run_replaces_an_old_snapshot(spark):
    run = run_folder(spark, "old-snapshot")
    schema = live.snapshot_schema(COMMIT_WINDOWS)
    t = dt.datetime(2024, 1, 1)
    for epoch, team in ((8, "old"), (0, "new")):
        EpochSnapshotSink(run)(spark.createDataFrame([(t, t, team, 1, "commit")], schema), epoch)
    latest = last_epoch(spark, run, schema)
    assert rows_of(latest) == [(t, t, "new", 1, "commit", 0)]
    assert all("epoch_id=0" in f for f in latest.inputFiles())


def test_jobs_over_a_feed_in_several_files(spark, sf0001):
    """Each window job over a feed landed in pieces equals its count over the batch."""
    run = run_folder(spark, "pieces")
    feed = read_feed(spark, f"{sf0001}/activity_feed.parquet")
    feed.repartition(3).write.parquet(f"{run}/activity_feed.parquet")
    for job, spec in ((stream_jobs.sliding_commits_job, COMMIT_WINDOWS), (stream_jobs.sliding_submissions_job, SUBMISSION_WINDOWS),
                      (stream_jobs.sliding_sentiment_job, SENTIMENT_WINDOWS), (stream_jobs.sliding_commits_upsert_job, COMMIT_WINDOWS)):
        assert bag(job(spark, run).collect()) == bag(live.window_count_stream(feed, spec).collect()), job
    commits = bag(live.window_count_stream(feed, COMMIT_WINDOWS).collect())
    assert bag(stream_jobs.late_events_complete_mode_job(spark, run, max_files_per_trigger=1).collect()) == commits
    assert stream_jobs.snapshot_limit_job(spark, run).count() == 50


def test_copy_slots_keep_one_row_per_record_across_triggers(spark):
    run = run_folder(spark, "copy-slots")
    hot = commit(7, "2024-01-01T00:00:07")
    # A record landed many times, in two files, next to two ordinary records.
    land_files(spark, f"{run}/feed", [[hot] * 50 + [commit(1, "2024-01-01T00:00:01")],
                                      [hot] * 30 + [commit(2, "2024-01-01T00:00:02")]])
    q = start_ingest(spark, f"{run}/feed/*", f"{run}/store", f"{run}/ckpt", trigger=ONCE,
                     max_files_per_trigger=1, copy_slots=4)
    live.await_all([q])
    got = sorted(r.offset for r in read_stored_records(spark, f"{run}/store").collect())
    assert got == [1, 2, 7]


def test_copies_in_later_triggers_and_gaps_in_offsets(spark):
    """Seen offsets take a state row for each block, and copies never come through again."""
    run = run_folder(spark, "offset-blocks")
    far = 1 << 40
    offsets = [[0, 5, 5, 70_000, far], [5, 6, far, far + 1, 70_000], [0, 1, far + 1]]
    land_files(spark, f"{run}/feed", [[commit(n, "2024-01-01T00:00:01") for n in own] for own in offsets])
    q = start_ingest(spark, f"{run}/feed/*", f"{run}/store", f"{run}/ckpt", trigger=ONCE, max_files_per_trigger=1)
    live.await_all([q])
    got = sorted(r.offset for r in read_stored_records(spark, f"{run}/store").collect())
    assert got == [0, 1, 5, 6, 70_000, far, far + 1]
    assert q.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_latest_start_leaves_out_files_that_are_there(spark):
    """A first run at the latest record takes what lands after it; a restart skips nothing."""
    from pulseboard.streaming import replay

    run = run_folder(spark, "latest")
    seen = []
    for offset in range(3):
        spark.createDataFrame([commit(offset, "2024-01-01T00:00:01")], FEED_SCHEMA).coalesce(1).write.parquet(f"{run}/feed/piece-{offset}")
        time.sleep(1.1)
        live.await_all([replay.start_replay(spark, f"{run}/feed/*", f"{run}/out", f"{run}/ckpt", ["commits"], trigger=ONCE)])
        seen.append(sorted(r.offset for r in replay.read_replayed(spark, f"{run}/out").collect()) if offset else [])
    assert seen == [[], [1], [1, 2]]


def test_replays_into_one_folder_keep_each_other(spark):
    from pulseboard.streaming import replay

    run = run_folder(spark, "two-replays")
    for k in range(2):
        land_files(spark, f"{run}/feed-{k}", [[commit(k, "2024-01-01T00:00:01")]])
        live.await_all([replay.start_replay(spark, f"{run}/feed-{k}/*", f"{run}/out", f"{run}/ckpt-{k}", ["commits"],
                                            starting="earliest", trigger=ONCE)])
    assert sorted(r.offset for r in replay.read_replayed(spark, f"{run}/out").collect()) == [0, 1]


def test_upsert_rewrites_only_the_hours_it_has_rows_for(spark):
    from pulseboard.streaming.sinks import read_parts

    run = run_folder(spark, "upsert-parts")
    schema = live.snapshot_schema(COMMIT_WINDOWS)
    ten, noon = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 12)
    sink = UpsertSink(run, schema, ["window_start", "team_id"])
    row = lambda t, team, n: (t, t, team, n, "commit")
    sink(spark.createDataFrame([row(ten, "a", 1), row(noon, "a", 1)], schema), 0)
    files = set(read_parts(spark, run, schema).inputFiles())
    sink(spark.createDataFrame([row(noon, "a", 2), row(noon, "b", 1)], schema), 1)
    kept = files & set(read_parts(spark, run, schema).inputFiles())
    assert len(kept) == 1 and "part=2024010110" in kept.pop()
    assert bag(read_parts(spark, run, schema).collect()) == bag([row(ten, "a", 1), row(noon, "a", 2), row(noon, "b", 1)])
    sink(spark.createDataFrame([], schema), 2)
    assert read_parts(spark, run, schema).count() == 3


def test_upsert_writes_few_files_an_hour_and_moves_no_texts(spark):
    run = run_folder(spark, "upsert-files")
    land_files(spark, f"{run}/feed", [[commit(i, "2024-01-01T05:30:00", f"Team{i}") for i in range(300)]])
    feed = feed_stream(spark, f"{run}/feed/*", topics=["commits"])
    q = live.start_upsert_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/ckpt", ONCE)
    live.await_all([q])
    # Copies are dropped from rows that hold nothing but what is counted.
    plan = q._jsq.explainInternal(True)
    steps = [line for line in plan.splitlines() if "FlatMapGroupsInPandasWithState" in line]
    assert steps and not any("commit_msg" in line or "user_id" in line for line in steps)
    counts = live.merged_counts(spark, f"{run}/out")
    assert counts.count() == 900 and counts.where("count = 1").count() == 900
    assert len(counts.inputFiles()) <= 4


def test_state_is_stored_as_changes(spark):
    run = run_folder(spark, "state-changes")
    land_files(spark, f"{run}/feed", [[commit(0, "2024-01-01T05:30:00")]])
    q = live.start_window_count(feed_stream(spark, f"{run}/feed/*", topics=["commits"]), COMMIT_WINDOWS,
                                f"{run}/out", f"{run}/ckpt", ONCE)
    live.await_all([q])
    assert list(Path(f"{run}/ckpt".removeprefix("file:")).glob("state/*/*/*.changelog"))
