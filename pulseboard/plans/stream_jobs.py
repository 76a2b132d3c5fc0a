"""Streaming jobs, each runnable over a folder of tables as (spark, location).

These run the same streaming queries a long-lived deployment runs, with an
available-now trigger: the stream reads every landed feed file, processes it
in micro-batches, then stops. Results, stores and checkpoints go to a new
folder under the session's checkpoint folder (spark.checkpoint.dir), and the
returned frame reads them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.windows import (
    COMMIT_WINDOWS,
    SENTIMENT_WINDOWS,
    SUBMISSION_WINDOWS,
    WindowSpec,
    snapshot_limit,
    tagged_window_union,
)
from pulseboard.session import run_folder
from pulseboard.sources.feed import feed_stream, feed_stream_path
from pulseboard.sources.publish import encode_events, publish_to_folders
from pulseboard.sources.store import read_tables
from pulseboard.streaming import live, replay
from pulseboard.streaming.ingest import read_stored_records, reset_store, start_ingest
from pulseboard.streaming.sinks import last_epoch

AVAILABLE_NOW = {"availableNow": True}


def _feed_stream(spark: SparkSession, location: str, topics: Sequence[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return feed_stream(spark, feed_stream_path(location), topics=topics, starting="earliest",
                       max_files_per_trigger=max_files_per_trigger)


def _envelopes(spark: SparkSession, location: str, topics: Sequence[str],
               name: str, starting: str = "earliest") -> DataFrame:
    """Run a replay of the listed topics to the end; return each record once."""
    run = run_folder(spark, name)
    q = replay.start_replay(spark, feed_stream_path(location), f"{run}/out", f"{run}/checkpoint",
                            topics, starting=starting, trigger=AVAILABLE_NOW)
    live.await_all([q])
    return replay.read_replayed(spark, f"{run}/out")


def topic_stream_job(spark: SparkSession, location: str, topic: str = "commits",
                     starting: str = "earliest") -> DataFrame:
    """One topic of the landed feed as a stream of envelopes.

    The job reads what there is and ends, so it starts at the earliest record; at
    "latest" it would find only files that land while it starts. A lasting stream
    (`replay.start_replay`) starts at the latest unless told otherwise.
    """
    return _envelopes(spark, location, [topic], "topic-stream", starting)


def multi_topic_replay_job(spark: SparkSession, location: str,
                           topics: Sequence[str] = ("commits", "submissions", "messages")) -> DataFrame:
    """Several topics as one stream from the earliest record."""
    return _envelopes(spark, location, topics, "multi-topic-replay")


def _window_snapshot(spark: SparkSession, location: str, spec: WindowSpec, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    run = run_folder(spark, name)
    feed = _feed_stream(spark, location, [spec.table], max_files_per_trigger)
    q = live.start_window_count(feed, spec, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW)
    live.await_all([q])
    return last_epoch(spark, f"{run}/out", live.snapshot_schema(spec))


def sliding_commits_job(spark: SparkSession, location: str) -> DataFrame:
    """Commits per team, 30 s windows every 10 s, over the feed stream."""
    snap = _window_snapshot(spark, location, COMMIT_WINDOWS, "sliding-commits")
    return snap.drop("epoch_id")


def sliding_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """Submissions per team, 60 s windows every 30 s, over the feed stream."""
    snap = _window_snapshot(spark, location, SUBMISSION_WINDOWS, "sliding-submissions")
    return snap.drop("epoch_id")


def sliding_sentiment_job(spark: SparkSession, location: str) -> DataFrame:
    """Messages per team and sentiment, 60 s every 30 s, over the feed stream."""
    snap = _window_snapshot(spark, location, SENTIMENT_WINDOWS, "sliding-sentiment")
    return snap.drop("epoch_id")


def late_events_complete_mode_job(spark: SparkSession, location: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Complete-mode commit windows: every window kept and re-emitted, late
    records counted however late; the final snapshot."""
    snap = _window_snapshot(spark, location, COMMIT_WINDOWS, "late-events", max_files_per_trigger)
    return snap.drop("epoch_id")


def snapshot_sink_job(spark: SparkSession, location: str) -> DataFrame:
    """The last epoch written by the commit-window snapshot sink, with its id."""
    snap = _window_snapshot(spark, location, COMMIT_WINDOWS, "snapshot-sink")
    return snap.select("epoch_id", "window_start", "window_end", "team_id", "count", "event_type")


def snapshot_limit_job(spark: SparkSession, location: str, n: int = 50) -> DataFrame:
    """First n rows of the final commit-window snapshot, in window and team order."""
    snap = _window_snapshot(spark, location, COMMIT_WINDOWS, "snapshot-limit").drop("epoch_id")
    return snapshot_limit(snap, n)


def live_team_metrics_job(spark: SparkSession, location: str) -> DataFrame:
    """The three live counts side by side; the newest snapshot of each."""
    run = run_folder(spark, "live-metrics")
    queries = live.start_live_metrics(spark, feed_stream_path(location), f"{run}/out",
                                      f"{run}/checkpoint", starting="earliest", trigger=AVAILABLE_NOW)
    live.await_all(queries)
    return live.live_snapshot(spark, f"{run}/out").select(
        "window_start", "window_end", "team_id", "sentiment", "count", "event_type"
    )


def sliding_commits_upsert_job(spark: SparkSession, location: str) -> DataFrame:
    """Commit windows kept as a table merged by (window, team) on each trigger."""
    run = run_folder(spark, "sliding-upsert")
    feed = _feed_stream(spark, location, [COMMIT_WINDOWS.table])
    q = live.start_upsert_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW)
    live.await_all([q])
    return live.merged_counts(spark, f"{run}/out")


def sliding_commits_watermarked_job(spark: SparkSession, location: str) -> DataFrame:
    """Update-mode commit windows with a one-minute watermark, merged."""
    run = run_folder(spark, "sliding-watermarked")
    feed = _feed_stream(spark, location, [COMMIT_WINDOWS.table])
    q = live.start_upsert_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/checkpoint",
                                AVAILABLE_NOW, watermark="1 minute")
    live.await_all([q])
    return live.merged_counts(spark, f"{run}/out")


def sliding_commits_append_job(spark: SparkSession, location: str) -> DataFrame:
    """Append-mode commit windows with a one-minute watermark: final windows."""
    run = run_folder(spark, "sliding-append")
    feed = _feed_stream(spark, location, [COMMIT_WINDOWS.table])
    q = live.start_append_count(feed, COMMIT_WINDOWS, f"{run}/out", f"{run}/checkpoint",
                                "1 minute", AVAILABLE_NOW)
    live.await_all([q])
    return live.appended_counts(spark, f"{run}/out")


def _ingest(spark: SparkSession, location: str, store: str, checkpoint: str) -> None:
    q = start_ingest(spark, feed_stream_path(location), store, checkpoint, trigger=AVAILABLE_NOW)
    live.await_all([q])


def ingest_feed_to_store_job(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the whole feed into a new store; every stored record."""
    run = run_folder(spark, "ingest")
    _ingest(spark, location, f"{run}/store", f"{run}/checkpoint")
    return read_stored_records(spark, f"{run}/store")


def reset_and_reload_store_job(spark: SparkSession, location: str) -> DataFrame:
    """Ingest once, then empty the store on request and reload it from the
    earliest record with a fresh checkpoint; the reloaded records."""
    run = run_folder(spark, "reset-reload")
    store = f"{run}/store"
    _ingest(spark, location, store, f"{run}/checkpoint-1")
    reset_store(spark, store)
    _ingest(spark, location, store, f"{run}/checkpoint-2")
    return read_stored_records(spark, store)


RECONCILE_COLUMNS = ("event_type", "window_start", "window_end", "team_id", "sentiment")


def reconcile_counts(stream_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Both counts of every window present in either, and their difference.

    A union with a side marker grouped by the window key matches NULL keys
    to NULL keys and needs no join.
    """
    s = stream_counts.select(*RECONCILE_COLUMNS, F.col("count").alias("stream_count"),
                             F.lit(0).cast("long").alias("batch_count"))
    b = batch_counts.select(*RECONCILE_COLUMNS, F.lit(0).cast("long").alias("stream_count"),
                            F.col("count").alias("batch_count"))
    out = s.unionByName(b).groupBy(*RECONCILE_COLUMNS).agg(
        F.sum("stream_count").cast("long").alias("stream_count"),
        F.sum("batch_count").cast("long").alias("batch_count"),
    )
    return out.withColumn("diff", F.col("stream_count") - F.col("batch_count"))


def stream_batch_reconciliation_job(spark: SparkSession, location: str) -> DataFrame:
    """Live counts over the feed stream against batch counts over the rows
    the ingest job stores from the same feed."""
    run = run_folder(spark, "reconcile")
    store = f"{run}/store"
    _ingest(spark, location, store, f"{run}/checkpoint-ingest")
    queries = live.start_live_metrics(spark, feed_stream_path(location), f"{run}/out",
                                      f"{run}/checkpoint-live", starting="earliest", trigger=AVAILABLE_NOW)
    live.await_all(queries)
    streamed = live.live_snapshot(spark, f"{run}/out")
    batch = tagged_window_union(read_tables(spark, store))
    return reconcile_counts(streamed, batch)


def topic_publish_job(spark: SparkSession, location: str) -> DataFrame:
    """Encode every stored row as a JSON event, write it under its topic,
    and read the published events back."""
    run = run_folder(spark, "publish")
    publish_to_folders(encode_events(read_tables(spark, location)), f"{run}/topics")
    back = spark.read.schema("value binary, topic string").parquet(f"{run}/topics")
    return back.select("topic", "value")


