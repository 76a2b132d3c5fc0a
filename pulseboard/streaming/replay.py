"""Replaying feed topics as a stream of envelopes, each record once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.schemas import FEED_SCHEMA, RECORD_KEY
from pulseboard.sources.feed import feed_stream
from pulseboard.streaming.positions import each_record_once
from pulseboard.streaming.sinks import EpochSnapshotSink, read_epochs
from pulseboard.streaming.state import disk_backed_state

ENVELOPE_COLUMNS = (*RECORD_KEY, "timestamp", "value")
ENVELOPE_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name in ENVELOPE_COLUMNS])


def start_replay(spark: SparkSession, source: str, target: str, checkpoint: str,
                 topics: Sequence[str], *, fmt: str = "parquet", starting: str = "latest",
                 trigger: dict | None = None, max_files_per_trigger: int | None = None,
                 min_partitions: int | None = None,
                 kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Replay the listed topics (matched exactly) into epoch folders of `target`.

    A first run begins at `starting`: what arrives after it ("latest") or all there
    is ("earliest"). Each record (topic, partition, offset) is written once: copies landed
    again are dropped by the offsets kept in state, and the position
    and state live in `checkpoint`, so a stopped replay resumes where it was
    and the runs together hold every record exactly once. Payloads are
    passed through unchanged, bad ones included.
    """
    feed = feed_stream(spark, source, fmt=fmt, topics=topics, starting=starting, checkpoint=checkpoint,
                       kafka_options=kafka_options, max_files_per_trigger=max_files_per_trigger,
                       min_partitions=min_partitions)
    records = each_record_once(feed.select(*ENVELOPE_COLUMNS))
    w = records.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    with disk_backed_state(spark):
        return w.foreachBatch(EpochSnapshotSink(target)).start()


def read_replayed(spark: SparkSession, target: str) -> DataFrame:
    """Every record a replay has written, over all its runs."""
    return read_epochs(spark, target, ENVELOPE_SCHEMA).drop("epoch_id")
