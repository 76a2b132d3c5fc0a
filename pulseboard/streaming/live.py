"""Live sliding-window counts over the feed stream.

Each count is its own streaming query with its own checkpoint: it decodes
its topic with the shared decoder, drops re-landed copies by record key,
and keeps every window in state (complete mode), so late records raise
their windows however late they are. Each trigger's full snapshot goes to
a results folder tagged with its epoch id.

Complete mode never frees state; for long runs the watermarked variants
below trade late records for bounded state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.times import ntz_as_utc_instant, utc_instant_as_ntz
from pulseboard.operators.decode import accepted, decode_feed
from pulseboard.operators.windows import (
    COMMIT_WINDOWS,
    LIVE_WINDOWS,
    UNION_COLUMNS,
    WindowSpec,
    flatten_window,
    tagged_windows,
)
from pulseboard.schemas import RECORD_KEY, TABLE_SCHEMAS
from pulseboard.sources.feed import distinct_records, feed_stream
from pulseboard.streaming.positions import each_record_once
from pulseboard.streaming.sinks import EpochSnapshotSink, UpsertSink, last_epoch, read_epochs, read_parts
from pulseboard.streaming.state import disk_backed_state

WINDOW_SCHEMA_BASE = [
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("window_end", T.TimestampNTZType(), True),
]


def snapshot_schema(spec: WindowSpec, with_sentiment: bool = False) -> T.StructType:
    """Columns of a tagged window count, as written to its results folder."""
    fields = list(WINDOW_SCHEMA_BASE)
    fields += [T.StructField(k, T.StringType(), True) for k in spec.keys]
    if with_sentiment and "sentiment" not in spec.keys:
        fields.append(T.StructField("sentiment", T.StringType(), True))
    fields += [
        T.StructField("count", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
    return T.StructType(fields)


def table_records(feed: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Accepted records of one topic, one row per record, store columns only.

    Works on batch frames and streams; in a stream the offsets seen so far are
    kept in state to drop copies landed in later triggers. `columns` narrows the
    rows before that, so that texts nobody asked for aren't moved.
    """
    cols = [f.name for f in TABLE_SCHEMAS[table].fields if columns is None or f.name in columns]
    d = accepted(decode_feed(feed.where(F.col("topic") == F.lit(table)),
                             columns=[*RECORD_KEY, *cols, "reason"], topic=table))
    return each_record_once(d.select(*RECORD_KEY, *cols), columns=cols)


def window_count_stream(feed: DataFrame, spec: WindowSpec,
                        with_sentiment: bool = False) -> DataFrame:
    """A tagged sliding count over a feed frame (stream or batch)."""
    return tagged_windows(table_records(feed, spec.table, ["timestamp", *spec.keys]), spec, with_sentiment)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w


def start_window_count(feed: DataFrame, spec: WindowSpec, target: str, checkpoint: str,
                       trigger: dict | None = None, with_sentiment: bool = False,
                       name: str | None = None, sink=EpochSnapshotSink) -> StreamingQuery:
    """Start one complete-mode window count writing epoch snapshots to `target`.

    The offsets and windows seen are kept in RocksDB. `sink` makes the
    writer of a results folder.
    """
    counts = window_count_stream(feed, spec, with_sentiment)
    w = _writer(counts, checkpoint, trigger).outputMode("complete")
    if name:
        w = w.queryName(name)
    w = w.foreachBatch(sink(target))
    with disk_backed_state(feed.sparkSession):
        return w.start()


def start_live_metrics(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                       fmt: str = "parquet", glob: str | None = None,
                       starting: str = "latest", trigger: dict | None = None,
                       specs: Sequence[WindowSpec] = LIVE_WINDOWS,
                       kafka_options: dict[str, str] | None = None,
                       min_partitions: int | None = None,
                       max_files_per_trigger: int | None = None,
                       sink=EpochSnapshotSink) -> list[StreamingQuery]:
    """Start the live counts side by side, one query and checkpoint each.

    Results go to `<target>/<event_type>`, a folder for each epoch; state and position
    live in `<checkpoint>/<event_type>`, so each count resumes on restart.
    """
    queries: list[StreamingQuery] = []
    for spec in specs:
        feed = feed_stream(spark, source, fmt=fmt, glob=glob, topics=[spec.table],
                           starting=starting, checkpoint=f"{checkpoint}/{spec.tag}", kafka_options=kafka_options,
                           min_partitions=min_partitions,
                           max_files_per_trigger=max_files_per_trigger)
        queries.append(
            start_window_count(
                feed, spec, f"{target}/{spec.tag}", f"{checkpoint}/{spec.tag}", trigger,
                with_sentiment=True, sink=sink,
            )
        )
    return queries


def _await(queries: Sequence[StreamingQuery], enough) -> None:
    """Wait until enough(ended, all) of these queries have ended, then stop the rest.

    Only these are looked at, whatever else the session runs or ran. An error of one
    stops the others and is raised.
    """
    ended: set[int] = set()
    try:
        while not enough(len(ended), len(queries)):
            for k, q in enumerate(queries):
                if k not in ended and q.awaitTermination(0.2):
                    ended.add(k)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def await_any_then_stop(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of the queries ends, then stop the rest (and raise its error)."""
    _await(queries, lambda ended, n: ended > 0 or not n)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query has ended (for bounded runs); one that fails stops the rest."""
    _await(queries, lambda ended, n: ended == n)


def live_snapshot(spark: SparkSession, target: str,
                  specs: Sequence[WindowSpec] = LIVE_WINDOWS) -> DataFrame:
    """The newest full snapshot of each live count, in one tagged table."""
    out = None
    for spec in specs:
        snap = last_epoch(spark, f"{target}/{spec.tag}", snapshot_schema(spec, True))
        snap = snap.select(*UNION_COLUMNS)
        out = snap if out is None else out.unionByName(snap)
    return out


# --- watermarked variants -------------------------------------------------------

def _watermarked_counts(feed: DataFrame, spec: WindowSpec, delay: str) -> DataFrame:
    """Window counts on an instant-typed copy of the event time, watermarked.

    Copies are dropped within the watermark too: a copy carries its record's
    event time, so once the watermark passes that time any further copy would
    be dropped as late anyway, and the record key can leave state. All state
    of these counts is therefore bounded by the watermark delay.
    """
    cols = ["timestamp", *spec.keys]
    d = accepted(decode_feed(feed.where(F.col("topic") == F.lit(spec.table)),
                             columns=[*RECORD_KEY, *cols, "reason"], topic=spec.table))
    d = d.where(F.col("timestamp").isNotNull()).select(*RECORD_KEY, *cols)
    d = d.withColumn("_event_instant", ntz_as_utc_instant(F.col("timestamp")))
    d = d.withWatermark("_event_instant", delay)
    if d.isStreaming:
        recs = d.dropDuplicatesWithinWatermark(list(RECORD_KEY))
    else:
        recs = distinct_records(d)
    counts = recs.groupBy(
        F.window("_event_instant", spec.size, spec.slide).alias("w"), *spec.keys
    ).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.select(
        F.struct(
            utc_instant_as_ntz(F.col("w.start")).alias("start"),
            utc_instant_as_ntz(F.col("w.end")).alias("end"),
        ).alias("window"),
        *spec.keys,
        "count",
    )
    return flatten_window(counts, spec.keys, spec.tag)


def start_upsert_count(feed: DataFrame, spec: WindowSpec, target: str, checkpoint: str,
                       trigger: dict | None = None, watermark: str | None = None) -> StreamingQuery:
    """Update-mode window count: each trigger merges its changed windows into a table.

    Without a watermark nothing is dropped and state grows with the windows;
    with one, windows older than the watermark are finalised, their state is
    freed and records arriving later than it are dropped. `merged_counts`
    reads the table.
    """
    if watermark:
        counts = _watermarked_counts(feed, spec, watermark)
    else:
        counts = window_count_stream(feed, spec)
    w = _writer(counts, checkpoint, trigger).outputMode("update")
    w = w.foreachBatch(UpsertSink(target, snapshot_schema(spec), ["window_start", *spec.keys]))
    with disk_backed_state(feed.sparkSession):
        return w.start()


def merged_counts(spark: SparkSession, target: str, spec: WindowSpec = COMMIT_WINDOWS) -> DataFrame:
    """The results table of an upsert count: one row per (window, keys)."""
    return read_parts(spark, target, snapshot_schema(spec))


def start_append_count(feed: DataFrame, spec: WindowSpec, target: str, checkpoint: str,
                       watermark: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Append-mode window count: each window is written once, final, after
    the watermark passes its end; later records for it are dropped."""
    counts = _watermarked_counts(feed, spec, watermark)
    w = _writer(counts, checkpoint, trigger).outputMode("append")
    with disk_backed_state(feed.sparkSession):
        return w.foreachBatch(EpochSnapshotSink(target)).start()


def appended_counts(spark: SparkSession, target: str, spec: WindowSpec = COMMIT_WINDOWS) -> DataFrame:
    """Every window an append-mode count has emitted."""
    return read_epochs(spark, target, snapshot_schema(spec)).drop("epoch_id")
