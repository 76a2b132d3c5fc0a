"""The landed feed: topic-log records with a binary JSON payload.

A record is identified by (topic, partition, offset); rows equal in those
columns are copies of one record landed more than once. The feed is read as a
batch from Parquet, or as a stream from Parquet files or from Kafka.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.schemas import FEED_SCHEMA, RECORD_KEY, TOPICS

FEED_TABLE = "activity_feed"


def feed_path(location: str) -> str:
    """Location of the landed feed inside a folder of tables."""
    return f"{location.rstrip('/')}/{FEED_TABLE}.parquet"


def feed_stream_path(location: str) -> str:
    """Path for streaming the landed feed of a folder of tables.

    The feed may be one file or a folder of files. A file stream needs a
    folder or a glob, so the last character of the name is written as a
    one-character class: the pattern matches exactly the feed's own name
    and works for either form.
    """
    path = feed_path(location)
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read landed feed rows as a batch, with the envelope schema.

    Payloads are decoded in the scan's own tasks. `partitions` deals the rows
    round-robin over that many tasks first, for a feed of a few large row
    groups; it moves every payload, so it is only done when asked for.
    """
    df = spark.read.schema(FEED_SCHEMA).parquet(path)
    return df.repartition(partitions) if partitions else df


def distinct_records(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record: copies landed more than once collapse to one.

    Records whose payloads are equal but whose positions differ are distinct
    and all kept; nothing is deduplicated by content. Rows landed twice are
    equal in every column, and every column derived from them is equal too,
    so a batch frame (which must keep its key columns) is de-copied with a
    whole-row distinct: a hash aggregate with map-side pre-aggregation, so
    even a record landed millions of times costs one row per task. A stream
    remembers the offsets it has seen instead: see `streaming.positions`.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns {missing} must be kept to drop copies")
    return df.distinct()


def select_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records of the listed topics only, each name matched exactly."""
    return df.where(F.col("topic").isin(list(topics)))


def first_start(spark: SparkSession, checkpoint: str) -> dt.datetime:
    """When the query of a checkpoint folder was first started, by the clock of its storage.

    The first call writes a small table beside the folder; its time is the answer from then on.
    """
    mark = f"{checkpoint.rstrip('/')}-first-start"
    spark.range(1).coalesce(1).write.mode("ignore").parquet(mark)
    return spark.read.schema("id long").parquet(mark).agg(F.min("_metadata.file_modification_time")).first()[0]


def feed_stream(spark: SparkSession, source: str, *, fmt: str = "parquet",
                glob: str | None = None, topics: Sequence[str] | None = None,
                starting: str = "latest", checkpoint: str | None = None,
                kafka_options: dict[str, str] | None = None,
                max_files_per_trigger: int | None = None,
                min_partitions: int | None = None) -> DataFrame:
    """Read the feed as an unbounded stream of envelope records.

    `starting` is where a first run begins: at "latest", the default, it takes
    what arrives from then on, at "earliest" all there is. Later runs resume
    from the query's checkpoint.

    fmt="kafka": `source` is the bootstrap servers; `topics` are subscribed.
    fmt="parquet": `source` is a folder of landed feed files (optionally
    narrowed by `glob`). Topic selection is a filter on the stream. "latest"
    leaves out files written before the first start, whose time is kept beside
    the query's `checkpoint` (see `first_start`); without one, all files are read.

    min_partitions spreads each micro-batch over at least that many tasks
    before decoding: Kafka splits its topic partitions (`minPartitions`), a
    file stream is spread round-robin.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topics or TOPICS))
            .option("startingOffsets", starting)
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*FEED_SCHEMA.fieldNames())
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(source)
    if starting == "latest" and checkpoint:
        df = df.where(F.col("_metadata.file_modification_time") > F.lit(first_start(spark, checkpoint)))
    if topics is not None:
        df = select_topics(df, topics)
    if min_partitions:
        df = df.repartition(min_partitions)
    return df
