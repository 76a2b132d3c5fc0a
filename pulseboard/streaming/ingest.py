"""Continuous ingest: the feed stream into the store, bad records aside.

Each micro-batch is decoded with the shared decoder, copies of records
already seen are dropped by (topic, partition, offset) — never by payload —
and the batch is split by topic into the commits, messages and submissions
tables, with rejected records and their reason going to a quarantine table.

Exactly-once on a file store comes from two pieces:
  * the query's checkpoint holds the feed position and the offsets seen,
    so a restart neither re-reads nor re-stores a record;
  * each epoch is written to a folder of its own in every table, named for the
    query and the epoch, and replaces it, so an epoch cut short and run again
    stores its rows once. Rows that other queries or jobs stored stay.
Stored files carry the record's feed position (topic, partition, offset)
next to the table's own columns; readers select the declared columns.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.operators.decode import decode_feed
from pulseboard.schemas import RECORD_KEY, STORED_RECORD_COLUMNS, TABLE_SCHEMAS, TOPICS
from pulseboard.sources.feed import feed_stream
from pulseboard.sources.store import table_path, write_jdbc_table
from pulseboard.streaming.positions import each_record_once
from pulseboard.streaming.state import disk_backed_state

QUARANTINE = "quarantine"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

PROVENANCE = [
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
]


def stored_file_schema(table: str) -> T.StructType:
    """Schema of a table's files as ingest writes them: columns plus position."""
    return T.StructType(list(TABLE_SCHEMAS[table].fields) + PROVENANCE)


def ingest_rows(feed: DataFrame, copy_slots: int = 0) -> DataFrame:
    """Decoded, de-copied records of a feed frame (stream or batch).

    Keeps what the sinks need: position, reason and all store columns, and the
    raw value of rejected records only, so that no accepted payload is moved.
    """
    d = decode_feed(feed, columns=[*STORED_RECORD_COLUMNS, "reason", "value"])
    d = d.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return each_record_once(d, copy_slots)


def checkpoint_query(spark: SparkSession, checkpoint: str) -> str | None:
    """The id of the query that a checkpoint folder belongs to; None for a new folder."""
    try:
        return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    except AnalysisException:
        return None


class StoreWriter:
    """foreachBatch sink writing one epoch to every table and the quarantine."""

    def __init__(self, store: str, checkpoint: str):
        self.store, self.checkpoint = store.rstrip("/"), checkpoint
        self.query: str | None = None

    def write_part(self, df: DataFrame, name: str, epoch_id: int) -> None:
        """Write (replace) one table's rows of an epoch."""
        self.query = self.query or checkpoint_query(df.sparkSession, self.checkpoint)
        df.write.mode("overwrite").parquet(f"{table_path(self.store, name)}/ingest-{self.query}-{int(epoch_id)}")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table in TOPICS:
                cols = [f.name for f in stored_file_schema(table).fields]
                part = rows.where(F.col("reason").isNull() & (F.col("topic") == F.lit(table)))
                self.write_part(part.select(*cols), table, epoch_id)
            bad = rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
            self.write_part(bad, QUARANTINE, epoch_id)
        finally:
            rows.unpersist()


class JdbcStoreWriter:
    """foreachBatch sink appending one epoch to database tables.

    Rows go to the commits, messages and submissions tables in their own
    columns, rejected records to a quarantine table. A plain JDBC append
    has no way to replace an epoch, so a micro-batch run again after a
    failure can append its rows twice (at-least-once); the record keys seen
    are still kept in the query's state, so a restart never re-stores
    records of committed epochs.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None,
                 quarantine_table: str = QUARANTINE):
        self.url, self.properties, self.quarantine_table = url, properties or {}, quarantine_table

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table in TOPICS:
                part = rows.where(F.col("reason").isNull() & (F.col("topic") == F.lit(table)))
                write_jdbc_table(part, self.url, table, self.properties)
            bad = rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
            writer = bad.write.format("jdbc").option("url", self.url).option("dbtable", self.quarantine_table)
            for k, v in self.properties.items():
                writer = writer.option(k, v)
            writer.mode("append").save()
        finally:
            rows.unpersist()


def start_ingest(spark: SparkSession, source: str, store: str, checkpoint: str, *,
                 fmt: str = "parquet", glob: str | None = None, starting: str = "earliest",
                 trigger: dict | None = None, max_files_per_trigger: int | None = None,
                 kafka_options: dict[str, str] | None = None,
                 writer=None, min_partitions: int | None = None,
                 copy_slots: int = 0) -> StreamingQuery:
    """Start the ingest query: feed `source` into the Parquet store `store`.

    A first run starts from the earliest record, or with `starting` "latest" from
    what arrives after it; later runs resume from `checkpoint`. `writer`
    replaces the Parquet sink (for example a `JdbcStoreWriter`).

    Copies are dropped by record key, whatever the delay between them. The offsets
    seen stay in state as bits, in RocksDB (on disk) unless the session chose a state
    store itself. `copy_slots` spreads the copies of a heavily re-landed record over
    several tasks (see `each_record_once`).
    """
    feed = feed_stream(spark, source, fmt=fmt, glob=glob, topics=None, starting=starting, checkpoint=checkpoint,
                       kafka_options=kafka_options, max_files_per_trigger=max_files_per_trigger,
                       min_partitions=min_partitions)
    w = ingest_rows(feed, copy_slots).writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    w = w.foreachBatch(writer or StoreWriter(store, checkpoint))
    with disk_backed_state(spark):
        return w.start()


def read_stored_records(spark: SparkSession, store: str) -> DataFrame:
    """Every record the ingest job has stored: position plus store columns.

    Columns a record's kind lacks are NULL.
    """
    out = None
    for table in TOPICS:
        df = spark.read.schema(stored_file_schema(table)).option("recursiveFileLookup", "true").parquet(table_path(store, table))
        cols = [
            F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
            for c in STORED_RECORD_COLUMNS
        ]
        df = df.select(*cols)
        out = df if out is None else out.unionByName(df)
    return out


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected records with their reason, as ingest set them aside."""
    return spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(table_path(store, QUARANTINE))


def reset_jdbc_store(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> None:
    """Empty the three database tables (truncate, keeping them); only on request."""
    for table in TOPICS:
        write_jdbc_table(spark.createDataFrame([], TABLE_SCHEMAS[table]), url, table, properties,
                         mode="overwrite")


def reset_store(spark: SparkSession, store: str) -> None:
    """Empty the three stored tables and the quarantine; only on request.

    Each table is replaced by an empty typed table, so readers keep working.
    """
    for table in TOPICS:
        spark.createDataFrame([], stored_file_schema(table)).write.mode("overwrite").parquet(
            table_path(store, table)
        )
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("overwrite").parquet(
        table_path(store, QUARANTINE)
    )
