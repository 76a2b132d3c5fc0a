"""Publishing stored rows as JSON events, one topic per kind."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.payload import encode_json
from pulseboard.schemas import TOPICS, table_columns


def encode_events(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(topic, value) for every stored row, repeated rows included.

    value is UTF-8 JSON of one object keyed by the table's column names,
    every value a JSON string or null; times carry six fraction digits and
    no zone, so decoding gives back the stored row exactly.
    """
    out = None
    for table in TOPICS:
        cols = table_columns(table)
        df = tables[table].select(F.lit(table).alias("topic"), encode_json(cols).alias("value"))
        out = df if out is None else out.unionByName(df)
    return out


def publish_to_folders(events: DataFrame, target: str) -> None:
    """Write events split by topic into `<target>/topic=<name>/` folders."""
    events.write.mode("append").partitionBy("topic").parquet(target)


def publish_as_feed(events: DataFrame, target: str) -> None:
    """Write events as landed feed records, which a stream can ingest.

    Each writing task is a partition of its topics and numbers its own records, so offsets
    need no pass over all events. The send time is that of publishing.
    """
    number = F.monotonically_increasing_id()  # the task, then 33 bits that count its rows
    partition, offset = F.shiftright(number, 33).cast("int"), number.bitwiseAND(F.lit((1 << 33) - 1))
    records = events.select("topic", partition.alias("partition"), offset.alias("offset"), F.current_timestamp().alias("timestamp"),
                            F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"), "value")
    records.write.parquet(target)


def publish_to_kafka(events: DataFrame, bootstrap_servers: str,
                     options: Mapping[str, str] | None = None) -> None:
    """Write each event to the Kafka topic named in its `topic` column."""
    w = events.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
