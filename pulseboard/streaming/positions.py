"""Dropping copies of feed records from a stream, by their offsets.

A topic partition numbers its records, so the records seen are kept as bits: one state
row for each block of offsets, instead of one for each record. A block's bits are
compressed, which leaves a few bytes once it is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.times import ntz_micros, utc_instant_as_ntz
from pulseboard.schemas import RECORD_KEY
from pulseboard.sources.feed import distinct_records

#: Offsets in one block.
BLOCK = 1 << 16
#: Stands for a NULL time while rows are in pandas, which knows fewer years than Spark.
NO_TIME = -(1 << 63)


def _not_seen(columns: list[str]):
    """Pass on these columns of the first row of each offset, and remember the offsets of the block."""
    def run(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)) if state.exists else np.zeros(BLOCK, np.uint8)
        for frame in frames:
            place = frame["offset"].to_numpy() % BLOCK
            new = (seen[place] == 0) & ~frame["offset"].duplicated().to_numpy()
            seen[place] = 1
            yield frame.loc[new, columns]
        state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))

    return run


def _times_as_numbers(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        column = ntz_micros(column)
    elif isinstance(field.dataType, T.TimestampType):
        column = F.unix_micros(column)
    else:
        return column
    return F.coalesce(column, F.lit(NO_TIME)).alias(field.name)


def _numbers_as_times(field: T.StructField) -> Column:
    instant = F.timestamp_micros(F.nullif(F.col(field.name), F.lit(NO_TIME)))
    if isinstance(field.dataType, T.TimestampNTZType):
        return utc_instant_as_ntz(instant).alias(field.name)
    return instant.alias(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)


def drop_seen_records(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of a stream whose (topic, partition, offset) hasn't come before.

    Exact however late a copy comes and whatever offsets are missing. Columns are the
    record key, texts, binaries and times. `columns` are those to give back, all by default;
    each value given back passes through a Python worker twice.
    """
    fields = [f for f in feed.schema.fields if columns is None or f.name in columns]
    times = (T.TimestampType, T.TimestampNTZType)
    plain = T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, times) else f.dataType) for f in fields])
    taken = [f for f in feed.schema.fields if f in fields or f.name in RECORD_KEY]
    rows = feed.select(*map(_times_as_numbers, taken), F.expr(f"offset div {BLOCK}").alias("_block"))
    rows = rows.groupBy(*RECORD_KEY[:2], "_block").applyInPandasWithState(
        _not_seen(plain.fieldNames()), plain, "seen binary", "append", "NoTimeout")
    return rows.select(*map(_numbers_as_times, fields))


def each_record_once(feed: DataFrame, copy_slots: int = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record of a feed frame, stream or batch, with all columns or those listed.

    `copy_slots` = n > 1 is for streams in which one record can be landed very many times:
    its copies are dealt at random over n tasks first, which leave n of them at most. That
    takes a state row for each record and slot.
    """
    if not feed.isStreaming:
        records = distinct_records(feed)
        return records.select(*columns) if columns else records
    if copy_slots > 1:
        # Seeded, so that a micro-batch that runs again deals its rows alike.
        dealt = feed.withColumn("_copy_slot", F.floor(F.rand(seed=7) * copy_slots))
        feed = dealt.dropDuplicates([*RECORD_KEY, "_copy_slot"]).drop("_copy_slot")
    return drop_seen_records(feed, columns)
