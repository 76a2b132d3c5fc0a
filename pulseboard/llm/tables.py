"""Reading input tables, and keeping intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import run_folder

#: Bytes of text that a task turns into arrays at once.
SLICE_BYTES = 2 << 20
#: Rows that it turns into arrays at once.
SLICE_ROWS = 500
#: Removes the files of a query's shuffles when it has ended, instead of some time after its DataFrame is gone.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of rows that a task holds before it writes them to an intermediate table.
GROUP_BYTES = 16 << 20
#: How many rows go to a Python worker at once. Spark's own 10,000 are 100 MB of long texts or their tokens,
#: which the executor and its worker each hold.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation, later plans
    see the table's true size, and a result that several steps read is
    computed once. What was shuffled on the way is removed at once, and Python
    workers get BATCH_ROWS rows at a time.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    settings = {SHUFFLE_CLEANUP: "true", BATCH_SETTING: str(BATCH_ROWS)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.option("parquet.block.size", GROUP_BYTES).parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold at most SLICE_ROWS rows and about `most` bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    begin = held = 0
    for row, size in enumerate(sizes):
        if row - begin == SLICE_ROWS or row > begin and held + size > most:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += size
    if begin < len(sizes):
        yield batch.slice(begin)
