"""Intermediate tables."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from pulseboard.llm.tables import BATCH_ROWS, BATCH_SETTING, SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}


def test_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts, "counts")
    for _ in range(100):  # they are removed in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert {r["k"]: r["count"] for r in table.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert counts.count() == 7  # it can still be computed again


def test_python_workers_get_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    setting = spark.conf.get(BATCH_SETTING, None)
    found = [r["rows"] for r in stored(spark.range(0, 3500, 1, 1).mapInArrow(sizes, "rows long"), "sizes").collect()]
    assert sum(found) == 3500 and max(found) <= BATCH_ROWS
    assert spark.conf.get(BATCH_SETTING, None) == setting
