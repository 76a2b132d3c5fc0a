"""Micro-batch sinks that stay correct when an epoch runs again.

`foreachBatch` delivers each epoch at least once: after a failure Spark runs
the same epoch, with the same rows, again. Every sink here writes an epoch
to its own folder and replaces that folder, so a repeated epoch leaves the
output as one run would. Each writes the whole batch frame in one pass;
nothing is shown, sampled or collected.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_COL = "epoch_id"
QUERY_COL = "query_id"
LATEST = "_latest"


def epoch_folder(spark: SparkSession, epoch_id: int) -> str:
    """The folder of an epoch of the query that is running, apart from those of other queries."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    return f"{QUERY_COL}={query}/{EPOCH_COL}={int(epoch_id)}"


def _small_table(spark: SparkSession, **columns: list) -> DataFrame:
    """A frame of a few values. Made from Arrow data, it needs no Python worker on an executor."""
    return spark.createDataFrame(pa.table(columns))


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _set_latest(spark: SparkSession, target: str, folder: str, epoch_id: int) -> None:
    _small_table(spark, folder=[folder], epoch_id=[int(epoch_id)]).coalesce(1).write.mode("overwrite").json(f"{target}/{LATEST}")


def _latest(spark: SparkSession, target: str) -> tuple[str, int] | None:
    """The folder written last below target, and its epoch; None before the first."""
    try:
        row = spark.read.schema("folder string, epoch_id long").json(f"{target}/{LATEST}").first()
    except AnalysisException:
        return None
    return (row["folder"], row["epoch_id"]) if row else None


class EpochSnapshotSink:
    """Writes each epoch's whole frame to a folder of its query and epoch, replacing it,
    and notes it as the latest."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        folder = epoch_folder(batch.sparkSession, epoch_id)
        batch.write.mode("overwrite").parquet(f"{self.target}/{folder}")
        _set_latest(batch.sparkSession, self.target, folder, epoch_id)


PARTS = "_parts"
#: Tasks, and so files, that the rows of one hour are dealt to.
SLOTS = 4


def _parts(spark: SparkSession, target: str) -> tuple[int, dict[str, int]]:
    """The version of a table in parts, and which of a part's two places holds it."""
    try:
        rows = spark.read.schema("part string, place int, version long").json(f"{target}/{PARTS}/*").collect()
    except AnalysisException:
        return 0, {}
    version = max((r["version"] for r in rows), default=0)
    return version, {r["part"]: r["place"] for r in rows if r["version"] == version}


def _read_places(spark: SparkSession, target: str, schema: T.StructType, places: dict[str, int]) -> DataFrame:
    paths = [f"{target}/place={place}/part={part}" for part, place in places.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else _no_rows(spark, schema)


def read_parts(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All rows of a table that an UpsertSink keeps."""
    return _read_places(spark, target.rstrip("/"), schema, _parts(spark, target.rstrip("/"))[1])


class UpsertSink:
    """Merges each epoch's rows into a table with one row per key.

    The table is split by the hour of `time_col`. A trigger reads and writes only the hours
    it has rows for, so its cost doesn't grow with the table. Each hour has two places: the
    merged rows go to the one not in use, and a small list of the places in use then moves on.
    So readers of the list never see half of a merge, a stop at any point loses nothing, an
    epoch that runs again merges the same rows to the same result, and no older copy stays.
    """

    def __init__(self, target: str, schema: T.StructType, keys: list[str], time_col: str = "window_start"):
        self.target, self.schema, self.keys, self.time_col = target.rstrip("/"), schema, keys, time_col

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, time = batch.sparkSession, F.col(self.time_col)
        part = F.coalesce(F.format_string("%04d%02d%02d%02d", F.year(time), F.month(time), F.dayofmonth(time), F.hour(time)), F.lit("none"))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in batch.select(part).distinct().collect()]
            if not touched:
                return
            version, places = _parts(spark, self.target)
            old = _read_places(spark, self.target, self.schema, {p: places[p] for p in touched if p in places})
            rows = batch.withColumn("_new", F.lit(1)).unionByName(old.withColumn("_new", F.lit(0)))
            # One shuffle brings a key's rows together and an hour's rows to the few tasks that write its files.
            rows = rows.withColumns({"part": part, "_slot": F.pmod(F.hash(*self.keys), F.lit(SLOTS))}).repartition("part", "_slot")
            newest = Window.partitionBy("part", "_slot", *self.keys).orderBy(F.desc("_new"))
            merged = rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "_new", "_slot")
            moved = {p: 1 - places.get(p, 1) for p in touched}
            to_place = _small_table(spark, part=list(moved), place=list(moved.values()))
            (merged.join(F.broadcast(to_place), "part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place", "part").parquet(self.target))
            now = places | moved
            _small_table(spark, part=list(now), place=list(now.values()), version=[version + 1] * len(now)).coalesce(1).write.mode(
                "overwrite").json(f"{self.target}/{PARTS}/{(version + 1) % 2}")
        finally:
            batch.unpersist()


def read_epochs(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All epochs written by any query, with epoch_id (bigint) as a column."""
    full = T.StructType([*schema.fields, T.StructField(QUERY_COL, T.StringType(), True), T.StructField(EPOCH_COL, T.LongType(), True)])
    return spark.read.schema(full).option("basePath", target).parquet(target).drop(QUERY_COL)


def last_epoch(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows written last, with their epoch_id: only that folder is read."""
    latest = _latest(spark, target)
    if not latest:
        return _no_rows(spark, schema).withColumn(EPOCH_COL, F.lit(None).cast("long"))
    folder, epoch_id = latest
    return spark.read.schema(schema).parquet(f"{target}/{folder}").withColumn(EPOCH_COL, F.lit(epoch_id).cast("long"))
