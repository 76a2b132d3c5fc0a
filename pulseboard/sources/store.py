"""The activity store: three insert-only tables, commits, messages, submissions.

A store is a folder holding one Parquet table per name (`<store>/<name>.parquet`,
a file or a folder of files), or a JDBC database with tables of those names.
Tables are always read with their declared schema: columns missing from the
files read as NULL, extra columns are ignored, and `timestamp` stays a
zone-less wall-clock time whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.schemas import TABLE_SCHEMAS, TOPICS


def table_path(store: str, table: str) -> str:
    """Location of a stored table inside a store folder."""
    return f"{store.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a frame onto a table's declared columns and types.

    A missing column becomes a typed NULL; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in TABLE_SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read a whole stored table from a Parquet store.

    Parquet splits the read into parallel pieces by file and row group
    (`spark.sql.files.maxPartitionBytes`), so the scan widens with the data;
    filters and column choices of later steps reach the scan.
    """
    if table not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(TABLE_SCHEMAS)}")
    df = spark.read.schema(TABLE_SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(table_path(store, table))
    return conform(df, table)


def read_tables(spark: SparkSession, store: str,
                tables: Iterable[str] = TOPICS) -> dict[str, DataFrame]:
    """Read several stored tables by name."""
    return {t: read_table(spark, store, t) for t in tables}


def range_predicates(column: str, lower, upper, pieces: int) -> list[str]:
    """WHERE clauses that split a column's values into `pieces` ranges.

    Bounds are numbers or datetimes (ISO text is accepted). The first piece
    is open below and also takes NULLs, the last is open above, so together
    the pieces cover every row exactly once whatever the data's range.
    """
    if isinstance(lower, str):
        lower, upper = dt.datetime.fromisoformat(lower), dt.datetime.fromisoformat(upper)
    if pieces < 1 or not lower < upper:
        raise ValueError("need pieces >= 1 and lower < upper")
    step = (upper - lower) / pieces
    cuts = [lower + step * i for i in range(1, pieces)]

    def lit(v):
        return f"'{v.isoformat(sep=' ')}'" if isinstance(v, dt.datetime) else repr(v)

    col = f'"{column}"'
    if not cuts:
        return ["1 = 1"]
    preds = [f"{col} < {lit(cuts[0])} OR {col} IS NULL"]
    preds += [f"{col} >= {lit(a)} AND {col} < {lit(b)}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{col} >= {lit(cuts[-1])}")
    return preds


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = "timestamp",
                    lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table from a database, in parallel range pieces.

    With bounds and a piece count the read is split into that many queries
    on ranges of `partition_column` (see `range_predicates`): no row is lost
    or read twice. With a piece count alone the database is asked for the
    column's smallest and largest value first. Without one it is one query.
    Times come back zone-less (`preferTimestampNTZ`).
    """
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    if partition_column and num_partitions and lower_bound is None and upper_bound is None:
        ends = f'(SELECT MIN("{partition_column}") AS "low", MAX("{partition_column}") AS "high" FROM {table}) ends'
        found = spark.read.jdbc(url, ends, properties=props).first()
        if found["low"] is not None and found["low"] < found["high"]:
            lower_bound, upper_bound = found["low"], found["high"]
    if partition_column and lower_bound is not None and upper_bound is not None and num_partitions:
        preds = range_predicates(partition_column, lower_bound, upper_bound, num_partitions)
        df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    else:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in props.items():
            reader = reader.option(k, v)
        df = reader.load()
    return conform(df, table)


def write_jdbc_table(df: DataFrame, url: str, table: str,
                     properties: Mapping[str, str] | None = None,
                     mode: str = "append", batch_size: int = 10_000) -> None:
    """Append (or overwrite, truncating) a stored table in a database."""
    writer = (
        conform(df, table).write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .mode(mode)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A typed frame with a table's columns and no rows."""
    return spark.createDataFrame([], TABLE_SCHEMAS[table])


def create_tables(spark: SparkSession, store: str, tables: Iterable[str] = TOPICS) -> None:
    """Create the typed, nullable tables of a Parquet store, empty."""
    for t in tables:
        empty_table(spark, t).write.mode("ignore").parquet(table_path(store, t))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Make frames queryable in SQL under their names (session views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Run a caller's SQL text against tables registered under their names."""
    register_views(tables)
    return spark.sql(sql)
