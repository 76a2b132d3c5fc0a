"""The team report run at set times, with all runs kept as a history."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.feed_history import report_gains, running_report
from pulseboard.session import run_folder
from pulseboard.sources.feed import feed_path, read_feed

HISTORY = "run_time timestamp_ntz, metric string, team_id string, user_id string, sentiment string, added long, total long"
#: Lists the folders of whole runs, each with the instant up to which it has counted.
RUNS = "_runs"
PERIOD_HOURS = 6.0


def _runs(spark: SparkSession, history: str) -> dict[int, str]:
    try:
        rows = spark.read.schema("until long, folder string").json(f"{history}/{RUNS}").collect()
    except AnalysisException:
        return {}  # nothing has run yet
    return {r["until"]: r["folder"] for r in rows}


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All runs of a history: run_time, the group, and the records it gained then and had in all."""
    folders = [f"{history}/{folder}" for folder in _runs(spark, history).values()]
    return spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)


def extend_history(spark: SparkSession, feed: DataFrame, history: str, now: dt.datetime, period_hours: float = PERIOD_HOURS) -> None:
    """Add the runs that are due by `now` and not in the history yet.

    Runs take place at whole multiples of the period since 1970 in UTC, and each counts the
    records sent since the one before. Only those are read from the feed. A run that was cut
    short isn't in the list of runs and so counts as not made; one that is there isn't made
    again. A history has one period and one writer at a time.
    """
    period = round(period_hours * 3_600_000_000)
    now_micros = (now.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    until, last = now_micros - now_micros % period, max(_runs(spark, history), default=None)
    if last is not None and until <= last:
        return
    instant = lambda micros: F.timestamp_micros(F.lit(micros))
    new = feed.where(F.col("timestamp") < instant(until))
    if last is not None:
        new = new.where(F.col("timestamp") >= instant(last))
    folder = run_folder(spark, "run").rsplit("/", 1)[1]
    running_report(report_gains(new, period), read_history(spark, history)).write.parquet(f"{history}/{folder}")
    spark.createDataFrame([(until, folder)], "until long, folder string").coalesce(1).write.mode("append").json(f"{history}/{RUNS}")


def periodic_team_report_job(spark: SparkSession, location: str, period_hours: float = PERIOD_HOURS) -> DataFrame:
    """The team report of every run over the landed feed, with each group's gains and totals."""
    feed, history = read_feed(spark, feed_path(location)), run_folder(spark, "report-history")
    last = feed.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    if last is not None:
        end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=last, hours=period_hours)
        extend_history(spark, feed, history, end, period_hours)
    return read_history(spark, history)
