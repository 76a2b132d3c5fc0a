"""What was known when: counts over the feed by the time at which records were sent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.times import utc_instant_as_ntz
from pulseboard.operators.decode import accepted, decode_feed
from pulseboard.operators.windows import LIVE_WINDOWS, WindowSpec
from pulseboard.schemas import COMMITS, MESSAGES, RECORD_KEY, SUBMISSIONS, TOPICS
from pulseboard.sources.feed import distinct_records


def _at_close(feed: DataFrame, spec: WindowSpec) -> DataFrame:
    columns = ["partition", "offset", "send_time", "timestamp", *spec.keys]
    decoded = decode_feed(feed.where(F.col("topic") == spec.table), columns=[*columns, "reason"], topic=spec.table)
    rows = distinct_records(accepted(decoded).select(*columns), ("partition", "offset"))
    rows = rows.select(F.window("timestamp", spec.size, spec.slide).alias("window"), utc_instant_as_ntz(F.col("send_time")).alias("sent"), *spec.keys)
    counts = rows.groupBy("window", *spec.keys).agg(
        F.count_if(F.col("sent") < F.col("window.end")).alias("count_at_close"),
        F.count(F.lit(1)).alias("final_count"), F.max("sent").alias("settled_at"))
    sentiment = F.col("sentiment") if "sentiment" in spec.keys else F.lit(None).cast("string")
    return counts.select(F.lit(spec.tag).alias("event_type"), F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "team_id", sentiment.alias("sentiment"), "count_at_close", "final_count", "settled_at")


def counts_at_close(feed: DataFrame) -> DataFrame:
    """For each live count of a window: what it could be when the window closed, what it came to, and when.

    count_at_close has the records sent before the end of the window, final_count all of
    them; settled_at is when the last one was sent. Send times are given in UTC.
    """
    return reduce(DataFrame.unionByName, [_at_close(feed, spec) for spec in LIVE_WINDOWS])


#: The metrics of a report, with the table and the columns that each counts by.
METRICS = (("commits_per_team", COMMITS, ("team_id",)), ("top_contributors", COMMITS, ("user_id",)),
           ("submissions_per_team", SUBMISSIONS, ("team_id",)), ("sentiment_per_team", MESSAGES, ("team_id", "sentiment")))
GROUP = ("metric", "team_id", "user_id", "sentiment")


def run_after(sent: Column, period: int) -> Column:
    """The first whole multiple of a period (in microseconds) later than an instant."""
    at = F.unix_micros(sent)
    return F.timestamp_micros(at - F.pmod(at, F.lit(period)) + period)


def report_gains(feed: DataFrame, period: int) -> DataFrame:
    """Records that each group of the team report gained in each run: run_time, the group and `added`."""
    columns = [*RECORD_KEY, "send_time", "team_id", "user_id", "sentiment"]
    decoded = decode_feed(feed.where(F.col("topic").isin(list(TOPICS))), columns=[*columns, "reason"])
    records = distinct_records(accepted(decoded).select(*columns))
    # One pass counts by all columns; the few rows that are left serve every metric.
    counts = records.groupBy(utc_instant_as_ntz(run_after(F.col("send_time"), period)).alias("run_time"), "topic", "team_id", "user_id", "sentiment").count()
    group = lambda metric, keys: F.struct(F.lit(metric).alias("metric"), *[
        (F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in GROUP[1:]])
    of_table = {t: F.array(*[group(metric, keys) for metric, table, keys in METRICS if table == t]) for t in TOPICS}
    groups = F.coalesce(*[F.when(F.col("topic") == t, found) for t, found in of_table.items()])
    return counts.select("run_time", "count", F.inline(groups)).groupBy("run_time", *GROUP).agg(F.sum("count").alias("added"))


def running_report(gains: DataFrame, earlier: DataFrame) -> DataFrame:
    """Gains with each group's total so far, which goes on from the totals of earlier runs."""
    before = earlier.groupBy(*GROUP).agg(F.max("total").alias("added"))  # totals never fall
    rows = gains.unionByName(before.withColumn("run_time", F.lit(None).cast("timestamp_ntz")))
    so_far = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("run_time")).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("total", F.sum("added").over(so_far)).where("run_time IS NOT NULL").select("run_time", *GROUP, "added", "total")
