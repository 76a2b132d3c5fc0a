"""Feed health: re-deliveries, rejects, lateness and out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.times import ntz_micros
from pulseboard.operators.decode import accepted, decode_feed, decode_table, quarantine
from pulseboard.schemas import KIND_OF_TABLE, RECORD_KEY, TOPICS
from pulseboard.session import checkpoint_root
from pulseboard.sources.feed import distinct_records

def redelivery_report(feed: DataFrame) -> DataFrame:
    """Per topic: landed rows, distinct records and distinct non-NULL payloads.

    The gaps measure repeated landing (rows > records) and repeated payloads
    under new positions (records > distinct_values). Payloads are compared
    by their SHA-256; the distinct pass is partial-aggregated before it
    shuffles, so repeated payloads collapse map-side.
    """
    per_record = feed.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    landed = per_record.groupBy("topic").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
    )
    values = (
        feed.where(F.col("value").isNotNull())
        .select("topic", F.unhex(F.sha2("value", 256)).alias("digest")).distinct()
        .groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = landed.join(values, "topic", "left").select(
        "topic", "rows", "records", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")
    )
    return out.orderBy("topic")


def reject_reason_counts(feed: DataFrame) -> DataFrame:
    """Rejected records per (topic, reason), each record counted once."""
    out = quarantine(feed).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
    return out.orderBy("topic", "reason")


# Delay bands, upper bounds in microseconds (exclusive), in order.
DELAY_BANDS = (
    ("under_1s", 1_000_000),
    ("under_1m", 60_000_000),
    ("under_1h", 3_600_000_000),
    ("under_1d", 86_400_000_000),
)


def _timed_records(feed: DataFrame) -> DataFrame:
    """Accepted records of the three topics with an event time, one row each."""
    cols = [*RECORD_KEY, "send_time", "event_time"]
    d = accepted(decode_feed(feed.where(F.col("topic").isin(list(TOPICS))), columns=[*cols, "reason"]))
    d = d.where(F.col("event_time").isNotNull()).select(*cols)
    return distinct_records(d).select(*RECORD_KEY, "send_time", "event_time")


def feed_lateness_profile(feed: DataFrame) -> DataFrame:
    """Records and largest delay per (topic, delay band).

    delay = send time (UTC wall clock) - event time. Bands: early (< 0),
    under_1s, under_1m, under_1h, under_1d, over_1d.
    """
    recs = _timed_records(feed)
    delay = F.unix_micros(F.col("send_time")) - ntz_micros(F.col("event_time"))
    band = F.when(delay < 0, F.lit("early"))
    for name, bound in DELAY_BANDS:
        band = band.when(delay < F.lit(bound), F.lit(name))
    band = band.otherwise(F.lit("over_1d"))
    out = recs.select("topic", band.alias("band"), delay.alias("delay_us")).groupBy("topic", "band").agg(
        F.count(F.lit(1)).alias("records"),
        (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )
    return out.orderBy("topic", "band")


LAG_THRESHOLDS_SECONDS = (10, 60, 600, 3600)


def out_of_order_records(feed: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """How far event times run backwards inside each topic partition.

    A record's lag is the largest event time among earlier-offset timed
    records of its partition minus its own, floored at 0. The running
    maximum is computed in two levels so no single task holds a whole topic
    partition: offsets are cut into blocks of `block_size`, and one window
    pass per block yields both the running maximum inside the block and the
    block's maximum; a window over the (few) block maxima of a partition gives
    the maximum of all earlier blocks, joined back by block.

    Both levels read the decoded records, so the narrow (position, time)
    rows are written once to the session's checkpoint folder and the payloads
    are parsed a single time; this runs when the function is called.
    """
    recs = _timed_records(feed).select(
        "topic", "partition", "offset", ntz_micros(F.col("event_time")).alias("t_us"),
        F.floor(F.col("offset") / F.lit(block_size)).alias("block"),
    )
    checkpoint_root(recs.sparkSession)
    recs = recs.checkpoint(eager=True)
    part = ["topic", "partition"]
    in_block = Window.partitionBy(*part, "block").orderBy("offset")
    windowed = recs.select(
        *part, "block", "t_us",
        F.max("t_us").over(in_block.rowsBetween(Window.unboundedPreceding, -1)).alias("before_in_block"),
        F.max("t_us").over(Window.partitionBy(*part, "block")).alias("block_max"),
    )
    earlier_blocks = Window.partitionBy(*part).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_prefix = (
        windowed.groupBy(*part, "block").agg(F.max("block_max").alias("block_max"))
        .select(*part, "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    )
    joined = windowed.join(block_prefix, [*part, "block"], "inner")
    prev_max = F.greatest(F.col("before_in_block"), F.col("before_block"))
    lag = F.greatest(F.coalesce(prev_max - F.col("t_us"), F.lit(0)), F.lit(0))
    lags = joined.select("topic", lag.alias("lag_us"))
    per_topic = lags.groupBy("topic").agg(
        F.max("lag_us").alias("max_lag_us"),
        *[
            F.count_if(F.col("lag_us") > F.lit(t * 1_000_000)).alias(f"over_{t}")
            for t in LAG_THRESHOLDS_SECONDS
        ],
    )
    stacked = per_topic.select(
        "topic",
        (F.col("max_lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).alias("threshold_seconds"), F.col(f"over_{t}").alias("records"))
                    for t in LAG_THRESHOLDS_SECONDS
                ]
            )
        ).alias("r"),
    )
    out = stacked.select(
        "topic",
        F.col("r.threshold_seconds").cast("int").alias("threshold_seconds"),
        F.col("r.records").cast("long").alias("records"),
        "max_lag_seconds",
    )
    return out.orderBy("topic", "threshold_seconds")


REDELIVERY_REPORT_SQL = """
SELECT topic, count(*) AS rows,
       count(DISTINCT (partition, "offset")) AS records,
       count(DISTINCT value) AS distinct_values
FROM activity_feed GROUP BY topic ORDER BY topic
"""


def feed_store_drift(feed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per kind and team: stored rows against accepted feed records.

    stored counts the team's rows in the store table (repeated rows each
    time); fed counts the accepted feed records of that topic (each record
    once); diff = stored - fed. NULL team is a team of its own. Both sides
    are grouped counts combined by a union grouped by key, so no join and no
    hot-team reducer.
    """
    parts = []
    for table in TOPICS:
        kind = F.lit(KIND_OF_TABLE[table])
        stored = tables[table].select(kind.alias("kind"), "team_id",
                                      F.lit(1).alias("s"), F.lit(0).alias("f"))
        fed = decode_table(feed, table, columns=["team_id"]).select(
            kind.alias("kind"), "team_id", F.lit(0).alias("s"), F.lit(1).alias("f"))
        parts += [stored, fed]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    out = rows.groupBy("kind", "team_id").agg(
        F.sum("s").cast("long").alias("stored"), F.sum("f").cast("long").alias("fed")
    )
    out = out.withColumn("diff", F.col("stored") - F.col("fed"))
    return out.orderBy(F.col("kind"), F.col("team_id").asc_nulls_first())
