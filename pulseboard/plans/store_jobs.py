"""Jobs that write stored tables: repair, move and standardize a store.

Each has a function with explicit locations, for the command line, and a job over a folder
of tables that leaves the folder as it is and writes below the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.times import ntz_micros
from pulseboard.operators import decode
from pulseboard.operators.spelling import standardize
from pulseboard.schemas import KIND_OF_TABLE, RECORD_KEY, STORED_RECORD_COLUMNS, SUBMISSIONS, TOPICS, table_columns
from pulseboard.session import run_folder
from pulseboard.sources.feed import feed_path, read_feed
from pulseboard.sources.publish import encode_events, publish_as_feed
from pulseboard.sources.store import conform, create_tables, read_table, read_tables, table_path
from pulseboard.streaming import live
from pulseboard.streaming.ingest import QUARANTINE, read_quarantine, start_ingest

#: The columns of all three tables.
ALL_COLUMNS = tuple(dict.fromkeys(c for t in TOPICS for c in table_columns(t) if c != "timestamp")) + ("timestamp",)


def activity_rows(tables: Mapping[str, DataFrame], *more: str) -> DataFrame:
    """The rows of all tables with their kind; columns that a kind lacks are NULL."""
    out = None
    for table in TOPICS:
        own = set(table_columns(table))
        rows = tables[table].select(
            F.lit(KIND_OF_TABLE[table]).alias("kind"),
            *[F.col(c) if c in own else F.lit(None).cast("string").alias(c) for c in ALL_COLUMNS], *more)
        out = rows if out is None else out.unionByName(rows)
    return out


def _append(rows: DataFrame, store: str, run: str) -> None:
    """Add rows with a kind to their tables, in a folder of their own for this run."""
    for table in TOPICS:
        own = rows.where(F.col("kind") == KIND_OF_TABLE[table])
        conform(own, table).write.parquet(f"{table_path(store, table)}/{run}")


def _event_name() -> Column:
    """A digest of a row's kind and columns, in which NULL and any text differ."""
    fields = [F.col(c) for c in ("kind", *ALL_COLUMNS[:-1])] + [ntz_micros(F.col("timestamp")).alias("at")]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256))


def named_events(feed: DataFrame) -> DataFrame:
    """All rows of the feed, decoded, with the kind and the digest (`name`) of their event.
    Only rejected rows keep their payload."""
    kind = F.coalesce(*[F.when(F.col("topic") == table, kind) for table, kind in KIND_OF_TABLE.items()])
    rows = decode.decode_feed(feed, columns=[*STORED_RECORD_COLUMNS, "reason", "value"])
    rows = rows.withColumns({"kind": kind, "value": F.when(F.col("reason").isNotNull(), F.col("value"))})
    return rows.withColumn("name", _event_name())


def missing_events(events: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Accepted feed events that the stored tables hold less often than the feed: their
    columns, and fed, stored and missing, how often each side has them.

    `events` are those of `named_events`, best from a table, as they are read twice. Only
    digests are shuffled to count both sides; texts move once, to meet the counts.
    """
    fed = decode.accepted(events)
    records = fed.select(*RECORD_KEY, "name").distinct()
    counts = records.select("name", F.lit(1).alias("fed")).unionByName(
        activity_rows(tables).select(_event_name().alias("name"), F.lit(0).alias("fed")))
    lacking = counts.groupBy("name").agg(F.sum("fed").alias("fed"), F.sum(1 - F.col("fed")).alias("stored")).where("fed > stored")
    # Any record with the event's values gives them.
    values = fed.select("name", "kind", *ALL_COLUMNS).join(lacking, "name")
    once = values.groupBy("name").agg(F.first(F.struct("kind", *ALL_COLUMNS, "fed", "stored")).alias("event"))
    return once.select("event.*").withColumn("missing", F.col("fed") - F.col("stored"))


def backfill_store(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Append to the tables of a Parquet store each accepted feed event that they lack.

    Returns the events (see `missing_events`). No stored row is changed. A run that is cut
    short can run again, and one after a whole run appends nothing. Bad records that the
    quarantine lacks are added to it. The tables have to be folders, as ingest writes them.
    """
    run = run_folder(spark, "backfill")
    name = run.rsplit("/", 1)[1]
    # The feed is read and decoded once, for its events and for its bad records.
    named_events(feed).write.parquet(f"{run}/events")
    events = spark.read.parquet(f"{run}/events")
    missing_events(events, read_tables(spark, store)).write.parquet(f"{run}/missing")
    found = spark.read.parquet(f"{run}/missing")
    _append(found.withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "missing"))), store, name)
    bad = decode.quarantine(events)
    try:
        bad = bad.join(read_quarantine(spark, store).select(*RECORD_KEY), list(RECORD_KEY), "left_anti")
    except AnalysisException:
        pass  # the store has no quarantine yet
    bad.write.parquet(f"{table_path(store, QUARANTINE)}/{name}")
    return found


def copy_store(tables: Mapping[str, DataFrame], target: str) -> None:
    """Write tables as a new store; the target must have none yet."""
    for table in TOPICS:
        conform(tables[table], table).write.parquet(table_path(target, table))


def backfill_store_from_feed_job(spark: SparkSession, location: str) -> DataFrame:
    """Feed events that the stored tables lack, appended to a copy of the store."""
    store = f"{run_folder(spark, 'backfilled')}/store"
    copy_store(read_tables(spark, location), store)
    return backfill_store(spark, read_feed(spark, feed_path(location)), store)


def fill_challenges(submissions: DataFrame, feed: DataFrame) -> DataFrame:
    """Submissions, each lacking challenge taken from the feed, and whether it was `filled`.

    The feed's records of the same team, status and time must name exactly one challenge,
    as 'challenge_id' or else as 'track'. NULL in any of the three matches nothing. Only
    rows that may be filled are shuffled.
    """
    keys = ["team_id", "status", "timestamp"]
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    decoded = decode.decode_feed(feed.where(F.col("topic") == SUBMISSIONS), challenge_alias=True,
                                 columns=[*keys, "challenge_id", "reason"], topic=SUBMISSIONS)
    named = decode.accepted(decoded).where(known).groupBy(*keys).agg(F.min("challenge_id").alias("found"), F.max("challenge_id").alias("other"))
    named = named.where("found = other").drop("other")
    lacking = known & F.col("challenge_id").isNull()
    repaired = submissions.where(lacking).join(named, keys, "left").withColumn("challenge_id", F.col("found"))
    columns = table_columns(SUBMISSIONS)
    return (submissions.where(~lacking).select(*columns, F.lit(False).alias("filled"))
            .unionByName(repaired.select(*columns, F.col("found").isNotNull().alias("filled"))))


def repair_submissions(spark: SparkSession, feed: DataFrame, store: str, target: str) -> DataFrame:
    """Write a store's submissions with their lacking challenges filled from the feed as the
    submissions of the store `target`, which must have none yet. Returns the rows (see `fill_challenges`)."""
    run = run_folder(spark, "challenges")
    fill_challenges(read_table(spark, store, SUBMISSIONS), feed).write.parquet(run)
    found = spark.read.parquet(run)
    conform(found, SUBMISSIONS).write.parquet(table_path(target, SUBMISSIONS))
    return found


def fill_missing_challenges_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored submissions, their lacking challenges filled from the landed feed in a new table."""
    target = f"{run_folder(spark, 'repaired')}/store"
    return repair_submissions(spark, read_feed(spark, feed_path(location)), location, target)


def standardize_store(spark: SparkSession, source: str, target: str) -> None:
    """Write a copy of a store with one spelling for each team, member and label."""
    copy_store({t: standardize(rows) for t, rows in read_tables(spark, source).items()}, target)


def standardize_store_job(spark: SparkSession, location: str) -> DataFrame:
    """All stored rows in standard spelling, from the copy that the job writes."""
    target = f"{run_folder(spark, 'standardized')}/store"
    standardize_store(spark, location, target)
    return activity_rows(read_tables(spark, target))


def migrate_store(spark: SparkSession, source: str, topics: str, target: str, checkpoint: str) -> None:
    """Fill a new store with the rows of another by publishing them as events to `topics`, a
    folder of landed records, and ingesting those as a stream."""
    create_tables(spark, target)
    publish_as_feed(encode_events(read_tables(spark, source)), topics)
    live.await_all([start_ingest(spark, topics, target, checkpoint, trigger={"availableNow": True})])


def migrate_store_through_topics_job(spark: SparkSession, location: str) -> DataFrame:
    """All rows of a new store that got the stored history as events over its topics."""
    run = run_folder(spark, "migrated")
    migrate_store(spark, location, f"{run}/topics", f"{run}/store", f"{run}/checkpoint")
    return activity_rows(read_tables(spark, f"{run}/store"))
