"""Publishing stored rows as events, and reading/writing stores."""

from __future__ import annotations

from helpers import bag, rows_of
from pulseboard.operators import decode
from pulseboard.schemas import FEED_SCHEMA, TOPICS
from pulseboard.sources import store
from pulseboard.sources.publish import encode_events, publish_to_folders
from pulseboard.session import run_folder
from pyspark.sql import functions as F


def test_publish_round_trips_every_stored_row(spark, table_dirs):
    for folder in table_dirs:
        tables = store.read_tables(spark, folder)
        events = encode_events(tables)
        target = run_folder(spark, "publish-test")
        publish_to_folders(events, target)
        back = spark.read.parquet(target)
        assert sorted(r.topic for r in back.select("topic").distinct().collect()) == sorted(TOPICS)
        assert back.where(F.col("topic") == "commits").count() == tables["commits"].count()
        feed = back.select(
            "topic", F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
            F.lit(None).cast("binary").alias("key"), "value",
        )
        assert decode.quarantine(spark.createDataFrame(feed.rdd, FEED_SCHEMA)).count() == 0
        for t in TOPICS:
            decoded = decode.decode_table(feed, t).drop("partition", "offset")
            assert bag(decoded.collect()) == bag(tables[t].collect()), f"{t} over {folder}"


def test_read_table_conforms_columns(spark, tmp_path):
    df = spark.createDataFrame([("a", "b", "failed")], "team_id string, extra string, status string")
    df.write.parquet(str(tmp_path / "submissions.parquet"))
    got = store.read_table(spark, str(tmp_path), "submissions")
    assert got.columns == ["team_id", "challenge_id", "status", "timestamp"]
    assert rows_of(got) == [("a", None, "failed", None)]


def test_jdbc_round_trip_with_parallel_split(spark, sf001):
    url = "jdbc:derby:memory:pulseboard_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    commits = store.read_table(spark, sf001, "commits")
    store.write_jdbc_table(commits, url, "commits", props, mode="overwrite")
    one = store.read_jdbc_table(spark, url, "commits", {**props, "pushDownPredicate": "false"},
                                partition_column=None)
    split = store.read_jdbc_table(spark, url, "commits", {**props, "pushDownPredicate": "false"},
                                  lower_bound="2026-03-06 09:00:00", upper_bound="2026-03-08 09:00:00",
                                  num_partitions=6)
    assert split.rdd.getNumPartitions() == 6
    want = bag(commits.collect())
    assert bag(one.collect()) == want
    assert bag(split.collect()) == want


def test_encoded_times_keep_the_wall_clock_in_any_session_zone(spark):
    import datetime as dt

    from pulseboard.schemas import TABLE_SCHEMAS

    # Commits made up for the test: a time in a US daylight-saving gap, one in
    # the repeated hour, one with no fraction, and a NULL time.
    times = [dt.datetime(2026, 3, 8, 2, 30, 5, 123456), dt.datetime(2026, 11, 1, 1, 30),
             dt.datetime(2024, 1, 1, 0, 0, 0), None]
    commits = spark.createDataFrame([("t", "m", "x", t) for t in times], TABLE_SCHEMAS["commits"])
    tables = {"commits": commits,
              "messages": spark.createDataFrame([], TABLE_SCHEMAS["messages"]),
              "submissions": spark.createDataFrame([], TABLE_SCHEMAS["submissions"])}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        values = [bytes(r.value).decode() for r in encode_events(tables).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert '"timestamp":"2026-03-08T02:30:05.123456"' in values[0]
    assert '"timestamp":"2026-11-01T01:30:00.000000"' in values[1]
    assert '"timestamp":"2024-01-01T00:00:00.000000"' in values[2]
    assert '"timestamp":null' in values[3]


def test_create_tables_makes_empty_typed_tables(spark):
    from pulseboard.schemas import TABLE_SCHEMAS

    folder = run_folder(spark, "create")
    store.create_tables(spark, folder)
    store.create_tables(spark, folder)  # a second call leaves existing tables alone
    tables = store.read_tables(spark, folder)
    for name, df in tables.items():
        assert df.schema == TABLE_SCHEMAS[name]
        assert df.count() == 0
