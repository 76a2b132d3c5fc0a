"""Decoding and validation of feed records."""

from __future__ import annotations

import datetime as dt

import pytest

import brute_force as bf
from helpers import bag, feed_rows, plan_text, rows_of
from pulseboard.operators import decode
from pulseboard.plans import batch_jobs as jobs
from pulseboard.schemas import FEED_SCHEMA

SEND = dt.datetime(2026, 3, 6, 10, 0, 0, tzinfo=dt.timezone.utc)

# Payloads made up for the test: well-formed, odd and broken records.
EDGE = [
    ("commits", 0, b'{"team_id":"Team1","user_id":"u1","timestamp":"2024-01-01T00:00:29.999999"}', None),
    ("commits", 1, b'{"team_id":"Team1","user_id":"u1","timestamp":"2024-01-01T00:00:30"}', None),
    ("commits", 2, b'{"team_id":"Team1","user_id":"u1","timestamp":"2024-01-01T00:00:30"}', None),
    ("commits", 3, b'{"user_id":"u2","timestamp":"2024-01-01T00:00:30"}', None),
    ("commits", 4, b'{"team_id":"Team2","user_id":"u3"}', None),
    ("commits", 5, b'{"team_id":7,"user_id":"u4","timestamp":"2024-01-01T00:00:30+05:30"}', None),
    ("commits", 6, b'{"team_id":"Team2","user_id":"u3","timestamp":"nope"}', "bad_timestamp"),
    ("commits", 7, b'{oops', "malformed_payload"),
    ("commits", 8, b'[1]', "malformed_payload"),
    ("submissions", 9, b'{"team_id":"Team1","track":"t","status":"failed","timestamp":"2024-01-01T00:00:30"}', None),
    ("messages", 10, b'{"team_id":"Team1","user_id":"u1","timestamp":"2024-01-01T00:00:30"}', None),
    ("other", 11, b'{}', "unknown_topic"),
    ("Commits", 12, b'{"team_id":"Team1"}', "unknown_topic"),
    ("commits", 13, None, "malformed_payload"),
    ("commits", 14, b'', "malformed_payload"),
    ("commits", 15, b'  \n', "malformed_payload"),
    ("commits", 16, b'{"team_id":"caf\xc3"}', "malformed_payload"),
    ("commits", 17, b'{"a":"\xc0\xaf"}', "malformed_payload"),
    ("commits", 18, b'{"a":"\xed\xa0\x80"}', "malformed_payload"),
    ("commits", 19, b'\xef\xbb\xbf{"team_id":"x"}', "malformed_payload"),
    ("commits", 20, b'{"team_id":"x"} trailing', "malformed_payload"),
    ("commits", 21, b'{"team_id":"x"}}', "malformed_payload"),
    ("commits", 22, b"{'team_id':'x'}", "malformed_payload"),
    ("commits", 23, b'{"team_id":NaN}', "malformed_payload"),
    ("commits", 24, b'{"team_id":"x",}', "malformed_payload"),
    ("commits", 25, b'null', "malformed_payload"),
    ("commits", 26, b'"commit"', "malformed_payload"),
    ("commits", 27, b' \t{"team_id": "x",\n "timestamp": null}\r\n', None),
    ("commits", 28, b'{"timestamp":"2026-03-06 10:15:00.123"}', None),
    ("commits", 29, b'{"timestamp":"2026-03-06T10:15:00Z"}', None),
    ("commits", 30, b'{"timestamp":"2026-02-30T10:15:00"}', "bad_timestamp"),
    ("commits", 31, b'{"timestamp":"2026-03-06T24:00:00"}', "bad_timestamp"),
    ("commits", 32, b'{"timestamp":"06/03/2026 10:15:00"}', "bad_timestamp"),
    ("commits", 33, b'{"timestamp":""}', "bad_timestamp"),
    ("commits", 34, b'{"timestamp":1772791200}', "bad_timestamp"),
    ("commits", 35, b'{"timestamp":"2026-03-06T10:15:00.1234567"}', "bad_timestamp"),
    ("commits", 36, b'{"timestamp":"2026-03-06T10:15:00\\n"}', "bad_timestamp"),
    ("commits", 37, b'{"Team_ID":"X","team_id":"\xe6\x9d\xb1 ","extra":[1, {"b": 2}]}', None),
    ("commits", 38, b'{"team_id":{"n": [1, 2]}, "user_id": true}', None),
    ("commits", 39, b'{"team_id":"x"},"y":1', "malformed_payload"),
    ("commits", 40, b'{"team_id":"x"},{"team_id":"y"}', "malformed_payload"),
    ("commits", 41, b'{"team_id":"x"},{"__pulseboard_payload_end__":1}', "malformed_payload"),
    ("commits", 42, b'{"team_id":"x"}],[{"team_id":"y"}', "malformed_payload"),
    ("commits", 43, b'{"team_id":1.50,"user_id":-1e5,"commit_msg":"\\"user_id\\":-100000.0"}', None),
    ("commits", 44, b'{"timestamp":1772791200.5}', "bad_timestamp"),
    ("commits", 45, b'{"team_id":"1.5","user_id":12345678901234567890.10}', None),
    ("commits", 46, b'{"team_id":"deep","x":' + b"[" * 1500 + b"]" * 1500 + b'}', None),
    ("commits", 48, b'{"team_id":"1.5","user_id":1.5,"meta":{"team_id":1.50,"user_id":1.50}}', None),
    ("commits", 49, b'{"team_id":1e400,"user_id":-0,"commit_msg":"-0 \\" 1.50"}', None),
    ("commits", 50, b'{"team_id":"Infinity","user_id":-1E-5,"commit_msg":' + b"7" * 20 + b'}', None),
    ("commits", 47, b'{"team_id":' + b"7" * 1500 + b'}', None),
]


@pytest.fixture(scope="module")
def edge_feed(spark):
    rows = [(t, 0, off, SEND, 0, None, v) for t, off, v, _ in EDGE]
    rows.append(rows[1])  # the same record landed twice
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_edge_reasons(edge_feed):
    got = dict(((r.topic, r.offset), r.reason) for r in decode.quarantine(edge_feed).collect())
    want = {(t, off): reason for t, off, _, reason in EDGE if reason}
    assert got == want


def test_edge_records_match_plain_python(edge_feed):
    rows = [r.asDict() for r in edge_feed.collect()]
    for table in ("commits", "messages", "submissions"):
        assert bag(decode.decode_table(edge_feed, table).collect()) == bag(bf.decoded(rows, table))
    assert bag(decode.quarantine(edge_feed).collect()) == bag(bf.quarantine(rows))
    assert bag(decode.event_times(edge_feed).collect()) == bag(bf.event_times(rows))
    assert bag(decode.payload_texts(edge_feed).collect()) == bag(bf.payload_texts(rows))


def test_edge_field_values(edge_feed):
    rows = {r.offset: r for r in decode.decode_table(edge_feed, "commits").collect()}
    assert rows[5].team_id == "7"
    assert rows[5].timestamp == dt.datetime(2024, 1, 1, 0, 0, 30)
    assert rows[3].team_id is None
    assert rows[4].timestamp is None
    assert rows[28].timestamp == dt.datetime(2026, 3, 6, 10, 15, 0, 123000)
    assert rows[37].team_id == "東 "
    assert rows[38].team_id == '{"n":[1,2]}'
    assert rows[38].user_id == "true"
    assert [tuple(rows[n])[2:5] for n in (48, 49, 50)] == [
        ("1.5", "1.5", None), ("1e400", "-0", '-0 " 1.50'), ("Infinity", "-1E-5", "7" * 20)]
    assert sum(1 for r in decode.decode_table(edge_feed, "commits").collect() if r.offset == 1) == 1


def test_alias_fills_challenge_from_track(edge_feed):
    plain = rows_of(decode.decode_table(edge_feed, "submissions"))
    alias = rows_of(decode.decode_table(edge_feed, "submissions", challenge_alias=True))
    assert plain[0][3] is None and alias[0][3] == "t"


def test_payload_text_flags(edge_feed):
    got = {r.offset: (r.payload, r.valid_utf8) for r in decode.payload_texts(edge_feed).collect()}
    assert got[13] == (None, None)
    assert got[14] == ("", True)
    assert got[16] == (None, False)
    assert got[19][0].startswith("﻿")


FEED_QUERIES = [
    ("route_by_topic", jobs.route_by_topic_job,
     lambda rows: [(*k, k[0] if k[0] in bf.TOPICS else "unknown") for k in bf.records(rows)]),
    ("payload_text", jobs.payload_text_job, bf.payload_texts),
    ("parse_event_time", jobs.parse_event_time_job, bf.event_times),
    ("decode_commits", jobs.decode_commits_job, lambda rows: bf.decoded(rows, "commits")),
    ("decode_messages", jobs.decode_messages_job, lambda rows: bf.decoded(rows, "messages")),
    ("decode_submissions", jobs.decode_submissions_job, lambda rows: bf.decoded(rows, "submissions")),
    ("conform_submissions_with_alias", jobs.conform_submissions_with_alias_job,
     lambda rows: bf.decoded(rows, "submissions", alias=True)),
    ("quarantine_bad_records", jobs.quarantine_bad_records_job, bf.quarantine),
]


@pytest.mark.parametrize("name,job,expected", FEED_QUERIES, ids=[q[0] for q in FEED_QUERIES])
def test_feed_query_matches_plain_python(spark, table_dirs, name, job, expected):
    for folder in table_dirs:
        rows = feed_rows(folder)
        assert bag(job(spark, folder).collect()) == bag(expected(rows)), f"{name} over {folder}"


def test_accepted_plus_rejected_is_every_record(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/activity_feed.parquet")
    d = decode.decode_feed(feed).select("topic", "partition", "offset", "reason").distinct()
    total = feed.select("topic", "partition", "offset").distinct().count()
    accepted = d.where("reason IS NULL").count()
    rejected = d.where("reason IS NOT NULL").count()
    assert accepted + rejected == total


def test_decode_parses_each_payload_once_and_pushes_topic(spark, sf001):
    plan = plan_text(jobs.decode_commits_job(spark, sf001))
    # Every payload once, and those with a number that the parser wrote anew once more.
    assert plan.count("from_json(") == 2
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,commits)]" in plan


def test_record_level_queries_match_sql(spark, table_dirs):
    from helpers import duck

    for folder in table_dirs:
        for job, sql in ((jobs.route_by_topic_job, decode.ROUTE_BY_TOPIC_SQL),
                         (jobs.payload_text_job, decode.PAYLOAD_TEXT_SQL)):
            assert bag(job(spark, folder).collect()) == bag(duck(sql, folder))


def test_flatten_payload_lifts_fields(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("k", "a", "b")], "key string, x string, y string")
    nested = df.select("key", F.struct("x", "y").alias("payload"))
    assert rows_of(decode.flatten_payload(nested, "payload", keep=["key"])) == [("k", "a", "b")]
