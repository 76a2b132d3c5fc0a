"""Routing, validation and decoding of feed records into store rows.

`decode_feed` is the one decoder used by batch reports and by streaming
jobs. It is a narrow, per-row projection (no shuffle); callers collapse
re-landed copies with `distinct_records` after narrowing to the columns they
need, so the shuffle carries decoded fields, not raw payloads.

A record's reject reason is the first that applies:
  unknown_topic      topic is not exactly commits, messages or submissions
  malformed_payload  NULL, empty, invalid UTF-8, not standard JSON, or JSON
                     that is not an object
  bad_timestamp      the 'timestamp' field is present, not null, and not a
                     well-formed zone-less time
Everything else is accepted, including records lacking team, user or time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.payload import (
    JSON_OPTIONS,
    TIME_BAD,
    event_time,
    json_fields,
    json_is_object,
    maybe_rewritten,
    parse_json_text,
    payload_text,
    quote_numbers,
    time_status,
    valid_utf8,
)
from pulseboard.schemas import (
    ALL_PAYLOAD_FIELDS,
    COMMITS,
    PAYLOAD_SCHEMA,
    MESSAGES,
    RECORD_KEY,
    STORED_RECORD_COLUMNS,
    SUBMISSIONS,
    TABLE_SCHEMAS,
    TOPIC_PAYLOAD_SCHEMAS,
    TOPICS,
    table_columns,
)
from pulseboard.sources.feed import distinct_records

UNKNOWN_ROUTE = "unknown"

# Reject reasons, in the order they are checked.
UNKNOWN_TOPIC = "unknown_topic"
MALFORMED_PAYLOAD = "malformed_payload"
BAD_TIMESTAMP = TIME_BAD


def route(topic_col: str = "topic"):
    """The stored table a record belongs to by exact topic, else 'unknown'."""
    t = F.col(topic_col)
    expr = F.when(t == F.lit(TOPICS[0]), F.lit(TOPICS[0]))
    for name in TOPICS[1:]:
        expr = expr.when(t == F.lit(name), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_ROUTE))


def flatten_payload(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift a struct's fields to top-level columns, keeping only `keep` besides."""
    return df.select(*keep, f"{struct_col}.*")


def route_by_topic(feed: DataFrame) -> DataFrame:
    """Label each distinct record with its route; the payload plays no part."""
    records = distinct_records(feed.select(*RECORD_KEY))
    return records.select(*RECORD_KEY, route().alias("route"))


def decode_feed(feed: DataFrame, challenge_alias: bool = False,
                columns: Sequence[str] | None = None, topic: str | None = None) -> DataFrame:
    """Decode every landed row (copies included) into a wide record row.

    Columns: the envelope (topic, partition, offset, timestamp as send_time,
    value), route, payload, valid_utf8, is_object, raw_timestamp,
    event_time, time_status, reason (NULL when accepted), and the store
    columns team_id, user_id, commit_msg, message_text, sentiment,
    challenge_id, status, timestamp. Store columns a record's kind lacks are
    NULL. With challenge_alias, challenge_id falls back to the producer's
    'track' field when 'challenge_id' is missing or null.

    `columns` limits the output to the named columns (all when None), so
    work and copies for unused ones (the raw value, the payload text, long
    message fields) drop out of the plan. `topic` says the frame holds one
    topic only (the caller filtered it); payloads are then parsed with that
    topic's own declared schema instead of the union of all topics' fields.

    Each costly expression (the JSON pass, the event-time pattern) is its own
    projected column, computed once per row. The result then passes through
    a one-row generator over plain columns, so later filters (on reason,
    kind or time) stay above it instead of being rewritten into repeated
    parses below it.
    """
    text = payload_text(F.col("value"))
    envelope = ["topic", "partition", "offset", "send_time", "value", "route", "payload", "valid_utf8"]
    schema = TOPIC_PAYLOAD_SCHEMAS[topic] if topic else PAYLOAD_SCHEMA
    parsed = feed.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("send_time"),
        "value",
        route().alias("route"),
        text.alias("payload"),
        valid_utf8(F.col("value")).alias("valid_utf8"),
        parse_json_text(text, schema).alias("_json"),
    )
    fields = json_fields(F.col("_json"), F.col("payload"))
    present = set(schema.fieldNames())
    extracted = parsed.select(
        *envelope,
        json_is_object(F.col("_json"), F.col("payload")).alias("is_object"),
        *[
            (fields.getField(name) if name in present else F.lit(None).cast("string")).alias(f"_f_{name}")
            for name in ALL_PAYLOAD_FIELDS
        ],
    )
    # Numbers are kept as written: the few texts that need it are parsed again with numbers quoted.
    names = sorted(present)
    again = F.when(reduce(or_, [maybe_rewritten(F.col(f"_f_{name}")) for name in names]), quote_numbers(F.col("payload")))
    extracted = extracted.withColumn("_quoted", F.from_json(again, schema, JSON_OPTIONS))
    extracted = extracted.withColumns({
        f"_f_{name}": F.when(maybe_rewritten(F.col(f"_f_{name}")), F.col("_quoted").getField(name)).otherwise(F.col(f"_f_{name}"))
        for name in names
    })
    timed = extracted.withColumn("event_time", event_time(F.col("_f_timestamp")))

    r = F.col("route")
    status = time_status(F.col("_f_timestamp"), F.col("event_time"))
    reason = (
        F.when(r == F.lit(UNKNOWN_ROUTE), F.lit(UNKNOWN_TOPIC))
        .when(~F.col("is_object"), F.lit(MALFORMED_PAYLOAD))
        .when(status == F.lit(TIME_BAD), F.lit(BAD_TIMESTAMP))
    )

    def field(name: str, kinds: Sequence[str]):
        return F.when(r.isin(list(kinds)), F.col(f"_f_{name}"))

    challenge = F.col("_f_challenge_id")
    if challenge_alias:
        challenge = F.coalesce(challenge, F.col("_f_track"))
    outputs = [
        *[F.col(c) for c in envelope],
        F.col("is_object"),
        F.col("_f_timestamp").alias("raw_timestamp"),
        F.col("event_time"),
        status.alias("time_status"),
        reason.alias("reason"),
        field("team_id", TOPICS).alias("team_id"),
        field("user_id", (COMMITS, MESSAGES)).alias("user_id"),
        field("commit_msg", (COMMITS,)).alias("commit_msg"),
        field("message_text", (MESSAGES,)).alias("message_text"),
        field("sentiment", (MESSAGES,)).alias("sentiment"),
        F.when(r == F.lit(SUBMISSIONS), challenge).alias("challenge_id"),
        field("status", (SUBMISSIONS,)).alias("status"),
        F.col("event_time").alias("timestamp"),
    ]
    if columns is not None:
        wanted = set(columns)
        unknown = wanted - set(DECODED_COLUMNS)
        if unknown:
            raise ValueError(f"unknown decoded columns {sorted(unknown)}")
        outputs = [c for c, name in zip(outputs, DECODED_COLUMNS) if name in wanted]
    return timed.select(F.inline(F.array(F.struct(*outputs))))


DECODED_COLUMNS = (
    "topic", "partition", "offset", "send_time", "value", "route", "payload", "valid_utf8",
    "is_object", "raw_timestamp", "event_time", "time_status", "reason",
    "team_id", "user_id", "commit_msg", "message_text", "sentiment", "challenge_id", "status",
    "timestamp",
)


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded rows of records that can be stored."""
    return decoded.where(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Decoded rows of records set aside, with their reason."""
    return decoded.where(F.col("reason").isNotNull())


def payload_texts(feed: DataFrame) -> DataFrame:
    """Each distinct record's payload as UTF-8 text with its validity flag."""
    records = distinct_records(feed.select(*RECORD_KEY, "value"))
    return records.select(
        *RECORD_KEY,
        payload_text(F.col("value")).alias("payload"),
        valid_utf8(F.col("value")).alias("valid_utf8"),
    )


def event_times(feed: DataFrame) -> DataFrame:
    """Timestamp text, parsed event time and status of each storable-topic
    record whose payload is one JSON object."""
    cols = [*RECORD_KEY, "raw_timestamp", "event_time", "time_status"]
    d = decode_feed(feed.where(F.col("topic").isin(list(TOPICS))), columns=[*cols, "is_object"])
    d = d.where(F.col("is_object"))
    return distinct_records(d.select(*cols)).select(*cols)


def quarantine(feed: DataFrame) -> DataFrame:
    """One row per rejected record: topic, partition, offset, reason, value.

    Rows that `decode_feed` gave already, with these columns, are not decoded again.
    """
    cols = [*RECORD_KEY, "reason", "value"]
    d = rejected(feed if "reason" in feed.columns else decode_feed(feed, columns=cols))
    return distinct_records(d.select(*cols)).select(*cols)


def decode_table(feed: DataFrame, table: str, challenge_alias: bool = False,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Accepted records of one topic as typed rows of its stored table.

    One row per distinct (partition, offset); distinct records with equal
    payloads each give a row. The topic filter reaches the scan. `columns`
    narrows the table columns before copies are dropped, so a count over
    one key shuffles only the key and the record position.
    """
    wanted = list(columns) if columns is not None else table_columns(table)
    d = decode_feed(feed.where(F.col("topic") == F.lit(table)), challenge_alias,
                    columns=["partition", "offset", "reason", *wanted], topic=table)
    types = {f.name: f.dataType for f in TABLE_SCHEMAS[table].fields}
    rows = accepted(d).select("partition", "offset", *wanted)
    rows = distinct_records(rows, ("partition", "offset"))
    return rows.select("partition", "offset", *[F.col(c).cast(types[c]).alias(c) for c in wanted])


# SQL stating record-level results that need no JSON parsing, over a table
# named activity_feed (DuckDB dialect).
ROUTE_BY_TOPIC_SQL = """
SELECT DISTINCT topic, partition, "offset",
       CASE WHEN topic IN ('commits', 'messages', 'submissions') THEN topic ELSE 'unknown' END AS route
FROM activity_feed
"""

PAYLOAD_TEXT_SQL = """
SELECT DISTINCT topic, partition, "offset", TRY(decode(value)) AS payload,
       CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) IS NOT NULL END AS valid_utf8
FROM activity_feed
"""
