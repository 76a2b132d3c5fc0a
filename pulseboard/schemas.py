"""Declared schemas: the feed envelope, the JSON payloads and the stored tables.

Every schema is declared once here and nothing is inferred from data. All
columns are nullable, as in the store, which has no keys or constraints.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topics that carry storable events, each named after its stored table.
COMMITS = "commits"
MESSAGES = "messages"
SUBMISSIONS = "submissions"
TOPICS = (COMMITS, MESSAGES, SUBMISSIONS)

# Event kind of each table, as used in tags and trend rows.
KIND_OF_TABLE = {COMMITS: "commit", MESSAGES: "message", SUBMISSIONS: "submission"}


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# One landed record of the topic log, as a Kafka source delivers it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Columns that identify a record of the feed; rows equal in these are copies.
RECORD_KEY = ("topic", "partition", "offset")

_TS = T.StructField("timestamp", T.TimestampNTZType(), True)

# Stored tables, columns in order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    COMMITS: T.StructType(_strings("team_id", "user_id", "commit_msg") + [_TS]),
    MESSAGES: T.StructType(_strings("team_id", "user_id", "message_text", "sentiment") + [_TS]),
    SUBMISSIONS: T.StructType(_strings("team_id", "challenge_id", "status") + [_TS]),
}

# JSON payload fields per topic. Every field is read as text: a JSON string is
# kept as sent, any other JSON value becomes its JSON text. 'track' is what
# producers send in place of 'challenge_id'; it is only read by the opt-in alias.
PAYLOAD_FIELDS: dict[str, tuple[str, ...]] = {
    COMMITS: ("team_id", "user_id", "commit_msg", "timestamp"),
    MESSAGES: ("team_id", "user_id", "message_text", "sentiment", "timestamp"),
    SUBMISSIONS: ("team_id", "challenge_id", "track", "status", "timestamp"),
}

# Union of the payload fields of all topics, in a stable order.
ALL_PAYLOAD_FIELDS: tuple[str, ...] = (
    "team_id",
    "user_id",
    "commit_msg",
    "message_text",
    "sentiment",
    "challenge_id",
    "track",
    "status",
    "timestamp",
)

PAYLOAD_SCHEMA = T.StructType(_strings(*ALL_PAYLOAD_FIELDS))

# One declared payload schema per topic.
TOPIC_PAYLOAD_SCHEMAS: dict[str, T.StructType] = {
    topic: T.StructType(_strings(*fields)) for topic, fields in PAYLOAD_FIELDS.items()
}

# Columns of one decoded, stored record of any kind (ingest output).
STORED_RECORD_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "team_id",
    "user_id",
    "commit_msg",
    "message_text",
    "sentiment",
    "challenge_id",
    "status",
    "timestamp",
)


def table_columns(table: str) -> list[str]:
    """Declared column names of a stored table, in order."""
    return [f.name for f in TABLE_SCHEMAS[table].fields]
