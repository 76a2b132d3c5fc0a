"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(sql: str, folder: str, tables=("commits", "messages", "submissions", "activity_feed")):
    """Run SQL in DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def feed_rows(folder: str):
    import pyarrow.parquet as pq

    return pq.read_table(f"{folder}/activity_feed.parquet").to_pylist()


def plan_text(df, mode: str = "formatted") -> str:
    """The text `explain` prints for a frame."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
