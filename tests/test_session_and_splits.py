"""Checkpoint folders and JDBC range splits."""

from __future__ import annotations

import datetime as dt

import pytest

from pulseboard.session import checkpoint_root, run_folder
from pulseboard.sources.store import range_predicates


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_range_predicates_cover_everything_once():
    preds = range_predicates("timestamp", "2026-03-06T09:00:00", "2026-03-08T09:00:00", 4)
    assert len(preds) == 4
    assert preds[0] == "\"timestamp\" < '2026-03-06 21:00:00' OR \"timestamp\" IS NULL"
    assert preds[-1] == "\"timestamp\" >= '2026-03-07 21:00:00'"
    assert range_predicates("offset", 0, 100, 1) == ["1 = 1"]
    assert range_predicates("offset", 0, 100, 2) == ['"offset" < 50.0 OR "offset" IS NULL', '"offset" >= 50.0']


def test_range_predicates_partition_values(spark):
    values = [None, dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 6, 21), dt.datetime(2026, 3, 7, 12),
              dt.datetime(2026, 3, 8, 9), dt.datetime(2027, 1, 1)]
    df = spark.createDataFrame([(v,) for v in values], "timestamp timestamp_ntz")
    df.createOrReplaceTempView("split_probe")
    preds = range_predicates("timestamp", "2026-03-06T09:00:00", "2026-03-08T09:00:00", 4)
    seen = []
    for p in preds:
        seen += [r[0] for r in spark.sql(f"SELECT `timestamp` FROM split_probe WHERE {p.replace(chr(34), '`')}").collect()]
    assert sorted(seen, key=lambda v: (v is not None, v or dt.datetime.min)) == \
        sorted(values, key=lambda v: (v is not None, v or dt.datetime.min))


def test_range_predicates_reject_empty_ranges():
    with pytest.raises(ValueError):
        range_predicates("offset", 5, 5, 2)
