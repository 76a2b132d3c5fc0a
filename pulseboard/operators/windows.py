"""Sliding event-time window counts, for batch frames and streams alike.

A window is half-open [start, start + size), with starts at whole multiples
of the slide counted from 1970-01-01 00:00, so an event counts in
size/slide windows. Empty windows give no row and events with a NULL time
fall in no window. Times are zone-less, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.times import hour_start, ntz_micros
from pulseboard.operators.counts import key_order, top_k
from pulseboard.schemas import COMMITS, KIND_OF_TABLE, MESSAGES, SUBMISSIONS


@dataclass(frozen=True)
class WindowSpec:
    """One tagged sliding count: its table, keys, size, slide and tag."""

    table: str
    keys: tuple[str, ...]
    size: str
    slide: str
    tag: str


# The three live activity counts.
COMMIT_WINDOWS = WindowSpec(COMMITS, ("team_id",), "30 seconds", "10 seconds", "commit")
SUBMISSION_WINDOWS = WindowSpec(SUBMISSIONS, ("team_id",), "60 seconds", "30 seconds", "submission")
SENTIMENT_WINDOWS = WindowSpec(
    MESSAGES, ("team_id", "sentiment"), "60 seconds", "30 seconds", "message_sentiment"
)
LIVE_WINDOWS = (COMMIT_WINDOWS, SUBMISSION_WINDOWS, SENTIMENT_WINDOWS)


def windowed_count(df: DataFrame, keys: Sequence[str], size: str, slide: str,
                   time_col: str = "timestamp", alias: str = "count") -> DataFrame:
    """Rows per (window, keys), with the window as a struct<start, end>.

    Each row is expanded into its size/slide windows and counted with a
    two-phase aggregate; in a stream the counts live in state.
    """
    return df.groupBy(F.window(time_col, size, slide).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias(alias)
    )


def tag_event_type(df: DataFrame, label: str) -> DataFrame:
    """Add the constant `event_type` column naming a count's kind."""
    return df.withColumn("event_type", F.lit(label))


def flatten_window(df: DataFrame, keys: Sequence[str], tag: str | None = None,
                   with_sentiment: bool = False) -> DataFrame:
    """window struct -> window_start, window_end; optional event_type tag.

    with_sentiment adds a NULL sentiment column for counts not keyed by it,
    so the three live counts share one layout.
    """
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    cols += [F.col(k) for k in keys]
    if with_sentiment and "sentiment" not in keys:
        cols.append(F.lit(None).cast("string").alias("sentiment"))
    cols.append(F.col("count"))
    out = df.select(*cols)
    return tag_event_type(out, tag) if tag is not None else out


def tagged_windows(df: DataFrame, spec: WindowSpec, with_sentiment: bool = False) -> DataFrame:
    """A live count over one table: window_start, window_end, keys, count, event_type."""
    counts = windowed_count(df, spec.keys, spec.size, spec.slide)
    return flatten_window(counts, spec.keys, spec.tag, with_sentiment)


def sliding_commits(commits: DataFrame) -> DataFrame:
    """Commits per team in 30 s windows every 10 s, tagged 'commit'."""
    return tagged_windows(commits, COMMIT_WINDOWS)


def sliding_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions per team in 60 s windows every 30 s, tagged 'submission'."""
    return tagged_windows(submissions, SUBMISSION_WINDOWS)


def sliding_sentiment(messages: DataFrame) -> DataFrame:
    """Messages per team and sentiment in 60 s windows every 30 s."""
    return tagged_windows(messages, SENTIMENT_WINDOWS)


UNION_COLUMNS = ("event_type", "window_start", "window_end", "team_id", "sentiment", "count")


def tagged_window_union(tables: dict[str, DataFrame]) -> DataFrame:
    """All three live counts in one table, each row tagged with its kind.

    Rows are never merged across tags: sentiment is NULL for the commit and
    submission counts, and the tag keeps those apart from message groups
    whose sentiment is NULL.
    """
    parts = [
        tagged_windows(tables[spec.table], spec, with_sentiment=True).select(*UNION_COLUMNS)
        for spec in LIVE_WINDOWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_limit(windows: DataFrame, n: int = 50) -> DataFrame:
    """First n rows of a window snapshot in window then team order, ranked."""
    order = key_order(["window_start", "team_id"])
    return top_k(windows, order, n)


def hourly_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (hour, team, kind) across the three tables; NULL times left out."""
    parts = [
        tables[t].select("team_id", "timestamp").withColumn("kind", F.lit(KIND_OF_TABLE[t]))
        for t in (COMMITS, MESSAGES, SUBMISSIONS)
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = rows.where(F.col("timestamp").isNotNull())
    out = rows.groupBy(
        hour_start(F.col("timestamp")).alias("hour_start"), "team_id", "kind"
    ).agg(F.count(F.lit(1)).alias("events"))
    return out.orderBy(*key_order(["hour_start", "team_id", "kind"]))


# SQL stating the windowed results, DuckDB dialect, over a table named by
# the query (commits, messages or submissions).
STORED_SLIDING_COMMITS_SQL = """
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, team_id,
       count(*) AS count, 'commit' AS event_type
FROM (
  SELECT team_id,
         make_timestamp((epoch_us("timestamp") // 10000000 - i) * 10000000) AS window_start
  FROM commits, range(3) r(i)
  WHERE "timestamp" IS NOT NULL
)
GROUP BY window_start, team_id
"""

STORED_SLIDING_SUBMISSIONS_SQL = """
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, team_id,
       count(*) AS count, 'submission' AS event_type
FROM (
  SELECT team_id,
         make_timestamp((epoch_us("timestamp") // 30000000 - i) * 30000000) AS window_start
  FROM submissions, range(2) r(i)
  WHERE "timestamp" IS NOT NULL
)
GROUP BY window_start, team_id
"""

STORED_SLIDING_SENTIMENT_SQL = """
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, team_id, sentiment,
       count(*) AS count, 'message_sentiment' AS event_type
FROM (
  SELECT team_id, sentiment,
         make_timestamp((epoch_us("timestamp") // 30000000 - i) * 30000000) AS window_start
  FROM messages, range(2) r(i)
  WHERE "timestamp" IS NOT NULL
)
GROUP BY window_start, team_id, sentiment
"""

HOURLY_ACTIVITY_TREND_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour_start, team_id, kind, count(*) AS events
FROM (
  SELECT team_id, "timestamp", 'commit' AS kind FROM commits
  UNION ALL SELECT team_id, "timestamp", 'message' FROM messages
  UNION ALL SELECT team_id, "timestamp", 'submission' FROM submissions
)
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def team_peak_windows(commits: DataFrame, spec: WindowSpec = COMMIT_WINDOWS) -> DataFrame:
    """Each team's busiest commit window: the largest count, earliest on ties.

    Built on the sliding counts; the per-team pick is a max_by aggregate,
    two-phase like any count, so a busy team costs one partial row per task.
    NULL team is a team of its own.
    """
    counts = tagged_windows(commits, spec)
    rank = F.struct(F.col("count"), (-ntz_micros(F.col("window_start"))).alias("earlier"))
    best = counts.groupBy("team_id").agg(
        F.max_by(F.struct("window_start", "window_end", "count"), rank).alias("best")
    )
    out = best.select(
        "team_id", "best.window_start", "best.window_end", F.col("best.count").alias("count")
    )
    return out.orderBy(F.col("count").desc(), F.col("team_id").asc_nulls_first())


TEAM_PEAK_WINDOWS_SQL = """
WITH w AS (
  SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, team_id, count(*) AS count
  FROM (
    SELECT team_id,
           make_timestamp((epoch_us("timestamp") // 10000000 - i) * 10000000) AS window_start
    FROM commits, range(3) r(i)
    WHERE "timestamp" IS NOT NULL
  )
  GROUP BY window_start, team_id
)
SELECT team_id, window_start, window_end, count FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY count DESC, window_start) AS n FROM w
) WHERE n = 1
ORDER BY count DESC, team_id ASC NULLS FIRST
"""

TAGGED_WINDOW_UNION_SQL = (
    "SELECT event_type, window_start, window_end, team_id, CAST(NULL AS VARCHAR) AS sentiment, count FROM ("
    + STORED_SLIDING_COMMITS_SQL
    + ") UNION ALL SELECT event_type, window_start, window_end, team_id, CAST(NULL AS VARCHAR), count FROM ("
    + STORED_SLIDING_SUBMISSIONS_SQL
    + ") UNION ALL SELECT event_type, window_start, window_end, team_id, sentiment, count FROM ("
    + STORED_SLIDING_SENTIMENT_SQL
    + ")"
)
