"""Grouped row counts, their orderings and top-k cuts.

Every metric here is COUNT(*) over one table: repeated rows count each time
and a key with no rows gets no row. Keys compare exactly (case and white
space matter). Aggregation is two-phase (partial counts before the shuffle),
so a team holding a large share of all rows costs one partial row per task,
not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_count(df: DataFrame, keys: Sequence[str], alias: str = "count",
                  drop_null_keys: bool = False) -> DataFrame:
    """Rows per distinct key tuple.

    With drop_null_keys a row whose key has any NULL is left out (the
    dashboard's rule); otherwise NULL is a group of its own (SQL's rule).
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Most first, ties by key ascending in code-point order, NULL first."""
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def key_order(keys: Sequence[str]) -> list[Column]:
    """Ascending code-point order, NULL first, one key after another."""
    return [F.col(k).asc_nulls_first() for k in keys]


def sort_by_count(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Global sort on a count, most first; ties settled by the keys."""
    return df.orderBy(*count_order(measure, keys))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort on the keys, NULL first."""
    return df.orderBy(*key_order(keys))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered from 1.

    The cut runs as a per-task top-k followed by a merge of at most k rows
    per task (TakeOrderedAndProject); only the k survivors are numbered.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    cut = df.orderBy(*order).limit(k)
    ranked = cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


# --- store metrics -----------------------------------------------------------

def commits_per_team(commits: DataFrame) -> DataFrame:
    """Commits per team, NULL team as a group, most first."""
    counts = grouped_count(commits, ["team_id"], "total_commits")
    return sort_by_count(counts, "total_commits", ["team_id"])


def top_contributors(commits: DataFrame) -> DataFrame:
    """Commits per member, NULL member as a group, most first, every member."""
    counts = grouped_count(commits, ["user_id"], "commit_count")
    return sort_by_count(counts, "commit_count", ["user_id"])


def submissions_per_team(submissions: DataFrame) -> DataFrame:
    """Submissions of any status per team, most first."""
    counts = grouped_count(submissions, ["team_id"], "submission_count")
    return sort_by_count(counts, "submission_count", ["team_id"])


def sentiment_per_team(messages: DataFrame) -> DataFrame:
    """Messages per (team, sentiment label) as counts, ordered by team then label."""
    counts = grouped_count(messages, ["team_id", "sentiment"], "count")
    return sort_by_key(counts, ["team_id", "sentiment"])


def submission_status_per_team(submissions: DataFrame) -> DataFrame:
    """Submissions per (team, status), ordered by team then status."""
    counts = grouped_count(submissions, ["team_id", "status"], "count")
    return sort_by_key(counts, ["team_id", "status"])


def top_k_contributors(commits: DataFrame, k: int = 20) -> DataFrame:
    """The k members with the most commits; ties settled by member id."""
    counts = grouped_count(commits, ["user_id"], "commit_count")
    return top_k(counts, count_order("commit_count", ["user_id"]), k)


# --- dashboard summaries: NULL keys left out ---------------------------------

def summary_commits(commits: DataFrame) -> DataFrame:
    """Commits per non-NULL team, in team order."""
    counts = grouped_count(commits, ["team_id"], "commit_count", drop_null_keys=True)
    return sort_by_key(counts, ["team_id"])


def summary_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions per non-NULL team, in team order."""
    counts = grouped_count(submissions, ["team_id"], "submission_count", drop_null_keys=True)
    return sort_by_key(counts, ["team_id"])


def summary_sentiment(messages: DataFrame) -> DataFrame:
    """Messages per (team, sentiment), both non-NULL, in key order."""
    counts = grouped_count(messages, ["team_id", "sentiment"], "count", drop_null_keys=True)
    return sort_by_key(counts, ["team_id", "sentiment"])


def summary_contributors(commits: DataFrame) -> DataFrame:
    """Commits per non-NULL member, most first, all rows."""
    counts = grouped_count(commits, ["user_id"], "commit_count", drop_null_keys=True)
    return sort_by_count(counts, "commit_count", ["user_id"])


# SQL stating the same results, over tables named commits, messages and
# submissions. Portable between Spark SQL and DuckDB.
COMMITS_PER_TEAM_SQL = """
SELECT team_id, count(*) AS total_commits
FROM commits GROUP BY team_id
ORDER BY total_commits DESC, team_id ASC NULLS FIRST
"""

TOP_CONTRIBUTORS_SQL = """
SELECT user_id, count(*) AS commit_count
FROM commits GROUP BY user_id
ORDER BY commit_count DESC, user_id ASC NULLS FIRST
"""

SUBMISSIONS_PER_TEAM_SQL = """
SELECT team_id, count(*) AS submission_count
FROM submissions GROUP BY team_id
ORDER BY submission_count DESC, team_id ASC NULLS FIRST
"""

SENTIMENT_PER_TEAM_SQL = """
SELECT team_id, sentiment, count(*) AS count
FROM messages GROUP BY team_id, sentiment
ORDER BY team_id ASC NULLS FIRST, sentiment ASC NULLS FIRST
"""

SUBMISSION_STATUS_PER_TEAM_SQL = """
SELECT team_id, status, count(*) AS count
FROM submissions GROUP BY team_id, status
ORDER BY team_id ASC NULLS FIRST, status ASC NULLS FIRST
"""

TOP_K_CONTRIBUTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY commit_count DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank,
       user_id, commit_count
FROM (SELECT user_id, count(*) AS commit_count FROM commits GROUP BY user_id)
ORDER BY rank
LIMIT 20
"""

SUMMARY_COMMITS_SQL = """
SELECT team_id, count(*) AS commit_count
FROM commits WHERE team_id IS NOT NULL GROUP BY team_id
ORDER BY team_id
"""

SUMMARY_SUBMISSIONS_SQL = """
SELECT team_id, count(*) AS submission_count
FROM submissions WHERE team_id IS NOT NULL GROUP BY team_id
ORDER BY team_id
"""

SUMMARY_SENTIMENT_SQL = """
SELECT team_id, sentiment, count(*) AS count
FROM messages WHERE team_id IS NOT NULL AND sentiment IS NOT NULL
GROUP BY team_id, sentiment
ORDER BY team_id, sentiment
"""

SUMMARY_CONTRIBUTORS_SQL = """
SELECT user_id, count(*) AS commit_count
FROM commits WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY commit_count DESC, user_id
"""
