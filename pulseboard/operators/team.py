"""Team-level reports that combine tables or columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.counts import count_order
from pulseboard.schemas import COMMITS, MESSAGES, SUBMISSIONS

SENTIMENT_LABELS = ("positive", "neutral", "negative")


def team_scoreboard(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per non-NULL team found in any table.

    commits, messages and submissions count the team's rows (0 when none);
    positive, neutral and negative count messages whose label is exactly that
    word; active_members counts distinct non-NULL members over commits and
    messages; last_activity is the latest non-NULL time in any table.

    All three tables are narrowed to a few columns and unioned, then grouped
    once by team, so the plan has a single team-level aggregate instead of a
    chain of joins; the distinct member count shuffles on (team, member)
    after a partial pass, which keeps a busy team spread out.
    """
    zero = F.lit(0)
    one = F.lit(1)
    c = tables[COMMITS].select(
        "team_id", "user_id", "timestamp",
        one.alias("is_commit"), zero.alias("is_message"), zero.alias("is_submission"),
        F.lit(None).cast("string").alias("sentiment"),
    )
    m = tables[MESSAGES].select(
        "team_id", "user_id", "timestamp",
        zero.alias("is_commit"), one.alias("is_message"), zero.alias("is_submission"),
        "sentiment",
    )
    s = tables[SUBMISSIONS].select(
        "team_id", F.lit(None).cast("string").alias("user_id"), "timestamp",
        zero.alias("is_commit"), zero.alias("is_message"), one.alias("is_submission"),
        F.lit(None).cast("string").alias("sentiment"),
    )
    rows = c.unionByName(m).unionByName(s).where(F.col("team_id").isNotNull())
    label_counts = [
        F.count_if(F.col("sentiment") == F.lit(label)).alias(label) for label in SENTIMENT_LABELS
    ]
    out = rows.groupBy("team_id").agg(
        F.sum("is_commit").cast("long").alias("commits"),
        F.sum("is_message").cast("long").alias("messages"),
        F.sum("is_submission").cast("long").alias("submissions"),
        *label_counts,
        F.count_distinct("user_id").alias("active_members"),
        F.max("timestamp").alias("last_activity"),
    )
    return out.orderBy("team_id")


def submissions_per_challenge(submissions: DataFrame) -> DataFrame:
    """Submissions per (challenge, status) with the number of distinct teams."""
    out = submissions.groupBy("challenge_id", "status").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("team_id").alias("teams"),
    )
    return out.orderBy(*count_order("submissions", ["challenge_id", "status"]))


TEAM_SCOREBOARD_SQL = """
WITH rows AS (
  SELECT team_id, user_id, "timestamp", 1 AS c, 0 AS m, 0 AS s, NULL AS sentiment FROM commits
  UNION ALL SELECT team_id, user_id, "timestamp", 0, 1, 0, sentiment FROM messages
  UNION ALL SELECT team_id, NULL, "timestamp", 0, 0, 1, NULL FROM submissions
)
SELECT team_id,
       CAST(sum(c) AS BIGINT) AS commits, CAST(sum(m) AS BIGINT) AS messages,
       CAST(sum(s) AS BIGINT) AS submissions,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(DISTINCT user_id) AS active_members,
       max("timestamp") AS last_activity
FROM rows WHERE team_id IS NOT NULL
GROUP BY team_id
ORDER BY team_id
"""


def member_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per non-NULL member: commits, messages and active span.

    first_seen / last_seen are the earliest and latest non-NULL times over
    the member's commits and messages. Members compare exactly. Most active
    first (commits plus messages), ties by member id.
    """
    c = tables[COMMITS].select("user_id", "timestamp", F.lit(1).alias("c"), F.lit(0).alias("m"))
    m = tables[MESSAGES].select("user_id", "timestamp", F.lit(0).alias("c"), F.lit(1).alias("m"))
    rows = c.unionByName(m).where(F.col("user_id").isNotNull())
    out = rows.groupBy("user_id").agg(
        F.sum("c").cast("long").alias("commits"),
        F.sum("m").cast("long").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    total = F.col("commits") + F.col("messages")
    return out.orderBy(total.desc(), F.col("user_id"))


MEMBER_ACTIVITY_SQL = """
SELECT user_id, CAST(sum(c) AS BIGINT) AS commits, CAST(sum(m) AS BIGINT) AS messages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (
  SELECT user_id, "timestamp", 1 AS c, 0 AS m FROM commits
  UNION ALL SELECT user_id, "timestamp", 0, 1 FROM messages
)
WHERE user_id IS NOT NULL
GROUP BY user_id
ORDER BY commits + messages DESC, user_id
"""
