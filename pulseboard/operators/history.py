"""How activity went on over time: work sessions, and who led at the end of each hour."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.times import hour_start, ntz_micros
from pulseboard.schemas import COMMITS, MESSAGES


def work_sessions(commits: DataFrame, messages: DataFrame, pause_minutes: float = 30) -> DataFrame:
    """Split each member's commits and messages into sessions.

    A row starts a new session when it lies at least the pause after the member's row
    before it. Rows without a member or a time are left out.

    Two rows in the same stretch of the clock as long as the pause are always in one session,
    so each member's rows are merged by stretch before any are brought together: a member with
    very many rows costs no more than one who was there as long.
    """
    pause = int(pause_minutes * 60_000_000)
    rows = commits.select("user_id", "timestamp", F.lit(1).alias("commit")).unionByName(
        messages.select("user_id", "timestamp", F.lit(0).alias("commit")))
    rows = rows.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    at = ntz_micros(F.col("timestamp"))
    merged = rows.groupBy("user_id", (at - F.pmod(at, F.lit(pause))).alias("stretch")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.sum("commit").alias("commits"), F.sum(1 - F.col("commit")).alias("messages"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    since = ntz_micros(F.col("first")) - ntz_micros(F.lag("last").over(in_order))
    numbered = merged.withColumn("new", F.coalesce((since >= pause).cast("int"), F.lit(1))).withColumn(
        "session", F.sum("new").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("commits").alias("commits"), F.sum("messages").alias("messages")).drop("session")


WORK_SESSIONS_SQL = """
WITH rows AS (
  SELECT user_id, "timestamp" AS t, 1 AS c FROM commits
  UNION ALL SELECT user_id, "timestamp", 0 FROM messages
), marked AS (
  SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, true) AS new
  FROM rows WHERE user_id IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY t)
), numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY t) AS session FROM marked
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, sum(c)::BIGINT AS commits, sum(1 - c)::BIGINT AS messages
FROM numbered GROUP BY user_id, session
"""

LEADERS = T.StructType([T.StructField("hour_start", T.TimestampNTZType()), T.StructField("rank", T.IntegerType()),
                        T.StructField("team_id", T.StringType()), T.StructField("total_commits", T.LongType())])


def _carry_leaders(n: int):
    """From each hour's best teams of those that committed in it, the best of all so far."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        hour, lines = None, []

        def close() -> None:
            best = sorted(totals.items(), key=lambda t: (-t[1], t[0].encode()))[:n]
            totals.clear()
            totals.update(best)
            lines.extend((hour, rank, team, total) for rank, (team, total) in enumerate(best, 1))

        def written() -> pa.RecordBatch:
            columns = list(zip(*lines)) or [[]] * 4
            types = [pa.timestamp("us"), pa.int32(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], LEADERS.fieldNames())

        for batch in batches:
            for own_hour, team, total in zip(*(batch[c].to_pylist() for c in ("hour_start", "team_id", "total_commits"))):
                if hour is not None and own_hour != hour:
                    close()
                hour = own_hour
                totals[team] = total
            yield written()
            lines = []
        if hour is not None:
            close()
            yield written()

    return run


def leaderboard_history(commits: DataFrame, n: int = 10) -> DataFrame:
    """The n teams with the most commits so far, at the end of each hour that has commits.

    Ties are ranked by team id. Rows without a team or a time are left out.

    A team that is not among the best n of those that committed in its latest hour can't be
    among the best n of all until it commits again, since totals never fall. So n rows of each
    hour are enough, and one short pass over them in time order carries the leaders on.
    """
    rows = commits.where("team_id IS NOT NULL AND timestamp IS NOT NULL")
    hourly = rows.groupBy("team_id", hour_start(F.col("timestamp")).alias("hour_start")).agg(F.count(F.lit(1)).alias("own"))
    so_far = Window.partitionBy("team_id").orderBy("hour_start")
    totals = hourly.withColumn("total_commits", F.sum("own").over(so_far))
    in_hour = Window.partitionBy("hour_start").orderBy(F.desc("total_commits"), "team_id")
    best = totals.withColumn("place", F.row_number().over(in_hour)).where(F.col("place") <= n)
    return (best.select("hour_start", "team_id", "total_commits").coalesce(1).sortWithinPartitions("hour_start")
            .mapInArrow(_carry_leaders(n), LEADERS))


LEADERBOARD_HISTORY_SQL = """
WITH rows AS (
  SELECT team_id, date_trunc('hour', "timestamp") AS h FROM commits WHERE team_id IS NOT NULL AND "timestamp" IS NOT NULL
), totals AS (
  SELECT hours.h, team_id, count(*) AS total FROM (SELECT DISTINCT h FROM rows) hours JOIN rows ON rows.h <= hours.h GROUP BY ALL
)
SELECT h AS hour_start, row_number() OVER (PARTITION BY h ORDER BY total DESC, team_id)::INT AS rank, team_id, total AS total_commits
FROM totals QUALIFY rank <= 10
"""


def work_behind_submissions(submissions: DataFrame, commits: DataFrame) -> DataFrame:
    """For each time a team submitted: the submission before it, and the commits and members since.

    A commit belongs to its team's earliest submission that is not before it; later commits
    belong to none. Rows without a team or a time are left out.

    Commits look for their submission within their own minute first, then among one row per
    team and minute. So a team with very many rows is spread over as many tasks as any.
    """
    at = ntz_micros(F.col("timestamp"))
    minute = (at - F.pmod(at, F.lit(60_000_000))).alias("minute")
    timed = "team_id IS NOT NULL AND timestamp IS NOT NULL"
    own = Window.partitionBy("team_id", "minute")
    times = (submissions.where(timed).groupBy("team_id", minute, "timestamp").agg(F.count(F.lit(1)).alias("submissions"))
             .withColumn("previous", F.lag("timestamp").over(own.orderBy("timestamp"))))
    work = commits.where(timed).select("team_id", minute, "timestamp", "user_id", F.lit(1).alias("commit"))

    minutes = times.select("team_id", "minute", "timestamp").unionByName(
        work.select("team_id", "minute", F.lit(None).cast("timestamp_ntz").alias("timestamp")))
    minutes = minutes.groupBy("team_id", "minute").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    of_team = Window.partitionBy("team_id")
    before = of_team.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    after = of_team.orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    around = minutes.select("team_id", "minute", F.max("last").over(before).alias("earlier"), F.min("first").over(after).alias("later"))

    rows = times.withColumn("submitted_at", F.col("timestamp")).unionByName(work, allowMissingColumns=True)
    # From the end of the minute back, equal times included.
    rows = rows.withColumn("submitted_at", F.min("submitted_at").over(own.orderBy(F.desc("timestamp"))))
    rows = rows.join(around, ["team_id", "minute"]).withColumn("submitted_at", F.coalesce("submitted_at", "later"))
    rows = rows.withColumn("previous", F.when(F.col("submissions").isNotNull(), F.coalesce("previous", "earlier")))
    members = rows.where("submitted_at IS NOT NULL").groupBy("team_id", "submitted_at", "user_id").agg(
        F.max("previous").alias("previous"), F.sum("submissions").alias("submissions"), F.count("commit").alias("commits"))
    return members.groupBy("team_id", "submitted_at").agg(
        F.max("previous").alias("previous_at"), F.sum("submissions").alias("submissions"),
        F.sum("commits").alias("commits"), F.count("user_id").alias("contributors"))


WORK_BEHIND_SUBMISSIONS_SQL = """
WITH times AS (
  SELECT team_id, "timestamp" AS submitted_at, count(*) AS submissions
  FROM submissions WHERE team_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT *, lag(submitted_at) OVER (PARTITION BY team_id ORDER BY submitted_at) AS previous_at FROM times
)
SELECT s.team_id, submitted_at, previous_at, submissions, count(c.team_id) AS commits, count(DISTINCT c.user_id) AS contributors
FROM spans s LEFT JOIN commits c
  ON c.team_id = s.team_id AND c."timestamp" <= submitted_at AND (previous_at IS NULL OR c."timestamp" > previous_at)
GROUP BY s.team_id, submitted_at, previous_at, submissions
"""
