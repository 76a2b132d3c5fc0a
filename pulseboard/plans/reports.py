"""Batch reports over the stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.counts import grouped_count
from pulseboard.schemas import COMMITS, MESSAGES, SUBMISSIONS
from pulseboard.session import checkpoint_root
from pulseboard.sources.store import register_views

REPORT_COLUMNS = ("metric", "team_id", "user_id", "sentiment", "count")

# The batch report's four metrics as SQL over the tables by name, tagged and
# ordered per metric: count descending then key (NULL first), except the
# sentiment breakdown, which is in team then label order. Portable between
# Spark SQL and DuckDB.
BATCH_TEAM_REPORT_SQL = """
SELECT metric, team_id, user_id, sentiment, count FROM (
  SELECT 1 AS part, 'commits_per_team' AS metric, team_id, CAST(NULL AS STRING) AS user_id,
         CAST(NULL AS STRING) AS sentiment, count(*) AS count
  FROM commits GROUP BY team_id
  UNION ALL
  SELECT 2, 'top_contributors', CAST(NULL AS STRING), user_id, CAST(NULL AS STRING), count(*)
  FROM commits GROUP BY user_id
  UNION ALL
  SELECT 3, 'submissions_per_team', team_id, CAST(NULL AS STRING), CAST(NULL AS STRING), count(*)
  FROM submissions GROUP BY team_id
  UNION ALL
  SELECT 4, 'sentiment_per_team', team_id, CAST(NULL AS STRING), sentiment, count(*)
  FROM messages GROUP BY team_id, sentiment
) AS metrics
ORDER BY part,
         CASE WHEN part = 4 THEN 0 ELSE count END DESC,
         team_id ASC NULLS FIRST, user_id ASC NULLS FIRST, sentiment ASC NULLS FIRST
"""


def batch_team_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The four batch metrics as tagged rows, computed by SQL over views."""
    register_views(tables)
    return spark.sql(BATCH_TEAM_REPORT_SQL)


class DashboardSnapshot:
    """One loaded copy of the store that serves all dashboard summaries.

    The copy holds the finest counts the summaries need — commits per
    (team, member), messages per (team, sentiment), submissions per team —
    so it is small whatever the table sizes, and every summary is a
    re-aggregation of it. The copy is checkpointed to the shared checkpoint
    folder, which cuts its lineage and survives the loss of executors. It
    changes only when `refresh()` is called.
    """

    def __init__(self, spark: SparkSession, load_tables):
        self._spark = spark
        self._load_tables = load_tables
        self._copy: dict[str, DataFrame] | None = None

    def refresh(self) -> "DashboardSnapshot":
        """Load (again) from the store; earlier summaries keep their copy."""
        checkpoint_root(self._spark)
        tables = self._load_tables()
        copy = {
            COMMITS: grouped_count(tables[COMMITS], ["team_id", "user_id"], "n"),
            MESSAGES: grouped_count(tables[MESSAGES], ["team_id", "sentiment"], "n"),
            SUBMISSIONS: grouped_count(tables[SUBMISSIONS], ["team_id"], "n"),
        }
        # Persist first so the checkpoint writes what the load computed
        # instead of scanning the store a second time.
        persisted = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in copy.items()}
        self._copy = {k: v.checkpoint(eager=True) for k, v in persisted.items()}
        for v in persisted.values():
            v.unpersist()
        return self

    def _tables(self) -> dict[str, DataFrame]:
        if self._copy is None:
            self.refresh()
        return self._copy

    def _summary(self, table: str, keys: list[str], metric: str) -> DataFrame:
        df = self._tables()[table]
        for k in keys:
            df = df.where(F.col(k).isNotNull())
        counts = df.groupBy(*keys).agg(F.sum("n").cast("long").alias("count"))
        cols = {c: F.lit(None).cast("string") for c in ("team_id", "user_id", "sentiment")}
        for k in keys:
            cols[k] = F.col(k)
        return counts.select(
            F.lit(metric).alias("metric"),
            *[cols[c].alias(c) for c in ("team_id", "user_id", "sentiment")],
            "count",
        )

    def summaries(self) -> DataFrame:
        """All four summaries, tagged by metric, each in its own order."""
        parts = [
            (1, self._summary(COMMITS, ["team_id"], "summary_commits")),
            (2, self._summary(SUBMISSIONS, ["team_id"], "summary_submissions")),
            (3, self._summary(MESSAGES, ["team_id", "sentiment"], "summary_sentiment")),
            (4, self._summary(COMMITS, ["user_id"], "summary_contributors")),
        ]
        out = None
        for part, df in parts:
            df = df.withColumn("_part", F.lit(part))
            out = df if out is None else out.unionByName(df)
        by_count = F.when(F.col("_part") == F.lit(4), F.col("count")).otherwise(F.lit(0))
        return out.orderBy(
            "_part", by_count.desc(), "team_id", "sentiment", "user_id"
        ).drop("_part")


DASHBOARD_SUMMARIES_SQL = """
SELECT metric, team_id, user_id, sentiment, count FROM (
  SELECT 1 AS part, 'summary_commits' AS metric, team_id, NULL AS user_id, NULL AS sentiment, count(*) AS count
  FROM commits WHERE team_id IS NOT NULL GROUP BY team_id
  UNION ALL
  SELECT 2, 'summary_submissions', team_id, NULL, NULL, count(*)
  FROM submissions WHERE team_id IS NOT NULL GROUP BY team_id
  UNION ALL
  SELECT 3, 'summary_sentiment', team_id, NULL, sentiment, count(*)
  FROM messages WHERE team_id IS NOT NULL AND sentiment IS NOT NULL GROUP BY team_id, sentiment
  UNION ALL
  SELECT 4, 'summary_contributors', NULL, user_id, NULL, count(*)
  FROM commits WHERE user_id IS NOT NULL GROUP BY user_id
)
ORDER BY part, CASE WHEN part = 4 THEN count ELSE 0 END DESC, team_id, sentiment, user_id
"""
