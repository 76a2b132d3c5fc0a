"""Batch jobs, each taking (spark, location) and returning its result.

`location` is a folder of tables by name: the stored `commits`, `messages`
and `submissions` tables and, for feed jobs, the landed `activity_feed`.
Nothing is collected to the driver: every job returns a DataFrame over the
whole tables, so the caller decides whether to show, count or write it. Two
jobs write an intermediate copy to the session's checkpoint folder when they
are called (the dashboard's loaded copy, and the decoded positions that the
out-of-order report reads twice); the rest are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import counts, decode, feed_history, feed_quality, history, spelling, team, windows
from pulseboard.plans.reports import DashboardSnapshot, batch_team_report
from pulseboard.schemas import COMMITS, MESSAGES, SUBMISSIONS
from pulseboard.sources.feed import feed_path, read_feed
from pulseboard.sources.store import read_table, read_tables, sql_over_views


def _store(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return read_tables(spark, location)


def _feed(spark: SparkSession, location: str) -> DataFrame:
    return read_feed(spark, feed_path(location))


# --- stored tables -------------------------------------------------------------

def commits_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Commits per team from the stored table, most first."""
    return counts.commits_per_team(read_table(spark, location, COMMITS))


def top_contributors_job(spark: SparkSession, location: str) -> DataFrame:
    """Commits per member from the stored table, most first, every member."""
    return counts.top_contributors(read_table(spark, location, COMMITS))


def submissions_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Submissions of any status per team, most first."""
    return counts.submissions_per_team(read_table(spark, location, SUBMISSIONS))


def sentiment_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Messages per team and sentiment label, in team order."""
    return counts.sentiment_per_team(read_table(spark, location, MESSAGES))


def summary_commits_job(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard: commits per non-NULL team, in team order."""
    return counts.summary_commits(read_table(spark, location, COMMITS))


def summary_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard: submissions per non-NULL team, in team order."""
    return counts.summary_submissions(read_table(spark, location, SUBMISSIONS))


def summary_sentiment_job(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard: messages per non-NULL (team, sentiment), in key order."""
    return counts.summary_sentiment(read_table(spark, location, MESSAGES))


def summary_contributors_job(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard: commits per non-NULL member, most first."""
    return counts.summary_contributors(read_table(spark, location, COMMITS))


def top_k_contributors_job(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The k members with the most commits, ranked."""
    return counts.top_k_contributors(read_table(spark, location, COMMITS), k)


def submission_status_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Submissions per team and status."""
    return counts.submission_status_per_team(read_table(spark, location, SUBMISSIONS))


def team_scoreboard_job(spark: SparkSession, location: str) -> DataFrame:
    """One row per team over all three stored tables."""
    return team.team_scoreboard(_store(spark, location))


def hourly_activity_trend_job(spark: SparkSession, location: str) -> DataFrame:
    """Rows per hour, team and kind across the stored tables."""
    return windows.hourly_activity(_store(spark, location))


def stored_sliding_commits_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored commits per team in 30 s windows every 10 s."""
    return windows.sliding_commits(read_table(spark, location, COMMITS))


def stored_sliding_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored submissions per team in 60 s windows every 30 s."""
    return windows.sliding_submissions(read_table(spark, location, SUBMISSIONS))


def stored_sliding_sentiment_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored messages per team and sentiment in 60 s windows every 30 s."""
    return windows.sliding_sentiment(read_table(spark, location, MESSAGES))


def tagged_window_union_job(spark: SparkSession, location: str) -> DataFrame:
    """The three stored window counts in one tagged table."""
    return windows.tagged_window_union(_store(spark, location))


def member_activity_job(spark: SparkSession, location: str) -> DataFrame:
    """Per-member commits, messages and first/last activity."""
    return team.member_activity(_store(spark, location))


def team_peak_windows_job(spark: SparkSession, location: str) -> DataFrame:
    """Each team's busiest 30 s commit window."""
    return windows.team_peak_windows(read_table(spark, location, COMMITS))


def work_sessions_job(spark: SparkSession, location: str) -> DataFrame:
    """Each member's work sessions, 30 minutes without activity apart."""
    return history.work_sessions(read_table(spark, location, COMMITS), read_table(spark, location, MESSAGES))


def leaderboard_history_job(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """The n teams with the most commits so far, at the end of each hour."""
    return history.leaderboard_history(read_table(spark, location, COMMITS), n)


def work_behind_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """For each submission of a team, the commits and members since the one before."""
    return history.work_behind_submissions(read_table(spark, location, SUBMISSIONS), read_table(spark, location, COMMITS))


STORED_TABLE_SCAN_SQL = 'SELECT team_id, user_id, commit_msg, "timestamp" FROM commits'


def stored_table_scan_job(spark: SparkSession, location: str, table: str = COMMITS) -> DataFrame:
    """A whole stored table with its declared types, read in parallel pieces."""
    return read_table(spark, location, table)


def sql_over_views_job(spark: SparkSession, location: str, sql: str = counts.COMMITS_PER_TEAM_SQL) -> DataFrame:
    """A caller's SQL over the stored tables registered by name."""
    return sql_over_views(spark, _store(spark, location), sql)


def batch_team_report_job(spark: SparkSession, location: str) -> DataFrame:
    """The four batch metrics over the stored tables, as tagged rows."""
    return batch_team_report(spark, _store(spark, location))


def dashboard_summaries_job(spark: SparkSession, location: str) -> DataFrame:
    """The four dashboard summaries from one loaded copy of the store."""
    return DashboardSnapshot(spark, lambda: _store(spark, location)).summaries()


# --- the landed feed -------------------------------------------------------------

def route_by_topic_job(spark: SparkSession, location: str) -> DataFrame:
    """Each distinct feed record with the table its topic routes to."""
    return decode.route_by_topic(_feed(spark, location))


def payload_text_job(spark: SparkSession, location: str) -> DataFrame:
    """Each distinct feed record's payload as UTF-8 text, with validity."""
    return decode.payload_texts(_feed(spark, location))


def parse_event_time_job(spark: SparkSession, location: str) -> DataFrame:
    """Timestamp text, event time and status of each JSON-object record."""
    return decode.event_times(_feed(spark, location))


def decode_commits_job(spark: SparkSession, location: str) -> DataFrame:
    """Accepted commit records as typed commits rows."""
    return decode.decode_table(_feed(spark, location), COMMITS)


def decode_messages_job(spark: SparkSession, location: str) -> DataFrame:
    """Accepted message records as typed messages rows."""
    return decode.decode_table(_feed(spark, location), MESSAGES)


def decode_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """Accepted submission records as typed submissions rows."""
    return decode.decode_table(_feed(spark, location), SUBMISSIONS)


def conform_submissions_with_alias_job(spark: SparkSession, location: str) -> DataFrame:
    """Decoded submissions with challenge_id falling back to 'track'."""
    return decode.decode_table(_feed(spark, location), SUBMISSIONS, challenge_alias=True)


def quarantine_bad_records_job(spark: SparkSession, location: str) -> DataFrame:
    """Rejected feed records with their reason."""
    return decode.quarantine(_feed(spark, location))


def reject_reason_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Rejected feed records per topic and reason."""
    return feed_quality.reject_reason_counts(_feed(spark, location))


def redelivery_report_job(spark: SparkSession, location: str) -> DataFrame:
    """Rows, records and distinct payloads per topic."""
    return feed_quality.redelivery_report(_feed(spark, location))


def feed_lateness_profile_job(spark: SparkSession, location: str) -> DataFrame:
    """Records and largest delay per topic and delay band."""
    return feed_quality.feed_lateness_profile(_feed(spark, location))


def out_of_order_records_job(spark: SparkSession, location: str) -> DataFrame:
    """Records running backwards in event time, per topic and threshold."""
    return feed_quality.out_of_order_records(_feed(spark, location))


def feed_commits_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Commits per team straight from the feed, most first."""
    return counts.commits_per_team(decode.decode_table(_feed(spark, location), COMMITS, columns=["team_id"]))


def feed_top_contributors_job(spark: SparkSession, location: str) -> DataFrame:
    """Commits per member straight from the feed, most first."""
    return counts.top_contributors(decode.decode_table(_feed(spark, location), COMMITS, columns=["user_id"]))


def feed_submissions_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Submissions per team straight from the feed, most first."""
    return counts.submissions_per_team(
        decode.decode_table(_feed(spark, location), SUBMISSIONS, columns=["team_id"])
    )


def feed_sentiment_per_team_job(spark: SparkSession, location: str) -> DataFrame:
    """Messages per team and sentiment straight from the feed."""
    return counts.sentiment_per_team(
        decode.decode_table(_feed(spark, location), MESSAGES, columns=["team_id", "sentiment"])
    )


def live_counts_at_close_job(spark: SparkSession, location: str) -> DataFrame:
    """For each live window count, its value when the window closed, and the final one."""
    return feed_history.counts_at_close(_feed(spark, location))


def feed_store_drift_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored rows against accepted feed records, per kind and team."""
    return feed_quality.feed_store_drift(_feed(spark, location), _store(spark, location))


def submissions_per_challenge_job(spark: SparkSession, location: str) -> DataFrame:
    """Decoded submissions per challenge (or track) and status."""
    subs = decode.decode_table(_feed(spark, location), SUBMISSIONS, challenge_alias=True,
                               columns=["team_id", "challenge_id", "status"])
    return team.submissions_per_challenge(subs)


def challenge_entries_job(spark: SparkSession, location: str) -> DataFrame:
    """Per team and challenge, the latest submission and the number of them."""
    columns = ["partition", "offset", "send_time", "reason", "team_id", "challenge_id", "status", "timestamp"]
    feed = _feed(spark, location).where(F.col("topic") == SUBMISSIONS)
    decoded = decode.accepted(decode.decode_feed(feed, challenge_alias=True, columns=columns, topic=SUBMISSIONS))
    return spelling.challenge_entries(decoded.drop("reason").distinct())
