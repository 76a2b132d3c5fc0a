"""One spelling for each team, member and label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that is removed from both ends.
ENDS = " \t\n\x0b\x0c\r"
#: Columns of the stored tables that are respelled.
SPELLED = ("team_id", "user_id", "sentiment", "challenge_id", "status")


def standard(name: str) -> Column:
    """The standard spelling of a column: no outer white space, A-Z in lower case.

    A team that is only a number of up to seven digits becomes team- and seven digits, and
    a status has hyphens for underscores. Other characters, NULL and empty text stay.
    """
    text = F.translate(F.btrim(F.col(name), F.lit(ENDS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    if name == "team_id":
        return F.when(text.rlike(r"\A[0-9]{1,7}\z"), F.concat(F.lit("team-"), F.lpad(text, 7, "0"))).otherwise(text)
    return F.translate(text, "_", "-") if name == "status" else text


def standardize(rows: DataFrame) -> DataFrame:
    """Rows of a stored table in standard spelling; texts and times stay."""
    return rows.withColumns({name: standard(name) for name in SPELLED if name in rows.columns})


def challenge_entries(submissions: DataFrame) -> DataFrame:
    """Per team and challenge: submissions, and the latest one's status and time.

    `submissions` are decoded records with their send_time, partition and offset, which settle
    ties; a record without an event time counts as the earliest. first_submitted is the first
    time with the status 'submitted'. NULL is a team or challenge of its own.
    """
    rows = standardize(submissions)
    order = F.struct(F.col("timestamp").isNotNull(), "timestamp", "send_time", "partition", "offset")
    return rows.groupBy("team_id", "challenge_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.max_by("status", order).alias("last_status"), F.max_by("timestamp", order).alias("last_update"),
        F.min(F.when(F.col("status") == "submitted", F.col("timestamp"))).alias("first_submitted"))


def _spelled_sql(name: str) -> str:
    text = f"translate(trim({name}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    if name == "team_id":
        return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,7}}') THEN 'team-' || lpad({text}, 7, '0') ELSE {text} END"
    return f"replace({text}, '_', '-')" if name == "status" else text


STANDARD_STORE_SQL = f"""
SELECT 'commit' AS kind, {_spelled_sql("team_id")} AS team_id, {_spelled_sql("user_id")} AS user_id, commit_msg, NULL AS message_text,
       NULL AS sentiment, NULL AS challenge_id, NULL AS status, "timestamp" FROM commits
UNION ALL SELECT 'message', {_spelled_sql("team_id")}, {_spelled_sql("user_id")}, NULL, message_text, {_spelled_sql("sentiment")}, NULL, NULL,
       "timestamp" FROM messages
UNION ALL SELECT 'submission', {_spelled_sql("team_id")}, NULL, NULL, NULL, NULL, {_spelled_sql("challenge_id")}, {_spelled_sql("status")},
       "timestamp" FROM submissions
"""
