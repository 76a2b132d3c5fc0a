"""Exact de-duplication of texts, with frequent texts split off before the shuffle.

Texts are equal when they are identical after each run of white space
(``[\\x20\\x09-\\x0D]+``) is replaced by one space. A NULL text counts as empty.
Of equal texts the row with the smallest id stays.

A text that is copied into a large share of all rows would send that share to
one task. A Misra-Gries pass (Spark's ``freqItems``) therefore names at most
``1 / support`` digests that can be that frequent. Their exact counts and first
ids are computed with partial aggregation and broadcast, which settles their
rows where they are read. Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored

#: A digest held by more than this share of the rows is settled without a shuffle.
SUPPORT = 0.001

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text) -> F.Column:
    """SHA-256 of the text with runs of white space made one space, as binary."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """For each row: id, keep_id, group_size, kept and text_sha256.

    keep_id is the id of the row that stays for this text, group_size the number
    of rows with the text. An empty table gives an empty result; other columns
    of docs are ignored, whatever their names. Ids must be unique.
    """
    rows = stored(docs.select(docs[id_col].alias("id"), text_digest(docs[text_col]).alias("digest")),
                  "digests")
    candidates = rows.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest"))
    frequent = stored(
        rows.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1),
        "frequent-digests")

    settled = rows.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    others = (
        rows.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("keep_id", F.min("id").over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    return settled.unionByName(others).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs, all columns, without those whose text an earlier id has."""
    groups = duplicate_groups(docs, id_col, text_col)
    return without(docs, groups.where(~F.col("kept")).select(id_col), id_col)


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """docs without the ids in dropped, which is kept as a table of its own: Spark
    then knows its size, and moves the texts only if it is too large to broadcast."""
    return docs.join(stored(dropped, "dropped-ids"), id_col, "left_anti").select(docs.columns)
