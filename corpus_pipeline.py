"""A corpus made ready for training: documents with a language, without copies, packed.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written
and read again as the next one's docs. All but the last keep the columns of documents.
Every stage takes empty tables and columns of any further name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm import exact_dedup, jobs, language, packing, simhash
from pulseboard.llm.tables import read_table, stored


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document without a label its predicted language; drop those whose text is
    NULL, empty or has no letter."""
    return language.identify(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id; a NULL text counts as empty."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; one row per piece, with its ids."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
