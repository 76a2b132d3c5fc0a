"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (
    alignment,
    archives,
    exact_dedup,
    language,
    language_model,
    licenses,
    merges,
    packing,
    records,
    repeats,
    simhash,
    sketches,
)
from pulseboard.llm.tables import read_table, stored
from pulseboard.session import run_folder

#: Words whose ids a worker that packs documents remembers in each of two generations.
PACKING_WORDS = 400_000


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(remainder: int) -> Column:
    """One fifth of the documents, told by the CRC-32 of their ids as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def group_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of tokens and groups of each document, and the SHA-256 of its groups as text; empty without tokens."""
    for batch in batches:
        sizes = [pc.divide(pc.binary_length(batch[c]), np.dtype(alignment.NUMBERS[c]).itemsize).cast(pa.int64()) for c in ("a_ids", "b_ids", "a_sizes")]
        digests = [hashlib.sha256(text).hexdigest() if text else "" for text in alignment.group_texts(batch)]
        yield pa.RecordBatch.from_arrays([batch["id"], *sizes, pa.array(digests, pa.string())], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and report each record as read back."""
    out = run_folder(spark, "archives")
    archives.write_archives(read_table(spark, folder, "pages"), out)
    return archives.archived_pages(archives.read_archives(spark, out))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document and an edited version of it, and compare them."""
    return sketches.version_likeness(read_table(spark, folder, "documents"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' ids to record files, and report each record as read back."""
    out = run_folder(spark, "token-records")
    records.write_records(read_table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return records.read_records(spark, out)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a language model from four fifths of the documents, and score all."""
    return language_model.score_texts(read_table(spark, folder, "documents"), fold(1))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from four fifths of the documents, and predict that of all."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~fold(0)))
    return language.predict(docs, model).withColumn("held_out", fold(0))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find licenses that the documents name or quote."""
    return licenses.scan(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def dropout_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents into SentencePiece ids with merge-dropout."""
    return merges.encode_with_dropout(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4,096 ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1,
                          as_bytes=True, remembered=PACKING_WORDS)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that a document of a smaller id has, and report what is left."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_links(docs: DataFrame) -> DataFrame:
    """How the tokens of two vocabularies align in each document, with a digest of the groups."""
    aligned = stored(alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")), "aligned-tokens")
    scores = alignment.link_scores(aligned, alignment.pair_counts(aligned))
    groups = stored(aligned.mapInArrow(group_digests, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"), "group-digests")
    return groups.join(scores.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two vocabularies in all documents, and count the pairs of ids."""
    return token_links(read_table(spark, folder, "documents"))
