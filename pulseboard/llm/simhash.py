"""Near-duplicate detection by SimHash, with pigeonring filtering of candidates.

A text's fingerprint has 64 bits: a bit is 1 if it is set in over half of the
XXH64 hashes (seed 42) of the text's word shingles. Texts are linked when their
fingerprints differ in at most ``max_bits`` bits.

Cut both fingerprints into a ring of 8 segments. If they differ in at most k
bits, some segment starts a chain in which every first l segments differ in at
most ``l * k / 8`` bits together. The first segments of such a chain are thus
equal, and the next ones differ in at most one bit, so one half of those is
equal too: start, equal segments and equal half make the key on which candidates
meet. The budgets of all longer chains are then checked, and only what is left
gets the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import components
from pulseboard.llm.exact_dedup import without
from pulseboard.llm.tables import stored, text_slices

SEGMENTS = 8
WIDTH = 64 // SEGMENTS
#: A key that more fingerprints share is compared in blocks of so many, in several tasks.
BLOCK = 2000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64 bits as an unsigned number. Words end at ASCII white space; only A-Z
    are lower-cased; a text of fewer words is one shingle, one without words gives 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(begins, last)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """id and bits (the fingerprint as a signed long) of every row; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                bits = np.array([fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(bits.view(np.int64))], ["id", "bits"])

    return docs.select(docs[id_col].cast("long").alias("id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text")).mapInArrow(run, "id long, bits long")


def _chains(max_bits: int) -> tuple[int, int]:
    """Bits at a chain's start that are equal, and bits after them that differ in one at most."""
    below = lambda most: max(l for l in range(SEGMENTS + 1) if l * max_bits < most * SEGMENTS)
    return WIDTH * below(1), WIDTH * (below(2) - below(1))


def _keys(bits, max_bits: int) -> F.Column:
    """An array of the keys of a fingerprint: for each start, one for either half of the near bits."""
    equal, near = _chains(max_bits)
    half = near // 2
    keys = []
    for start in range(SEGMENTS):
        turned = bits if not start else F.shiftleft(bits, WIDTH * start).bitwiseOR(
            F.shiftrightunsigned(bits, 64 - WIDTH * start))
        head = F.shiftrightunsigned(turned, 64 - equal) if equal < 64 else turned
        if not near:
            keys.append(F.struct(F.lit(start).alias("part"), head.alias("head"), F.lit(0).cast("long").alias("rest")))
            continue
        for k, shift in enumerate((64 - equal - half, 64 - equal - near)):
            rest = F.shiftrightunsigned(turned, shift).bitwiseAND(F.lit((1 << half) - 1).cast("long"))
            keys.append(F.struct(F.lit(2 * start + k).alias("part"), head.alias("head"), rest.alias("rest")))
    return F.array(*keys)


def _within_budgets(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs whose chain from `start` keeps every budget; the last budget is the Hamming check."""
    differ = a ^ b
    turn = (start * WIDTH).astype(np.uint64)
    differ = np.where(turn > 0, (differ << turn) | (differ >> ((np.uint64(64) - turn) % np.uint64(64))), differ)
    alive = np.arange(len(a))
    for length in range(1, SEGMENTS + 1):
        so_far = np.bitwise_count(differ[alive] >> np.uint64(64 - WIDTH * length))
        alive = alive[so_far <= length * max_bits // SEGMENTS]
    return alive


def _links(max_bits: int):
    """Compare the fingerprints of each key, whose rows follow each other."""
    def compare(key: np.ndarray, start: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        label = node.copy()  # equal labels: already linked by pairs that are returned
        rows, step = np.arange(len(key)), 1
        while len(rows := rows[rows + step < len(key)]):
            rows = rows[key[rows] == key[rows + step]]
            new = rows[label[rows] != label[rows + step]]
            new = new[_within_budgets(bits[new], bits[new + step], start[new], max_bits)]
            left.append(node[new])
            right.append(node[new + step])
            low = np.minimum(label[new], label[new + step])
            np.minimum.at(label, new, low)
            np.minimum.at(label, new + step, low)
            step += 1
        join = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, np.int64))
        return pa.RecordBatch.from_arrays([join(left), join(right)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            groups = rows["key"].to_numpy()
            cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # the last group may go on
            if cut:
                yield compare(groups[:cut], *_columns(rows.slice(0, cut)))
            held = rows.slice(cut)
        if held:
            yield compare(held["key"].to_numpy(), *_columns(held))

    return run


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (rows["part"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy())


def near_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between distinct fingerprints (columns node, bits) that connect all
    those within max_bits; links that others imply are mostly left out."""
    keyed = nodes.select("node", "bits", F.explode(_keys(F.col("bits"), max_bits)).alias("at")).select(
        "node", "bits", F.xxhash64("at.part", "at.head", "at.rest").alias("hash"),
        F.expr("cast(at.part as long)" if not _chains(max_bits)[1] else "cast(at.part div 2 as long)").alias("part"))
    crowded = stored(keyed.groupBy("hash").count().where(F.col("count") > BLOCK)
                     .select("hash", F.ceil(F.col("count") / BLOCK).alias("blocks")), "crowded-keys")
    # A crowded key's fingerprints are dealt into blocks, and each pair of blocks is a key of its own.
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), blocks)
    dealt = keyed.join(crowded, "hash", "left").select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select(F.when(F.col("blocks").isNull(), F.col("hash")).otherwise(
        F.xxhash64("hash", F.least("own", "other"), F.greatest("own", "other"))).alias("key"), "part", "bits", "node")
    return (dealt.repartition("key").sortWithinPartitions("key", "part", "node")
            .mapInArrow(_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """For each row: id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id reachable over links, the row's own included.
    Equal fingerprints are one node, so copies never meet in pairs. Rows without
    words have fingerprint zero and are linked like any others. An empty table
    gives an empty result; other columns are ignored, whatever their names.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(rows.groupBy("bits").agg(F.min("id").alias("node")), "fingerprint-nodes")
    found = components(near_pairs(nodes, max_bits))
    labels = stored(nodes.join(found, "node", "left")
                    .select("bits", F.coalesce("component", "node").alias("component_id")), "fingerprint-labels")
    return rows.join(labels, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of docs, all columns, with one row, that of the smallest id, of each component."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    return without(docs, found.where(F.col(id_col) != F.col("component_id")).select(id_col), id_col)
