"""Align the tokens that two tokenizers cut the same texts into.

Two tokens belong together when their bytes overlap, directly or over other tokens.
Every token points to the token of the other tokenizer that reaches farthest among
those it overlaps; following the pointers of all tokens at once, twice as far each
time, ends at the last token of each group, which labels it.

The groups say which ids of one vocabulary stand for which ids of the other. How many
documents link a pair of ids is counted over the whole corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.merges import SPACE
from pulseboard.llm.tables import stored, text_slices
from pulseboard.llm.tokens import TextEncoder, listed, put_together

#: Stands for the ids of a word whose pieces don't give back its bytes.
LOST = 2**32 - 1
#: Pairs of ids whose counts are sent to all tasks, the most frequent ones. The rest are looked up by a join.
SENT = 250_000
#: Links of one group from which its repeated ids are counted before they are paired.
WIDE = 1 << 16
#: Tokens of documents, and then links, that a task pairs at once, unless one document has more.
LOT = 200_000
#: Bytes of text that a task aligns at once. Each takes some 100 bytes of memory, as a token may be as short as a byte or two.
TEXT_BYTES = 512 << 10
#: Words that a worker remembers in either of two generations.
REMEMBERED = 50_000


class PairEncoder(TextEncoder):
    """Encodes texts that start with a space with two vocabularies, word by word: a byte-level
    tokenizer file, and a SentencePiece byte-pair model."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece

        super().__init__(byte_file)
        self.remembered = REMEMBERED
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(n) else p.replace(SPACE, " ").encode()
                      for n, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        #: Bytes of each id; a byte-level vocabulary writes a byte as one character.
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.widths = np.array(list(map(len, names))), np.array(list(map(len, self.bytes)))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of either side for each word.

        The model puts a space before what it encodes; a line end after that space keeps it
        apart from a word that has none of its own.
        """
        super()._learn(words)
        spaced = [w[:1] == " " and len(w) > 1 for w in words]
        coded = self.model.encode([w[1:] if s else "\n" + w for w, s in zip(words, spaced)], num_threads=1)
        for word, own, ids in zip(words, spaced, coded):
            ids = ids if own else ids[2:]
            lossless = b"".join(map(self.bytes.__getitem__, ids)) == word.encode()
            self.known[word] = self.known[word], array("I", ids if lossless else [LOST]).tobytes()

    def encode_both(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either side, all ids one after the other, and where each text's end."""
        parts = self._words(texts.cast(pa.large_string()))
        coded = parts.flatten().dictionary_encode()
        which, data = coded.indices.to_numpy(), self._look_up(listed(coded.dictionary))
        return [put_together(parts, which, [ids[side] for ids in data]) for side in (0, 1)]


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, numbered in order, from the places where the tokens of both sides end.

    Both sides must end at the same place.
    """
    count = len(ends_a)
    over_a = count + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = count + np.arange(len(ends_b))
    # A token of the second side that no token reaches beyond points to itself.
    points = np.concatenate([over_a, np.where(ends_a[over_b] > ends_b, over_b, own)])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            break
        points = farther
    last = np.zeros(len(points), bool)
    last[points] = True
    number = np.cumsum(last) - 1
    return number[points[:count]], number[points[count:]]


ALIGNED = "id long, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"
#: How numbers stand in those columns; a list takes a fraction of what an array column takes on its way through Spark.
NUMBERS = {"a_ids": "<u2", "b_ids": "<u2", "a_sizes": "<u4", "b_sizes": "<u4"}


def _packed(column: str, values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Lists of numbers, of which each has the next `counts`."""
    values = values.astype(NUMBERS[column])
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def unpack(lists: pa.BinaryArray, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column, and how many each row has."""
    kind = np.dtype(NUMBERS[column])
    sizes = pc.binary_length(lists).to_numpy().astype(np.int64) // kind.itemsize
    _, offsets, data = lists.buffers()
    begin = np.frombuffer(offsets, np.int32, 1, 4 * lists.offset)[0] if len(lists) else 0
    count = int(sizes.sum())
    return (np.frombuffer(data, kind, count, int(begin)) if count else np.empty(0)).astype(np.int64), sizes


def _align(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(byte_file, piece_file)  # gone with the task, as the worker process may stay for other steps
        width_a, width_b = encoder.widths
        for batch in batches:
            for part in text_slices(batch, most=TEXT_BYTES):
                docs = part.num_rows
                texts = part["text"]
                spaced = pc.binary_join_element_wise("", texts, " ")
                (a, ends_a), (b, ends_b) = encoder.encode_both(spaced)
                doc_a = np.repeat(np.arange(docs), np.diff(ends_a, prepend=0))
                doc_b = np.repeat(np.arange(docs), np.diff(ends_b, prepend=0))
                good = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                good[doc_b[b == LOST]] = False
                a, doc_a = a[good[doc_a]], doc_a[good[doc_a]]
                b, doc_b = b[good[doc_b]], doc_b[good[doc_b]]
                group_a, group_b = groups_of(np.cumsum(width_a[a]), np.cumsum(width_b[b]))
                sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
                groups = np.bincount(doc_a[np.searchsorted(group_a, np.arange(len(sizes_a)))], minlength=docs)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], _packed("a_ids", a, np.bincount(doc_a, minlength=docs)), _packed("b_ids", b, np.bincount(doc_b, minlength=docs)),
                     _packed("a_sizes", sizes_a, groups), _packed("b_sizes", sizes_b, groups)], ["id", *NUMBERS])

    return run


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens and groups of every row: id, a_ids, b_ids, a_sizes, b_sizes.

    a_ids are those of a byte-level tokenizer file of the tokenizers library, for a space
    and then the text; b_ids those of a SentencePiece model, which puts that space there
    itself. Group k has the next a_sizes[k] of the one and b_sizes[k] of the other. Each
    column holds a list of numbers as bytes (see `unpack`); both vocabularies have 65,536 ids at most.

    The lists are empty where the text is NULL or empty, or where the model changes it, so
    that its pieces don't give the text back. An empty table gives an empty result; other
    columns are ignored, whatever their names.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInArrow(_align(byte_file, piece_file), ALIGNED)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... of each range, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _counted(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different ids, how often each stands there, and the groups' new sizes."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=len(sizes))


def _lots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of alignments into runs of rows of at most LOT tokens each, or one row."""
    tokens = np.cumsum(pc.add(pc.binary_length(batch["a_ids"]), pc.binary_length(batch["b_ids"])).to_numpy().astype(np.int64) // 2)
    begin = 0
    while begin < len(tokens):
        end = max(begin + 1, int(np.searchsorted(tokens, (tokens[begin - 1] if begin else 0) + LOT, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def linked_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, pair of ids (the first times 2^32 plus the second) and number of links, in lots of
    whole rows; each pair stands once a row."""
    (a, _), (b, _), (sizes_a, groups), (sizes_b, _) = (unpack(batch[c], c) for c in NUMBERS)
    if not len(groups):
        return
    row_of = np.repeat(np.arange(len(groups)), groups)
    times_a = times_b = None
    if len(sizes_a) and (sizes_a * sizes_b).max() > WIDE:
        (a, times_a, sizes_a), (b, times_b, sizes_b) = _counted(a, sizes_a), _counted(b, sizes_b)
    first_a, first_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    links = sizes_a * sizes_b
    upto = np.concatenate([[0], np.cumsum(links)])[np.cumsum(groups)]
    begin = 0
    while begin < len(groups):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + LOT)))
        of = slice(int(groups[:begin].sum()), int(groups[:end].sum()))
        left = _ranges(first_a[of], sizes_a[of])
        times = np.repeat(sizes_b[of], sizes_a[of])
        right = _ranges(np.repeat(first_b[of], sizes_a[of]), times)
        left = np.repeat(left, times)
        rows = np.repeat(row_of[of], links[of])
        keys = rows << 32 | a[left] << 16 | b[right]
        if times_a is None:
            keys, count = np.unique(keys, return_counts=True)
        else:
            keys, place = np.unique(keys, return_inverse=True)
            count = np.zeros(len(keys), np.int64)
            np.add.at(count, place, times_a[left] * times_b[right])
        yield keys >> 32, (keys >> 16 & 0xFFFF) << 32 | keys & 0xFFFF, count
        begin = end


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, pairs, _ in (found for lot in _lots(batch) for found in linked_pairs(lot)):
            pair, docs = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(docs)], ["pair", "docs"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, docs and best: how many documents link a pair of ids, and whether that is the most for its first id."""
    counts = stored(aligned.mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")
    first = F.shiftright("pair", 32)
    # A row for each id of the vocabulary at most.
    most = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("first")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


SCORED = "id long, n_links long, n_best long, count_sum long, open array<struct<pair: long, links: long>>"


def _score(known):
    """Add up the counts of each document's links; those that were not sent stay open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = known.value
        for batch in (lot for whole in batches for lot in _lots(whole)):
            rows = batch.num_rows
            sums = np.zeros((3, rows), np.int64)
            left_rows, left_pairs, left_links = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row, pair, links in linked_pairs(batch):
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                found = pairs[at] == pair
                np.add.at(sums[0], row, links)
                np.add.at(sums[1], row[found], (links * best[at])[found])
                np.add.at(sums[2], row[found], (links * docs[at])[found])
                for kept, values in ((left_rows, row), (left_pairs, pair), (left_links, links)):
                    kept.append(values[~found])
            items = pa.StructArray.from_arrays([np.concatenate(left_pairs), np.concatenate(left_links)], ["pair", "links"])
            ends = np.searchsorted(np.concatenate(left_rows), np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, sums), pa.ListArray.from_arrays(ends, items)],
                                             ["id", "n_links", "n_best", "count_sum", "open"])

    return run


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """id, n_links, n_best, count_sum of every row: all its links, those whose pair is the best
    of its first id, and the sum of their pairs' counts."""
    counts = stored(counts, "ranked-pairs")
    sent = counts.orderBy(F.desc("docs"), "pair").limit(SENT)
    table = sent.toArrow().sort_by("pair")
    columns = [table[c].to_numpy() for c in ("pair", "docs", "best")]
    if not len(table):
        columns = [np.array([-1]), np.array([0]), np.array([False])]
    known = aligned.sparkSession.sparkContext.broadcast(columns)
    scored = stored(aligned.mapInArrow(_score(known), SCORED), "scored-links")
    rest = (scored.select("id", F.explode("open").alias("link")).select("id", "link.*").join(counts, "pair").groupBy("id").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("docs")).alias("more")))
    return scored.drop("open").join(rest, "id", "left").select(
        "id", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def group_texts(aligned: pa.RecordBatch) -> Iterator[bytes]:
    """Each row's groups as text: the ids of either side joined by commas, the sides by |, the groups by ;."""
    for lot in _lots(aligned):
        yield from _written(lot)


def _written(lot: pa.RecordBatch) -> list[bytes]:
    (a, _), (b, _), (sizes_a, groups), (sizes_b, _) = (unpack(lot[c], c) for c in NUMBERS)
    # Each id is written with what follows it, in a row of nine characters of which the unused ones are left out.
    first_a, first_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    places_a, places_b = _ranges(first_a + first_b, sizes_a), _ranges(first_a + first_b + sizes_a, sizes_b)
    ids, follows = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[places_a], ids[places_b] = a, b
    ends = np.cumsum(sizes_a + sizes_b)
    follows[ends - sizes_b - 1], follows[ends - 1] = ord("|"), ord(";")
    digits = np.empty((len(ids), 9), np.uint8)
    used = np.ones((len(ids), 9), bool)
    for place in range(7, -1, -1):
        digits[:, place] = ids % 10 + ord("0")
        used[:, place] = ids > 0 if place < 7 else True
        ids = ids // 10
    digits[:, 8] = follows
    text = digits[used]
    length = np.concatenate([[0], np.cumsum(used.sum(1))])
    tokens = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(groups)])]
    bounds = length[tokens]
    data = text.tobytes()
    return [data[i:j - 1] if j > i else b"" for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
