"""Remove long passages that another document has already, found by recompression.

Rounds name runs of a repeated symbol and then pairs of neighbouring ones, starting
from words. A name follows from what it stands for, so it is the same in all documents
and tasks, and equal passages get the same symbols everywhere but near their ends.

The symbols whose making depends only on words inside a window are the same wherever
the window stands. The one of them with the least hash is its anchor. Neighbouring
windows mostly share their anchor and are one stretch. Spark then counts names:

* Stretches whose anchor no other document has hold no repeat.
* A stretch whose words are named alike in a document of a smaller id is a repeat.
* What is left, the stretches at the ends of repeats, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.merges import mix
from pulseboard.llm.tables import stored, text_slices

#: Rounds of naming. More make symbols that depend on too many words to lie inside a window.
ROUNDS = 4
#: Odd multipliers of the two hashes of a word sequence.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: Low bits of an anchor's order that tell its place.
PLACE_BITS = 24
#: Lots in which open windows are compared, each by itself, so that only one is on its way between tasks.
LOTS = 4
#: Names of words that a worker remembers.
REMEMBERED = 300_000


class WordNames(dict):
    """The 64-bit name of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = name = xxhash.xxh3_64_intdigest(word)
        return name


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) * np.uint64(3) + second)


def symbols(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name the symbols that are left after some rounds over a sequence of word names.

    With each name come the first word that its making depends on and the end of those words.
    """
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    before = lambda x: np.concatenate([[-1], x[:-1]])
    after = lambda x: np.concatenate([x[1:], [len(words) + 1]])
    for number in range(rounds):
        # Runs: whether one ends is seen from the symbol next to it.
        first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(name) else np.arange(0)
        size = np.diff(np.append(first, len(name)))
        low, high = before(low)[first], after(high)[first + size - 1]
        name = np.where(size > 1, _named(name[first], size.astype(np.uint64)), name[first])
        # Pairs: a round's coin makes each name a left or a right one, and a left one joins a right one after it.
        left = mix(name + np.uint64(number + 1)) >> np.uint64(63) == 0
        joins = left & np.concatenate([~left[1:], [False]])[:len(left)]
        low, high = np.where(left, low, before(low)), np.where(left, after(high), high)
        name = np.where(joins, _named(name, np.concatenate([name[1:], name[:1]])), name)
        stay = ~np.concatenate([[False], joins[:-1]])[:len(left)]
        name, low, high = name[stay], low[stay], high[stay]
    return name, low, high


def sequence_hashes(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    """A 64-bit hash of the words from each begin to its end."""
    factor = MULTIPLIERS[which]
    powers = lambda base: np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(len(words), base, np.uint64)))
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(words + np.uint64(which + 1)) * powers(factor)[:-1]))
    return mix((sums[ends] - sums[begins]) * powers(pow(factor, -1, 2**64))[begins])


def stretches(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group windows by their anchor: first and last start, name of the anchor and of all words covered.

    `starts`, in order, are the places where windows may start.
    """
    name, low, high = symbols(words)
    first, end = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
    has = end > first
    mask = np.uint64((1 << PLACE_BITS) - 1)
    order = mix(name) & ~mask | np.arange(len(name), dtype=np.uint64) & mask
    steps = np.frexp(np.maximum(end - first, 1))[1] - 1
    least, anchor = order, np.full(len(starts), -1)
    for step in range(int(steps.max(initial=0)) + 1):
        now = has & (steps == step)
        found = np.minimum(least[first[now]], least[end[now] - (1 << step)])
        anchor[now] = first[now] + ((found - first[now].astype(np.uint64)) & mask).astype(np.int64)
        least = np.minimum(least[:-(1 << step)], least[1 << step:]) if len(least) > 1 << step else least
    # A window without an anchor of its own stands for itself; equal ones in a row are one stretch.
    alone = sequence_hashes(words, starts, starts + window, 0)
    key = np.where(has, anchor.astype(np.uint64), alone)
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (has[1:] != has[:-1]) | (starts[1:] != starts[:-1] + 1)])[:len(key)])
    last = np.append(new[1:], len(starts)) - 1
    ends = np.where(has[new], starts[last], starts[new]) + window
    return (starts[new], starts[last], np.where(has[new], name[anchor[new]] if len(name) else alone[new], alone[new]),
            sequence_hashes(words, starts[new], ends, 1))


def _sequence(texts: list[bytes], names: WordNames) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word names of texts, with a sign before each and at the end, and where each text begins and ends."""
    parts = [text.split() for text in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.cumsum(sizes + 1) - sizes
    words = np.zeros(int(sizes.sum()) + len(parts) + 1, np.uint64)
    for part, begin in zip(parts, begins.tolist()):
        words[begin:begin + len(part)] = np.fromiter(map(names.__getitem__, part), np.uint64, len(part))
    return words, begins, begins + sizes


def _list(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)


STRETCHES = "id long, at array<int>, times array<int>, anchor array<long>, block array<long>"


def _stretches(window: int):
    """Per document: start and number of the windows of each stretch, with the names of its anchor and words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            for part in text_slices(batch):
                words, begins, ends = _sequence(part["text"].cast(pa.binary()).to_pylist(), names)
                counts = np.maximum(ends - begins - window + 1, 0)
                upto = np.cumsum(counts)
                starts = np.repeat(begins - upto + counts, counts) + np.arange(counts.sum())
                first, last, anchor, block = stretches(words, starts, window)
                cut = np.searchsorted(first, ends)
                own = first - np.repeat(begins, np.diff(cut, prepend=0))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], _list(own.astype(np.int32), cut), _list((last - first + 1).astype(np.int32), cut),
                     _list(anchor.view(np.int64), cut), _list(block.view(np.int64), cut)], ["id", "at", "times", "anchor", "block"])

    return run


def _windows(window: int):
    """Hashes of the words of each open window, of 64 and of 32 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            for part in text_slices(batch):
                words, begins, _ = _sequence(part["text"].cast(pa.binary()).to_pylist(), names)
                spans = part["spans"].flatten()
                count = part["spans"].value_lengths().to_numpy()
                at, times = spans.field("at").to_numpy().astype(np.int64), spans.field("times").to_numpy().astype(np.int64)
                upto = np.cumsum(times)
                own = np.repeat(at - upto + times, times) + np.arange(times.sum())
                doc = np.repeat(np.repeat(np.arange(len(begins)), count), times)
                starts = own + begins[doc]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(doc)), pa.array(own.astype(np.int32)),
                     pa.array(sequence_hashes(words, starts, starts + window, 0).view(np.int64)),
                     pa.array((sequence_hashes(words, starts, starts + window, 1) >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["id", "at", "one", "two"])

    return run


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows of texts (id, text) that also start in a text of a smaller id: id, at (the
    word that the first starts with, from 0) and times (how many start one after the other)."""
    named = stored(texts.mapInArrow(_stretches(window), STRETCHES), "stretches")
    found = named.select("id", F.inline(F.arrays_zip("at", "times", "anchor", "block")))
    shared = stored(found.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                                (F.min("block") == F.max("block")).alias("alike"))
                    .where("first < last").drop("last"), "shared-anchors")
    hits = stored(found.join(shared, "anchor"), "shared-stretches")
    sources = stored(hits.where("not alike").groupBy("anchor", "block").agg(F.min("id").alias("source")), "stretch-sources")
    others = stored(hits.where("not alike").join(sources, ["anchor", "block"]).select("id", "at", "times", "source"), "open-stretches")
    whole = hits.where("alike and id > first").select("id", "at", "times").unionByName(
        others.where("id > source").select("id", "at", "times"))
    spans = others.where("id = source").groupBy("id").agg(F.collect_list(F.struct("at", "times")).alias("spans"))
    single = stored(texts.join(spans.hint("merge"), "id").mapInArrow(_windows(window), "id long, at int, one long, two int"), "open-windows")
    for lot in range(LOTS):
        own = single.where(F.pmod("one", F.lit(LOTS)) == lot)
        older = stored(own.groupBy("one", "two").agg(F.min("id").alias("source"), F.max("id").alias("last"))
                       .where("source < last").drop("last"), "shared-windows")
        late = own.join(older, ["one", "two"]).where("id > source").select("id", "at", F.lit(1).alias("times"))
        whole = whole.unionByName(stored(late, "late-windows"))
    return whole


def _remove(window: int):
    """Leave out the words that the windows of each document cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts, removed, kept = [], [], []
                for text, spans in zip(part["text"].cast(pa.binary()).to_pylist(), part["spans"]):
                    words = text.split()
                    gone = 0
                    if spans.is_valid:
                        begins = spans.values.field("at").to_numpy()
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, begins, 1)
                        np.add.at(change, begins + spans.values.field("times").to_numpy() + window - 1, -1)
                        stay = np.cumsum(change)[:-1] == 0
                        gone = len(words) - int(stay.sum())
                        words = [w for w, s in zip(words, stay.tolist()) if s]
                    counts.append(len(words) + gone)
                    removed.append(gone)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "text"])

    return run


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed and text, its words that stay, joined by one space.

    Words end at ASCII white space. A window is so many words in a row. Each word is removed
    that stands in a window which also starts in a document of a smaller id, whatever is
    removed there. Repeats inside one document stay. A NULL text has no words. An empty table
    gives an empty result; other columns are ignored, whatever their names.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    spans = stored(repeated_windows(texts, window).groupBy("id").agg(F.collect_list(F.struct("at", "times")).alias("spans")), "repeats")
    return texts.join(spans.hint("merge"), "id", "left").mapInArrow(
        _remove(window), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
