"""Document fingerprints that tell how much two versions have in common.

A fingerprint is an invertible Bloom lookup sketch of the text's paragraphs, cut
further where sentences and clauses end, and within long stretches that have no such
end at places that a few characters before them decide. Each paragraph's digest is added to one
cell in each third of the sketch; a cell holds a count, the digests' exclusive or,
and that of their checks. Subtracting two sketches cancels what the versions share.
A cell with a single digest left gives it away, and taking that digest out of its
other cells lays more of them bare, until all differing digests are known. Where
the versions differ in too much for that, larger sketches are tried.

Each fingerprint is large enough to give away all of its own digests in the same way.
So two of them are enough to compare their texts, however long or different these are.

Likeness is the share of paragraphs, of all in either version, that both have.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import text_slices

#: Cells of the smallest sketch; larger ones have two, four, eight... times as many.
CELLS = 24
#: Paragraphs end at line ends, after full-width marks, and after other marks where white space follows.
PARAGRAPH_END = re.compile(r"(?<=[.,;:!?|])\s+|(?<=[。，；：！？])\s*|[\r\n]+")
#: A paragraph of more characters is cut further, into parts of as many at most.
STRETCH = 256
#: Characters that decide whether it is cut after them, and one in how many places is.
WINDOW, EVERY = 8, 64
CELL = np.dtype([("count", "<i2"), ("digest", "<u8"), ("check", "<u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _cut(stretch: str) -> list[str]:
    """Parts of a long stretch. An edit moves the cuts near it only, as each depends on its own surroundings."""
    codes = np.frombuffer(stretch.encode("utf-32-le"), "<u4").astype(np.uint64)
    places = len(codes) - WINDOW + 1
    seen = sum(codes[k:k + places] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64)) for k in range(WINDOW))
    hit = _mix(seen) % np.uint64(EVERY) == 0
    hit[1:] &= ~hit[:-1].copy()  # one character again and again gives one cut
    out, begin = [], 0
    for end in [*(np.flatnonzero(hit) + WINDOW).tolist(), len(stretch)]:
        out += [stretch[at:min(at + STRETCH, end)] for at in range(begin, end, STRETCH)]
        begin = end
    return out


def paragraphs(text: str) -> list[str]:
    return [p for part in PARAGRAPH_END.split(text) if part for p in ([part] if len(part) <= STRETCH else _cut(part))]


def digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the digest of each paragraph; the n-th of equal ones has a digest of its own."""
    parts = [paragraphs(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    hashed = np.fromiter((xxhash.xxh64_intdigest(p) for own in parts for p in own), np.uint64, len(owner))
    order = np.lexsort((hashed, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashed[order][1:] != hashed[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    place = np.arange(len(order))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    return owner[order], _mix(hashed[order] + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Sketches:
    """A sketch of `cells` cells for each of a number of texts or pairs of texts."""

    def __init__(self, number: int, cells: int) -> None:
        self.number, self.cells = number, cells
        self.count = np.zeros(number * cells, np.int64)
        self.digest = np.zeros(number * cells, np.uint64)
        self.check = np.zeros(number * cells, np.uint64)

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        third = self.cells // 3
        for k in range(3):
            place = owner * self.cells + k * third + (_mix(digest + np.uint64(k + 1)) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, place, sign)
            np.bitwise_xor.at(self.digest, place, digest)
            np.bitwise_xor.at(self.check, place, _mix(~digest) >> np.uint64(32))

    def minus(self, mine: np.ndarray, others: Sketches, theirs: np.ndarray) -> Sketches:
        """The difference of my sketches at `mine` and the others' at `theirs`."""
        out = Sketches(len(mine), self.cells)
        pick = lambda x, rows: x.reshape(-1, self.cells)[rows].ravel()
        out.count = pick(self.count, mine) - pick(others.count, theirs)
        out.digest = pick(self.digest, mine) ^ pick(others.digest, theirs)
        out.check = pick(self.check, mine) ^ pick(others.check, theirs)
        return out

    def peel(self, taken: list[np.ndarray] | None = None) -> np.ndarray:
        """The number of digests in each sketch, found by taking them out; -1 where some can't be.
        `taken` gets the digests."""
        found = np.zeros(self.number, np.int64)
        while True:
            pure = np.flatnonzero(np.abs(self.count) == 1)
            pure = pure[self.check[pure] == _mix(~self.digest[pure]) >> np.uint64(32)]
            if not len(pure):
                break
            owner, digest, sign = pure // self.cells, self.digest[pure], self.count[pure]
            _, once = np.unique(digest ^ _mix(owner.astype(np.uint64)), return_index=True)
            found += np.bincount(owner[once], minlength=self.number)
            if taken is not None:
                taken.append(digest[once])
            self.add(owner[once], digest[once], -sign[once])
        left = (self.count.reshape(-1, self.cells) != 0).any(1) | (self.digest.reshape(-1, self.cells) != 0).any(1)
        return np.where(left, -1, found)

    def text(self) -> list[str]:
        """Each sketch as text (base64)."""
        cells = np.empty(self.number * self.cells, CELL)
        cells["count"], cells["digest"], cells["check"] = self.count, self.digest, self.check
        data, size = cells.tobytes(), self.cells * CELL.itemsize
        return [base64.b64encode(data[k:k + size]).decode() for k in range(0, len(data), size)]


def fingerprints(owner: np.ndarray, digest: np.ndarray, number: int) -> list[str]:
    """The smallest sketch of each text that gives away all of its digests."""
    sizes = np.bincount(owner, minlength=number)
    cells = CELLS * 2 ** np.ceil(np.log2(np.maximum(1.4 * sizes / CELLS, 1))).astype(np.int64)
    out, left = [""] * number, np.arange(number)
    while len(left):
        size = int(cells[left].min())
        own = left[cells[left] == size]
        place = np.full(number, -1)
        place[own] = np.arange(len(own))
        mine = place[owner] >= 0
        sketches = Sketches(len(own), size)
        sketches.add(place[owner[mine]], digest[mine])
        texts = sketches.text()
        whole = sketches.peel() == sizes[own]
        for k in np.flatnonzero(whole).tolist():
            out[own[k]] = texts[k]
        cells[own] = np.where(whole, 0, 2 * size)
        left = left[cells[left] > 0]
    return out


def read_fingerprint(text: str) -> np.ndarray:
    """The digests in a fingerprint."""
    cells = np.frombuffer(base64.b64decode(text), CELL)
    sketch = Sketches(1, len(cells))
    sketch.count, sketch.digest, sketch.check = (cells[c].astype(t) for c, t in (("count", np.int64), ("digest", np.uint64), ("check", np.uint64)))
    found: list[np.ndarray] = []
    sketch.peel(found)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def compare(one: str, other: str) -> float:
    """Likeness of two texts, from 0 to 1, told from their fingerprints alone."""
    a, b = ((np.zeros(len(found), np.int64), found) for found in (read_fingerprint(one), read_fingerprint(other)))
    first = Sketches(1, CELLS)
    first.add(*a)
    first.add(*b, -1)
    return float(likeness(a, b, first)[0])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], first: Sketches) -> np.ndarray:
    """Of the n-th texts of a and b (as digests() gives them), from the difference of their sketches."""
    differ = first.peel()
    cells = first.cells
    while len(open_pairs := np.flatnonzero(differ < 0)):
        cells *= 4
        number = np.full(len(differ), -1)
        number[open_pairs] = np.arange(len(open_pairs))
        larger = Sketches(len(open_pairs), cells)
        for (owner, digest), sign in ((a, 1), (b, -1)):
            mine = number[owner] >= 0
            larger.add(number[owner[mine]], digest[mine], sign)
        differ[open_pairs] = larger.peel()
    total = np.bincount(a[0], minlength=len(differ)) + np.bincount(b[0], minlength=len(differ))
    return np.where(total, (total - differ) / np.maximum(total + differ, 1), 1.0)


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal documents (id, text) into ranges of ids. Each range also gets, marked as `ahead`, the
    first document after it; the last range gets the first of all. Only one number per range
    passes through the driver."""
    ranges = 4 * max(1, docs.rdd.getNumPartitions())  # small ones, as several may meet in a task
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.select(F.percentile_approx("id", shares, max(10_000, 10 * ranges))).first()[0] if shares else []
    cuts = np.unique(np.array(cuts or [], np.int64))
    part_of = lambda ids: np.searchsorted(cuts, ids, "right")

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(part_of(ids.to_numpy()))

    firsts = sorted(r["id"] for r in docs.select("id", part("id").alias("part")).groupBy("part").agg(F.min("id").alias("id")).collect())
    before = {first: int(part_of(firsts[k - 1])) for k, first in enumerate(firsts)}

    @F.pandas_udf("array<struct<part:int,ahead:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = part_of(ids.to_numpy()).tolist()
        return pd.Series([[{"part": p, "ahead": False}] + ([{"part": before[i], "ahead": True}] if i in before else [])
                          for i, p in zip(ids.tolist(), own)])

    dealt = docs.select("id", "text", F.explode(places("id")).alias("to")).select("to.part", "to.ahead", "id", "text")
    return dealt.repartition("part").sortWithinPartitions("part", "ahead", "id")


def _compare(ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """The result rows of all texts but the last, which is only the next one of the text before it."""
    own, following = texts[:-1], texts[1:]
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(own, following)]
    all_digests, new_digests = digests(texts), digests(edited)
    sketches, new = Sketches(len(texts), CELLS), Sketches(len(edited), CELLS)
    sketches.add(*all_digests)
    new.add(*new_digests)
    rows = np.arange(len(own))
    mine = tuple(x[all_digests[0] < len(own)] for x in all_digests)
    theirs = tuple(x[all_digests[0] > 0] for x in all_digests)
    theirs = theirs[0] - 1, theirs[1]
    return pa.RecordBatch.from_pydict({
        "id": ids[:-1],
        "n_chars": [len(t) for t in own],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": fingerprints(*mine, len(own)),
        "edited_fingerprint": fingerprints(*new_digests, len(own)),
        "near_edited": likeness(mine, new_digests, sketches.minus(rows, new, rows)),
        "near_next": likeness(mine, theirs, sketches.minus(rows, sketches, rows + 1)),
    })


def version_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version, and compare them.

    In the edited version the last quarter of the characters (rounded down) is replaced
    by the first as many, or all, of the next document's, in ascending id order; the
    first document follows the last. Columns: id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited version) and near_next (to
    the next document). A NULL text is empty; two empty texts are alike (1). An empty
    table gives an empty result. Ids are unique whole numbers; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document, whose next one is still to come
        for batch in batches:
            for rows in text_slices(batch):
                part, ids, texts = (rows[c].to_pylist() for c in ("part", "id", "text"))
                if held:
                    part, ids, texts = ([h, *new] for h, new in zip(held, (part, ids, texts)))
                begin = 0
                for k in range(1, len(part) + 1):
                    if k == len(part) or part[k] != part[begin]:
                        if k - begin > 1:
                            yield _compare(ids[begin:k], texts[begin:k])
                        if k < len(part):
                            begin = k
                held = part[-1], ids[-1], texts[-1]

    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return _with_next(rows).mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumnRenamed("id", id_col)
