"""A language model as a weighted backoff automaton, learned from a whole corpus.

Tokens are words and one end per text. The automaton reads a text from left to
right, carrying its state: the last token. Every word of the training texts is a
state. It has an arc for each word that ever followed it, with the
smoothed share of that pair. For any other word it takes its failure arc, whose weight is
what smoothing has set aside, to the state without context, which has an arc for every word
of the training texts and a lighter one that any unknown word takes. A text's
log-probability is the sum of the arcs on its way.

The automaton grows with the corpus, so it stays a pair of tables. Every task has the
arcs of the most frequent words and pairs, as many as LEXICON and PAIRS say, and reads
texts with them; joins with the tables then settle all the other arcs. The two bounds
thus decide where an arc is looked up, never what a text scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored, text_slices

#: Most frequent words, whose arcs every task has.
LEXICON = 100_000
#: Most frequent pairs of words, whose arcs every task has.
PAIRS = 500_000
#: What absolute discounting takes from each count.
DISCOUNT = 0.75
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Stands for the end of a text; no word holds white space.
END = " "
#: A word that isn't in the lexicon.
OTHER = -1


def word_counts(docs: DataFrame) -> DataFrame:
    """word and count over all texts (column text), the ends of texts included."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.split(lower, WHITE_SPACE)).alias("word")).where("word <> ''")
    return words.unionByName(docs.select(F.lit(END).alias("word"))).groupBy("word").count()


def most_frequent(counts: DataFrame, column: str, bound: int) -> DataFrame:
    """The rows with the largest counts, `bound` at most; rows of equal count stay or go together.

    The driver only sees how many rows have each of the largest counts.
    """
    levels = counts.groupBy(column).agg(F.count("*").alias("rows")).orderBy(F.desc(column)).limit(bound).toArrow()
    inside = int((np.cumsum(levels["rows"].to_numpy()) <= bound).sum())
    return counts.where(F.col(column) >= levels[column][inside - 1].as_py()) if inside else counts.where("false")


def word_hash(word: str) -> int:
    """What Spark's xxhash64 gives for a word, as an unsigned number."""
    return xxhash.xxh64_intdigest(word, 42)


@dataclass
class Tokens:
    """All tokens of some texts in turn."""

    numbers: np.ndarray  # in the lexicon, or OTHER
    hashes: np.ndarray
    owner: np.ndarray  # the text that a token belongs to
    others: pa.Array  # the words that are OTHER

    def before(self) -> np.ndarray:
        """The hash of the token before each one; a text begins after an end."""
        return np.concatenate([[np.uint64(word_hash(END))], self.hashes[:-1]])

    def pairs(self) -> np.ndarray:
        """One number for each token and the one before it, as `second_hash` takes it apart."""
        first = self.before()
        return ((first << np.uint64(1) | first >> np.uint64(63)) ^ self.hashes).view(np.int64)


def second_hash(first, pair) -> F.Column:
    """The hash of a pair's second word."""
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(pair)


def read_tokens(texts: pa.Array, lexicon: dict[str, int]) -> Tokens:
    split = pc.split_pattern_regex(pc.ascii_lower(texts), WHITE_SPACE)
    coded = split.flatten().dictionary_encode()
    words, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    tokens = np.array([lexicon.get(w, OTHER) if w else OTHER - 1 for w in words], np.int64)[which]
    hashes = np.fromiter(map(word_hash, words), np.uint64, len(words))[which]
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    others = split.flatten().filter(pa.array(tokens == OTHER))
    real = tokens >= OTHER  # white space at either end leaves an empty word
    tokens, hashes, owner = tokens[real], hashes[real], owner[real]
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    return Tokens(np.insert(tokens, ends, lexicon.get(END, OTHER)), np.insert(hashes, ends, np.uint64(word_hash(END))),
                  np.insert(owner, ends, np.arange(len(texts))), others)


def pair_counts(docs: DataFrame) -> DataFrame:
    """first (a hash), pair and n: how often each pair of tokens stands in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def merged() -> pa.RecordBatch:
            first, pair, n = map(np.concatenate, zip(*found))
            pair, at, which = np.unique(pair, return_index=True, return_inverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(first[at]), pa.array(pair), pa.array(np.bincount(which, n).astype(np.int64))], ["first", "pair", "n"])

        for batch in batches:
            for part in text_slices(batch):
                tokens = read_tokens(part["text"], {})
                pair, at, n = np.unique(tokens.pairs(), return_index=True, return_counts=True)
                found.append((tokens.before().view(np.int64)[at], pair, n))
                held += len(pair)
                if held > 1_000_000:
                    yield merged()
                    found, held = [], 0
        if held:
            yield merged()

    counted = docs.select("text").mapInArrow(run, "first long, pair long, n long")
    return counted.groupBy("first", "pair").agg(F.sum("n").alias("n"))


def word_share(count, tokens: int):
    """Share of a word without context, by its count in the training texts.

    What discounting takes from all words is spread evenly over them and as many
    unknown ones, so that an unknown word weighs less than any known one.
    """
    return (count - DISCOUNT / 2) / max(tokens, 1)


def unknown_weight(tokens: int) -> float:
    """Log10 weight of each unknown word."""
    return float(np.log10(DISCOUNT / 2 / tokens)) if tokens else 0.0


def build_automaton(counts: DataFrame, pairs: DataFrame, tokens: int) -> tuple[DataFrame, DataFrame]:
    """The states and the arcs between them, with log10 weights; each pair has its arc.

    States: word, count, weight (of the arc that leads to it without context) and failure
    (of its failure arc). Arcs: pair, n and gain, by which an arc weighs more than the way
    over the failure arc.
    """
    taken = pairs.groupBy("first").agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    left = F.greatest(1 - F.coalesce("taken", F.lit(0.0)) / F.col("count"), F.lit(1e-12))
    states = stored(counts.withColumn("first", F.xxhash64("word")).join(taken, "first", "left").select(
        "word", "count", F.col("first").alias("hash"), F.log10(word_share(F.col("count"), tokens)).alias("weight"),
        F.log10(left).alias("failure")), "states")
    begin = states.select(F.col("hash").alias("first"), "count", "failure")
    end = states.select(F.col("hash").alias("second"), "weight")
    over_failure = F.col("failure") + F.col("weight")
    share = (F.col("n") - DISCOUNT) / F.col("count") + F.pow(F.lit(10.0), over_failure)
    arcs = pairs.join(begin, "first").withColumn("second", second_hash(F.col("first"), F.col("pair"))).join(end, "second")
    return states, stored(arcs.select("pair", "n", (F.log10(share) - over_failure).alias("gain")), "arcs")


@dataclass
class Frequent:
    """The part of the automaton that every task has. The last weight is that of unknown words."""

    lexicon: dict[str, int]
    weights: np.ndarray
    failure: np.ndarray
    base: np.ndarray
    pairs: np.ndarray  # sorted
    gains: np.ndarray

    def read(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The weight of the way to each token, and whether its arc has yet to be looked up."""
        state = np.concatenate([[self.lexicon.get(END, OTHER)], tokens.numbers[:-1]])
        way = self.weights[tokens.numbers] + self.failure[state]
        pairs = tokens.pairs()
        if not len(self.pairs):
            return way, np.ones(len(pairs), bool)
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = self.pairs[place] == pairs
        return way + np.where(found, self.gains[place], 0.0), ~found


def frequent_part(states: DataFrame, arcs: DataFrame, tokens: int, kinds: int) -> Frequent:
    """LEXICON states and the end of a text, and PAIRS arcs."""
    listed = most_frequent(states.where(F.col("word") != END), "count", LEXICON).unionByName(
        states.where(F.col("word") == END)).toArrow()
    held = most_frequent(arcs, "n", PAIRS).select("pair", "gain").toArrow().sort_by("pair")
    column = lambda name, last: np.append(listed[name].to_numpy(), last)
    return Frequent({w: k for k, w in enumerate(listed["word"].to_pylist())}, column("weight", unknown_weight(tokens)),
                    column("failure", 0.0), np.log10((column("count", 0) + 0.5) / (tokens + 0.5 * (kinds + 1))),
                    held["pair"].to_numpy(), held["gain"].to_numpy())


def _score(shared):
    """Per text, what the frequent part says, and the words to look up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch):
                tokens = read_tokens(part["text"], model.lexicon)
                per_text = lambda x: np.bincount(tokens.owner, x, len(part))
                way, _ = model.read(tokens)
                n, known = np.bincount(tokens.owner, minlength=len(part)), per_text(tokens.numbers >= 0).astype(np.int64)
                unlisted = n - known - (END not in model.lexicon)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["held_out"], pa.array(n), pa.array(known),
                     pa.array(per_text(model.base[tokens.numbers])), pa.array(per_text(way)),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(unlisted)]).astype(np.int32), tokens.others)],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "words"])

    return run


def _open_pairs(shared):
    """The pairs of each text whose arcs have yet to be looked up. They are read from the
    texts when they are joined, as a table of them would be larger than the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                tokens = read_tokens(part["text"], shared.value.lexicon)
                _, missing = shared.value.read(tokens)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(tokens.owner[missing])), pa.array(tokens.pairs()[missing])], ["id", "pair"])

    return run


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where held_out (a condition on docs) is false, and score all rows.

    Columns: id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (the log10 probability by single tokens, each count raised by a half) and
    score (the automaton's log10 probability of the text). White space is
    ``[\\x20\\x09-\\x0D]+``; only A-Z are lower-cased. A NULL or empty text is its end
    alone. Without training texts every token is unknown, and score is 0. An empty table
    gives an empty result; other columns are ignored. Ids are unique.
    """
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), held_out.alias("held_out"))
    training = texts.where(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    kinds, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    states, arcs = build_automaton(counts, stored(pair_counts(training), "pair-counts"), tokens)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_part(states, arcs, tokens, kinds))
    kind = texts.schema["id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(
        _score(shared), f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
                        "words array<string>"), "scored-texts")

    # A word that was read as unknown is as often the state before a token as it is a token.
    words = scored.select("id", F.explode("words").alias("word")).join(states, "word").select(
        "id", F.lit(1).alias("more"), (F.log10(F.col("count") + 0.5) - F.log10(F.lit(0.5))).alias("base_gain"),
        (F.col("weight") - unknown_weight(tokens) + F.col("failure")).alias("gain"))
    pairs = texts.select("id", "text").mapInArrow(_open_pairs(shared), f"id {kind}, pair long").join(arcs, "pair").select(
        "id", F.lit(0).alias("more"), F.lit(0.0).alias("base_gain"), "gain")
    sums = [F.sum(c).alias(c) for c in ("more", "base_gain", "gain")]
    seen = words.groupBy("id").agg(*sums).unionByName(pairs.groupBy("id").agg(*sums)).groupBy("id").agg(*sums)
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(seen, "id", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", plus("n_known", "more"), F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base_score", "base_gain"), plus("score", "gain"))
