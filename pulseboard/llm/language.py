"""Language identification in two steps: the family first, then the language in it.

Texts become vectors of hashed letter n-grams (the bytes of pairs and triples,
lower-cased). One linear support vector machine per family picks the family. Inside
a family, whose languages are alike, one machine per pair of languages votes; ties
go to the larger sum of margins.

The machines are trained on a bounded sample, SAMPLE labelled texts of each
language at most on average; predictions read every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import text_slices

#: Texts of each language to train on.
SAMPLE = 300
#: Length of a text's vector.
FEATURES = 4096
UNKNOWN = "und"

#: Families of ISO 639-1 codes. A language without an entry is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indic": ("hi", "ur", "bn", "pa", "mr", "ne", "gu", "or"),
    "celtic": ("ga", "gd", "cy", "br"),
}


def family(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes), code)


def vectors(texts: list[str]) -> np.ndarray:
    """A row of length one per text: roots of the counts of its hashed n-grams."""
    data = [f" {t.lower()} ".encode() for t in texts]
    ends = np.cumsum([len(d) for d in data])
    letters = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    out = np.zeros(len(texts) * FEATURES, np.float32)
    for size in (2, 3):
        code = sum(letters[k:len(letters) - size + 1 + k] << np.uint32(8 * k) for k in range(size))
        place = (code * np.uint32(0x9E3779B1 + 2 * size)) >> np.uint32(20)
        inside = owner[:len(code)] == owner[size - 1:]
        out += np.bincount((owner[:len(code)] * FEATURES + place)[inside], minlength=len(out)).astype(np.float32)
    out = np.sqrt(out.reshape(-1, FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def machine(x: np.ndarray, positive: np.ndarray, steps: int = 150, regular: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, classes of equal weight)."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, speed = w, 1.0
    for _ in range(steps):  # accelerated gradient steps
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.45 * (regular * ahead - 2 * x.T @ (share * y * short))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead, w, speed = new + (speed - 1) / faster * (new - w), new, faster
    return w


@dataclass
class Model:
    """families[i] has the languages of family i and the weights of their pairs."""

    family_weights: np.ndarray
    families: list[tuple[list[str], np.ndarray]]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure that is, from 0 to 1."""
        x = vectors(texts)
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        margins = x @ self.family_weights.T
        chosen = margins.argmax(1)
        others = np.where(np.arange(margins.shape[1]) == chosen[:, None], -np.inf, margins).max(1)
        score = sure((margins.max(1) - others) / 2) if margins.shape[1] > 1 else np.ones(len(texts))
        langs = np.empty(len(texts), object)
        for number, (names, weights) in enumerate(self.families):
            rows = np.flatnonzero(chosen == number)
            if len(names) == 1:
                langs[rows] = names[0]
                continue
            duel = x[rows] @ weights.T
            votes, total = np.zeros((2, len(rows), len(names)))
            for k, (a, b) in enumerate(combinations(range(len(names)), 2)):
                votes[:, a] += duel[:, k] > 0
                votes[:, b] += duel[:, k] <= 0
                total[:, a] += duel[:, k]
                total[:, b] -= duel[:, k]
            best = (votes + 1e-3 * np.tanh(total)).argmax(1)
            langs[rows] = np.array(names, object)[best]
            score[rows] *= sure(total[np.arange(len(rows)), best] / (len(names) - 1))
        return langs.tolist(), score


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model | None:
    """Learn from the rows that have a text and a language other than `und`; None if there are none."""
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).dropna().where(F.col("lang") != UNKNOWN)
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                x = vectors(part["text"].to_pylist()).astype("<f4")
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array([v.tobytes() for v in x], pa.binary())], ["lang", "x"])

    shares = {lang: min(1.0, sample / n) for lang, n in counts.items()}
    # A rare language may have none in a random draw; those with few texts are taken whole.
    found = rows.sampleBy("lang", shares, seed=7).mapInArrow(run, "lang string, x binary").collect()
    x = np.array([np.frombuffer(r["x"], "<f4") for r in found])
    langs = np.array([r["lang"] for r in found], object)
    kin = np.array([family(lang) for lang in langs], object)
    names = sorted(set(kin))
    family_weights = np.array([machine(x, kin == name) for name in names])
    families = []
    for name in names:
        own = sorted(set(langs[kin == name]))
        pairs = [machine(x[(langs == a) | (langs == b)], langs[(langs == a) | (langs == b)] == a) for a, b in combinations(own, 2)]
        families.append((own, np.array(pairs)))
    return Model(family_weights, families)


def _told(model: Model | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text; without a letter or a model, UNKNOWN and 0."""
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    langs, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
    rows = np.flatnonzero(known) if model else []
    if len(rows):
        langs[rows], scores[rows] = model.predict(texts.take(pa.array(rows)).to_pylist())
    return langs, scores


def predict(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred and score of every row, from its text alone.

    A text that is NULL or has no letter is `und` with score 0, as is any text
    without a model. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                langs, scores = _told(shared.value, part["text"])
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(langs.tolist(), pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def identify(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of docs whose text has a language, all columns, each with a label.

    Learns from the labels there are; a row whose label is NULL or `und` gets the predicted
    one. Rows whose text is NULL or has no letter go. If there are no labels to learn
    from, the others stay as they are.
    """
    model = train(docs, text_col, lang_col)
    if model is None:
        return docs.where(docs[text_col].rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                told = pa.array(_told(shared.value, part[text_col])[0].tolist(), pa.string())
                given = part[lang_col].cast(pa.string())
                lacking = pc.fill_null(pc.equal(given, UNKNOWN), True)
                labelled = part.set_column(place, lang_col, pc.if_else(lacking, told, given))
                yield labelled.filter(pc.not_equal(told, UNKNOWN))

    return docs.mapInArrow(run, docs.schema)
