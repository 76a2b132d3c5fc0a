"""Removing repeated passages, against comparing all windows of all documents."""

import random

import pytest

from pulseboard.llm import repeats


def expected(texts, window):
    words = {k: (texts[k] or "").encode().split() for k in sorted(texts)}
    first = {}
    for k, own in words.items():
        for at in range(len(own) - window + 1):
            first.setdefault(tuple(own[at:at + window]), k)
    out = set()
    for k, own in words.items():
        gone = {w for at in range(len(own) - window + 1) if first[tuple(own[at:at + window])] < k for w in range(at, at + window)}
        out.add((k, len(own), len(gone), b" ".join(w for n, w in enumerate(own) if n not in gone).decode()))
    return out


def found(docs, window):
    return {tuple(r) for r in repeats.remove_repeats(docs, window).collect()}


def test_odd_documents(docs, texts, no_docs):
    assert found(docs, 50) == expected(texts, 50)
    assert repeats.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("window", [50, 12])
def test_shared_passages_and_periodic_text(spark, window):
    pick = random.Random(3)
    say = lambda words, n: " ".join(pick.choice(words) for _ in range(n))
    passages = [say("abcdefghij", pick.randrange(10, 120)) for _ in range(30)]
    kinds = [lambda: " ".join("x" * pick.randrange(200)), lambda: "x y " * pick.randrange(100), lambda: "q w e r t " * pick.randrange(40),
             *[lambda: "\n".join(pick.choice(passages) if pick.random() < .6 else say("klmnop", pick.randrange(60)) for _ in range(5))] * 4]
    texts = {3 * k: pick.choice(kinds)() for k in range(250)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert found(rows, window) == expected(texts, window)
