"""Exact and near copies against plain comparisons of all pairs."""

import hashlib
import re
from itertools import combinations

import numpy as np
import xxhash

from pulseboard.llm import exact_dedup, simhash
from pulseboard.llm.components import components


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(docs, texts):
    groups = {}
    for k, t in sorted(texts.items()):
        groups.setdefault(plain(t), []).append(k)
    expected = {(k, own[0], len(own), k == own[0], hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for k in own}
    # A support of a fifth settles only the text that is copied most ahead of the shuffle.
    for support in (exact_dedup.SUPPORT, 0.2):
        assert {tuple(r) for r in exact_dedup.duplicate_groups(docs, support=support).collect()} == expected
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {own[0] for own in groups.values()}


def test_exact_duplicates_of_nothing(no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    """The smallest node that each one reaches, by repeated merging."""
    label = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def test_near_duplicates(docs, texts):
    bits = {k: fingerprint(t) for k, t in texts.items()}
    label = reachable(bits, [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 3])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (f"{bits[k]:016x}", label[k]) for k in texts}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(label.values())


def test_no_link_is_lost(spark, monkeypatch):
    """Fingerprints around a few centres, so that many differ in just the allowed number of bits."""
    rng = np.random.default_rng(3)
    bits = {0}
    for centre in rng.integers(0, 2**63, 12).tolist():
        for _ in range(40):
            flips = rng.choice(64, rng.integers(0, 5), replace=False).tolist()
            bits.add(centre ^ sum(1 << f for f in flips))
    bits = dict(enumerate(sorted(bits)))
    signed = [(k, int(np.uint64(b).astype(np.int64))) for k, b in bits.items()]
    nodes = spark.createDataFrame(signed, "node long, bits long")
    monkeypatch.setattr(simhash, "BLOCK", 7)  # crowded keys are then compared in blocks
    for most in (0, 1, 3, 5):
        label = reachable(bits, [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= most])
        pairs = simhash.near_pairs(nodes, most)
        assert all((bits[r["a"]] ^ bits[r["b"]]).bit_count() <= most for r in pairs.collect())
        found = {r["node"]: r["component"] for r in components(pairs).collect()}
        assert {k: found.get(k, k) for k in bits} == label


def test_near_duplicates_of_nothing(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 37) % 201 a", "((id + 1) * 37) % 201 b")
    assert {r["component"] for r in components(chain).collect()} == {0}
    assert components(chain.where("a < 0")).count() == 0
