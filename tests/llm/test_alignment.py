"""Token alignment against cutting each text by itself and counting all links."""

import bisect
import collections
import hashlib
import itertools

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from pulseboard.llm import alignment, jobs
from pulseboard.llm.jobs import tokenizer_file


def byte_of():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}


def groups(text, tokenizer, model, letters):
    """The ids on both sides of each group; None where the pieces don't give the text back."""
    first = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    second = model.encode(text)
    names = [bytes(letters[c] for c in tokenizer.id_to_token(n)) for n in first]
    pieces = [bytes([int(model.id_to_piece(n)[1:-1], 16)]) if model.is_byte(n) else model.id_to_piece(n).replace("▁", " ").encode() for n in second]
    if not text or b"".join(names) != f" {text}".encode() or b"".join(pieces) != f" {text}".encode():
        return None
    ends = [list(itertools.accumulate(map(len, side))) for side in (names, pieces)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    out = [([], []) for _ in cuts]
    for side, ids in enumerate((first, second)):
        for token, end in zip(ids, ends[side]):
            out[bisect.bisect_left(cuts, end)][side].append(token)
    return out


def test_alignment(spark, docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(alignment, "SENT", 20)
    monkeypatch.setattr(alignment, "WIDE", 4)
    odd = {1000 + k: t for k, t in enumerate(["ends with space ", "▁", "a\n\n b\nc", "<s> hi <|endoftext|>", "😀😀日本", "-" * 900, "\x00\t x", "é é"])}
    rows = docs.select("doc_id", "text", "id", "count").unionByName(
        spark.createDataFrame(list(odd.items()), "doc_id long, text string"), allowMissingColumns=True)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model, letters = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), byte_of()
    cut = {k: groups(t or "", tokenizer, model, letters) or [] for k, t in (texts | odd).items()}
    links = {k: collections.Counter(pair for g in own for pair in itertools.product(*g)) for k, own in cut.items()}
    held = collections.Counter(pair for own in links.values() for pair in own)
    most = collections.defaultdict(int)
    for (first, _), count in held.items():
        most[first] = max(most[first], count)
    found = {r["doc_id"]: r for r in jobs.token_links(rows).collect()}
    assert found.keys() == cut.keys()
    for k, own in links.items():
        r = found[k]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in cut[k]), sum(len(b) for _, b in cut[k]), len(cut[k]))
        assert r["n_links"] == own.total() and r["count_sum"] == sum(n * held[p] for p, n in own.items())
        assert r["n_best"] == sum(n for p, n in own.items() if held[p] == most[p[0]])
    say = lambda ids: ",".join(map(str, ids))
    written = {k: ";".join(f"{say(a)}|{say(b)}" for a, b in own) for k, own in cut.items()}
    assert {k: r["groups_sha256"] for k, r in found.items()} == {k: t and hashlib.sha256(t.encode()).hexdigest() for k, t in written.items()}
    assert jobs.token_links(no_docs).count() == 0


def test_few_texts_are_aligned_at_once():
    texts = ["ab " * 100_000] * 4
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(texts)], ["id", "text"])
    run = alignment._align(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert [part["id"].to_pylist() for part in run(iter([batch]))] == [[0], [1], [2], [3]]
