"""Packing and record files against plain encoding of each whole text."""

import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pulseboard.llm import jobs, merges, packing, records
from pulseboard.llm.jobs import tokenizer_file
from pulseboard.llm.tokens import TextEncoder


def encoded(texts, name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for k, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("capacity, lot, items", [(4096, 2_000_000, 1_000_000), (100, 2_000_000, 1_000_000), (4096, 1, 1_000_000), (12, 1, 1)])
def test_packing(docs, texts, monkeypatch, capacity, lot, items):
    monkeypatch.setattr(packing, "LOT_IDS", lot)
    monkeypatch.setattr(packing, "TASK_ITEMS", items)
    ids = encoded(texts, "word_bpe_49k.json", 1)
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 1, capacity).collect()
    expected = {(k, n // capacity, n, len(own[n:n + capacity]), tuple(own[n:n + capacity]))
                for k, own in ids.items() for n in range(0, len(own), capacity)}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], tuple(r["ids"])) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= capacity
    together, _ = packing.best_fit(np.array([r["length"] for r in rows]), capacity)
    assert len(sequences) <= together.max() + 2


def test_checksums_of_packed_ids(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    ids = encoded(texts, "word_bpe_49k.json", 1)
    assert found == {(k, n // 4096): crc(own[n:n + 4096]) for k, own in ids.items() for n in range(0, len(own), 4096)}


def test_packed_ids_as_bytes(docs):
    pack = lambda **how: {(r["doc_id"], r["piece"]): r["ids"] for r in packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 1, 100, **how).collect()}
    assert pack(as_bytes=True, remembered=10) == {k: np.array(ids, "<u4").tobytes() for k, ids in pack().items()}


def test_best_fit_takes_the_closest_room():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 10, 2]), 10)
    assert bins.tolist() == [1, 2, 1, 2, 0, 2]
    assert offsets.tolist() == [0, 0, 6, 5, 0, 8]


def test_records(spark, docs, texts, tmp_path):
    ids = encoded(texts, "byte_bpe_50k.json", 2)
    folder = f"file://{tmp_path}/records"
    records.write_records(docs, folder, tokenizer_file("byte_bpe_50k.json"), 2)
    begin, expected = 0, set()
    for k in sorted(ids):
        expected.add((k, begin, len(ids[k]), crc(ids[k])))
        begin += len(ids[k])
    assert {tuple(r) for r in records.read_records(spark, folder).collect()} == expected


def test_damaged_record():
    data = bytearray(records.frame(-5, np.array([1, 70000]), 4))
    assert records.unframe(bytes(data))[1].tolist() == [1, 70000]
    data[22] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(data))


def test_nothing_to_encode(spark, no_docs, tmp_path):
    assert packing.pack(no_docs, tokenizer_file("word_bpe_49k.json"), 1).count() == 0
    records.write_records(no_docs, f"file://{tmp_path}/none", tokenizer_file("byte_bpe_50k.json"), 2)
    assert records.read_records(spark, f"file://{tmp_path}/none").count() == 0


def test_merge_dropout(docs, texts, no_docs):
    file = tokenizer_file("piece_bpe_32k.model")
    plain = merges.DropoutEncoder(file, 0, 1)
    for text in texts.values():
        if text and "▁" not in text:
            assert plain.encode(text) == plain.model.encode(text)
    once, again, other = ({r["doc_id"]: r for r in merges.encode_with_dropout(docs, file, 0.2, seed).collect()} for seed in (1, 1, 2))
    assert once == again and once != other
    assert {k for k in texts if not once[k]["lossless"]} == set()
    assert all(len(r["ids"]) == r["n_ids"] for r in once.values())
    assert len({tuple(r["ids"]) for k, r in once.items() if texts[k] == texts[max(texts)]}) > 1  # copies are cut differently
    assert merges.encode_with_dropout(no_docs, file).count() == 0


def test_each_occurrence_is_cut_by_itself():
    encoder = merges.DropoutEncoder(tokenizer_file("piece_bpe_32k.model"), 0.3, 1)
    cuts = {tuple(encoder.encode("international", key)) for key in range(300)}
    assert len(cuts) > 20
    text = "international birds ▁ sing " * 200 + "x" * 300
    once = encoder.encode(text, 5)
    assert encoder.encode(text, 5) == once and encoder.decode(once) == text  # remembered cuts change nothing
    encoder.word = lambda word, state, merge=encoder.word: (merge(word, state), encoder.known.clear())[0]
    encoder.known.clear()
    assert encoder.encode(text, 5) == once
    always = merges.DropoutEncoder(tokenizer_file("piece_bpe_32k.model"), 1, 1)
    assert len(always.encode("birds sing")) == len("▁birds▁sing")


def test_short_words_merge_together(texts, monkeypatch):
    """No word of usual length is merged by itself, and each is cut as if it were."""
    texts = [t or "" for t in texts.values()] + ["▁▁ x ▁", "a" + " " * 40 + "b", "日本 😀 " * 20]
    encoder = merges.DropoutEncoder(tokenizer_file("piece_bpe_32k.model"), 0.2, 1)
    alone, merge = [], encoder.word
    encoder.word = lambda word, state: (alone.append(word), merge(word, state))[1]
    ids, ends = encoder.encode_all(texts, list(range(len(texts))))
    assert alone and min(map(len, alone)) > merges.LONGEST
    monkeypatch.setattr(merges, "LONGEST", 0)
    one_by_one = [encoder.encode(t, k) for k, t in enumerate(texts)]
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == one_by_one


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_need_the_model_only(name):
    """Invented texts; no step before the model is run for them, but their ids are those of the whole text."""
    texts = ["It's the bridge's 12th river, isn't it?", "Élan DÉJÀ-vu ß½ x²y 3.5% «ñandú»", "we'll 'retell' a--b <b>http://x.org/?q=1</b>", "a\xadb µm ªº"]
    encoder = TextEncoder(tokenizer_file(name))
    whole, encoder.tokenizer = encoder.tokenizer, SimpleNamespace(model=encoder.tokenizer.model)
    ids, ends = encoder.encode(pa.array(texts))
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
