"""The whole chain over a small corpus."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from pulseboard.llm.jobs import tokenizer_file


def test_run(spark, tmp_path):
    pick = random.Random(1)
    say = lambda: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(150))
    clean = {k: say() for k in range(20)}
    texts = clean | {50: clean[3], 51: clean[3].replace(" ", "\n"), 52: clean[4], 60: None, 61: "", 62: "12 34 !?"}
    rows = [(k, t, "en" if k % 2 else "fr", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert {p["doc_id"]: list(p["ids"]) for p in pieces} == {
        k: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for k, t in clean.items()}
