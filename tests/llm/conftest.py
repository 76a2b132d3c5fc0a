"""Small made-up documents that hold the odd cases."""

import pytest

WORDS = "the of river stone and light in moves under a bridge while birds sing over green hills".split()


def prose(seed: int, n: int) -> str:
    """Invented words, the same on every run."""
    out = []
    for k in range(n):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(WORDS[seed >> 8 & 15] + ("." if k % 9 == 8 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def texts():
    long = prose(5, 6000)
    rows = [None, "", "  \t\n", "12 34 !?", "one", long, long.replace(" ", "  ", 3), prose(1, 80), prose(1, 80), prose(1, 80) + " x",
            "Ünïcödé ΣΑΣ 日本 😀 a\xa0b", " lead and trail \r\n", "a  b\n\nc", "<|endoftext|> odd", "▁ mark", "x" * 5000]
    rows += [prose(k, 40 + k) for k in range(20, 50)] + [prose(3, 60)] * 12
    return {3 * k - 6: text for k, text in enumerate(rows)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Columns that no operator asked for carry names that operators may use themselves."""
    rows = [(k, t, "en", "a", 1, "b", 2.0) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, count int, word string, bits double").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
