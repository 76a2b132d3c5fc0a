"""Version fingerprints, language model, languages and licenses."""

import hashlib
import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import language, language_model, licenses, sketches


def test_version_likeness(docs, texts, no_docs):
    found = {r["doc_id"]: r for r in sketches.version_likeness(docs).collect()}
    ids = sorted(texts)
    units = lambda t: Counter(sketches.paragraphs(t))
    likeness = lambda a, b: (a & b).total() / (a | b).total() if a or b else 1.0
    for k, following in zip(ids, [*ids[1:], ids[0]]):
        own, other = texts[k] or "", texts[following] or ""
        edited = own[:len(own) - len(own) // 4] + other[:len(own) // 4]
        row = found[k]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_edited"] == pytest.approx(likeness(units(own), units(edited)))
        assert row["near_next"] == pytest.approx(likeness(units(own), units(other)))
        # The fingerprints alone say the same.
        assert row["near_edited"] == pytest.approx(sketches.compare(row["fingerprint"], row["edited_fingerprint"]))
        assert row["near_next"] == pytest.approx(sketches.compare(row["fingerprint"], found[following]["fingerprint"]))
    prints = {}
    for k in ids:
        assert prints.setdefault(texts[k] or "", found[k]["fingerprint"]) == found[k]["fingerprint"]
    assert len(found) == len(ids)
    assert sketches.version_likeness(no_docs).count() == 0


def test_text_without_white_space_or_marks(spark):
    """Invented characters. Three quarters of a text stay and a text of its kind follows, so likeness is about 0.6."""
    rng = np.random.default_rng(4)
    signs = lambda n: "".join(map(chr, rng.integers(0x4E00, 0x9000, n)))
    marked = ["".join(signs(12) + "。，"[k % 2] for k in range(200)) for _ in range(2)]
    texts = [*marked, signs(8000), signs(8000), "x" * 8000, "y" * 8000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["near_edited"] for r in sketches.version_likeness(docs).collect()}
    assert all(0.5 < found[k] < 0.7 for k in (0, 2, 4))
    assert all("".join(sketches.paragraphs(t)) == t for t in texts)


def backoff_share(words: Counter, pairs: Counter, before, word) -> float:
    """Share of a word after another one, straight from the counts."""
    total, discount = words.total(), language_model.DISCOUNT
    plain = (words[word] - discount / 2 if word in words else discount / 2) / total
    arcs = {b: n for (a, b), n in pairs.items() if a == before}
    if not arcs:
        return plain
    left = 1 - sum(n - discount for n in arcs.values()) / words[before]
    return (arcs[word] - discount if word in arcs else 0) / words[before] + left * plain


@pytest.mark.parametrize("lexicon, pairs", [(100_000, 500_000), (6, 3), (0, 0)])
def test_scores(docs, texts, no_docs, monkeypatch, lexicon, pairs):
    """What tasks have at hand and what a join looks up must give the same scores."""
    monkeypatch.setattr(language_model, "LEXICON", lexicon)
    monkeypatch.setattr(language_model, "PAIRS", pairs)
    held = F.col("doc_id") % 5 == 0
    tokens = {k: [w.decode() for w in (t or "").encode().lower().split()] + [None] for k, t in texts.items()}
    counts = Counter(w for k, own in tokens.items() if k % 5 for w in own)
    follows = Counter(p for k, own in tokens.items() if k % 5 for p in zip([None, *own], own))
    total = counts.total()
    share = cache(lambda before, word: backoff_share(counts, follows, before, word))
    for r in language_model.score_texts(docs, held).collect():
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (r["doc_id"] % 5 == 0, len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(math.log10(share(*pair)) for pair in zip([None, *own], own)))
    for before in (None, "the", "one"):  # room for as many unknown words as known ones
        assert sum(share(before, w) for w in counts) + len(counts) * share(before, "unseen") == pytest.approx(1)
    assert language_model.score_texts(no_docs, held).count() == 0
    assert {r["score"] for r in language_model.score_texts(docs, F.lit(True)).collect()} == {0.0}


def test_most_frequent(spark):
    counts = spark.createDataFrame([(w, n) for w, n in zip("abcdef", (9, 5, 5, 2, 1, 1))], "word string, n long")
    kept = lambda bound: {r["word"] for r in language_model.most_frequent(counts, "n", bound).collect()}
    assert [len(kept(bound)) for bound in (0, 1, 2, 3, 4, 5, 6)] == [0, 1, 1, 3, 4, 4, 6]


SAMPLES = {  # invented sentences
    "en": "the birds of the hill and the light that was over this bridge with what they have",
    "de": "der vogel und das licht nicht mit der brücke auf dem hügel ist ein schönes bild für uns",
    "fr": "les oiseaux de la colline et la lumière qui était sur le pont avec ce que nous avons",
    "es": "los pájaros de la colina y la luz que estaba sobre el puente con lo que nosotros tenemos",
}


def test_languages(spark, no_docs):
    rows = []
    for lang, text in SAMPLES.items():
        words = text.split()
        rows += [(len(rows) + k, " ".join(words[(k * j) % len(words)] for j in range(1, 12)), lang) for k in range(1, 40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string").repartition(3)
    model = language.train(docs.where("doc_id % 4 > 0"))
    found = language.predict(docs, model).join(docs, "doc_id").where("doc_id % 4 = 0").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ !"), (4, "der")], "doc_id int, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(odd, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "de"}
    assert language.train(odd.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r["lang_pred"] for r in language.predict(odd, None).collect()} == {"und"}
    assert language.predict(no_docs, model).count() == 0


@pytest.mark.parametrize("lang", ["en", None, "und"])
def test_only_texts_without_a_language_go(docs, texts, lang):
    docs = docs.withColumn("lang", F.lit(lang).cast("string"))
    kept = language.identify(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, t in texts.items() if t and re.search(r"[^\W\d_]", t)}


def test_lacking_labels_are_filled(spark):
    rows = [(k, " ".join(text.split()[k % 5:]), lang, k) for lang, text in SAMPLES.items() for k in range(20)]
    rows += [(90, SAMPLES["de"], None, 1), (91, SAMPLES["fr"], "und", 2), (91, SAMPLES["es"], "en", 3), (92, "12", "en", 4), (93, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, id int")
    found = language.identify(docs).where("doc_id >= 90")
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in found.collect()) == [(90, "de", 1), (91, "en", 3), (91, "fr", 2)]  # a given label stays
    assert language.identify(docs.where("false")).columns == docs.columns


LICENSE_TEXTS = [
    "Apache License, Version 2.0 and again apache-license; CC BY-SA 4.0 cc by cc by",
    "GNU  General\nPublic License v3 or later", "the mit license", "submit license applications", "Permission is hereby granted, free of charge",
    "BSD 3-Clause License. All rights reserved", "", None, "licence", "ééé mit license é", "cc by " * 3000,
]


def test_license_scan(spark, no_docs):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(LICENSE_TEXTS)], "doc_id int, text string, number int")
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    for k, text in enumerate(LICENSE_TEXTS):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(n, label) for phrase, label in licenses.PHRASES.items() for n in range(len(words))
                  if words[n:n + len(phrase.split())] == phrase.split()]
        starts = [n for n, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(found[k][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == expected
        assert 0 <= found[k]["score"] < 1
    # A version names the license more exactly than the shorter detections inside it.
    assert found[0]["labels"] == "apache,apache-2.0,cc-by,cc-by-sa-4.0"
    assert found[1]["labels"] == "gpl,gpl-3+"
    assert found[5]["labels"] == "bsd,proprietary"
    assert found[3]["labels"] == found[6]["labels"] == ""
    assert licenses.scan(no_docs).count() == 0


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["labels"] for r in licenses.scan(docs).orderBy("doc_id").collect()]


def test_a_general_detection_keeps_the_specific_one(spark):
    found = labels(spark, ["Licensed under the BSD license", "licensed under the terms of the ISC License.", "Licensed under the Foo license",
                           "licensed under the foo license, and some under the zlib license", "licensed under the Apache license"])
    assert found == ["bsd", "isc", "other", "other,zlib", "apache"]


def test_spellings_of_versions(spark):
    spellings = {"GPLv2": "gpl-2", "GPLv3 or later": "gpl-3+", "LGPLv3": "lgpl-3", "AGPLv3": "agpl-3", "LGPLv2.1": "lgpl-2.1", "GPL-2.0-or-later": "gpl-2+",
                 "GPL-3.0-only": "gpl-3", "GPL v2": "gpl-2", "GPL version 3": "gpl-3", "licensed under the GPLv3 license": "gpl-3", "gplvx": ""}
    assert labels(spark, list(spellings)) == list(spellings.values())


NAMED_TEXTS = {  # sentences made up for the test
    "0bsd": "under the Zero-Clause BSD License", "apsl": "Apple Public Source License 2.0", "beerware": "THE BEER-WARE LICENSE (Revision 42)",
    "busl": "Business Source License 1.1", "cc0": "Creative Commons Zero", "cdla-permissive": "Community Data License Agreement - Permissive",
    "cdla-sharing": "Community Data License Agreement: Sharing", "cern-ohl": "the CERN Open Hardware Licence", "commons-clause": '"Commons Clause" License Condition v1.0',
    "cpal": "Common Public Attribution License", "cpl": "IBM's Common Public License", "curl": "the curl license", "dl-de": "Datenlizenz Deutschland – Namensnennung",
    "ecl": "Educational Community License", "elastic": "Elastic License", "etalab": "sous Licence Ouverte", "free-art": "Free Art License",
    "freetype": "The FreeType Project LICENSE", "hippocratic": "Hippocratic License", "hpnd": "Historical Permission Notice and Disclaimer",
    "icu": "ICU License", "ijg": "Independent JPEG Group License", "ipl": "IBM Public License", "json": "The JSON License", "libpng": "libpng license",
    "llama": "LLAMA 3.1 COMMUNITY LICENSE", "lppl": "LaTeX Project Public License", "ms-pl": "Microsoft Public License", "ms-rl": "Microsoft Reciprocal License",
    "mulan": "Mulan Permissive Software License", "nasa": "NASA Open Source Agreement", "ncsa": "University of Illinois/NCSA Open Source License",
    "npl": "Netscape Public License", "odc-by": "Open Data Commons Attribution License", "ogl": "the Open Government Licence", "openldap": "OpenLDAP Public License",
    "openrail": "CreativeML OpenRAIL-M license", "openssl": "OpenSSL License", "pddl": "Open Data Commons Public Domain Dedication", "php": "The PHP License",
    "polyform": "PolyForm Noncommercial License", "postgresql": "PostgreSQL License", "qpl": "the Q Public License", "rpl": "Reciprocal Public License",
    "ruby": "Ruby License", "sleepycat": "Sleepycat License", "solderpad": "Solderpad Hardware License", "spl": "Sun Public License",
    "sspl": "Server Side Public License v1", "unicode": "UNICODE LICENSE V3", "upl": "Universal Permissive License", "vim": "Vim license",
    "w3c": "W3C Software Notice and License", "x11": "X11 License", "zpl": "Zope Public License",
}


def test_named_licenses(spark):
    assert set(NAMED_TEXTS) == set(licenses.NAMED)
    assert labels(spark, list(NAMED_TEXTS.values())) == list(NAMED_TEXTS)


def test_names_that_mean_other_things(spark):
    # Sentences made up for the test.
    plain = ["Apache 2.4.1 web server on Linux", "Apache 2.0.55 logs", "built with Boost 1.74 and gcc", "EPL 2 goals by Arsenal", "AFL 1, 2 and 3", "artistic 2 works",
             "we curl json with php and vim", "the MIT campus", "a license to drive"]
    assert labels(spark, plain) == [""] * len(plain)
    whole = {"Apache-2.0": "apache-2.0", "Apache License 2": "apache,apache-2.0", "Boost Software License 1.0": "bsl-1.0", "EPL-2.0 or later": "epl-2.0+", "MPL 2.0.": "mpl-2.0"}
    assert labels(spark, list(whole)) == list(whole.values())


def test_tags_and_notices(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: GPL-2.0-or-later OR ISC": "gpl-2+,isc", "SPDX-License-Identifier: PostgreSQL": "postgresql", "SPDX-License-Identifier: BSL-1.0": "bsl-1.0",
        'Software distributed under the License is distributed on an "AS IS" BASIS': "",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,': "apache-2.0",
        "This library is free software; you can redistribute it and/or modify it": "lgpl", "you can redistribute it under the same terms as Perl itself.": "artistic",
        "The Software shall be used for Good, not Evil.": "json",
    }
    assert labels(spark, list(texts)) == list(texts.values())


def test_every_rule_holds_its_keyword():
    rules = licenses.rules()
    assert len(rules) > 200
    for _, pattern, _ in rules:
        shortest = pattern.replace("(?:in|into|to)", "in").replace("(?: version | ?v ?| )", "v").replace("[sc]", "s").replace("[0234]", "3").replace("[^ ]+", "x")
        shortest = shortest.replace("[a-z]+(?: [0-9]+)*", "x").replace("(?: clause| only| or later)?", "").replace("(?! [0-9])", "")
        shortest = re.sub(r"\(\?:([^|)]*)\|[^)]*\)(?!\?)", r"\1", shortest)
        shortest = re.sub(r"\([^)]*\)\?|.\?", "", shortest)
        assert re.fullmatch(pattern, shortest) and licenses.keyword(pattern) in f" {shortest} "
        assert any(gate in f" {shortest} " for gate in licenses.gates())
