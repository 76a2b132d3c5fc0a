"""License scan: ordered signature rules over the words of a text.

Rules are hand-written patterns, each with a label, a keyword and a priority: names of
licenses with and without versions, sentences of their texts, and SPDX tags. A text
is first looked over for the keywords, and only rules whose keyword it holds are tried. A detection that lies within another is dropped if the other's priority is
at least as high. The catch-all rule only stays where no specific one matched inside.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that are counted at every place, overlaps or not.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licenses with versions: label, names (abbreviations last), versions.
VERSIONED = [
    ("gpl", ("gnu general public licen[sc]e", "gnu gpl", "gpl"), ("1", "2", "3")),
    ("lgpl", ("gnu lesser general public licen[sc]e", "gnu library general public licen[sc]e", "gnu lgpl", "lgpl"), ("2", "2 1", "3")),
    ("agpl", ("gnu affero general public licen[sc]e", "gnu agpl", "agpl"), ("1", "3")),
    ("gfdl", ("gnu free documentation licen[sc]e", "gfdl"), ("1 1", "1 2", "1 3")),
    ("apache", ("apache software licen[sc]e", "apache licen[sc]e", "apache"), ("1 0", "1 1", "2 0")),
    ("mpl", ("mozilla public licen[sc]e", "mpl"), ("1 0", "1 1", "2 0")),
    ("epl", ("eclipse public licen[sc]e", "epl"), ("1 0", "2 0")),
    ("cddl", ("common development and distribution licen[sc]e", "cddl"), ("1 0", "1 1")),
    ("eupl", ("european union public licen[sc]e", "eupl"), ("1 0", "1 1", "1 2")),
    ("artistic", ("perl artistic licen[sc]e", "artistic licen[sc]e", "artistic"), ("1 0", "2 0")),
    ("ofl", ("sil open font licen[sc]e", "open font licen[sc]e", "ofl"), ("1 0", "1 1")),
    ("afl", ("academic free licen[sc]e", "afl"), ("1 1", "2 0", "2 1", "3 0")),
    ("osl", ("open software licen[sc]e", "osl"), ("1 0", "2 0", "2 1", "3 0")),
    ("cecill", ("cecill free software licen[sc]e", "cecill"), ("1 0", "2 0", "2 1")),
    ("bsl", ("boost software licen[sc]e", "boost"), ("1 0",)),
    ("psf", ("python software foundation licen[sc]e", "psf licen[sc]e"), ("2",)),
]
#: Of these, names that mean other things too: only a whole version after them makes a license.
COMMON_WORDS = ("apache", "artistic", "boost", "afl", "epl", "mpl", "ofl", "osl")
#: Licenses known by a name of their own.
NAMED = {
    "0bsd": "(?:zero clause bsd|bsd zero clause) licen[sc]e",
    "apsl": "apple public source licen[sc]e",
    "beerware": "beer ?ware licen[sc]e",
    "busl": "business source licen[sc]e",
    "cc0": "creative commons zero",
    "cdla-permissive": "community data licen[sc]e agreement permissive",
    "cdla-sharing": "community data licen[sc]e agreement sharing",
    "cern-ohl": "cern open hardware licen[sc]e",
    "commons-clause": "commons clause licen[sc]e condition",
    "cpal": "common public attribution licen[sc]e",
    "cpl": "common public licen[sc]e",
    "curl": "curl licen[sc]e",
    "dl-de": "datenlizenz deutschland",
    "ecl": "educational community licen[sc]e",
    "elastic": "elastic licen[sc]e",
    "etalab": "licence ouverte",
    "free-art": "free art licen[sc]e",
    "freetype": "freetype (?:project )?licen[sc]e",
    "hippocratic": "hippocratic licen[sc]e",
    "hpnd": "historical permission notice and disclaimer",
    "icu": "icu licen[sc]e",
    "ijg": "independent jpeg group licen[sc]e",
    "ipl": "ibm public licen[sc]e",
    "json": "json licen[sc]e",
    "libpng": "libpng licen[sc]e",
    "llama": "llama (?:[0-9] )?(?:[0-9] )?community licen[sc]e",
    "lppl": "latex project public licen[sc]e",
    "ms-pl": "microsoft public licen[sc]e",
    "ms-rl": "microsoft reciprocal licen[sc]e",
    "mulan": "mulan permissive software licen[sc]e",
    "nasa": "nasa open source agreement",
    "ncsa": "ncsa open source licen[sc]e",
    "npl": "netscape public licen[sc]e",
    "odc-by": "open data commons attribution licen[sc]e",
    "ogl": "open government licen[sc]e",
    "openldap": "openldap public licen[sc]e",
    "openrail": "(?:creativeml |bigscience )?open ?rail(?: ?m)? licen[sc]e",
    "openssl": "openssl licen[sc]e",
    "pddl": "open data commons public domain dedication",
    "php": "php licen[sc]e",
    "polyform": "polyform (?:noncommercial|small business|shield|strict|perimeter) licen[sc]e",
    "postgresql": "postgresql licen[sc]e",
    "qpl": "q public licen[sc]e",
    "rpl": "reciprocal public licen[sc]e",
    "ruby": "ruby licen[sc]e",
    "sleepycat": "sleepycat licen[sc]e",
    "solderpad": "solderpad hardware licen[sc]e",
    "spl": "sun public licen[sc]e",
    "sspl": "server side public licen[sc]e",
    "unicode": "unicode licen[sc]e",
    "upl": "universal permissive licen[sc]e",
    "vim": "vim licen[sc]e",
    "w3c": "w3c software (?:notice and )?licen[sc]e",
    "x11": "x11 licen[sc]e",
    "zpl": "zope public licen[sc]e",
}
#: Sentences of license texts and notices.
NOTICES = [
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("artistic", "(?:under|on) the same terms as perl itself"),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("ijg", "this software is based in part on the work of the independent jpeg group"),
    ("json", "the software shall be used for good not evil"),
    ("lgpl", "this library is free software you can redistribute it and or modify it"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
]
#: Identifiers, as words, that are only certain behind an SPDX tag.
TAGS = {
    "0bsd": "0bsd", "beerware": "beerware", "bsl-1.0": "bsl 1 0", "busl": "busl 1 1", "curl": "curl", "ecl": "ecl 2 0", "elastic": "elastic 2 0",
    "freetype": "ftl", "hpnd": "hpnd", "icu": "icu", "ijg": "ijg", "isc": "isc", "json": "json", "libpng": "libpng", "lppl": "lppl 1 3c",
    "mit": "mit", "ms-pl": "ms pl", "ms-rl": "ms rl", "mulan": "mulanpsl 2 0", "ncsa": "ncsa", "odbl": "odbl 1 0", "openssl": "openssl",
    "php": "php 3 01", "postgresql": "postgresql", "psf": "(?:psf|python) 2 0", "ruby": "ruby", "sspl": "sspl 1 0", "unicode": "unicode 3 0",
    "upl": "upl 1 0", "vim": "vim", "w3c": "w3c", "wtfpl": "wtfpl", "x11": "x11", "zlib": "zlib", "zpl": "zpl 2 1",
}
TAG = "spdx license identifier"
#: One identifier before the next in a tag that names two.
TAGGED = "[a-z]+(?: [0-9]+)*(?: clause| only| or later)? (?:or|and)"
#: Parts of Creative Commons licenses, their names and the versions there are.
CC_PARTS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
CC_KINDS = ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: What most patterns hold, in either spelling.
LICENSE = " licen"
#: Label of the rule for licenses that no other rule knows.
CATCH_ALL = "other"
#: Other signatures: label, pattern, priority.
SIGNATURES = [
    ("mit", "mit licen[sc]e", 20),
    ("mit", "licen[sc]ed under (?:the )?mit", 20),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 30),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 30),
    ("bsd", "(?:new |simplified |modified |revised )?bsd(?: style)? licen[sc]e", 20),
    ("bsd", "bsd [0234] clause(?: licen[sc]e)?", 25),
    ("bsd", "[0234] clause bsd(?: licen[sc]e)?", 25),
    ("isc", "isc licen[sc]e", 20),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 30),
    ("zlib", "zlib(?: libpng)? licen[sc]e", 20),
    ("unlicense", "this is free and unencumbered software released into the public domain", 30),
    ("unlicense", "unlicen[sc]e", 20),
    ("wtfpl", "do what the fuck you want to public licen[sc]e", 30),
    ("cc0", "cc0(?: 1 0)?(?: universal)?", 20),
    ("public-domain", "(?:released |placed |dedicated )?(?:in|into|to) the public domain", 10),
    ("proprietary", "all rights reserved", 5),
    ("gpl", "this program is free software you can redistribute it and or modify it", 30),
    ("apache", "licen[sc]ed under the apache licen[sc]e", 22),
    ("odbl", "(?:open data commons )?open database licen[sc]e", 20),
    (CATCH_ALL, "licen[sc]ed under (?:the )?(?:terms of )?(?:the )?[^ ]+ licen[sc]e", 1),
]


def rules() -> list[tuple[str, str, int]]:
    """All rules as (label, pattern, priority); a pattern matches whole words with one space between."""
    found = [*SIGNATURES, *[(label, name, 20) for label, name in NAMED.items()], *[(label, text, 30) for label, text in NOTICES]]
    for label, tag in TAGS.items():  # a second identifier doesn't hide the first
        found += [(label, f"{TAG} {tag}", 30), (label, f"{TAG} {TAGGED} {tag}", 2)]
    for label, names, versions in VERSIONED:
        for rank, name in enumerate(names):
            if "licen" in name or "gpl" in name:
                found.append((label, name, 20 - rank))
            for version in versions:
                full = f"{label}-{version.replace(' ', '.')}"
                number = version.replace(" 0", "(?: 0)?") if " " in version else f"{version}(?: 0)?"
                if name in COMMON_WORDS:
                    number = f"{version}(?! [0-9])"
                found += [(full, f"{name}(?: version | ?v ?| ){number}(?: only)?", 40 - rank),
                          (f"{full}+", f"{name}(?: version | ?v ?| ){number} or (?:any )?later(?: version)?", 45 - rank)]
    for kind in CC_KINDS:
        name, label = " ".join(CC_PARTS[part] for part in kind.split()), f"cc-{kind.replace(' ', '-')}"
        for version in ("", *CC_VERSIONS):
            full = f"{label}-{version.replace(' ', '.')}" if version else label
            found += [(full, f"{start} {version}".strip(), 40 if version else 20) for start in
                      (f"cc {kind}", f"creative commons {name}", f"creativecommons org licenses {kind}")]
    return found


def certain_texts(pattern: str) -> list[str]:
    """Texts of three letters or more that every match of a pattern holds."""
    certain = re.split(r"\[[^\]]*\][+*?]?|\([^)]*\)[?*]?|.\?", f" {pattern} ")
    return [text for text in certain if len(text.strip()) >= 3]


def keyword(pattern: str) -> str:
    return certain_texts(pattern)[0]


def gates() -> list[str]:
    """A few texts of which each match of any rule or phrase holds one."""
    patterns = [*PHRASES, *[pattern for _, pattern, _ in rules()]]
    found = {LICENSE if any(LICENSE in text for text in certain_texts(p)) else keyword(p) for p in patterns}
    return sorted(text for text in found if not any(other != text and other in text for other in found))


def _rule_table() -> Column:
    """The rules by keyword, as a constant array."""
    numbered = [(keyword(p), k, label, p, priority, False) for k, (label, p, priority) in enumerate(rules())]
    numbered += [(f" {phrase} ", -k - 1, label, phrase, 0, True) for k, (phrase, label) in enumerate(PHRASES.items())]
    groups = []
    for word, own in groupby(sorted(numbered), key=lambda r: r[0]):
        rows = ", ".join(f"named_struct('number', {n}, 'label', '{label}', 'pattern', '{p}', 'priority', {priority}, 'phrase', {phrase})"
                         for _, n, label, p, priority, phrase in own)
        groups.append(f"named_struct('keyword', '{word}', 'rules', array({rows}))")
    return F.expr(f"array({', '.join(groups)})")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Only A-Z are lower-cased; words are runs of digits, letters and all non-ASCII
    characters. n_base counts the places of PHRASES, first_word and last_word are the
    smallest and largest start of one (words from 0; NULL if none), base_labels their
    labels. labels adds those of the detections that remain; both are distinct, sorted and
    joined by commas, or empty. score is n / (n + 1) for the longest detection, of n words,
    and 0 without any. A NULL text has no words. An empty table gives an empty result;
    other columns are ignored. Ids are unique.
    """
    table = _rule_table()
    lower = F.translate(F.coalesce(docs[text_col], F.lit("")), UPPER, LOWER)
    words = F.trim(F.regexp_replace(lower, BETWEEN, " "))
    words = F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    hopeful = F.lit(False)
    for word in gates():
        hopeful = hopeful | F.contains("words", F.lit(word))
    texts = docs.select(docs[id_col].alias("id"), words.alias("words")).select(
        "id", (spaces(F.col("words")) - 1).cast("long").alias("n_words"), F.when(hopeful, F.col("words")).alias("words"))
    tried = texts.select("*", F.explode_outer(F.when(F.col("words").isNotNull(), F.flatten(F.transform(
        F.filter(table, lambda g: F.contains("words", g["keyword"])), lambda g: g["rules"])))).alias("rule"))

    # Matches and what stands between them, counted in words, give the place of each match.
    whole = F.concat(F.lit("(?<= )(?:"), F.col("rule.pattern"), F.lit(")(?= )"))
    tried = tried.withColumn("hits", F.regexp_extract_all("words", whole, F.lit(0)))
    between = F.transform(F.expr("split(words, concat('(?<= )(?:', rule.pattern, ')(?= )'))"), spaces)
    sizes = F.when(F.size("hits") > 0, F.arrays_zip(
        F.slice(between, 1, F.size("hits")).alias("gap"), F.transform("hits", spaces).alias("more")))
    found = tried.select("id", "n_words", "rule.number", "rule.label", "rule.priority", "rule.phrase",
                         F.posexplode_outer(sizes).alias("place", "size")).repartition("id")
    upto = F.sum(F.col("size.gap") + F.col("size.more")).over(Window.partitionBy("id", "number").orderBy("place"))
    found = found.select("id", "n_words", "label", "priority", "phrase", (upto - 1).cast("long").alias("last"),
                         (upto - 1 - F.col("size.more")).cast("long").alias("first"))

    earlier = (Window.partitionBy("id").orderBy("first", F.desc("last"), F.desc("priority"), "label")
               .rowsBetween(Window.unboundedPreceding, -1))
    # How far earlier detections reach that may suppress this one; priorities are few.
    reach = F.greatest(*[F.when(F.col("priority") <= level, F.max(F.when(
        ~F.col("phrase") & (F.col("priority") == level), F.col("last"))).over(earlier)) for level in sorted({p for _, _, p in rules()})])
    later = (Window.partitionBy("id").orderBy(F.desc("first"), "last", "priority", F.desc("label"))
             .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.min(F.when(F.col("label") != CATCH_ALL, F.col("last"))).over(later)
    unknown = (F.col("label") != CATCH_ALL) | inside.isNull() | (inside > F.col("last"))
    stays = F.col("phrase") | ((reach.isNull() | (F.col("last") > reach)) & unknown)
    found = found.withColumn("stays", F.coalesce(stays & F.col("last").isNotNull(), F.lit(False)))
    joined = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    base, size = F.col("stays") & F.col("phrase"), F.col("last") - F.col("first") + 1
    return found.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("stays")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("stays"), size / (size + 1))), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_col)
