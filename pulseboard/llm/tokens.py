"""Token ids of whole texts, encoded word by word.

A byte-pair tokenizer never merges across the words that its pre-tokenizer cuts,
so a word's ids are the same wherever it stands. Each task therefore encodes
every distinct word once with the tokenizers library and puts texts together
from the ids of their words. The ids equal those of encoding the whole text.
Words of common characters go straight to the library's model, which is faster
than its steps for any text; the rest take those steps.
"""

from __future__ import annotations

import json
import os
import re
from array import array as numbers
from collections.abc import Sequence
from functools import lru_cache
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Two white-space characters in a row, which may be one token.
WHITE_RUN = r"[\x09-\x0D\x20\x{85}\p{Z}]{2}"
#: A word that can stand among others in one call: no white space but a space before it.
ONE_WORD = r"^ ?[^\x09-\x0D\x1C-\x20\x{85}\p{Z}]+$"
#: A word of characters that no normalizer changes but to lower case, and whose classes are written out below.
PLAIN_WORD = r"^ ?[!-~¡-ÿ]+$"
CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾"}
#: How a byte-level pre-tokenizer cuts texts.
BYTE_LEVEL_CUT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+"
#: The normalizers that PLAIN_WORD has in mind.
PLAIN_STEPS = {"NFC", "Replace", "Lowercase"}
#: The character that a byte-level vocabulary has for each byte: its own if that can be seen, else one from U+0100 on.
SEEN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = dict(zip(SEEN + [b for b in range(256) if b not in SEEN], map(chr, [*SEEN, *range(0x100, 0x144)])))
SPACE_SIGN = BYTE_SIGNS[0x20]
#: Words whose ids a worker remembers in each of two generations; words still in use move on to the next.
REMEMBERED = 120_000
#: Words encoded in one call.
CALL = 1_000


def listed(strings: pa.Array) -> list[str]:
    """As to_pylist, in a tenth of the time."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Encodes batches of texts with a tokenizer file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        steps = rules["pre_tokenizer"] or {}
        #: "joined": a space belongs to the word after it; "dropped": white space has no ids; else texts stay whole.
        self.spaces = "whole"
        if self.special and steps.get("type") == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"] and not rules["normalizer"]:
            self.spaces = "joined"
        elif self.special and any(s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]
                                  and r"[^\s\p{L}\p{N}]" in s["pattern"].get("Regex", "")
                                  for s in steps.get("pretokenizers", [])):
            self.spaces = "dropped"
        #: Cuts a plain word into the parts that the model takes one by one.
        self.cut, self.lower = None, False
        if self.spaces == "joined":
            self.cut = BYTE_LEVEL_CUT
        elif self.spaces == "dropped":
            changes = (rules["normalizer"] or {}).get("normalizers", [])
            split, *others = steps["pretokenizers"]
            if {c["type"] for c in changes} == PLAIN_STEPS and [(o["type"], o["use_regex"], o["add_prefix_space"]) for o in others] == [("ByteLevel", False, False)]:
                self.cut, self.lower = split["pattern"]["Regex"], True
        if self.cut:
            for name, characters in CLASSES.items():
                self.cut = self.cut.replace(name, characters)
            self.cut = re.compile(self.cut)
        self.remembered = REMEMBERED
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Each text as parts that can be encoded by themselves."""
        mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not pc.any(pc.match_substring(texts, c)).as_py())
        if self.spaces == "whole":
            return pc.split_pattern(texts, mark)
        alone = pc.match_substring_regex(texts, WHITE_RUN) if self.spaces == "joined" else pa.scalar(False)
        for name in self.special:
            alone = pc.or_(pc.match_substring(texts, name), alone)
        if self.spaces == "dropped":
            if not pc.any(alone).as_py():
                return pc.ascii_split_whitespace(texts)
            cut = pc.replace_substring_regex(texts, r"[\x09-\x0D\x20]+", mark)
        else:
            cut = pc.replace_substring(texts, " ", f"{mark} ")
            cut = pc.replace_substring(cut, "\n", f"{mark}\n{mark}")
        return pc.split_pattern(pc.if_else(alone, texts, cut), mark)

    def _learn_plain(self, words: list[str]) -> None:
        """Encode new words by their parts, each different part once."""
        model, find, token_id = self.tokenizer.model, self.cut.findall, attrgetter("id")

        class Parts(dict):
            def __missing__(self, part: str) -> bytes:
                signs = part.replace(" ", SPACE_SIGN) if part.isascii() else "".join(map(BYTE_SIGNS.__getitem__, part.encode()))
                self[part] = ids = numbers("I", map(token_id, model.tokenize(signs))).tobytes()
                return ids

        part = Parts().__getitem__
        self.known.update((w, b"".join(map(part, find(w.lower() if self.lower else w)))) for w in words)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Those that aren't plain go many in one call; the offsets of the ids tell whose they are."""
        array = pa.array(words, pa.large_string())
        if self.cut:
            plain = pc.match_substring_regex(array, PLAIN_WORD)
            for name in self.special:
                plain = pc.and_not(plain, pc.match_substring(array, name))
            self._learn_plain(listed(array.filter(plain)))
            array = array.filter(pc.invert(plain))
        single = pc.match_substring_regex(array, ONE_WORD) if self.spaces != "whole" else pa.array([False] * len(array), pa.bool_())
        for name in self.special:
            single = pc.and_not(single, pc.match_substring(array, name))
        for word in listed(array.filter(pc.invert(single))):
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        plain = array.filter(single)
        for at in range(0, len(plain), CALL):
            part = plain.slice(at, CALL)
            # A line end keeps words apart; the ids it may have of its own belong to no word.
            apart = pc.invert(pc.starts_with(part, " "))
            text = "".join(pc.replace_substring_regex(part, "^([^ ])", "\n\\1").to_pylist())
            coded = self.tokenizer.encode(text, add_special_tokens=False)
            sizes = pc.utf8_length(part).to_numpy()
            ends = np.cumsum(sizes + apart.to_numpy(zero_copy_only=False))
            places = np.fromiter(map(itemgetter(0), coded.offsets), np.int64, len(coded.offsets))
            first, last = np.searchsorted(places, ends - sizes) * 4, np.searchsorted(places, ends - 1, "right") * 4
            data = np.array(coded.ids, "<u4").tobytes()
            self.known.update(zip(listed(part), map(data.__getitem__, map(slice, first.tolist(), last.tolist()))))

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        known, older, new = self.known, self.older, []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new.append(word)
        self._learn(new)
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other (little-endian unsigned 32-bit), and where each text's end."""
        parts = self._words(texts.cast(pa.large_string()))
        coded = parts.flatten().dictionary_encode()
        return put_together(parts, coded.indices.to_numpy(), self._look_up(listed(coded.dictionary)))


def put_together(parts: pa.ListArray, which: np.ndarray, data: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts, and where each text's end, from their parts: each part's word, and each word's ids."""
    sizes = np.fromiter(map(len, data), np.int64, len(data)) // 4
    pool = np.frombuffer(b"".join(data), "<u4")
    length = sizes[which]
    ends = np.cumsum(length)
    first = (np.cumsum(sizes) - sizes)[which]
    ids = pool[np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
    upto = np.cumsum(pc.list_value_length(parts).to_numpy())
    return ids, np.concatenate([[0], ends])[upto]


@lru_cache(maxsize=1)
def shared_encoder(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """One encoder for all tasks that a worker process runs, so that words stay known."""
    encoder = TextEncoder(path)
    encoder.remembered = remembered
    return encoder
