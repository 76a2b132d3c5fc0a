"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair merging joins neighbouring pieces, best score first. With dropout some
candidate merges are skipped, so that the same word is cut in different ways, which
makes a model trained on the ids more robust. Here a hash decides which ones: the
seed, the document's key, the word's place in it and the candidate's turn give the same
answer on every run and machine. So each occurrence of a word is cut by itself. Words of
one length take their turns together, as columns of an array; long words are cut one by
one, and only ids that follow from the same skipped turns are remembered. Decoding gives
back the text whatever was skipped.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import text_slices

SPACE = "▁"
#: Characters of the longest words that take their turns together.
LONGEST = 32
#: Words that do so at once.
LOT = 8_000
#: Turns that are decided ahead for a longer word; a cut that takes more of them isn't remembered.
TURNS = 16
STEP = 0x9E3779B97F4A7C15
#: Cuts whose ids a worker remembers in each of two generations; cuts still in use move on to the next.
REMEMBERED = 250_000
#: Bits of a piece's number and of a character's place in a word.
PIECE_BITS, PLACE_BITS = 20, 6
#: What ranks behind all candidates.
NEVER = 1 << PIECE_BITS + PLACE_BITS
#: Stands at the characters of a piece but the first.
JOINED = -1


def mix(x):
    """Spread the bits of a 64-bit number or an array of them (the finalizer of SplitMix64)."""
    if isinstance(x, int):
        x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
        return x ^ x >> 31
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PairTable:
    """Which piece two neighbours make, by a hash table that is read for many pairs at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, made: np.ndarray, none: int) -> None:
        bits = max(10, len(made).bit_length() + 2)
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.rows, self.none = np.full(1 << bits, -1), none
        keys = left << PIECE_BITS | right
        rows, slots = keys << PIECE_BITS | made, self._slots(keys)
        while len(rows):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = rows[free]
            left_over = self.rows[slots] != rows
            rows, slots = rows[left_over], slots[left_over] + 1 & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(STEP) >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair's piece, or `none`."""
        keys = left << PIECE_BITS | right
        slots = self._slots(keys)
        rows = self.rows[slots]
        found = rows >> PIECE_BITS
        more = np.flatnonzero((found != keys) & (rows >= 0))
        while len(more):
            slots[more] = slots[more] + 1 & self.last
            rows[more] = self.rows[slots[more]]
            found[more] = rows[more] >> PIECE_BITS
            more = more[(found[more] != keys[more]) & (rows[more] >= 0)]
        return np.where(found == keys, rows & (1 << PIECE_BITS) - 1, self.none)


class DropoutEncoder:
    """Cuts texts into the pieces of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model_file: str, dropout: float, seed: int) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.seed, self.limit = seed, int(dropout * 2**53)
        self.ids, self.ranks, self.bytes = {}, {}, {}
        for number in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(number)
            if self.model.is_byte(number):
                self.bytes[int(piece[1:-1], 16)] = number
            elif not (self.model.is_control(number) or self.model.is_unknown(number)):
                self.ids[piece], self.ranks[piece] = number, -self.model.get_score(number)
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids) or len(self.ids) >> PIECE_BITS - 1:
            raise ValueError(f"needs byte fallback, and less than {1 << PIECE_BITS - 1:,} pieces that end before a space")
        self._number_pieces()
        #: By word and skipped turns (as bits): the turns taken, as bits, and the ids.
        self.known: dict[tuple[str, int], tuple[int, list[int]]] = {}
        self.older: dict[tuple[str, int], tuple[int, list[int]]] = {}

    def _number_pieces(self) -> None:
        """Number the pieces by rank, then characters that are part of pieces only, then any other."""
        pieces = sorted(self.ids, key=self.ranks.get)
        numbers = {p: n for n, p in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]))}
        self.other = len(numbers)
        pairs = [(numbers[p[:k]], numbers[p[k:]], numbers[p]) for p in pieces for k in range(1, len(p)) if p[:k] in numbers and p[k:] in numbers]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T.copy(), self.other)
        #: The id of each number, or -1 where the character is written as bytes.
        self.id_of = np.array([self.ids.get(p, -1) for p in numbers] + [-1], np.int32)
        self.number_of = np.full(0x110000, self.other)
        for piece, number in numbers.items():
            if len(piece) == 1:
                self.number_of[ord(piece)] = number
        self.byte_ids = np.array([self.bytes[b] for b in range(256)], np.int32)
        #: Pieces of equal rank stay equal, so that the first place in a word decides.
        self.order = np.full(self.other + 1, NEVER)
        self.order[:len(pieces)] = np.unique([self.ranks[p] for p in pieces], return_inverse=True)[1] << PLACE_BITS

    def skips(self, state: int, turn: int) -> bool:
        """Whether the candidate of a turn is skipped, in the word occurrence that has this state."""
        return mix((state + turn * STEP) % 2**64) >> 11 < self.limit

    def first_skips(self, states: np.ndarray) -> np.ndarray:
        """The same for the first turns of many occurrences, as bits."""
        turns = np.arange(TURNS, dtype=np.uint64) * np.uint64(STEP)
        skipped = mix(states[:, None] + turns) >> np.uint64(11) < np.uint64(self.limit)
        return np.packbits(skipped, axis=1, bitorder="little").view("<u2").ravel()

    def word(self, word: str, state: int) -> list[int]:
        """The ids of one word, merging pieces from an agenda; each candidate may be skipped."""
        pieces: list[str | None] = list(word)
        size = len(pieces)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks, limit, turn, skipped = self.ranks, self.limit, 0, 0
        agenda = [(ranks[both], left, both) for left, both in enumerate(map(add, word, word[1:])) if both in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, left, both = heapq.heappop(agenda)
            right = after[left]
            if pieces[left] is None or right >= size or pieces[left] + pieces[right] != both:
                continue  # one of the two has been merged meanwhile
            turn += 1
            if limit and self.skips(state, turn - 1):
                if turn <= TURNS:
                    skipped |= 1 << turn - 1
                continue
            pieces[left], pieces[right] = both, None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                new = both + pieces[following]
                if new in ranks:
                    heapq.heappush(agenda, (ranks[new], left, new))
            if left:
                new = pieces[before[left]] + both
                if new in ranks:
                    heapq.heappush(agenda, (ranks[new], before[left], new))
        out = []
        for piece in pieces:
            if piece is not None:
                out += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        if turn <= TURNS or not limit:
            self.known[word, skipped] = (1 << min(turn, TURNS)) - 1, out
        return out

    def merge(self, pieces: np.ndarray, states: np.ndarray) -> None:
        """Merge the characters of words of one length, given as columns with a last row of `other`.

        In each round every word takes its next turn: the best candidate of its column.
        """
        rows, words = pieces.shape
        place = np.repeat(np.arange(rows), words)
        at = np.arange(rows * words)
        after, before = at + words, at - words
        before[:words] += rows * words
        pieces = pieces.reshape(-1)
        made = np.append(self.pairs.find(pieces[:-words], pieces[words:]), np.full(words, self.other))
        candidates = self.order[made] | place
        agenda = candidates.reshape(rows, words)
        turn = 0
        while True:
            best = agenda.min(0)
            words_left = np.flatnonzero(best < NEVER)
            if not len(words_left):
                return
            best = best[words_left]
            left = (best & (1 << PLACE_BITS) - 1) * words + words_left
            if self.limit:
                taken = mix(states[words_left] + np.uint64(turn)) >> np.uint64(11) >= np.uint64(self.limit)
                candidates[left] = NEVER
                left = left[taken]
                turn = (turn + STEP) % 2**64
            both, right, previous = made[left], after[left], before[left]
            following = after[right]
            pieces[left], pieces[right], candidates[right] = both, JOINED, NEVER
            after[left], before[following] = following, left
            for at, new in ((left, self.pairs.find(both, pieces[following])), (previous, self.pairs.find(pieces[previous], both))):
                made[at], candidates[at] = new, self.order[new] | place[at]

    def encode_all(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts one after the other, and where each text's end."""
        codes = np.frombuffer("".join([" " + t if t else "" for t in texts]).encode("utf-32-le"), "<u4").copy()
        lengths = np.array([len(t) + 1 if t else 0 for t in texts])
        ends = np.cumsum(lengths)
        # The mark itself is written as bytes, lest it be read as a space.
        mark, space = codes == ord(SPACE), codes == ord(" ")
        codes[space] = ord(SPACE)
        pieces = self.number_of[codes]
        pieces[mark] = self.other
        begins = mark.copy()
        begins[1:] |= mark[:-1] | space[1:] & ~space[:-1]
        begins[(ends - lengths)[lengths > 0]] = True
        begins = np.flatnonzero(begins)
        sizes = np.diff(begins, append=len(codes))

        owner = np.searchsorted(ends, begins, "right")
        place = np.cumsum(~mark[begins]) - 1
        place -= place[np.searchsorted(owner, owner)]
        base = mix(np.uint64(mix(self.seed % 2**64)) + np.array(keys, np.int64).view(np.uint64))
        states = mix(place.view(np.uint64) * np.uint64(STEP) + base[owner])

        by_size = np.argsort(sizes.clip(max=LONGEST + 1).astype(np.uint8), kind="stable")
        bounds = np.searchsorted(sizes[by_size].clip(max=LONGEST + 1), np.arange(LONGEST + 2))
        for size in range(2, LONGEST + 1):
            for at in range(bounds[size], bounds[size + 1], LOT):
                words = by_size[at:min(at + LOT, bounds[size + 1])]
                chars = begins[words] + np.arange(size)[:, None]
                columns = np.full((size + 1, len(words)), self.other)
                columns[:-1] = pieces[chars]
                self.merge(columns, states[words])
                pieces[chars] = columns[:-1]

        long = [k for k in by_size[bounds[-1]:].tolist() if not mark[begins[k]]]
        words = [codes[b:b + n].tobytes().decode("utf-32-le") for b, n in zip(begins[long].tolist(), sizes[long].tolist())]
        cuts = self._cut(words, states[long]) if long else []
        for begin, size in zip(begins[long].tolist(), sizes[long].tolist()):
            pieces[begin:begin + size] = JOINED

        ids, counts = self.id_of[pieces], (pieces != JOINED).astype(np.int64)
        spelled, single = np.flatnonzero((ids < 0) & (counts > 0)), np.flatnonzero(ids >= 0)
        letters = np.frombuffer(codes[spelled].tobytes().decode("utf-32-le").encode(), np.uint8)
        counts[spelled] = 1 + (codes[spelled] > 0x7F) + (codes[spelled] > 0x7FF) + (codes[spelled] > 0xFFFF)
        counts[begins[long]] = list(map(len, cuts))
        places = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(places[-1], np.int32)
        out[places[single]] = ids[single]
        ahead = np.cumsum(counts[spelled]) - counts[spelled]
        out[np.repeat(places[spelled] - ahead, counts[spelled]) + np.arange(len(letters))] = self.byte_ids[letters]
        for place, cut in zip(places[begins[long]].tolist(), cuts):
            out[place:place + len(cut)] = cut
        return out, places[ends]

    def encode(self, text: str, key: int = 0) -> list[int]:
        """The ids of a text. With `key`, such as the document's id, the same text is cut in another way."""
        return self.encode_all([text], [key])[0].tolist()

    def _cut(self, words: list[str], states: np.ndarray) -> list[list[int]]:
        """The ids of long words, each by itself."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        skips = self.first_skips(states).tolist() if self.limit else [0] * len(words)
        known, older, out = self.known, self.older, []
        for word, skip, state in zip(words, skips, states.tolist()):
            skipped = 0
            while True:
                cut = known.get((word, skipped))
                if cut is None:
                    cut = older.get((word, skipped))
                    if cut is None:
                        out.append(self.word(word, state))
                        break
                    known[word, skipped] = cut
                more = skip & cut[0] ^ skipped
                if not more:
                    out.append(cut[1])
                    break
                skipped |= more & -more  # the next turn that this occurrence skips
        return out

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(maxsize=1)
def shared_encoder(model_file: str, dropout: float, seed: int) -> DropoutEncoder:
    """One encoder for all tasks that a worker process runs, so that words stay known."""
    return DropoutEncoder(model_file, dropout, seed)


def encode_with_dropout(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ids (array<int>), n_ids and lossless of every row.

    lossless says that decoding the ids gave exactly the text. A NULL text is empty and
    has no ids. An empty table gives an empty result; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model_file, dropout, seed)
        for batch in batches:
            for part in text_slices(batch):
                texts = part["text"].to_pylist()
                ids, ends = encoder.encode_all(texts, part["id"].fill_null(0).to_pylist())
                begins = np.concatenate([[0], ends[:-1]])
                listed = ids.tolist()
                same = [encoder.decode(listed[b:e]) == t for b, e, t in zip(begins.tolist(), ends.tolist(), texts)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(np.append(begins, ends[-1]).astype(np.int32), ids), pa.array(ends - begins), pa.array(same)],
                    ["id", "ids", "n_ids", "lossless"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>, n_ids long, lossless boolean").withColumnRenamed("id", id_col)
