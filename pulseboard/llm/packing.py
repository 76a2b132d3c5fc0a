"""Pack tokenized documents into as few fixed-length sequences as possible.

Packing is best-fit, in a hierarchy. The task that tokenizes a part of the
documents packs its pieces in lots: longest first, each into the sequence with the
least room that still takes it. Sequences that are full but for a few tokens are done.
The underfull ones become items themselves: fewer and fewer tasks each take the
items of several tasks and pack them again, until one task has seen all that can
still be joined. Only numbers travel between those rounds; the ids are stored once,
with their pieces, and get their final places at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored, text_slices
from pulseboard.llm.tokens import REMEMBERED, shared_encoder

#: A sequence with at most this share of its room left is done.
SLACK = 1 / 256
#: Tasks whose underfull sequences one task of the next round takes.
FAN_IN = 8
#: Ids that a task holds and packs at once.
LOT_IDS = 2_000_000
#: Items that one task packs, or twice the capacity if that is more; with more left, a round keeps several tasks.
TASK_ITEMS = 1_000_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item; bins are numbered from 0.

    Longest first, ties in the order given. `free` has a bit for each amount of
    room that some bin has, so that the closest fit is its lowest bit from the
    item's length on.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    free = made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                free ^= 1 << room
        else:
            room, place, made = capacity, made, made + 1
        bins[item], offsets[item] = place, capacity - room
        left = room - length
        if left:
            with_room[left].append(place)
            free |= 1 << left
    return bins, offsets


PIECES = "doc_id long, piece int, start long, length long, ids {}, bin long, offset long"


def _pack_documents(tokenizer: str, end_id: int, capacity: int, as_bytes: bool, remembered: int):
    """Tokenize and cut the documents of a task, and pack their pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, remembered)
        first_bin = TaskContext.get().partitionId() << 40
        found, held = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_bin
            docs, pieces, starts, cuts = zip(*found)
            lengths = np.array([len(cut) // 4 for cut in cuts], np.int64)
            bins, offsets = best_fit(lengths, capacity)
            ids = pa.array(cuts, pa.binary()) if as_bytes else pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), np.frombuffer(b"".join(cuts), "<i4"))
            table = pa.table([pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                              lengths, ids, bins + first_bin, offsets], names=[c.split()[0] for c in PIECES.split(", ")])
            first_bin += int(bins.max()) + 1
            yield from table.to_batches(max_chunksize=1_000)

        for batch in batches:
            for part in text_slices(batch):
                ids, ends = encoder.encode(part["text"])
                data, begin = ids.tobytes(), 0
                for doc, end in zip(part["id"].to_pylist(), ends.tolist()):
                    own = data[4 * begin:4 * end] + end_id.to_bytes(4, "little")
                    begin = end
                    found += [(doc, piece, at // 4, own[at:at + 4 * capacity]) for piece, at in enumerate(range(0, len(own), 4 * capacity))]
                    held += len(own) // 4
                if held >= LOT_IDS:
                    yield from packed()
                    found, held = [], 0
        if found:
            yield from packed()

    return run


def _pack_bins(capacity: int):
    """Pack underfull bins (bin, fill) of a task into each other; the longest gives the new one its number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bin", pa.int64()), ("fill", pa.int64())])
        items = pa.Table.from_batches(batches, schema).sort_by([("fill", "descending"), ("bin", "ascending")])
        number, fill = items["bin"].to_numpy(), items["fill"].to_numpy()
        place, offset = best_fit(fill, capacity)
        _, first = np.unique(place, return_index=True)
        total = np.bincount(place, fill).astype(np.int64)
        yield from pa.table([number, number[first][place], offset, total[place]] if len(number) else [number] * 4,
                            names=["bin", "into", "shift", "total"]).to_batches(max_chunksize=10_000)

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
         id_col: str = "doc_id", text_col: str = "text", as_bytes: bool = False, remembered: int = REMEMBERED) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    A document is the ids of its whole text and then end_id; a NULL or empty text is
    end_id alone. Only documents of more than `capacity` ids are cut, into pieces of
    that length and a rest. A training sequence is the ids of its pieces in the order
    of their offsets; they stand without gaps from offset 0. The ids of a piece are an array
    or, if as_bytes, little-endian unsigned 32-bit numbers in a binary column, which takes
    Spark much less time. A worker remembers the ids of `remembered` words. An empty table gives an
    empty result; other columns are ignored, whatever their names.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    pieces = stored(texts.mapInArrow(
        _pack_documents(tokenizer, end_id, capacity, as_bytes, remembered), PIECES.format("binary" if as_bytes else "array<int>")), "packed-pieces")
    full = capacity - int(capacity * SLACK)
    moves = stored(pieces.groupBy("bin").agg(F.sum("length").alias("total")).where(F.col("total") < full)
                   .select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"), "total"), "underfull")
    tasks = max(1, pieces.rdd.getNumPartitions())
    same_fill = Window.partitionBy("fill").orderBy("bin")
    while True:
        open_bins = moves.where((F.col("total") < full) & (F.col("bin") == F.col("into"))).select("bin", F.col("total").alias("fill"))
        # Of two bins that are joined one is at most half full, and a task leaves one such bin at most.
        # So as many bins of each larger fill are enough, and what is left soon fits in one task.
        small = F.col("fill") <= capacity // 2
        number = open_bins.where(small).count()
        open_bins = open_bins.withColumn("place", F.row_number().over(same_fill)).where(small | (F.col("place") <= number)).drop("place")
        items = open_bins.count()
        fewer = max(-(-tasks // FAN_IN), -(-items // max(TASK_ITEMS, 2 * capacity)), 1)
        packed = stored(open_bins.repartition(fewer, "bin").mapInArrow(
            _pack_bins(capacity), "bin long, into long, shift long, total long"), "repacked")
        new = packed.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more"), F.col("total").alias("sum"))
        moves = stored(moves.join(new, "into", "left").select(
            "bin", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"),
            F.coalesce("sum", "total").alias("total")), "moves")
        if fewer == 1:
            break
        tasks = fewer
    moved = moves.select("bin", "into", "shift")
    return pieces.join(moved, "bin", "left").select(
        F.col("doc_id").alias(id_col), "piece", "start", "length", "ids",
        F.coalesce("into", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
