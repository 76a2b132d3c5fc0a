"""Files of token sequences as length-delimited binary records, with an offset index.

A file is a run of frames, one per document, in ascending document order:

    length    8 bytes   of the payload
    check     4 bytes   masked CRC-32 of the length's bytes
    payload             8 bytes document id, 1 byte width of an id, then the ids
    check     4 bytes   masked CRC-32 of the payload

All numbers are little-endian and, but for the document id, unsigned. An id takes
2 bytes where the vocabulary allows, else 4. A check is masked (turned by 15 bits,
plus a constant) so that frames inside a payload don't look valid by chance.

The index, a Parquet table, has each document's file, place and number of ids and
the number of ids of all documents before it, so that a reader can take sequences
in any order.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.tables import text_slices
from pulseboard.llm.tokens import shared_encoder

INDEX = "file int, doc_id long, place long, size long, n_tokens long"
#: Bytes that a reader takes from a file at once, unless a record is longer.
READ_BYTES = 8 << 20
#: Words whose ids a worker remembers in each of two generations. A writer holds little else.
REMEMBERED = 400_000


def masked(data: bytes) -> bytes:
    check = zlib.crc32(data)
    return ((((check >> 15) | (check << 17)) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    payload = struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return length + masked(length) + payload + masked(payload)


def unframe(data: bytes | memoryview) -> tuple[int, np.ndarray]:
    """The document id and ids of one frame; ValueError if a check fails."""
    length = int.from_bytes(data[:8], "little")
    payload = data[12:12 + length]
    if data[8:12] != masked(data[:8]) or len(data) != length + 16 or data[12 + length:] != masked(payload):
        raise ValueError("damaged record")
    doc_id, width = struct.unpack_from("<qB", payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address; Hadoop writes file:/x for file:///x."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _write(folder: str, tokenizer: str, end_id: int):
    """Write the documents of a task to a file of their own; a repeated task replaces it whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = shared_encoder(tokenizer, REMEMBERED), TaskContext.get()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = _open(folder)
        number, place = task.partitionId(), 0
        draft, final = f"{root}/.{number:06d}-{task.taskAttemptId()}", f"{root}/{number:06d}.records"
        with store.open_output_stream(draft) as out:
            for batch in batches:
                for part in text_slices(batch):
                    ids, ends = encoder.encode(part["text"])
                    docs, begin, sizes, counts = part["id"].to_pylist(), 0, [], []
                    for doc, end in zip(docs, ends.tolist()):
                        data = frame(doc, np.append(ids[begin:end], np.uint32(end_id)), width)
                        out.write(data)
                        sizes.append(len(data))
                        counts.append(end - begin + 1)
                        begin = end
                    ended = place + np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(docs), pa.int32()), part["id"], pa.array(ended - sizes), pa.array(sizes), pa.array(counts)],
                        ["file", "doc_id", "place", "size", "n_tokens"])
                    place = int(ended[-1])
        store.move(draft, final)

    return run


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts, append end_id, and write <folder>/data and <folder>/index.

    A NULL or empty text is end_id alone. An empty table gives an empty index. Other
    columns are ignored. The folder must be storage that all executors share.
    """
    _store, root = _open(f"{folder}/data")
    _store.create_dir(root)
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    (texts.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_write(f"{folder}/data", tokenizer, end_id), INDEX)
     .write.parquet(f"{folder}/sizes"))
    sizes = docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/sizes")
    # Ranges ascend with the file number: a row per file is enough to know where each begins.
    in_order = Window.orderBy("file")
    begins = sizes.groupBy("file").agg(F.sum("n_tokens").alias("own")).select(
        "file", (F.sum("own").over(in_order) - F.col("own")).alias("before"))
    in_file = Window.partitionBy("file").orderBy("place")
    (sizes.join(F.broadcast(begins), "file")
     .withColumn("start", F.col("before") + F.sum("n_tokens").over(in_file) - F.col("n_tokens"))
     .drop("before").write.parquet(f"{folder}/index"))


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            files, places, sizes = (batch[c].to_numpy() for c in ("file", "place", "size"))
            # Neighbours in a file are read together.
            apart = (files[1:] != files[:-1]) | (places[1:] != places[:-1] + sizes[:-1])
            run_of = np.concatenate([[0], np.cumsum(apart)]) if len(files) else files
            begin = 0
            while begin < len(files):
                near = np.searchsorted(run_of, run_of[begin], "right")
                end = max(begin + 1, int(np.searchsorted(places[begin:near] + sizes[begin:near], places[begin] + READ_BYTES)) + begin)
                with store.open_input_file(f"{root}/{files[begin]:06d}.records") as source:
                    source.seek(int(places[begin]))
                    data = source.read(int(places[end - 1] + sizes[end - 1] - places[begin]))
                docs, counts, sums = [], [], []
                for at, size in zip((places[begin:end] - places[begin]).tolist(), sizes[begin:end].tolist()):
                    doc, ids = unframe(data[at:at + size])
                    docs.append(doc)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), batch["start"].slice(begin, end - begin), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
                begin = end

    return run


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, from the files: doc_id, start, n_tokens, ids_crc32.

    start is the number of ids in all records before, from the index; ids_crc32 the
    unsigned CRC-32 of the ids as little-endian unsigned 32-bit numbers. A record
    whose checks fail stops the read.
    """
    index = spark.read.schema(INDEX + ", start long").parquet(f"{folder}/index")
    return index.select("file", "place", "size", "start").mapInArrow(
        _read(f"{folder}/data"), "doc_id long, start long, n_tokens long, ids_crc32 long")
