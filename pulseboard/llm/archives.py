"""Web pages in WARC archives, read in parallel pieces and verified as a chain.

An archive is a run of records that each start with ``WARC/1.0`` and state their
length. A page can hold that very text, even a whole record, so a task that starts
inside a file cannot know which places are real records. Reading therefore has
these steps:

1. Tasks cut their part of a file at each ``WARC/1.0`` and note every candidate
   with the place where its successor must start, if it is a record.
2. Chains inside a part are followed at once, which leaves one link from each
   candidate out of its part. From the start of each file, pointer jumping then
   finds the links that are reached: in each round the links double in length.
3. Only records on the chain are returned. A record whose payload holds the magic
   text was cut into several pieces, which are put together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload) -> F.Column:
    """Upper-case base32 SHA-1 of a binary column: 40 bits, ten hex digits, give eight letters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(pages: DataFrame, folder: str, fetched: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write a record per page (page_id, url, html) to WARC files in a new folder.

    The payload is the html in UTF-8, empty for NULL. Of pages with equal payloads of
    at least min_bytes, the one with the smallest page_id is a response and the others
    are revisits that refer to it, without a payload of their own. Pages have unique ids.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = stored(pages.where(F.octet_length("payload") >= min_bytes)
                     .select("page_id", F.unhex(F.sha1("payload")).alias("digest")), "page-digests")
    first = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated-payloads")
    repeats = stored(digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to"), "revisits")

    size = F.octet_length("payload")
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BLANK))
    again = F.col("refers_to").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.lit(MAGIC.strip()),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {fetched}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload"))),
        F.concat(F.lit("WARC-Refers-To: "), name("refers_to")),
        F.when(again, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(response) + F.when(again, 0).otherwise(size)),
    )
    record = F.concat(head, F.lit(BLANK), response, F.when(again, "").otherwise(F.col("payload").cast("string")))
    # The two line ends after a record are the text writer's line separator.
    pages.join(repeats, "page_id", "left").select(record.alias("value")).write.option("lineSep", BLANK).text(folder)


def _placed(pieces: DataFrame, columns: str) -> DataFrame:
    """Add `at`, where a piece begins, counted from the first one of its part of the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = None, 0
        for batch in batches:
            at = []
            for file, block, size in zip(*(batch[c].to_pylist() for c in ("file", "block", "size"))):
                if (file, block) != part:
                    part, place = (file, block), 0
                at.append(place)
                place += size + len(MAGIC)
            yield batch.append_column("at", pa.array(at, pa.int64()))

    return pieces.mapInArrow(run, f"file string, block long, size long, {columns}, at long")


def _parts(pieces: DataFrame) -> DataFrame:
    """A row per part of a file: its length, the candidates' places `at`, where their
    successors begin (`next`, 0 if it is no record) and where their chain leaves the part
    (`out`, 0 if it breaks off). `pieces` has each piece's stated length as `stated`."""
    def part(file, block, sizes, stated):
        ends = np.cumsum(np.array(sizes, np.int64) + len(MAGIC))
        at = np.concatenate([[0], ends[:-1]])
        after = np.where(np.array(stated) > 0, at + np.array(stated) + len(MAGIC), 0)
        follower = np.searchsorted(at, after)
        out = after.copy()
        for k in range(len(at) - 1, -1, -1):
            if 0 < after[k] < ends[-1]:
                j = follower[k]
                out[k] = out[j] if j < len(at) and at[j] == after[k] else 0
        return {"file": file, "block": block, "total": int(ends[-1]), "at": at.tolist(), "next": after.tolist(), "out": out.tolist()}

    kind = pa.schema([("file", pa.string()), ("block", pa.int64()), ("total", pa.int64()),
                      *((c, pa.list_(pa.int64())) for c in ("at", "next", "out"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sizes, stated = None, [], []
        for batch in batches:
            for file, block, size, length in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != now and now:
                    yield pa.RecordBatch.from_pylist([part(*now, sizes, stated)], kind)
                    sizes, stated = [], []
                now = file, block
                sizes.append(size)
                stated.append(length)
        if now:
            yield pa.RecordBatch.from_pylist([part(*now, sizes, stated)], kind)

    return pieces.mapInArrow(run, "file string, block long, total long, at array<long>, next array<long>, out array<long>")


def _reached(links: DataFrame) -> DataFrame:
    """Places (file, at) that are reached from the start of each file over links (file, at, out)."""
    reached = links.select("file", F.lit(len(MAGIC)).cast("long").alias("at")).distinct()
    seen = 0
    while True:
        step = reached.join(links, ["file", "at"]).where("out is not null").select("file", F.col("out").alias("at"))
        reached = stored(reached.unionByName(step).distinct(), "reached-places")
        n = reached.count()
        if n == seen:
            return reached
        seen = n
        further = links.select("file", F.col("at").alias("out"), F.col("out").alias("beyond"))
        links = stored(links.join(further, ["file", "out"]).select("file", "at", F.col("beyond").alias("out")), "doubled-links")


def _cut_records(parts: DataFrame) -> DataFrame:
    """The pieces (file, block, at) that are no whole record by themselves, with `end`, where
    their record ends; NULL for what no chain reaches. `parts` has each part's place in
    the file as `base`, its first place on the chain as `entry`, and the next part's as `later`."""
    kind = pa.schema([("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                at, after = p["at"], p["next"]
                entry = p["entry"] - p["base"] if p["entry"] is not None else None
                end = p["later"] - p["base"] if p["later"] is not None else None
                upto, cut = entry if entry is not None else end, []
                for k, place in enumerate(at):
                    if entry is not None and place == entry:
                        upto = entry = after[k] or None  # the next record of the chain
                        if upto == (at[k + 1] if k + 1 < len(at) else p["total"]):
                            continue  # a whole record in one piece
                    if p["block"] or place:  # what stands before a file's first record is empty
                        inside = upto is not None and place < upto
                        cut.append({"file": p["file"], "block": p["block"], "at": place, "end": upto + p["base"] if inside else None})
                yield pa.RecordBatch.from_pylist(cut, kind)

    return parts.mapInArrow(run, "file string, block long, at long, end long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder: head, block (binary) and complete.

    head has the record's header lines, block what follows them. complete is false for
    a record that the end of its file cuts off. Reading goes on along the chain only, so
    what stands behind a damaged record of a file is not returned. Files must not be
    compressed, so that Spark can read them in parts.
    """
    scan = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    size = F.octet_length("value").cast("long").alias("size")
    head = F.substring_index("value", BLANK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r?$", 1).try_cast("long")
    record_size = F.octet_length(head) + 2 * len(BLANK) + length
    stated = F.when(F.octet_length(head) < F.octet_length("value"), record_size)

    parts = stored(_parts(scan.select("file", "block", size, F.coalesce(stated, F.lit(0)).alias("stated"))), "archive-parts")
    order = Window.partitionBy("file").orderBy("block")
    parts = parts.withColumn("base", F.sum("total").over(order) - F.col("total"))
    candidates = parts.select("file", "block", "base", F.explode(F.arrays_zip("at", "out")).alias("c")).select(
        "file", "block", (F.col("base") + F.col("c.at")).alias("at"), F.when(F.col("c.out") > 0, F.col("base") + F.col("c.out")).alias("out"))
    starts = candidates.where("out is not null").select("file", F.col("out").alias("at")).unionByName(
        candidates.select("file", F.lit(len(MAGIC)).cast("long").alias("at"))).distinct()
    links = stored(candidates.join(starts, ["file", "at"], "left_semi"), "archive-links")
    entries = links.join(_reached(links.drop("block")), ["file", "at"], "left_semi").groupBy("file", "block").agg(F.min("at").alias("entry"))
    following = order.rowsBetween(1, Window.unboundedFollowing)
    cut = stored(_cut_records(
        parts.join(entries, ["file", "block"], "left").withColumn("later", F.first("entry", ignorenulls=True).over(following))), "cut-records")

    pieces = _placed(scan.select("file", "block", size, F.col("value").cast("binary").alias("value")), "value binary")
    pieces = pieces.where("block > 0 or at > 0").join(cut.withColumn("is_cut", F.lit(True)), ["file", "block", "at"], "left")
    whole = pieces.where("is_cut is null").select(F.col("value").cast("string").alias("value"))
    joined = (pieces.where("end is not null").groupBy("file", "end")
              .agg(F.sort_array(F.collect_list(F.struct("block", "at", F.col("value").cast("string").alias("value")))).alias("all"))
              .select(F.array_join("all.value", MAGIC).alias("value")))
    records = whole.unionByName(joined)
    begin = F.octet_length(head) + len(BLANK)
    return records.select(
        head.alias("head"),
        F.substring(F.col("value").cast("binary"), begin + 1, length.cast("int")).alias("block"),
        (F.octet_length("value") >= begin + length).alias("complete"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Per page record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    A response's length and digest come from the payload that was read, a revisit's from
    its header lines, which describe the payload it repeats.
    """
    field = lambda text, name: F.regexp_extract(text, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    page = lambda name: F.regexp_extract(field(F.col("head"), name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    again = field(F.col("head"), "WARC-Type") == "revisit"
    rows = records.select("*", http.alias("http")).withColumn("payload", F.substring(
        "block", F.octet_length("http") + len(BLANK) + 1, F.octet_length("block")))
    return rows.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(again, field(F.col("http"), "Content-Length").try_cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(again, F.replace(field(F.col("head"), "WARC-Payload-Digest"), F.lit("sha1:"), F.lit(""))).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"))
