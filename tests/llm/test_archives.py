"""Archives: round trips, payloads that look like records, and damaged files."""

import base64
import hashlib

from pulseboard.llm import archives

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [None, "", "a", "a", "é" * 40, FAKE, FAKE * 3 + "end", "WARC/1.0\r\n", "WARC/1.0\r\nWARC/1.0\r\n\r\n", "\r\n\r\n", "b" * 3000 + FAKE + "c" * 3000, FAKE]


def expected(pages):
    first, out = {}, set()
    for k, html in enumerate(pages):
        data = (html or "").encode()
        at = first.setdefault(data, k)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.add((k, len(data), digest, "response" if at == k else "revisit", None if at == k else at))
    return out


def test_round_trip(spark, tmp_path):
    pages = PAGES + [f"page {k} " * (k % 50) for k in range(300)]
    rows = [(k, None if k % 7 == 0 else f"http://x/{k}\r\n y", html, 1) for k, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    archives.write_archives(table.coalesce(2), str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "700b"):  # in small parts, records and even their first words are cut
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = archives.read_archives(spark, str(tmp_path / "a"))
            found = [tuple(r) for r in archives.archived_pages(records).collect()]
            assert set(found) == expected(pages) and len(found) == len(pages)
            assert all(r["complete"] for r in records.select("complete").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_cut_and_damaged_files(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes((record.format(1) + record.format(2)).encode()[:-7])
    (tmp_path / "bad.warc").write_bytes((record.format(3) + "junk" + record.format(4)).encode())
    rows = archives.read_archives(spark, str(tmp_path)).select("head", "complete").collect()
    assert sorted((r["head"].split(":")[3][0], r["complete"]) for r in rows) == [("1", True), ("2", False), ("3", True)]
