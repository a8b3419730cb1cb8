import base64
import hashlib

import pytest

from ordermill.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


EMBEDDED = "".join(f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nab{i:03}\r\n\r\n" for i in range(40))
# Made-up pages; some hold whole WARC records of their own, or only their first line.
PAGES = [(1, "http://a", "same"), (2, None, "same"), (3, "http://a\r\nb", None), (4, "x", ""), (5, "x", EMBEDDED), (6, "x", "WARC/1.1\r\n" * 30),
         (7, "x", "héé\r\n\r\n日本 WARC/1.1\r\nContent-Length: 999999\r\n\r\n"), (8, "x", "z" * 100_000), (9, "x", "same"), (10, "x", "WARC/1.1\r\nContent-Length: 0\r\n\r\n" + EMBEDDED)]


@pytest.mark.parametrize("part_bytes", ["128m", "2k"])
def test_pages_survive_archiving(spark, scratch, part_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS raw")
    folder = scratch("archives")
    # Only plain files are read in parts.
    warc.write_archives(pages.coalesce(1), folder, compression="gzip" if part_bytes == "128m" else "none")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        rows = warc.read_archives(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {int(r.head.split("urn:page:")[1].split(">")[0]): (r.payload_bytes, r.payload_digest, "WARC-Type: revisit" in r.head) for r in rows}
    assert len(rows) == len(PAGES)
    revisits = {1, 2, 3}
    assert got == {i: (len((html or "").encode()), digest(html), i in revisits) for i, _, html in PAGES}


def test_no_pages(spark, scratch):
    folder = scratch("archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_pages_without_an_id_are_kept_apart(spark, scratch):
    folder = scratch("archives")
    pages = [(None, "x", "one"), (1, "x", "one"), (None, "x", "two"), (2, "x", "one")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    rows = warc.read_archives(spark, folder).collect()
    got = sorted((r.head.split("urn:page:")[1].split(">")[0], r.payload_digest, "WARC-Type: revisit" in r.head) for r in rows)
    assert got == sorted([("", digest("one"), False), ("1", digest("one"), True), ("", digest("two"), False), ("2", digest("one"), False)])
