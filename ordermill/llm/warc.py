"""Write pages to WARC archives and find the records of archives by their chain of lengths.

``WARC/1.1`` may also stand inside a page. So tasks cut archives at every such line and
note, for each candidate, where its record would end by its own length: the offset of its successor. Pointer
jumping from the start of each file then keeps only records that the chain reaches.
Long files are followed part by part: first within each part, then from part to part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.session import work_dir
from ordermill.sources.tables import table_path

MAGIC = "WARC/1.1\r\n"
_GAP = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to archives in ``folder``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    ``page_id`` is a response and the others are revisits that refer to it. A null page is empty. A page without an id is
    always a response, and its record's id ends in ``page:``.
    """
    page = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    newest = page.groupBy("digest").agg(F.max("page_id").alias("newest"))
    is_revisit = (F.octet_length("html") >= min_revisit_bytes) & (F.col("page_id") != F.col("newest"))
    http = F.concat(F.lit(_HTTP), F.octet_length("html").cast("string"), F.lit(_GAP))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(is_revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")), line("WARC-Record-ID", record_id("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(is_revisit, F.concat(line("WARC-Refers-To", record_id("newest")), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), "block")
    (page.join(newest, "digest").withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", _GAP).option("compression", compression).text(folder))


def _cuts(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """What stands between one ``WARC/1.1`` line and the next, with its file and the part of it that a task reads."""
    rows = spark.read.option("lineSep", MAGIC).text(paths)
    return rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("nth"), F.octet_length("value").alias("size"), F.col("value").cast("binary").alias("raw"))


def _located(cuts: DataFrame) -> DataFrame:
    """Stored cuts with ``offset``, where the line before each of them starts in its file."""
    step = len(MAGIC)
    sizes = cuts.groupBy("file", "part").agg(F.sum(F.col("size") + step).alias("all"))
    base = sizes.select("file", "part", (F.sum("all").over(Window.partitionBy("file").orderBy("part")) - F.col("all")).alias("base"))
    run = F.sum(F.col("size") + step).over(Window.partitionBy("file", "part").orderBy("nth"))
    return cuts.withColumn("run", run).join(base, ["file", "part"]).withColumn("offset", F.col("base") + F.col("run") - F.col("size") - 2 * step).drop("run", "base", "nth")


def _head(raw: str) -> Column:
    return F.substring_index(F.col(raw).cast("string"), _GAP, 1)


def _field(head: str, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def _payload(raw: Column, head: str, length: str) -> Column:
    block = F.substring(raw, F.octet_length(head) + 5, F.col(length).cast("int"))
    return F.substring(block, F.octet_length(F.substring_index(block.cast("string"), _GAP, 1)) + 5, F.octet_length(block))


def _follow(offsets: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each record's successor among ``offsets`` (itself if it is not there), and whether it is there."""
    at = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    there = offsets[at] == successors
    return np.where(there, at, np.arange(len(offsets))), there


def _exits(part: pd.DataFrame) -> pd.DataFrame:
    """The first offset beyond this part of the file that the chain from each record comes to."""
    part = part.sort_values("offset", ignore_index=True)
    jump, _ = _follow(part["offset"].to_numpy(), part["successor"].to_numpy())
    for _ in range(len(part).bit_length()):
        jump = jump[jump]
    return part.assign(exit=part["successor"].to_numpy()[jump])[["file", "offset", "exit"]]


def _reached(part: pd.DataFrame) -> pd.DataFrame:
    """The records that the chain from this part's entries comes to."""
    part = part.sort_values("offset", ignore_index=True)
    jump, _ = _follow(part["offset"].to_numpy(), part["successor"].to_numpy())
    seen = part["entry"].to_numpy().copy()
    for _ in range(len(part).bit_length()):
        seen[jump[seen]] = True
        jump = jump[jump]
    return part[seen][["file", "offset"]]


def chained(candidates: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``file, offset`` of the candidates (``file, part, offset, successor``) that a chain from offset 0 reaches.

    A task sees one part of a file at a time. ``store`` writes a small table and reads it back.
    """
    parts = candidates.select("file", "part").distinct().groupBy("file").count().agg(F.max("count")).first()[0] or 1
    entries = candidates.where("offset = 0").select("file", "offset")
    if parts > 1:
        jumps = store(candidates.groupBy("file", "part").applyInPandas(_exits, "file string, offset long, exit long"))
        for _ in range((parts - 1).bit_length()):
            later = entries.join(jumps, ["file", "offset"]).select("file", F.col("exit").alias("offset"))
            entries = store(entries.union(later).distinct())
            beyond = jumps.select("file", F.col("offset").alias("exit"), F.col("exit").alias("next"))
            jumps = store(jumps.join(beyond, ["file", "exit"]).select("file", "offset", F.col("next").alias("exit")))
    marked = candidates.join(entries.withColumn("entry", F.lit(True)), ["file", "offset"], "left").fillna(False, ["entry"])
    return marked.groupBy("file", "part").applyInPandas(_reached, "file string, offset long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, head, payload_bytes, payload_digest`` of every record in the archives of ``folder``.

    ``head`` holds the record's header lines. Of a revisit, both payload columns are those it
    declares; of other records they are those of the payload found. Empty files have no records.
    """
    def store(table: DataFrame) -> DataFrame:
        path = work_dir(spark, "warc")
        table.write.parquet(path)
        return spark.read.parquet(path)

    def described(table: DataFrame) -> DataFrame:
        """``head`` and, where the record is whole in ``raw``, its payload's size and digest."""
        table = table.withColumn("head", _head("raw")).withColumn("length", _field("head", "Content-Length").try_cast("long"))
        revisit = _field("head", "WARC-Type") == "revisit"
        declared = F.regexp_extract(F.col("raw").cast("string"), r"(?s)\r\n\r\n.*?Content-Length: *(\d+)", 1).try_cast("long")
        return (table.withColumn("whole", F.octet_length("raw") == F.octet_length("head") + F.col("length") + 2 * len(_GAP))
                .withColumn("payload", F.when(F.col("whole"), _payload(F.col("raw"), "head", "length")))
                .withColumn("payload_bytes", F.when(revisit, declared).otherwise(F.octet_length("payload").cast("long")))
                .withColumn("payload_digest", F.when(revisit, F.regexp_extract("head", r"WARC-Payload-Digest: *sha1:(\w+)", 1))
                            .otherwise(base32_sha1(F.col("payload")))).drop("payload"))

    cuts = _located(store(described(_cuts(spark, folder)).drop("raw"))).where("offset >= 0")
    cuts = store(cuts.withColumn("successor", F.col("offset") + len(MAGIC) + F.octet_length("head") + F.col("length") + 2 * len(_GAP)))
    records = store(cuts.join(chained(cuts.where("successor IS NOT NULL").select("file", "part", "offset", "successor"), store), ["file", "offset"]))
    columns = ["file", "offset", "head", "payload_bytes", "payload_digest"]
    broken = records.where("NOT whole")
    files = [r.file for r in broken.select("file").distinct().collect()]
    if not files:
        return records.select(columns)
    # Some payloads hold the line too: put the cuts of these records together again.
    owner = F.last(F.when(F.col("record"), F.col("offset")), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    owned = (cuts.select("file", "offset").join(records.select("file", "offset", F.lit(True).alias("record")), ["file", "offset"], "left")
             .withColumn("owner", owner).join(broken.select("file", F.col("offset").alias("owner")), ["file", "owner"]).select("file", "offset", "owner"))
    pieces = _located(store(_cuts(spark, files))).join(owned, ["file", "offset"]).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("offset", "raw"))).alias("cuts"))
    joined = F.aggregate(F.slice("cuts", 2, F.size("cuts")), F.element_at("cuts", 1)["raw"], lambda all_, c: F.concat(all_, F.lit(MAGIC).cast("binary"), c["raw"]))
    mended = described(pieces.select("file", F.col("owner").alias("offset"), joined.alias("raw")))
    return records.where("whole").select(columns).unionByName(mended.select(columns))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and say how each page is stored."""
    folder = work_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(base_dir, "pages")), folder)
    page = lambda name: F.regexp_extract("head", rf"{name}: *<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        _field("head", "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
