"""Find passages of benchmark items in documents, by a prefix-filtered join.

Each item is cut into windows of ten words (a shorter item is one window). A document holds a window
only if it holds all of its five-word shingles, so it is enough to join on one of them. The corpus is
counted first, and every window is joined on its rarest shingle. A pair that meets is kept if the
window fits into the document there and all of its words are equal.

Documents are read where they lie. Their tasks pass on only shingles that some window is joined
on, as told by a bit table of fixed size; what it lets through by chance finds no window in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.sharedarrays import Tally
from ordermill.llm.textarrays import Texts, slices, windows
from ordermill.session import work_dir
from ordermill.sources.tables import table_path

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
#: Bits of the table of wanted shingles (8 MB).
TABLE_BITS = 1 << 26
#: Parts of a frequent shingle's occurrences, each joined by itself.
SALTS = 16

# What a byte counts as: letters in lower case, digits and non-ASCII bytes make words, others part them.
_PLAIN = np.full(256, 0x20, np.uint8)
_PLAIN[0x80:] = np.arange(0x80, 0x100)
for _first, _last in ("09", "az"):
    _PLAIN[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_PLAIN[65:91] = np.arange(97, 123)


def _words(column: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    """Some texts at a time: their words' hashes, and the number of words before each text."""
    for texts in slices(column):
        texts = Texts(_PLAIN[texts.data], texts.offsets, texts.first_row)
        start, end, before = texts.words()
        yield texts, texts.hashes().of(start, end), before


def _shingles(words: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where they begin."""
    hashes, at = windows(words, before, size)
    return hashes + np.uint64(size), at


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def item_windows(items: DataFrame, key: str, text: str, size: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``item, window, words, shingles, shingle_words`` of every window of every item; ``window`` names its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, words, before in _words(batch.column(1)):
                n_words = np.diff(before)
                for length in range(1, size + 1):
                    names, at = _shingles(words, before, length)
                    owner = np.searchsorted(before, at, side="right") - 1
                    if length < size:
                        whole = n_words[owner] == length
                        names, at, owner = names[whole], at[whole], owner[whole]
                    if not len(at):
                        continue
                    part = min(length, shingle)
                    of, place = _shingles(words, before, part)
                    first = np.searchsorted(place, at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner + texts.first_row)), pa.array(names.view(np.int64)),
                         _lists(words[at[:, None] + np.arange(length)]), _lists(of[first[:, None] + np.arange(length - part + 1)]),
                         pa.array(np.full(len(at), part, np.int32))],
                        names=["item", "window", "words", "shingles", "shingle_words"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(cut, f"item {kind}, window long, words array<long>, shingles array<long>, shingle_words int")


def _bit_table(shingles: DataFrame) -> Broadcast:
    """A bit for each of ``shingles``, found by its low bits, shared with all tasks."""
    slot = F.col("shingle").bitwiseAND(TABLE_BITS - 1)
    words = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(shingle & 63 AS INT)))").alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[words["word"]] = words["bits"]
    return shingles.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _wanted(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Positions of the shingles whose bit is set."""
    bits = table[(shingles & np.uint64(TABLE_BITS - 1)) >> np.uint64(6)]
    return np.flatnonzero(bits >> (shingles & np.uint64(63)) & np.uint64(1))


def _shingle_counts(docs: DataFrame, text: str, sizes: list[int], table: Broadcast) -> DataFrame:
    """``shingle, n``: occurrences in the corpus of the shingles in ``table``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()

        def counted() -> pa.RecordBatch:
            tally.settle()
            return pa.RecordBatch.from_arrays([pa.array(tally.keys.view(np.int64)), pa.array(tally.counts)], names=["shingle", "n"])

        for batch in batches:
            for _, words, before in _words(batch.column(0)):
                for size in sizes:
                    found, _ = _shingles(words, before, size)
                    tally.add(found[_wanted(table.value, found)])
            if tally.full:
                yield counted()
                tally.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _occurrences(docs: DataFrame, sizes: list[int], table: Broadcast, window: int, shingle: int) -> DataFrame:
    """A row for every document, and one for every occurrence in it of a shingle in ``table``.

    ``around`` holds the words that a window with this shingle may take up.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, words, before in _words(batch.column(2)):
                n_words = np.diff(before)
                own = [batch.column(i).slice(texts.first_row, texts.n) for i in (0, 1)]
                empty = lambda kind: pa.nulls(texts.n, kind)
                yield pa.RecordBatch.from_arrays([*own, pa.array(n_words), empty(pa.int64()), empty(pa.int64()), empty(pa.list_(pa.int64()))], names=names)
                for size in sizes:
                    found, at = _shingles(words, before, size)
                    hit = _wanted(table.value, found)
                    if not len(hit):
                        continue
                    margin = window - shingle if size == shingle else 0
                    at, padded = at[hit], np.concatenate([np.zeros(margin, np.uint64), words, np.zeros(margin, np.uint64)])
                    owner = np.searchsorted(before, at, side="right") - 1
                    rows = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(rows) for c in own), pa.array(n_words[owner]), pa.array(found[hit].view(np.int64)),
                         pa.array(at - before[owner]), _lists(padded[at[:, None] + np.arange(size + 2 * margin)])], names=names)

    names = ["id", "text_key", "n_words", "shingle", "position", "around"]
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"id {kind}, text_key long, n_words long, shingle long, position long, around array<long>")


def contaminated_words(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """``key, n_words, n_hit, items`` of every row of ``docs``.

    ``n_hit`` counts the words inside any passage of ``window`` words that an item has too, and ``items`` lists, as sorted
    text, the items with such passages. Letters A-Z count as lower case; words are runs of letters, digits and
    characters outside ASCII. An item of fewer words must be there whole.

    Texts that are null or without words have no words and no hits; such items are found nowhere. An item with a null id marks words but is
    not listed. Repeated rows each get a row; null keys are kept; other columns are ignored.
    """
    spark = docs.sparkSession

    def store(table: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, "decontamination", name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    cut = store(item_windows(items, item_key, item_text, window, shingle), "item-windows")
    distinct = cut.dropDuplicates(["window"])
    parts = distinct.select("window", "words", "shingle_words", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = sorted(r.shingle_words for r in cut.select("shingle_words").distinct().collect())

    # A window with a shingle that no document has is in no document.
    counts = _shingle_counts(docs, text, sizes, _bit_table(parts.select("shingle")))
    ranked = parts.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"), F.first("words").alias("words"), F.first("shingle_words").alias("shingle_words"))
    margin = F.when(F.col("shingle_words") == shingle, window - shingle).otherwise(0)
    chosen = store(ranked.where("rarest.n > 0").select(
        "window", "words", "rarest.shingle", "rarest.offset", (margin - F.col("rarest.offset") + 1).alias("first")), "chosen-shingles")

    named = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    found = store(_occurrences(named, sizes, _bit_table(chosen.select("shingle")), window, shingle), "occurrences")
    salted = chosen.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    start = F.col("position") - F.col("offset")
    spans = store(
        found.where("shingle IS NOT NULL").withColumn("salt", F.pmod(F.xxhash64("id", "position"), F.lit(SALTS)).cast("int"))
        .join(salted, ["shingle", "salt"])
        .where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .where(F.slice("around", F.col("first"), F.size("words")) == F.col("words"))
        .select("id", "text_key", "window", start.alias("start"), (start + F.size("words")).alias("end")), "spans")

    earlier = Window.partitionBy("id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.least("end", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hits = spans.select("id", "text_key", new.alias("new")).groupBy("id", "text_key").agg(F.sum("new").alias("n_hit"))
    listed = (spans.select("id", "text_key", "window").distinct().join(cut.select("window", "item").distinct(), "window")
              .groupBy("id", "text_key").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    hits = hits.join(listed, (hits["id"].eqNullSafe(listed["id"])) & (hits["text_key"] == listed["text_key"])).select(
        hits["id"].alias("hit_id"), hits["text_key"].alias("hit_key"), "n_hit", "items")
    every = found.where("shingle IS NULL").select("id", "text_key", "n_words")
    return every.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document are taken from benchmark items, and a digest of these items."""
    found = contaminated_words(spark.read.parquet(table_path(base_dir, "documents")), spark.read.parquet(table_path(base_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
