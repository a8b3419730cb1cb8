"""Link documents whose sets of word shingles are nearly equal, without comparing all pairs.

The shingle hashes of a set are XORed into a parity sketch: what two sets share cancels
out, so the parts in which two sketches differ cannot outnumber the shingles in which the sets
differ. Per band of set sizes, a sketch has more blocks than a linked pair may differ in. By the
pigeonhole principle linked documents have equal blocks, also among the rarest ones of each, and Spark joins on these.

Equal sets count as one node, whatever number of documents has them. Of the nodes that
share a block, each is first compared with one of them only; after that, just nodes of
different components are. The sketches dismiss most pairs, and shingle sets decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ordermill.llm.components import connected_components, joined_components
from ordermill.llm.sharedarrays import map_array, write_array
from ordermill.llm.textarrays import Texts, mix, slices, windows
from ordermill.session import work_dir
from ordermill.sources.tables import table_path

SHINGLE_WORDS = 4
#: Least similarity of linked documents, in hundredths.
PERCENT = 85
#: Ratio of the largest to the smallest set of a size band.
BAND_RATIO = 1.4
#: Share of a sketch's blocks, beyond those in which linked sets may differ, that is added so that frequent blocks can be left out.
SPARE = 0.3
_FILLED = np.uint64((1 << 63) - 1)
#: 64-bit words of the short sketch that every set has, and their columns.
SKETCH_WORDS = 8
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
#: So many of a node's blocks tell whether a pair has met in a smaller block.
LEADING_BLOCKS = 8
#: Pairs that one task compares with one set.
PAIRS_A_TASK = 2000


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and where each text's begin.

    A text of fewer than ``n`` words has one shingle, the whole sequence.
    """
    start, end, before = texts.words()
    words = texts.hashes(lower=True).of(start, end)
    n_words = np.diff(before)
    found, owners = [], []
    for size in range(1, n + 1):
        hashes, at = windows(words, before, size)
        owner = np.searchsorted(before, at, side="right") - 1
        if size < n:
            whole = n_words[owner] == size
            hashes, owner = hashes[whole] + np.uint64(size), owner[whole]
        found.append(hashes)
        owners.append(owner)
    hashes, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(texts.n + 1))


class Bands:
    """Size bands and the blocks that sketches have in each."""

    def __init__(self, percent: int):
        self.percent = percent
        self.differ = lambda size: 2 * size * (100 - percent) // (100 + percent)
        # Below ``smallest`` shingles only equal sets are linked; in the first band linked sets differ in one shingle.
        self.smallest = next(n for n in range(1, 1000) if 100 * n >= percent * (n + 1))
        first = next(n for n in range(1, 10_000) if self.differ(n) > 1)
        self.lower = [self.smallest, max(first, self.smallest + 1)]
        while self.lower[-1] < 1 << 40:
            self.lower.append(int(self.lower[-1] * BAND_RATIO) + 1)

    def blocks(self, shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """What a set is joined on, by band: the band, how many of its most frequent blocks may be left out, and the blocks.

        Two linked sets have more blocks of one band in common than may be left out. Negative blocks are
        empty and count as the most frequent.
        """
        n = len(shingles)
        if n < self.smallest:
            return []
        own = int(np.searchsorted(self.lower, n, side="right")) - 1
        found = []
        for band in (own, own + 1):
            if band > own and 100 * n < self.percent * self.lower[band]:
                break
            seed = mix(np.array([band + 1], np.uint64))
            if band == 0:  # the whole set, and the set without each of its shingles
                all_ = np.bitwise_xor.reduce(shingles)
                found.append((band, 0, (mix(np.append(shingles ^ all_, all_)) ^ seed) & _FILLED))
                continue
            differ = self.differ(self.lower[band + 1] - 1)
            spare = int(SPARE * (differ + 1)) + 2
            n_blocks = differ + 1 + spare
            # Ascending hashes come to ascending blocks.
            block = ((shingles >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            values = np.zeros(n_blocks, np.uint64)
            values[block[first]] = np.bitwise_xor.reduceat(mix(shingles), first)
            values = mix(values + np.arange(n_blocks, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ seed) & _FILLED
            empty = np.ones(n_blocks, bool)
            empty[block[first]] = False
            n_empty = n_blocks - len(first)
            if n_empty <= spare:
                found.append((band, spare - n_empty, values[~empty]))
            else:
                found.append((band, spare, np.where(empty, values | ~_FILLED, values)))
        return found


def _sketch(shingles: np.ndarray, n_bits: int = 64 * SKETCH_WORDS) -> np.ndarray:
    """Parity of the number of shingles that fall to each of ``n_bits`` bits, a power of two."""
    bits = np.bincount((shingles & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _long_sketch(shingles: np.ndarray) -> bytes | None:
    """A sketch of two to four bits a shingle, for sets that would fill up the short one."""
    n = len(shingles)
    return _sketch(shingles, 1 << (2 * n - 1).bit_length()).tobytes() if 4 * n > 64 * SKETCH_WORDS else None


@F.pandas_udf(LongType())
def _bits_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """Bits in which two long sketches differ; 0 if one is missing."""

    def count(x: bytes | None, y: bytes | None) -> int:
        if x is None or y is None:
            return 0
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        while len(x) != len(y):  # the halves of a sketch make up the sketch of half its bits
            x, y = (x, y) if len(x) > len(y) else (y, x)
            x = x[: len(x) // 2] ^ x[len(x) // 2 :]
        return int(np.bitwise_count(x ^ y).sum())

    return pd.Series([count(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


def _per_set(docs: DataFrame, key: str, text: str, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """A row for every document (its node, set size and sketch), and the blocks of every node."""

    def node(shingles: np.ndarray) -> int:
        return int(mix(np.array([mix(shingles).sum()], np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                shingles, first = shingle_sets(texts, n)
                sets = [shingles[a:b] for a, b in zip(first, first[1:])]
                sketches = np.array([_sketch(s) for s in sets]).reshape(-1, SKETCH_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, texts.n), pa.array(np.diff(first)), pa.array([node(s) for s in sets], pa.int64()),
                     pa.array([_long_sketch(s) for s in sets], pa.binary()), *(pa.array(np.ascontiguousarray(c)) for c in sketches.T)],
                    names=["id", "n_shingles", "node", "sketch", *SKETCH])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            for texts in slices(batch.column(0)):
                shingles, first = shingle_sets(texts, n)
                blocks, rows = [np.zeros(0, np.uint64)], []
                for a, b in zip(first, first[1:]):
                    if b > a and (name := node(shingles[a:b])) not in seen:
                        seen.add(name)
                        for band, spare, found in bands.blocks(shingles[a:b]):
                            blocks.append(found)
                            rows.append((name, band, spare, len(found)))
                if len(seen) > 1_000_000:
                    seen.clear()
                nodes, band, spare, times = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(blocks).view(np.int64)), pa.array(np.repeat(nodes, times)), pa.array(np.repeat(band.astype(np.int8), times)),
                     pa.array(np.repeat(spare.astype(np.int32), times))], names=["block", "node", "band", "spare"])

    kind = docs.schema[key].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in SKETCH)
    return (docs.select(key, text).mapInArrow(describe, f"id {kind}, n_shingles long, node long, sketch binary, {columns}"),
            docs.select(text).mapInArrow(cut, "block long, node long, band byte, spare int"))


def _apart() -> Column:
    """Bits in which the short sketches of ``a`` and ``b`` differ."""
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH))


def _may_link(percent: int, apart: Column) -> Column:
    """Whether the sizes of ``a`` and ``b``, of which at least ``apart`` shingles differ, leave room for a link."""
    n, m = F.col("a.n_shingles"), F.col("b.n_shingles")
    return (apart * (100 + percent) <= (n + m) * (100 - percent)) & (F.least(n, m) * 100 >= F.greatest(n, m) * percent)


def _linked(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``, stored) whose shingle sets are similar enough."""
    folder = work_dir(docs.sparkSession, "wanted-documents")
    wanted = nodes.select("node", "id").join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [b.column(0).to_numpy() for b in batches]
        if sum(map(len, ids)):
            yield pa.RecordBatch.from_arrays([pa.array([write_array(folder, np.sort(np.concatenate(ids)))])], names=["path"])

    # Texts stay where they are: each task looks up which of its documents are wanted.
    paths = [r.path for r in wanted.where("id IS NOT NULL").select(F.col("id").cast("long")).mapInArrow(write, "path string").collect()]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [map_array(p, "i8") for p in paths]
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            is_wanted = np.zeros(len(ids), bool)
            for part in parts:
                is_wanted |= part[np.minimum(np.searchsorted(part, ids), len(part) - 1)] == ids
            batch = batch.filter(pa.array(is_wanted))
            for texts in slices(batch.column(1)):
                shingles, first = shingle_sets(texts, n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, texts.n), pa.array(
                    [shingles[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], names=["id", "shingles"])

    found = docs.select(F.col(key).cast("long"), text).mapInArrow(sets, "id long, shingles binary").join(wanted, "id").select("node", "shingles")
    store = work_dir(docs.sparkSession, "wanted-sets")
    found.write.parquet(store)
    found = docs.sparkSession.read.parquet(store)
    # Each b is compared with its a in a task that holds a's set; a common a is given to several tasks.
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_A_TASK).alias("tasks"))
    ones = tasks.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), F.col("a").alias("b"))
    others = pairs.join(tasks, "a").select("a", F.pmod(F.col("b"), F.col("tasks")).alias("task"), "b")
    rows = ones.union(others).join(found, F.col("b") == F.col("node")).select("a", "task", "b", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for a, b, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                one = np.frombuffer(data.as_buffer(), np.uint64)
                if a == b:
                    current, held = a, one.copy()
                elif a == current:
                    at = np.minimum(np.searchsorted(held, one), len(held) - 1)
                    common = int((held[at] == one).sum())
                    if 100 * common >= percent * (len(held) + len(one) - common):
                        links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return (rows.repartition("a", "task").sortWithinPartitions("a", "task", F.col("a") != F.col("b"))
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``key, n_shingles, component_id`` of every row of ``docs``.

    ``n_shingles`` is the number of distinct shingles of the text in lower case (A-Z).
    ``component_id`` is the smallest ``key`` that links lead to; links join documents with at
    least ``percent`` hundredths of their shingles in common. Texts without words, and null texts,
    are linked with nothing. ``key`` holds whole numbers. Rows with a null key are linked only
    with rows of equal sets. Repeated rows each get a row; other columns are ignored.
    """
    spark = docs.sparkSession

    def store(table: DataFrame) -> DataFrame:
        path = work_dir(spark, "near-duplicates")
        table.write.parquet(path)
        return spark.read.parquet(path)

    described, blocks = _per_set(docs, key, text, shingle_words, percent)
    described = store(described)
    nodes = store(described.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ["n_shingles", "sketch", *SKETCH])))

    # Every node leaves out its most frequent blocks, in one order for all. These are the blocks of passages that many texts share.
    same = Window.partitionBy("block")
    shared = blocks.withColumns({"times": F.count("*").over(same), "other": F.min("node").over(same) != F.max("node").over(same)})
    shared = shared.where("other").drop("other").distinct()
    place = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.col("block") >= 0, F.desc("times"), "block"))
    shared = shared.withColumn("place", place).where("place > spare").select("block", "node")

    # Within each block every node meets the smallest one.
    hub = F.first("node").over(Window.partitionBy("block").orderBy("node"))
    met = store(shared.withColumn("hub", hub).where("node != hub"))
    candidates = met.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()

    def near(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that sizes and sketches do not rule out, stored."""
        both = pairs.alias("p").join(nodes.alias("a"), F.col("p.a") == F.col("a.node")).join(nodes.alias("b"), F.col("p.b") == F.col("b.node"))
        both = both.where(_may_link(percent, _apart())).withColumn("long_apart", _bits_apart("a.sketch", "b.sketch"))
        return store(both.where(_may_link(percent, F.col("long_apart"))).select("p.*"))

    def decide(pairs: DataFrame) -> DataFrame:
        return store(_linked(docs, pairs, nodes, key, text, shingle_words, percent))

    groups = store(connected_components(decide(near(candidates)), store))

    # Nodes that share a block but no component yet: those outside the block's largest component meet all others.
    members = met.select("block", "node").union(met.select("block", F.col("hub").alias("node")).distinct())
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = members.groupBy("block", "component").count()
    main = sizes.groupBy("block").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    open_ = store(members.join(main, "block"))
    # A pair is met in its smallest common block at least, and in few others: not where both have the same smaller leading block.
    leading = open_.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("block")), 1, LEADING_BLOCKS).alias("leading"))
    open_ = store(open_.join(leading, "node").withColumn("smaller", F.filter("leading", lambda x: x < F.col("block"))).drop("leading")
                  .join(nodes.drop("sketch"), "node"))
    pairs = open_.where("component != main").alias("a").join(
        open_.alias("b"), (F.col("a.block") == F.col("b.block")) & (F.col("a.component") != F.col("b.component"))
        & _may_link(percent, _apart()) & ~F.arrays_overlap("a.smaller", "b.smaller"))
    pairs = near(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("b.component").alias("other"), _apart().alias("apart")).distinct())
    # One link joins two components, so each node first meets the nearest node of every other one.
    nearest = store(pairs.groupBy("a", "other").agg(F.min_by("b", F.struct("apart", "b")).alias("b")).select("a", "b"))
    groups = store(joined_components(groups, decide(nearest), store))
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    rest = pairs.select("a", "b").join(nearest, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
    rest = rest.where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b"))
    rest = store(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = store(joined_components(groups, decide(rest), store))

    grouped = described.select("id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return grouped.join(least, "component", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("least", "id").alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's set size and the smallest document it is linked with."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
