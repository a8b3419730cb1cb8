"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words, then word pairs. Tasks send their counts as sorted arrays, one
block per shard, and each shard is merged once and written as sorted arrays to the
shared folder. Scoring tasks map these files into memory, so the model may be larger
than a worker's memory and grows with the corpus.

Tokens are words in lower case (A-Z), then one end mark per text. Every word of the
training texts has its own probability, however rare it is. One further word stands for
all others: it has only the share that smoothing gives to every word alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.sharedarrays import Tally, map_array, total, write_array
from ordermill.llm.textarrays import Texts, slices
from ordermill.session import work_dir
from ordermill.sources.tables import table_path

#: Distinct keys that one shard holds at most, if no two texts share a key.
SHARD_KEYS = 6_000_000

#: Keys of marks that no text contains: end of text, start of text, any word not seen in training.
END, START, UNKNOWN = (np.uint64(k) for k in (0x5DEECE66D1234567, 0xA5A5F00D9E3779B9, 0xD1B54A32D192ED03))

_BLOCK = "shard int, keys binary, counts binary"


def _blocks(keys: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Sorted counts cut at ``edges`` (the first key of each shard but the first)."""
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    filled = np.flatnonzero(np.diff(cuts))
    part = lambda v: pa.array([v[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), part(keys), part(counts)], names=["shard", "keys", "counts"])


def _merged(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard that a task was given and its summed counts; shard -1 if it got none."""
    tally, shard = Tally(), -1
    for batch in batches:
        for s, k, c in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            shard = s
            tally.add(np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64))
    tally.settle()
    return shard, tally.keys, tally.counts


class Tokens(NamedTuple):
    """Keys of all tokens of some texts; ``text`` says whose each is, ``first`` which start one."""

    keys: np.ndarray
    text: np.ndarray
    first: np.ndarray


def tokens(texts: Texts) -> Tokens:
    start, end, before = texts.words()
    keys = np.insert(texts.hashes(lower=True).of(start, end), before[1:], END)
    sizes = np.diff(before) + 1
    return Tokens(keys, np.repeat(np.arange(texts.n), sizes), np.cumsum(sizes) - sizes)


class Model(NamedTuple):
    """Paths and totals of a trained model; the arrays stay in the shared folder."""

    n_tokens: int
    n_words: int
    words: list[tuple[str, str]]  # per shard of the word space: keys, counts
    bases: np.ndarray  # number of words before each shard
    edges: np.ndarray
    pairs: list[tuple[str, str, str]]  # per shard: pairs, their counts, followers of each first word
    before: list[str]  # per shard: number of different words that come before each word
    discounts: np.ndarray
    before_discounts: np.ndarray
    before_stats: np.ndarray


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from the numbers of keys counted 1 to 4 times."""
    n = np.maximum(n.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    best = np.array([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]])
    return np.clip(best, [0, 0.05, 0.1, 0.15], [0, 0.95, 1.9, 2.85])


class Lookup:
    """A model's arrays as one worker sees them."""

    def __init__(self, model: Model):
        self.model = model
        self.words = [(map_array(k, "u8"), map_array(c, "i8")) for k, c in model.words]
        self.pairs = [(map_array(k, "u8"), map_array(c, "i8"), map_array(f, "i8").reshape(-1, 4)) for k, c, f in model.pairs]
        self.before = [map_array(b, "i8") for b in model.before]
        self.unknown = self.ids(np.array([UNKNOWN]))[0][0]

    def _sharded(self, sorted_values: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, slice]]:
        cuts = np.concatenate(([0], np.searchsorted(sorted_values, edges), [len(sorted_values)]))
        return ((int(i), slice(cuts[i], cuts[i + 1])) for i in np.flatnonzero(np.diff(cuts)))

    def ids(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted distinct keys: the number of each word (new ones as unknown) and its count."""
        ids, counts = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        for s, part in self._sharded(keys, self.model.edges):
            have, times = self.words[s]
            at = np.minimum(np.searchsorted(have, keys[part]), max(len(have) - 1, 0))
            if len(have):
                found = have[at] == keys[part]
                counts[part] = np.where(found, times[at], 0)
                ids[part] = np.where(found, at + self.model.bases[s], -1)
        return np.where(ids < 0, getattr(self, "unknown", -1), ids), counts

    def number(self, found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every token's count, number, and the number of the token before it."""
        keys, back = np.unique(np.append(found.keys, START), return_inverse=True)
        ids, counts = self.ids(keys)
        ids = ids[back]
        previous = np.roll(ids[:-1], 1)
        previous[found.first] = ids[-1]
        return counts[back[:-1]], ids[:-1], previous

    def log10(self, ids: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Smoothed log10 probability of every token after the one before it."""
        model = self.model
        pairs, back = np.unique(previous.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64), return_inverse=True)
        count, stats = np.zeros(len(pairs), np.int64), np.zeros((len(pairs), 4), np.int64)
        firsts = (pairs >> np.uint64(32)).astype(np.int64)
        for s, part in self._sharded(firsts, model.bases[1:]):
            have, times, followers = self.pairs[s]
            stats[part] = followers[firsts[part] - model.bases[s]]
            if len(have):
                at = np.minimum(np.searchsorted(have, pairs[part]), len(have) - 1)
                count[part] = np.where(have[at] == pairs[part], times[at], 0)
        words, word_back = np.unique((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), return_inverse=True)
        heads = np.zeros(len(words), np.int64)
        for s, part in self._sharded(words, model.bases[1:]):
            heads[part] = self.before[s][words[part] - model.bases[s]]
        share = lambda c, d, n: (np.maximum(c - d[np.minimum(c, 3)], 0), n[..., 1:] @ d[1:])
        some, left = share(heads, model.before_discounts, model.before_stats)
        n = max(int(model.before_stats[0]), 1)
        # The words seen, of which the end mark is always one, and the unknown word.
        lower = (some + (left if model.before_stats[0] else 1) / (max(model.n_words, 1) + 1)) / n
        some, left = share(count, model.discounts, stats)
        n = np.maximum(stats[:, 0], 1)
        p = np.where(stats[:, 0] > 0, (some + left * lower[word_back]) / n, lower[word_back])
        return np.log10(p)[back]


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count all texts of ``docs`` and write the model to the session's shared folder."""
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    # Half of the tokens are an ample guess of the distinct words; it only sets the number of shards.
    size = docs.select(F.sum(F.length(text)).alias("n")).first()["n"] or 0
    n_shards = int(size // 12 // SHARD_KEYS) + 1
    edges = (np.arange(1, n_shards, dtype=object) * 2**64 // n_shards).astype(np.uint64)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        tally.add(np.array([START, UNKNOWN, END]), np.zeros(3, np.int64))
        for batch in batches:
            for texts in slices(batch.column(0)):
                tally.add(tokens(texts).keys)
                if tally.full:
                    yield _blocks(tally.keys, tally.counts, edges)
                    tally.clear()
        tally.settle()
        yield _blocks(tally.keys, tally.counts, edges)

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = _merged(batches)
        if shard >= 0:
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "keys": write_array(folder, keys), "counts": write_array(folder, counts),
                "n": len(keys), "n_words": int((counts > 0).sum()), "n_tokens": int(counts.sum())}])

    texts = docs.select(text)
    # An empty partition of its own, so that the marks are counted even where there are no texts.
    marks = spark.range(1, numPartitions=1).select(F.lit(None).cast("string").alias(text)).where("id < 0")
    shards = (texts.unionByName(marks).mapInArrow(count_words, _BLOCK).repartitionById(n_shards, "shard")
              .mapInArrow(write_words, "shard long, keys string, counts string, n long, n_words long, n_tokens long")
              .toPandas().set_index("shard").reindex(range(n_shards)))
    empty = write_array(folder, np.zeros(0))
    shards = shards.fillna({"keys": empty, "counts": empty, "n": 0, "n_words": 0, "n_tokens": 0})
    bases = np.concatenate(([0], np.cumsum(shards["n"].to_numpy(np.int64))))[:-1]
    sizes = shards["n"].to_numpy(np.int64)
    none = np.zeros(4)
    model = Model(int(shards["n_tokens"].sum()), int(shards["n_words"].sum()), list(zip(shards["keys"], shards["counts"], strict=True)),
                  bases, edges, [], [], none, none, none)
    pair_edges = bases[1:].astype(np.uint64) << np.uint64(32)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, tally = Lookup(model), Tally()
        for batch in batches:
            for texts in slices(batch.column(0)):
                _, ids, previous = lookup.number(tokens(texts))
                tally.add(previous.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64))
                if tally.full:
                    yield _blocks(tally.keys, tally.counts, pair_edges)
                    tally.clear()
        tally.settle()
        yield _blocks(tally.keys, tally.counts, pair_edges)

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, pairs, counts = _merged(batches)
        if shard < 0:
            return
        first = (pairs >> np.uint64(32)).astype(np.int64) - bases[shard]
        sums = [np.bincount(first, weights=counts, minlength=sizes[shard])]
        sums += [np.bincount(first[m], minlength=sizes[shard]) for m in (counts == 1, counts == 2, counts > 2)]
        times = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        paths = [write_array(folder, v) for v in (pairs, counts, np.stack(sums, axis=1).astype(np.int64))]
        heads = _blocks(*total(pairs & np.uint64(0xFFFFFFFF), np.ones(len(pairs), np.int64)), bases[1:].astype(np.uint64))
        seconds = heads.num_rows
        yield pa.RecordBatch.from_arrays([
            *heads.columns, *(pa.nulls(seconds, pa.string()) for _ in paths), pa.nulls(seconds, pa.binary())], names=names)
        yield pa.RecordBatch.from_arrays([
            pa.array([shard], pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), *(pa.array([p]) for p in paths),
            pa.array([times.astype(np.int64).tobytes()], pa.binary())], names=names)

    def write_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, words, counts = _merged(batches)
        if shard >= 0:
            dense = np.zeros(sizes[shard], np.int64)
            dense[words.astype(np.int64) - bases[shard]] = counts
            times = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
            stats = np.array([counts.sum(), (counts == 1).sum(), (counts == 2).sum(), (counts > 2).sum(), *times], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([write_array(folder, dense)]), pa.array([stats.tobytes()], pa.binary())],
                names=["shard", "path", "stats"])

    names = ["shard", "keys", "counts", "pairs", "times", "followers", "seen"]
    made = f"{folder}/pair-shards"
    (texts.mapInArrow(count_pairs, _BLOCK).repartitionById(n_shards, "shard")
     .mapInArrow(write_pairs, f"{_BLOCK}, pairs string, times string, followers string, seen binary").write.parquet(made))
    made = spark.read.parquet(made)
    pairs = {r.shard: r for r in made.where("pairs IS NOT NULL").select("shard", "pairs", "times", "followers", "seen").collect()}
    heads = {r.shard: r for r in made.where("pairs IS NULL").select("shard", "keys", "counts").repartitionById(n_shards, "shard")
             .mapInArrow(write_heads, "shard int, path string, stats binary").collect()}
    zeros = [write_array(folder, np.zeros(n * 4, np.int64)) if i not in pairs or i not in heads else "" for i, n in enumerate(sizes)]
    add = lambda rows: sum((np.frombuffer(r, np.int64) for r in rows), np.zeros(8, np.int64)[: 4 if rows and len(rows[0]) == 32 else 8])
    before = add([r.stats for r in heads.values()])
    return model._replace(
        pairs=[(pairs[i].pairs, pairs[i].times, pairs[i].followers) if i in pairs else (empty, empty, zeros[i]) for i in range(n_shards)],
        before=[heads[i].path if i in heads else zeros[i] for i in range(n_shards)],
        discounts=_discounts(add([r.seen for r in pairs.values()])[:4]), before_discounts=_discounts(before[4:]), before_stats=before[:4])


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` of every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of
    add-one-half unigram counts, and ``n_known`` the number of tokens seen in training.
    A null text counts as empty: it has the end mark alone. Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model)
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = tokens(texts)
                counts, ids, previous = lookup.number(found)
                per_text = lambda v: np.bincount(found.text, weights=v, minlength=texts.n)
                base = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, texts.n), pa.array(np.bincount(found.text, minlength=texts.n)),
                     pa.array(per_text(counts > 0).astype(np.int64)), pa.array(per_text(base)), pa.array(per_text(lookup.log10(ids, previous)))],
                    names=[key, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double")


def _held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1


def document_log_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of four fifths of the documents."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = train(docs.where(~_held_out("doc_id")))
    return score_texts(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
