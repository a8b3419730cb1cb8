"""Quality classifier that weighs the passages of a document by learned attention.

A document is a bag of passages of :data:`PASSAGE_WORDS` words. Each passage is
encoded from what its characters and words look like. Gated attention (Ilse et al.,
2018) learns from document labels alone which passages matter; the document's score
comes from the weighted sum of its passage encodings.

The network is small, so it is fitted on the driver from a bounded sample of
labelled documents. Scoring runs over whole texts, wherever the documents lie.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.textarrays import Texts, mix, slices
from ordermill.session import work_dir
from ordermill.sources.tables import table_path

PASSAGE_WORDS = 100
#: Most labelled documents that the network is fitted on, and the number of passages after which no more are taken.
MAX_TRAINING_DOCS = 8000
MAX_TRAINING_PASSAGES = 256_000
HIDDEN, GATES = 24, 12

# Classes of bytes whose shares describe a passage: each ASCII punctuation mark by
# itself, then capitals, small letters, digits, line breaks, other blanks, other bytes.
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS = np.full(256, len(_MARKS) + 5)
_CLASS[_MARKS] = np.arange(len(_MARKS))
for _i, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), (10,), (9, 11, 12, 13, 32))):
    _CLASS[list(_bytes)] = len(_MARKS) + _i
N_CLASSES = len(_MARKS) + 6
N_FEATURES = N_CLASSES + 4


def encode_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least)."""
    start, end, before = texts.words()
    n_words = np.diff(before)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    text = np.repeat(np.arange(texts.n), n_passages)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(n_passages) - n_passages, n_passages)
    first_word = before[text] + rank * PASSAGE_WORDS
    words = np.minimum(n_words[text] - rank * PASSAGE_WORDS, PASSAGE_WORDS)
    # A passage begins with its text, or at its first word, and runs up to the next one.
    begin = np.where(rank == 0, texts.offsets[text], np.append(start, 0)[np.minimum(first_word, len(start))])
    size = np.diff(np.append(begin, len(texts.data)))
    owner = np.repeat(np.arange(len(text)), size)
    shares = np.bincount(owner * N_CLASSES + _CLASS[texts.data], minlength=len(text) * N_CLASSES)
    shares = np.sqrt(shares.reshape(-1, N_CLASSES) / np.maximum(size, 1)[:, None])

    hashes = texts.hashes(lower=True).of(start, end)
    of_word = np.repeat(np.arange(len(text)), words)
    keys = hashes ^ mix(of_word.astype(np.uint64))
    order = np.argsort(keys)
    repeats = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    repeated = np.bincount(of_word[order[repeats]], minlength=len(text))
    twins = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1]))
    doubled = np.bincount(of_word[twins], minlength=len(text))
    n = np.maximum(words, 1)
    more = np.stack((repeated / n, doubled / n, np.log1p(size / n) / 3, np.log1p(words) / 5), axis=1)
    return np.hstack((shares, more)).astype(np.float32), n_passages


class Network(NamedTuple):
    """Weights of the encoder, the attention (content and gate) and the final score."""

    mean: np.ndarray
    scale: np.ndarray
    enc: np.ndarray
    enc_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def forward(self, x: np.ndarray, n_passages: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each document, and what the backward pass needs."""
        first = np.cumsum(n_passages) - n_passages
        doc = np.repeat(np.arange(len(n_passages)), n_passages)
        z = np.clip((x - self.mean) * self.scale, -6, 6)
        h = np.tanh(z @ self.enc + self.enc_bias)
        t, g = np.tanh(h @ self.content), 1 / (1 + np.exp(-(h @ self.gate)))
        e = (t * g) @ self.attend
        w = np.exp(e - np.maximum.reduceat(e, first)[doc])
        w /= np.add.reduceat(w, first)[doc]
        bag = np.add.reduceat(w[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(bag @ self.out + self.bias, -30, 30)))
        return score, (first, doc, z, h, t, g, w, bag)


def fit(x: np.ndarray, n_passages: np.ndarray, labels: np.ndarray, epochs: int = 30, seed: int = 7) -> Network:
    """Fit the network with Adam on the logistic loss. Without documents, all scores are 0.5."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    mean = x.mean(axis=0) if len(x) else np.zeros(N_FEATURES, np.float32)
    scale = 1 / (x.std(axis=0) + 0.02) if len(x) else np.ones(N_FEATURES, np.float32)
    net = Network(mean, scale, draw(N_FEATURES, HIDDEN), np.zeros(HIDDEN, np.float32), draw(HIDDEN, GATES),
                  draw(HIDDEN, GATES), draw(GATES), np.zeros(HIDDEN, np.float32), np.zeros(1, np.float32))
    weights = net[2:]
    first = np.cumsum(n_passages) - n_passages
    m, v = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
    step = 0
    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(random.permutation(len(labels)), -(-len(labels) // 64)):
            rows = np.concatenate([np.arange(first[i], first[i] + n_passages[i]) for i in batch])
            score, (_, doc, z, h, t, g, w, bag) = net.forward(x[rows], n_passages[batch])
            d_logit = (score - labels[batch]) / len(batch)
            d_bag = d_logit[:, None] * net.out
            d_w = (d_bag[doc] * h).sum(axis=1)
            d_e = w * (d_w - np.bincount(doc, weights=w * d_w)[doc])
            d_t, d_g = (d_e[:, None] * net.attend) * g * (1 - t * t), (d_e[:, None] * net.attend) * t * g * (1 - g)
            d_h = (w[:, None] * d_bag[doc] + d_t @ net.content.T + d_g @ net.gate.T) * (1 - h * h)
            grads = (z.T @ d_h, d_h.sum(axis=0), h.T @ d_t, h.T @ d_g, (t * g).T @ d_e, bag.T @ d_logit, d_logit.sum(keepdims=True))
            step += 1
            for p, d, m_, v_ in zip(weights, grads, m, v, strict=True):
                d = d + 1e-4 * p
                m_ += 0.1 * (d - m_)
                v_ += 0.001 * (d * d - v_)
                p -= (0.004 * (m_ / (1 - 0.9**step)) / (np.sqrt(v_ / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Network:
    """Fit on at most :data:`MAX_TRAINING_DOCS` of the documents in ``docs`` that have a 0/1 label.

    ``labels`` may repeat a key; the largest label counts. Null keys and labels are left out.
    Documents are taken whole, as any passage may have earned the label. Long ones make the
    sample smaller: it ends with the document that reaches :data:`MAX_TRAINING_PASSAGES`.
    """
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where("k IS NOT NULL AND y IN (0, 1)")
    given = docs.select(F.col(key).alias("k")).distinct()
    sample = (known.groupBy("k").agg(F.max("y").alias("y")).join(given, "k", "left_semi")
              .orderBy(F.xxhash64("k"), "k").limit(MAX_TRAINING_DOCS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                x, n = encode_passages(texts)
                bags = [x[end - c : end].tobytes() for end, c in zip(np.cumsum(n), n, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bags, pa.binary()), pa.array(n, pa.int64()), batch.column(1).slice(texts.first_row, texts.n),
                     batch.column(2).slice(texts.first_row, texts.n)], names=["x", "n", "y", "k"])

    # Stored, so that the driver can choose by the numbers of passages before it fetches any.
    path, kind = work_dir(docs.sparkSession, "training-passages"), "x binary, n long, y int, k long"
    (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(sample), "k")
     .select("t", "y", F.xxhash64("k").alias("k")).mapInArrow(run, kind).write.parquet(path))
    encoded = docs.sparkSession.read.schema(kind).parquet(path)
    sizes = encoded.groupBy("k").agg(F.sum("n").alias("n")).toArrow().sort_by([("k", "ascending")])
    n = sizes["n"].to_numpy()
    taken = sizes["k"].to_numpy()[np.cumsum(n) - n < MAX_TRAINING_PASSAGES]
    last = int(taken[-1]) if len(taken) else 0
    rows = encoded.where(F.col("k") <= last).select("x", "y", "k").toArrow().sort_by([("k", "ascending")])
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in rows["x"].to_pylist()]
    x = np.concatenate(bags) if bags else np.zeros((0, N_FEATURES), np.float32)
    return fit(x, np.array([len(b) for b in bags], int), rows["y"].to_numpy().astype(np.float32))


def score_documents(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: better) of every row of ``docs``.

    A null text counts as empty; an empty text has one empty passage and so a score too.
    Repeated rows each get a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                score, _ = net.forward(*encode_passages(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, texts.n), pa.array(score.astype(np.float64))], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


#: Least score of a document that counts as good.
GOOD = 0.7


def good_documents(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the network scores as good, with all their columns.

    A network fitted on no documents cannot tell good from bad; then all rows are kept, with a warning.
    """
    if not net.out.any():
        warnings.warn("no labelled documents to learn quality from: all documents are kept", stacklevel=2)
        return docs

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(net.forward(*encode_passages(t))[0] for t in slices(column))]))

    return docs.where(score(text) >= GOOD)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept back from training, to measure the scores by."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document; labels of a quarter of the documents are never learnt from."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return score_documents(docs, train(docs, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
