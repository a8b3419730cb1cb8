"""Whiten embeddings: uncorrelated components of unit variance, largest variance first.

Entries are taken as whole numbers, ``floor(SCALE * c) + OFFSET``, so sums over any number of
rows and tasks are exact. Tasks add up the vectors, then their products about the mean;
only the covariance, whose size is that of one vector squared, comes to the driver. Its
eigenvectors are broadcast to whiten every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.spectral import EPS, leading_eigenvectors
from ordermill.sources.tables import table_path

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Larger entries count as this.
LARGEST = 2.0**53


class Fit(NamedTuple):
    """What whitening needs to know of all vectors."""

    n: int
    sums: list[int]
    #: Rounded mean, and what rounding left over.
    centre: np.ndarray
    rest: np.ndarray
    #: A column for each component, divided by its standard deviation.
    weights: np.ndarray
    #: Share of the total variance of each component.
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest) @ self.weights


def _points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a whole vector, and these vectors as whole numbers."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    good = lengths > 0
    good[owner[~np.isfinite(values)]] = False
    rows = np.flatnonzero(good)
    if len(np.unique(lengths[rows])) > 1:
        raise ValueError("vectors differ in length")
    values = np.clip(np.floor(SCALE * values[good[owner]]), -LARGEST, LARGEST)
    return rows, values.reshape(len(rows), -1 if len(rows) else 0).astype(np.int64) + OFFSET


def _added(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the square matrices that ``of`` makes of some of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows, x = _points(batch.column(0))
            if len(rows):
                total = of(x) if total is None else total + of(x)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "value"])

    found = vectors.mapInArrow(add, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = int(found["i"].max()) + 1
    total = np.zeros((size, size))
    total[found["i"], found["j"]] = total[found["j"], found["i"]] = found["value"]
    return total


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            rows, x = _points(batch.column(0))
            if len(rows):  # two halves, as the sum of whole entries may not fit 64 bits
                n += len(rows)
                total = total + (x >> 26).sum(axis=0).astype(object) * (1 << 26) + (x & (1 << 26) - 1).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([n] * len(total)), pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))],
                                             names=["entry", "n", "total"])

    found = vectors.mapInArrow(add, "entry long, n long, total decimal(38,0)").groupBy("entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows = found.orderBy("entry").collect()
    if len({r.n for r in rows}) > 1:
        raise ValueError("vectors differ in length")
    return (rows[0].n if rows else 0), [int(r.total) for r in rows]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """The leading components of a table whose only column holds the vectors; None without vectors."""
    n, sums = _sums(vectors)
    if not n:
        return None
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre, strict=True)])

    def products(x: np.ndarray) -> np.ndarray:
        about = (x - centre).astype(float)
        return about.T @ about

    covariance = _added(vectors, products) / n - np.outer(rest, rest)
    values, columns = leading_eigenvectors(covariance, components)
    varies = values > len(sums) * EPS * max(np.trace(covariance), 0)
    values, columns = values[varies], columns[:, varies]
    return Fit(n, sums, centre, rest, columns / np.sqrt(values), values / np.trace(covariance) if len(values) else values)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for every vector and each of the leading ``components``.

    Columns: ``key``; ``component`` from 1; ``n`` vectors in all; ``deviation``, the squared distance from
    the mean times ``n`` squared, exact (null beyond 64 bits); ``whitened``, the value; ``explained``, the component's
    share of the variance; ``identity_error``, by how much the covariance of all whitened values misses the identity at most.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out. Components
    without variance have no rows: a table of equal vectors, or an empty one, gives none. Vectors of
    different lengths are an error. Null and repeated keys are kept; other columns are ignored. The table is read four times.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit(vectors.select(vector), components)
    if fitted is None or not len(fitted.explained):
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(fitted)

    def spread(x: np.ndarray) -> np.ndarray:
        values = shared.value.whitened(x)
        return values.T @ values

    error = float(np.abs(_added(vectors.select(vector), spread) / fitted.n - np.eye(len(fitted.explained))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = shared.value
        k = len(f.explained)
        sums = np.array([s % (1 << 64) for s in f.sums], np.uint64)
        for batch in batches:
            rows, x = _points(batch.column(1))
            if not len(rows):
                continue
            # Whole numbers wrap around at 64 bits, which leaves every result that fits right.
            apart = x.astype(np.uint64) * np.uint64(f.n) - sums
            fits = ((f.n * (x - f.centre - f.rest)) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1).astype(np.int64), mask=~fits)
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(each), f.n)), deviation.take(pa.array(each)), pa.array(f.whitened(x).ravel()),
                 pa.array(np.tile(f.explained, len(rows))), pa.array(np.full(len(each), error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(key, vector).mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(base_dir, "embeddings")))
