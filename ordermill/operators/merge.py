"""Keys and merges: distinct keys, one row per key, deletes by key, and unions.

Keys compare under the case- and accent-insensitive collation unless
``exact=True``. Null keys never match anything. Every "one row per key" uses
``max_by`` so the choice is deterministic and partially aggregated before the
shuffle: a key holding a third of all rows is reduced map-side first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermill.functions import as_col, ci_key


def _q(name: str) -> str:
    return f"`{name}`"


def key_exprs(keys: Sequence[str], exact: bool = False) -> list[Column]:
    return [F.col(_q(k)) if exact else ci_key(_q(k)) for k in keys]


def key_mark(keys: Sequence[str]) -> Column:
    """A 64-bit mark that is the same for keys equal without case or accents.

    Only keys of visible ASCII characters are told apart; all others share the mark 0,
    as they may equal keys that are spelled differently.
    """
    text = [F.col(_q(k)).cast("string") for k in keys]
    plain = reduce(lambda a, b: a & b, [F.coalesce(t.rlike(r"^[!-~]*\z"), F.lit(True)) for t in text])
    return F.when(plain, F.xxhash64(*[F.lower(t) for t in text])).otherwise(F.lit(0).cast("long"))


def distinct_keys(df: DataFrame, keys: Sequence[str], exact: bool = False) -> DataFrame:
    """Distinct key tuples of a batch. Values equal under the collation count as one;
    each output value is the smallest (binary) spelling seen. Null keys give no row."""
    grouped = df.where(reduce(lambda a, b: a & b, [F.col(_q(k)).isNotNull() for k in keys]))
    ks = key_exprs(keys, exact)
    return (grouped.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(ks)])
            .agg(*[F.min(F.col(_q(k))).alias(k) for k in keys])
            .select(*[_q(k) for k in keys]))


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                   exact: bool = False) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` tuple.

    ``order`` columns compare left to right; negate a column to prefer its
    smallest value. Implemented as ``max_by`` over a struct of the row, which
    Spark aggregates partially on the map side.
    """
    cols = df.columns
    group = []
    for i, k in enumerate(keys):
        if isinstance(k, str):
            is_text = isinstance(df.schema[k].dataType, StringType)
            c = ci_key(_q(k)) if is_text and not exact else F.col(_q(k))
        else:
            c = k
        group.append(c.alias(f"_g{i}"))
    rank = F.struct(*[as_col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(_q(c)) for c in cols])
    return (df.groupBy(*group).agg(F.max_by(row, rank).alias("_row"))
            .select(*[F.col("_row").getField(c).alias(c) for c in cols]))


def dedupe_primary_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       exact: bool = False) -> DataFrame:
    """Exactly one row per primary key, the greatest by ``order``."""
    return latest_per_key(df, list(keys), order, exact)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], exact: bool) -> Column:
    conds = []
    for k in keys:
        lc, rc = left[_q(k)], right[_q(k)]
        conds.append(lc == rc if exact else ci_key(lc) == ci_key(rc))
    return reduce(lambda a, b: a & b, conds)


def delete_by_keys(target: DataFrame, keys: DataFrame, on: Sequence[str], exact: bool = False) -> DataFrame:
    """Target rows whose key equals no key row; a null on either side never matches."""
    k = keys.select(*[_q(c) for c in on])
    return target.join(k, _key_match(target, k, on, exact), "left_anti")


def semi_by_keys(target: DataFrame, keys: DataFrame, on: Sequence[str], exact: bool = False) -> DataFrame:
    """Target rows whose key equals some key row."""
    k = keys.select(*[_q(c) for c in on])
    return target.join(k, _key_match(target, k, on, exact), "left_semi")


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Concatenate batches by column name; a column a batch lacks reads null; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
