"""Document fingerprints: one-permutation MinHash with optimal densification.

Every run of :data:`SHINGLE_WORDS` words is hashed once. The top bits of a hash choose its
bin, and each bin keeps its least hash. An empty bin takes the value of a filled one,
which a fixed pseudo-random walk of its own finds. Of every bin only the low 8 bits are
stored. All steps are SQL functions on one row; nothing is shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import unused

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
VALUE_BITS = 8

#: Steps of a walk that are tried one by one before the rest of it is laid out.
FIRST_STEPS = 12

_SHIFT = 64 - BIN_BITS
#: What a bin holds while it is empty: the greatest hash that belongs there.
_EMPTY = (1 << _SHIFT) - 1


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the packed fingerprint of column ``text``, in base64.

    A null text counts as empty. Texts of fewer than five words have one shingle, the
    whole sequence; texts without words are like each other and like nothing else.
    A column that is already called ``name`` is replaced; all others stay as they are.
    """
    kept = rows.columns
    words, hashes, least, own = unused(kept, *(f"{name}_{step}" for step in ("words", "hashes", "least", "own")))
    # One entry for each bin, so that the first entry of every bin is its least hash or says that it is empty.
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), _SHIFT) + F.lit(_EMPTY))
    walks = random.Random(BINS)
    starts = F.lit([walks.randrange(BINS) for _ in range(BINS)])
    steps = F.lit([walks.randrange(1, BINS, 2) for _ in range(BINS)])  # an odd step comes to every bin once

    def met(i: Column, t: Column | int) -> Column:
        return F.get(own, (F.get(starts, i) + F.get(steps, i) * t).bitwiseAND(F.lit(BINS - 1)))

    def filled(x: Column, i: Column) -> Column:
        walk = F.transform(F.sequence(F.lit(FIRST_STEPS), F.lit(BINS - 1)), lambda t: met(i, t))
        return F.coalesce(x, *(met(i, t) for t in range(FIRST_STEPS)), F.get(F.filter(walk, lambda v: v.isNotNull()), F.lit(0)))

    return (
        rows.withColumn(words, F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
        .withColumn(hashes, F.sort_array(F.concat(marks, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))))
        .withColumn(least, F.filter(hashes, lambda x, i: (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(hashes, i - 1), _SHIFT))))
        .withColumn(own, F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != F.lit(_EMPTY), x)))
        .withColumn(name, F.base64(F.unhex(F.array_join(F.transform(
            F.transform(own, filled), lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << VALUE_BITS) - 1))), 2, "0")), ""))))
        .select(*(c for c in kept if c != name), name)
    )


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprint columns.

    Unlike bins have equal low bits by chance once in 256 times; that is taken off.
    """
    one, two = F.hex(F.unbase64(a)), F.hex(F.unbase64(b))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(one, i * 2 + 1, F.lit(2)) == F.substring(two, i * 2 + 1, F.lit(2))))
    chance = 1 / (1 << VALUE_BITS)
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
