"""Repetition rules: how much of a text lies inside repeated word runs and lines.

For several run lengths, every window of that many words is hashed with a rolling
hash. A character counts as repeated when it lies in a word of a window that occurs
again in the same text. A text is rejected when any share passes its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ordermill.llm.textarrays import IN_WORD, LEADS, Texts, mix, slices, windows
from ordermill.sources.tables import table_path

#: Highest share of word characters inside repeated windows, by window length in words.
MAX_REPEATED = {5: 0.30, 7: 0.30, 10: 0.25}
#: Highest share of characters in lines that repeat an earlier line.
MAX_DUPLICATE_LINES = 0.30
MIN_WORDS = 50
MAX_REPEATED_TRIPLES = 0.50

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, duplicate_line_share double"
)


def _recurring(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and all of those but one of each key."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def _covered(n_words: int, at: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in one of the ``n``-word windows that start at ``at``."""
    steps = np.zeros(n_words + 1, dtype=np.int32)
    steps[at] += 1
    steps[at + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def measure(texts: Texts, max_repeated: Mapping[int, float], max_duplicate_lines: float) -> dict[str, np.ndarray]:
    """The result columns for some texts."""
    start, end, before = texts.words()
    n_words = np.diff(before)
    spans = texts.hashes()
    inside, leads = IN_WORD[texts.data], LEADS[texts.data]
    word_chars = texts.counts(inside & leads)
    points = np.concatenate(([0], np.cumsum(leads)))
    chars = points[end] - points[start]
    owner = np.repeat(np.arange(texts.n, dtype=np.uint64), n_words)
    words = spans.of(start, end)

    def repeated(n: int) -> np.ndarray:
        keys, at = windows(words, before, n)
        again, _ = _recurring(keys + mix(owner[at]))
        return _covered(len(words), at[again], n)

    n_repeat_words = _by_text(repeated(3), before)
    share, over = np.zeros(texts.n), np.zeros(texts.n, bool)
    for n, most in max_repeated.items():
        part = _by_text(np.where(repeated(n), chars, 0), before) / np.maximum(word_chars, 1)
        share = np.maximum(share, part)
        over |= part > most

    line_start = np.unique(np.concatenate((texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1)))
    line_start = line_start[line_start < len(texts.data)]
    line_end = np.append(line_start[1:], len(texts.data))
    line_end = line_end - ((line_end > line_start) & (texts.data[line_end - 1] == 10))
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_owner = np.searchsorted(texts.offsets, line_start, side="right") - 1
    _, later = _recurring(spans.of(line_start, line_end) + mix(line_owner.astype(np.uint64)))
    n_dup_lines = np.bincount(line_owner[later], minlength=texts.n)
    line_chars = points[line_end] - points[line_start]
    dup_chars = np.bincount(line_owner[later], weights=line_chars[later], minlength=texts.n)
    line_share = dup_chars / np.maximum(np.bincount(line_owner, weights=line_chars, minlength=texts.n), 1)

    base_failed = (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED_TRIPLES * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": texts.counts(_SYMBOL[texts.data]),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": base_failed,
        "kept": ~base_failed & ~over & (line_share <= max_duplicate_lines),
        "repeated_share": share, "duplicate_line_share": line_share,
    }


def repetition_report(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_repeated: Mapping[int, float] = MAX_REPEATED,
    max_duplicate_lines: float = MAX_DUPLICATE_LINES,
) -> DataFrame:
    """``key`` and the repetition measures and verdict of every row of ``docs``.

    A null or empty text has no words and is not kept. Repeated rows each get a row.
    Other columns of ``docs`` are ignored. Memory follows the longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = measure(texts, max_repeated, max_duplicate_lines)
                keys = batch.column(0).slice(texts.first_row, texts.n)
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(v.astype(np.int64) if v.dtype.kind == "i" else v) for v in found.values())],
                    names=[key, *found])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {_RESULT}")


@F.arrow_udf(BooleanType())
def passes_rules(text: pa.Array) -> pa.Array:
    """Whether each text passes the rules at their usual thresholds."""
    kept = [measure(texts, MAX_REPEATED, MAX_DUPLICATE_LINES)["kept"] for texts in slices(text)]
    return pa.array(np.concatenate([np.zeros(0, bool), *kept]))


def document_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_report(spark.read.parquet(table_path(base_dir, "documents")))
