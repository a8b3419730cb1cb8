"""Words and spans of Arrow text columns as numpy arrays.

Texts are handled as the UTF-8 bytes Arrow already holds. A word is a run of
bytes other than space and ``\\x09``-``\\x0D``. Spans are hashed to 64 bits with a
polynomial prefix sum, so any span of a text costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone and whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that begin a code point.
LEADS = (np.arange(256) & 0xC0) != 0x80

_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[kind] = have
    return have[:n]


class Texts:
    """Some consecutive texts: their bytes, and where each one starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.n = len(offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the number of words before each text."""
        inside = IN_WORD[self.data]
        filled = np.flatnonzero(np.diff(self.offsets))
        first, last = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[first] = inside[first]
        ends[:-1] &= ~inside[1:]
        ends[last] = inside[last]
        begin = np.flatnonzero(starts)
        return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.offsets)

    def hashes(self, lower: bool = False) -> "SpanHashes":
        return SpanHashes((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data])

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are flagged."""
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.offsets])


class SpanHashes:
    """64-bit hashes of byte spans, from one pass over the bytes."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power("up", _BASE, n), out=self.sums[1:])
        self.down = _power("down", _INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        spans = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(spans + (end - start).astype(np.uint64))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column, nulls as empty, about ``limit`` bytes at a time."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def windows(hashes: np.ndarray, before: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n``-word window inside one text, and its first word's position.

    ``before`` holds the number of words before each text, and after the last.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        rolled = rolled * np.uint64(_BASE) + hashes[i : i + count]
    whole = np.ones(count, dtype=bool)
    for i in range(1, n):  # windows that run over the end of a text
        over = before[1:] - i
        whole[over[(over >= 0) & (over < count)]] = False
    at = np.flatnonzero(whole)
    return mix(rolled[at]), at
