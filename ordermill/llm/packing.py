"""Pack documents into as few training sequences of a fixed length as possible.

Only the number of pieces of each length matters for a packing, so it is planned over
at most ``capacity`` counts, however large the corpus. First, dominance reduction
(Martello and Toth): the longest piece left is fixed together with the set that no
other filling of its sequence can beat. What cannot be decided so goes by best fit, longest first.
Every piece then finds its place from its length and its rank among equals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.columns import unused
from ordermill.llm.merge_replay import read_ranks
from ordermill.llm.pretokens import PATTERN, tokenizer_file
from ordermill.session import work_dir
from ordermill.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
CAPACITY = 2048
END_ID = 0
#: Pieces of one length are ranked in parts, so that a common length is not one task's work:
#: at least so many, and one more for each so many pieces of a large corpus.
RANK_PARTS = 64
PIECES_A_PART = 10_000_000


class Plan:
    """Places for pieces: runs of equal pieces that go to consecutive sequences at one offset."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.left[0] = 0
        self.taken = np.zeros_like(self.left)
        self.n_sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces, first sequence, offset
        self._reduce()
        self._best_fit()

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        if n:
            self.runs.append((length, int(self.taken[length]), n, sequence, offset))
            self.taken[length] += n
            self.left[length] -= n

    def _open(self, n: int) -> int:
        self.n_sequences += n
        return self.n_sequences - n

    def _reduce(self) -> None:
        """Fix sets that dominate every other filling of the longest piece's sequence."""
        for longest in range(self.capacity, 0, -1):
            while n := int(self.left[longest]):
                room = self.capacity - longest
                self.left[longest] -= 1  # its partner may be of the same length
                fits = np.flatnonzero(self.left[: room + 1])
                self.left[longest] += 1
                if not len(fits):
                    self._put(longest, n, self._open(n), 0)
                    continue
                partner = int(fits[-1])
                if partner < room and self._sum_between(fits, partner, room):
                    break  # several shorter pieces may fill the room better than the partner
                n = n // 2 if partner == longest else min(n, int(self.left[partner]))
                first = self._open(n)
                self._put(longest, n, first, 0)
                self._put(partner, n, first, longest)

    def _sum_between(self, lengths: np.ndarray, low: int, high: int) -> bool:
        """Whether several of the pieces of these lengths add up to more than ``low`` and at most ``high``."""
        if lengths[0] * 2 > high:
            return False
        sums, inside = 1, (1 << high + 1) - 1
        for length in lengths.tolist():
            n = min(int(self.left[length]), high // length)
            step = 1
            while n > 0:  # copies in powers of two
                step = min(step, n)
                sums |= sums << length * step & inside
                n -= step
                step *= 2
            if sums >> low + 1:
                return True
        return False

    def _best_fit(self) -> None:
        """Place the rest, longest first, each in the fullest sequence that has room."""
        open_: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences (first, number)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[length]):
                room = min((r for r in open_ if r >= length), default=None)
                each = (self.capacity if room is None else room) // length
                if room is None:
                    room, bins = self.capacity, -(-n // each)
                    first = self._open(bins)
                else:
                    first, bins = open_[room].pop()
                    if not open_[room]:
                        del open_[room]
                used = min(bins, max(1, n // each))
                each = min(each, n)
                if used < bins:
                    open_.setdefault(room, []).append((first + used, bins - used))
                for i in range(each):
                    self._put(length, used, first, self.capacity - room + i * length)
                if rest := room - each * length:
                    open_.setdefault(rest, []).append((first, used))

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys (length and first rank), and first rank, sequence and offset of each run."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        return (runs[:, 0] << 44) + runs[:, 1], runs[:, [1, 3, 4]]


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``capacity``."""
    first = (n - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, piece, start, length, ids_crc32`` of all pieces of every row of ``docs``.

    Texts are encoded by ``ranks``, without special tokens. Each document's ids end with
    :data:`END_ID`, so a null or empty text has one piece of one id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                rows += [(row, i, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]))
                         for i, (start, n) in enumerate(cut(len(ids) // 4, capacity))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's place, without gaps from 0.

    ``pieces`` needs ``key``, ``piece`` and ``length`` (1 to ``capacity``) and is read several
    times, so it should be a stored table. Repeated rows are packed each by itself.
    Columns already called ``sequence_id`` or ``offset`` are replaced; all others stay as they are.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    part, rank, base = unused(names, "part", "rank", "rank_base")
    dealt = F.pmod(F.xxhash64(key, "piece"), F.lit(max(RANK_PARTS, pieces.count() // PIECES_A_PART)))
    parts = pieces.groupBy("length", dealt.alias(part)).count()
    counts = np.zeros(capacity + 1, np.int64)
    for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row for each length
        counts[r.length] = r.n
    keys, places = Plan(counts).lookup()
    before = parts.select("length", part, (F.sum("count").over(Window.partitionBy("length").orderBy(part)) - F.col("count")).alias(base))
    ranked = (pieces.withColumn(part, dealt)
              .withColumn(rank, F.row_number().over(Window.partitionBy("length", part).orderBy(key, "piece")) - 1)
              .join(F.broadcast(before), ["length", part])  # at most capacity rows a part
              .select(*(F.col(f"`{c}`") for c in names), (F.col(rank) + F.col(base)).alias(rank)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, at = (batch.column(i).to_numpy().astype(np.int64) for i in (names.index("length"), len(names)))
            run = np.searchsorted(keys, (length << 44) + at, side="right") - 1
            first, sequence, offset = places[run].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + at - first), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id") -> DataFrame:
    """Tokenize and pack every row of ``docs``; the pieces are stored in the shared folder meanwhile."""
    spark = docs.sparkSession
    made = token_pieces(docs, read_ranks(vocabulary or tokenizer_file(VOCABULARY)), key=key)
    path = work_dir(spark, "token-pieces")
    made.write.parquet(path)
    return pack(spark.read.parquet(path), key=key)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in the packed sequences."""
    return pack_texts(spark.read.parquet(table_path(base_dir, "documents")))
