"""Byte-level BPE by replaying the merges of a vocabulary over many pieces at once.

An inverted index maps the rank of each token pair to the positions where the pair
stands. Ranks are taken in order; each merge touches only its two neighbours, whose
new pairs go into the index. The work so follows the number of merges, not pieces
times vocabulary, and one very long piece costs no more than many short ones.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.pretokens import PieceCache, tokenizer_file
from ordermill.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self.pairs: dict[int, int] = {}  # two tokens as one number: rank of their merge, or -1

    def _new_pair(self, a: int, b: int) -> int:
        """Rank of the merge of two neighbours, or -1; remembered in ``pairs``."""
        rank = self.pairs[a << 32 | b] = self.ranks.get(self.tokens[a] + self.tokens[b], -1)
        return rank

    def _index(self, joined: np.ndarray, inside: np.ndarray) -> dict[int, list[int]]:
        """Positions of the byte pairs that merge, by rank; bytes not ``inside`` a piece end one."""
        rank = np.where(inside[:-1] & inside[1:], self.byte_pairs[joined[:-1], joined[1:]], -1)
        at = np.flatnonzero(rank >= 0)
        at = at[np.argsort(rank[at], kind="stable")]
        ranks, first = np.unique(rank[at], return_index=True)
        return {r: p.tolist() for r, p in zip(ranks.tolist(), np.split(at, first[1:]))}

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        raw = [p.encode() for p in pieces]
        whole = [self.ranks.get(r) for r in raw]
        parts = [r for r, w in zip(raw, whole) if w is None]
        if not parts:
            return [w.to_bytes(4, "little") for w in whole]
        joined = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
        lengths = np.array([len(r) + 1 for r in parts])
        inside = np.ones(len(joined), bool)
        inside[np.cumsum(lengths) - 1] = False
        # In ``token``, -1 ends a piece and -2 is merged into the token before it.
        token: list[int] = np.where(inside, self.single[joined], -1).tolist()
        piece: list[int] = np.repeat(np.arange(len(parts)), lengths).tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        known, new_pair = self.pairs.get, self._new_pair
        places = self._index(joined, inside)
        heap = list(places)
        heapq.heapify(heap)

        def note(at: int, rank: int) -> None:
            if rank in places:
                places[rank].append(at)
            else:
                places[rank] = [at]
                heapq.heappush(heap, rank)

        while heap:
            rank = heapq.heappop(heap)
            held: set[int] = set()  # pieces in which a merge made a pair of a lower rank, which goes first
            for at in sorted(places.pop(rank)):
                a, right = token[at], after[at]
                if a < 0 or (b := token[right]) < 0:
                    continue  # a merge has taken one of the two
                now = known(a << 32 | b)
                if (new_pair(a, b) if now is None else now) != rank:
                    continue
                if held and piece[at] in held:
                    note(at, rank)
                    continue
                token[at], token[right] = rank, -2
                after[at] = follow = after[right]
                before[follow] = at
                left = before[at]
                if left >= 0 and (a := token[left]) >= 0:
                    new = known(a << 32 | rank)
                    if new is None:
                        new = new_pair(a, rank)
                    if new >= 0:
                        note(left, new)
                        if new < rank:
                            held.add(piece[at])
                if (b := token[follow]) >= 0:
                    new = known(rank << 32 | b)
                    if new is None:
                        new = new_pair(rank, b)
                    if new >= 0:
                        note(at, new)
                        if new < rank:
                            held.add(piece[at])
        if len(self.pairs) > 2_000_000:
            self.pairs.clear()
        left = np.array(token, dtype=np.int64)
        left = left[left != -2]
        ends = np.flatnonzero(left == -1)
        ids = left.astype("<u4")
        begin, merged = 0, []
        for end in ends:
            merged.append(ids[begin:end].tobytes())
            begin = end + 1
        rest = iter(merged)
        return [next(rest) if w is None else w.to_bytes(4, "little") for w in whole]


_caches: dict[int, PieceCache] = {}


def worker_cache(ranks: dict[bytes, int]) -> PieceCache:
    """This process's cache for a vocabulary. Spark's Python workers outlive their tasks, and so do the pieces they know."""
    name = hash(frozenset(ranks.items()))
    if name not in _caches:
        _caches.clear()
        _caches[name] = PieceCache(MergeReplay(ranks).encode)
    return _caches[name]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row of ``docs``.

    Each match of the split pattern is encoded by itself, without special tokens. A null
    or empty text has no ids. Repeated rows each get a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = pa.array(list(cache.ids(part.column(1).to_pylist())), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes its ``ids`` stand for. Null ids stand for none."""
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            column = batch.column(names.index("ids"))
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(i.as_buffer() or b"", "<u4").tolist())) for i in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks(tokenizer_file(VOCABULARY))
    encoded = encode_texts(spark.read.parquet(table_path(base_dir, "documents")), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
