import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ordermill.llm import merge_replay, packing
from ordermill.llm.pretokens import PATTERN, PieceCache, tokenizer_file

# Invented texts, among them strings that look like control tokens.
TEXTS = [None, "", "a", "a" * 3000, "ab" * 2000, " " * 999, "\n \n  x", "日本語テキスト 한국어", "<|endoftext|>x", "it's 'S'll we'd",
         "\U0001f600" * 50 + "é" * 77, "aaabaaaabaaaaab" * 200]


@pytest.fixture(scope="module")
def ranks():
    return merge_replay.read_ranks(tokenizer_file(merge_replay.VOCABULARY))


def test_replayed_merges_give_the_ids_of_the_tokenizer_library(ranks):
    letters = random.Random(3)
    texts = TEXTS + ["".join(letters.choice("etaoinshrdlu ETAOé日123.,!?\n\t") for _ in range(300)) for _ in range(300)]
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = PieceCache(merge_replay.MergeReplay(ranks).encode).ids(texts)
    assert list(got) == [np.array(library.encode_ordinary(t or ""), "<u4").tobytes() for t in texts]


def test_a_merge_that_makes_a_lower_rank_gives_way_to_it():
    ranks = {bytes([b]): b for b in range(256)} | {b"xyz": 256, b"yz": 257, b"xx": 300}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("xyzyzw", "wxyzxyzyz", "xxyzxx", "xxxyzyzyzq"):
        (got,) = PieceCache(merge_replay.MergeReplay(ranks).encode).ids([text])
        assert np.frombuffer(got, "<u4").tolist() == library.encode_ordinary(text)


def test_texts_survive_encoding_and_decoding(spark, ranks):
    rows = [*enumerate(TEXTS), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded")
    got = merge_replay.decode_ids(merge_replay.encode_texts(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in got) == sorted((i, t or "") for i, t in rows)
    assert merge_replay.encode_texts(docs.where("false"), ranks).count() == 0


def test_every_piece_has_a_place_and_no_sequence_a_gap_or_overflow(spark):
    rows = [*enumerate(TEXTS), *((100 + i, "word " * (i * 37 % 900)) for i in range(60)), (1, "twice"), (1, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS rank", "0 AS offset")
    got = packing.pack_texts(docs).collect()
    model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))  # the same vocabulary in another library
    model.encode_special_tokens = True
    expected = []
    for i, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or 2048
        starts = [0, *range(first, len(ids), 2048)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            expected.append((i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_texts(docs.where("false")).count() == 0


def fewest(sizes, capacity):
    """The least number of sequences, by trying every place for each piece."""
    best = len(sizes)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for r in {*rooms}:
            if r >= sizes[i]:
                rest = list(rooms)
                rest.remove(r)
                go(i + 1, [*rest, r - sizes[i]])
        go(i + 1, [*rooms, capacity - sizes[i]])

    go(0, [])
    return best


def test_small_instances_need_at_most_one_sequence_more_than_the_best_packing():
    exact = 0
    for seed in range(60):
        random_ = np.random.default_rng(seed)
        capacity = int(random_.integers(6, 40))
        sizes = sorted(random_.integers(1, capacity + 1, 9).tolist(), reverse=True)
        plan = packing.Plan(np.bincount(sizes, minlength=capacity + 1))
        least = fewest(sizes, capacity)
        assert least <= plan.n_sequences <= least + 1
        exact += plan.n_sequences == least
    assert exact >= 57


def test_packing_keeps_other_columns(spark):
    pieces = spark.createDataFrame([(i, 0, 1 + i % 5, f"p{i}", i, -1) for i in range(40)], "doc_id long, piece int, length long, part string, Rank int, offset int")
    found = packing.pack(pieces, capacity=5)
    assert found.columns == ["doc_id", "piece", "length", "part", "Rank", "sequence_id", "offset"]
    rows = found.collect()
    assert sorted((r.doc_id, r.part, r.Rank) for r in rows) == [(i, f"p{i}", i) for i in range(40)]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 5
