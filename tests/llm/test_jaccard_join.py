import random
import re

import numpy as np
import pytest

from ordermill.llm.jaccard_join import Bands, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n=4):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_hand(rows, n, percent):
    """Set sizes and components from all pairs."""
    sets = [(i, shingles(t, n)) for i, t in rows]
    parent = list(range(len(sets)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[top(x)] = top(y)
    groups = {}
    for x, (i, _) in enumerate(sets):
        groups.setdefault(top(x), []).append(i)
    return sorted((i, len(s), min(groups[top(x)])) for x, (i, s) in enumerate(sets))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_components_agree_with_all_pairs(spark, n, percent):
    rng = random.Random(11)
    texts = [None, "", " \n ", "one", "ONE", "two words", "two\twords ", "a b c", "a b c d", "A b c d", "a b c d e", "x " * 500]
    passage = [f"shared{i}" for i in range(40)]
    for size in (7, 9, 12, 16, 20, 24, 40, 80, 200, 600):
        base = [f"w{size}.{i}" for i in range(size)]
        texts += [edited(rng, base, rng.randrange(1 + size // 25 + 2)) for _ in range(14)]
        texts.append(" ".join(base))
        texts.append(" ".join(base + passage))
    # A large group of copies with an edit or more each: some are linked, some only through others.
    base = [f"g{i}" for i in range(150)]
    texts += [edited(rng, base, rng.randrange(1, 7)) for _ in range(150)]
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    rows += rows[20:24]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS id")
    got = sorted(map(tuple, near_duplicates(docs, shingle_words=n, percent=percent).collect()))
    assert got == by_hand(rows, n, percent)
    assert near_duplicates(docs.where("false")).count() == 0


def test_linked_sets_share_a_block_that_neither_leaves_out():
    rng = np.random.default_rng(4)
    for step in range(4000):
        percent = (85, 80)[step % 2]
        bands = Bands(percent)
        common = int(rng.integers(5, 400) if rng.random() < 0.7 else rng.integers(5, 25))
        apart = common * (100 - percent) // percent  # the most by which linked sets may differ
        extra = int(rng.integers(0, apart + 1))
        values = rng.integers(0, 1 << 63, common + apart).astype(np.uint64) * np.uint64(2)
        a, b = np.sort(values[:common + extra]), np.sort(np.concatenate((values[:common], values[common + extra:])))
        assert 100 * common >= percent * (common + apart)
        if not apart:
            continue
        # Any order of the blocks will do, as long as it is the same for both sets and empty ones come first.
        order = lambda blocks: sorted(blocks.view(np.int64).tolist(), key=lambda b: (b >= 0, b * 0x9E3779B97F4A7C15 % (1 << 61)))
        kept = [{(band, b) for band, spare, blocks in bands.blocks(x) for b in order(blocks)[spare:]} for x in (a, b)]
        assert kept[0] & kept[1], (len(a), len(b), common)
