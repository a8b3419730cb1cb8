import random
import re

from ordermill.llm.decontamination import contaminated_words

DOCS = "doc_id long, text string, window string, shingle string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, size):
    """Compares every window with every place."""
    found = []
    for doc_id, text in docs:
        have, hit, listed = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(size, len(item))
            for i in range(len(item) - n + 1 if item else 0):
                for at in range(len(have) - n + 1):
                    if have[at : at + n] == item[i : i + n]:
                        hit.update(range(at, at + n))
                        listed.add(item_id)
        found.append((doc_id, len(have), len(hit), sorted(str(i) for i in listed if i is not None)))
    return sorted(found, key=repr)


def check(spark, docs, items, **sizes):
    got = contaminated_words(
        spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), **sizes)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand(docs, items, sizes.get("window", 10))


def test_passages_of_items_are_found(spark):
    passage = [f"w{i}" for i in range(30)]
    items = [
        (1, " ".join(passage)), (2, "Only THREE words"), (3, None), (4, "...!"), (10, " ".join(passage[5:16])), (None, "nobody knows this one"),
        (5, "été à Paris"), (6, " ".join(passage)), (7, "one")]
    docs = [
        (1, "before " + "-".join(passage[3:14]).upper() + " after"), (2, " ".join(passage[:9])), (3, "x only, three\nwords and only three words"), (4, None), (5, ""),
        (6, " ".join(passage * 3)), (6, "another text of the same id"), (6, " ".join(passage * 3)), (None, "nobody knows this one"), (8, "Été à paris"),
        (9, "été à paris one two"), (10, "wone ones"), (11, " ".join(passage[20:]) + " " + " ".join(passage[:10])), (12, "?!")]
    check(spark, docs, items)


def test_random_texts_against_all_places(spark):
    random.seed(5)
    text = lambda low, high: " ".join(random.choice("a b c d".split()) for _ in range(random.randint(low, high)))
    docs = [(i, text(0, 60)) for i in range(60)]
    check(spark, docs, [(i, text(0, 9)) for i in range(25)], window=5, shingle=2)
    check(spark, docs, [(i, text(4, 9)) for i in range(25)], window=6, shingle=6)


def test_empty_tables(spark):
    check(spark, [], [(1, "some words")])
    check(spark, [(1, "some words")], [])
