import random
import re

from pyspark.sql import functions as F

from ordermill.llm.fingerprints import BINS, likeness, with_fingerprint


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_near_the_share_of_common_shingles(spark):
    rng = random.Random(9)
    pairs = [(None, ""), (" \n", ""), ("one", "one "), ("one", "two"), ("a b c d e", "a\tb c d  e"), ("", "a b")]
    for size in (8, 40, 300, 4000):
        for changed in (0, 1, size // 20, size // 4, size):
            words = [f"w{rng.randrange(size * 9)}" for _ in range(size)]
            edited = words[: size - changed] + [f"x{rng.random()}" for _ in range(changed)]
            pairs.append((" ".join(words), " ".join(edited)))
    rows = spark.createDataFrame([(i, a, b, "kept") for i, (a, b) in enumerate(pairs)], "id long, a string, b string, more string").repartition(3)
    found = with_fingerprint(with_fingerprint(rows, "a", "fa"), "b", "fb").withColumn("like", likeness("fa", "fb"))
    assert found.columns == ["id", "a", "b", "more", "fa", "fb", "like"]
    errors = []
    for r in found.collect():
        one, two = shingles(r.a), shingles(r.b)
        true = len(one & two) / len(one | two)
        errors.append(abs(r.like - true))
        assert (r.fa == r.fb) == (r.like == 1) and (true < 1 or r.fa == r.fb)
        assert errors[-1] < 4 * (max(true * (1 - true), 0.02) / min(BINS, len(one | two))) ** 0.5 + 0.02, (r.id, r.like, true)
    assert sum(errors) / len(errors) < 0.05


def test_fingerprints_have_one_size_and_need_no_python(spark):
    rows = with_fingerprint(spark.createDataFrame([("a",), ("b " * 5000,), (None,)], "text string"), "text", "f")
    assert {r.n for r in rows.select(F.octet_length(F.unbase64("f")).alias("n")).collect()} == {BINS}
    assert "Python" not in rows._jdf.queryExecution().toString() and "Arrow" not in rows._jdf.queryExecution().toString()
    assert with_fingerprint(rows.limit(0), "text", "f").count() == 0


def test_other_columns_stay_as_they_are(spark):
    rows = spark.createDataFrame([("a b", 1, "old", "mine")], "text string, F_words int, f string, f_own_ string")
    found = with_fingerprint(rows, "text", "f")
    assert found.columns == ["text", "F_words", "f_own_", "f"]
    assert found.drop("f").first() == ("a b", 1, "mine") and found.first().f != "old"
