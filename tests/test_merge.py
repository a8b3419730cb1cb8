import pytest
from pyspark.sql import functions as F

from ordermill.operators.merge import delete_by_keys, latest_per_key
from ordermill.sinks.publish import PublishedTable


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def _table(spark, scratch, rows, schema, partition_by=None):
    table = PublishedTable(spark, scratch("merged"), partition_by=partition_by)
    table.replace(spark.createDataFrame(rows, schema))
    return table


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "1"), ("B", "1")], "o string, l string")
    keys = spark.createDataFrame([(None,)], "o string")
    assert _rows(delete_by_keys(target, keys, ["o"]), "o", "l") == sorted([(None, "1"), ("B", "1")], key=str)


def test_latest_per_key_matches_brute_force(spark):
    import random

    random.seed(7)
    rows = [(random.choice("ABCDE"), random.randint(0, 5), random.randint(0, 3), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a int, b int, i int")
    got = {r["k"]: (r["a"], r["b"], r["i"]) for r in latest_per_key(df, ["k"], ["a", "b", -F.col("i")]).collect()}
    want = {}
    for k, a, b, i in rows:
        if k not in want or (a, b, -i) > (want[k][0], want[k][1], -want[k][2]):
            want[k] = (a, b, i)
    assert got == want
