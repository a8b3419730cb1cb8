import pytest
from pyspark.sql import functions as F
from ordermill.sinks.publish import PublishedTable


def test_snapshot_swap_keeps_old_version_on_failure(spark, scratch):
    t = PublishedTable(spark, scratch("snap"))
    t.replace(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"))
    t.replace(spark.createDataFrame([(3, "c")], "id int, v string"))
    failing = spark.createDataFrame([(4, "d"), (5, "e")], "id int, v string").withColumn(
        "v", F.when(F.col("id") == 5, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        t.replace(failing)
    assert [tuple(r) for r in t.read().collect()] == [(3, "c")]
    assert len(t.versions()) == 2
    assert [tuple(r) for r in t.read(version=1).orderBy("id").collect()] == [(1, "a"), (2, "b")]


def test_empty_batch_not_published_unless_allowed(spark, scratch):
    t = PublishedTable(spark, scratch("empty"))
    t.replace(spark.createDataFrame([(1,)], "id int"))
    res = t.replace(spark.createDataFrame([], "id int"))
    assert not res.published and t.read().count() == 1
    t.replace(spark.createDataFrame([], "id int"), allow_empty=True)
    assert t.read().count() == 0


def test_partition_replace_touches_only_listed_days(spark, scratch):
    t = PublishedTable(spark, scratch("days"), partition_by="d")
    df = spark.createDataFrame([("2026-07-30", 1), ("2026-07-31", 2)], "d string, v int") \
        .withColumn("d", F.to_date("d"))
    t.replace_partitions(df, ["2026-07-30", "2026-07-31"])
    reload = spark.createDataFrame([], "d date, v int")
    t.replace_partitions(reload, ["2026-07-31"])
    assert [(str(r["d"]), r["v"]) for r in t.read().collect()] == [("2026-07-30", 1)]


def test_view_shows_one_whole_version(spark, scratch):
    view = "stock_" + scratch("view")[-32:]
    t = PublishedTable(spark, scratch("view"), partition_by="d", view=view)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    t.replace(spark.createDataFrame([("a", "it's 1/2", 1), ("b", None, 2)], "d string, `a b` string, v int"))
    assert rows(spark.table(view)) == [("a", "it's 1/2", 1), ("b", None, 2)]
    before = spark.table(view)
    t.append(spark.createDataFrame([("a", "x", 3), (None, "y", 4), ("o'c=%", "z", 5)], "d string, `a b` string, v int"))
    assert rows(before) == [("a", "it's 1/2", 1), ("b", None, 2)]
    assert rows(spark.sql(f"SELECT * FROM {view}")) == rows(t.read()) and spark.table(view).count() == 5
    assert [r.v for r in spark.sql(f"SELECT v FROM {view} WHERE d = 'a' ORDER BY v").collect()] == [1, 3]
    t.replace(spark.createDataFrame([], "d string, w int"), allow_empty=True)
    assert spark.table(view).columns == ["d", "w"] and spark.table(view).count() == 0
    plain = PublishedTable(spark, scratch("view"))
    plain.replace(spark.range(3).toDF("id"))
    plain.point_view(view + "_ids")
    plain.point_view(view + "_ids")
    assert rows(spark.table(view + "_ids")) == [(0,), (1,), (2,)]
