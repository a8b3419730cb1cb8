import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ordermill.contracts import source_schema
from ordermill.plans.stock_jobs import load_stock_days
from ordermill.sinks import publish
from ordermill.sinks.publish import PublishedTable
from ordermill.streaming.stock_feed import append_new_responses, run_stock_ingest_stream, stock_batch_rows


@pytest.fixture
def pages(spark):
    """Made-up responses: ``(request, day, goods numbers)``; goods None is a failed request."""

    def make(*responses):
        rows = [(i, "W1", 0, dt.datetime(2026, 7, day, 9), 500 if goods is None else 200, "", "", None if goods is None else json.dumps(
            {"code": 200, "result": {"data": [{"goodsNo": g, "currentQuantity": 1} for g in goods]}})) for i, day, goods in responses]
        names = ["request_id", "warehouse_code", "page_index", "requested_at", "code", "sub_code", "msg", "response"]
        schema = source_schema("stock_pages")
        return spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in schema) for r in rows], schema)

    return make


def goods(table):
    return sorted((r.data_date.day, r.goods_no) for r in table.read().collect())


def test_a_reloaded_day_without_records_is_emptied(spark, scratch, pages):
    table = PublishedTable(spark, scratch("history"), partition_by="data_date")
    load_stock_days(table, pages((1, 30, ["a", "a"]), (2, 31, ["b"]), (3, 29, None)))
    assert goods(table) == [(30, "a"), (30, "a"), (31, "b")]
    load_stock_days(table, pages((4, 30, []), (5, 31, None)))
    assert goods(table) == [(31, "b")]


def test_a_batch_repeated_after_a_stop_between_the_tables(spark, scratch, pages):
    history, side = (PublishedTable(spark, scratch(n), partition_by="data_date") for n in ("history", "side"))
    batches = [pages((1, 30, ["a"]), (2, 30, None)), pages((1, 30, ["a"]), (3, 31, ["b", "b"]), (4, 31, None))]
    for number, batch in enumerate(batches):
        rows, rejected = stock_batch_rows(batch)
        append_new_responses(side, rejected, number)  # here the first run stops, and the batch comes again
        for _ in range(2):
            append_new_responses(side, rejected, number)
            append_new_responses(history, rows, number)
    assert goods(history) == [(30, "a"), (31, "b"), (31, "b")]
    assert sorted(r.request_id for r in side.read().collect()) == [2, 4]


def test_stream_takes_a_day_in_several_files(spark, scratch, pages):
    landing, history = scratch("landing"), PublishedTable(spark, scratch("history"))
    pages((1, 30, ["a"]), (2, 30, ["b"]), (3, 30, None), (4, 31, ["c"])).repartitionById(4, F.col("request_id").cast("int") - 1).write.parquet(landing)
    side, checkpoint = scratch("side"), scratch("checkpoint")
    for _ in range(2):  # the second run finds nothing new
        run_stock_ingest_stream(spark, landing, history.root, side, checkpoint)
        assert goods(history) == [(30, "a"), (30, "b"), (31, "c")]
    assert PublishedTable(spark, side).read().count() == 1


@pytest.mark.parametrize("part", [None, "k"])
def test_appends_write_only_new_rows_until_compacted(spark, scratch, monkeypatch, part):
    monkeypatch.setattr(publish, "MAX_FOLDERS", 3)
    table = PublishedTable(spark, scratch("appended"), partition_by=part)
    rows = lambda *values: spark.createDataFrame([(v, v % 2) for v in values], "v int, k int")
    folders = []
    for step, values in enumerate([(1, 2), (3,), (5,), (7, 8), ()]):
        before = set(sum(table.manifest()["segments"].values(), [])) if step else set()
        table.append(rows(*values), info={"step": step})
        now = set(sum(table.manifest()["segments"].values(), []))
        folders.append(before <= now)
    assert sorted(r.v for r in table.read().collect()) == [1, 2, 3, 5, 7, 8] and table.last_info()["step"] == 4
    assert folders == [True, True, False, True, True]  # files stay, but for the third append
    assert sorted(r.v for r in table.read(2).collect()) == [1, 2, 3]
