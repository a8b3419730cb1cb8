"""Values and rows that must survive the way from landed feeds to published tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import ratio
from ordermill.operators.clean import cast_to_contract
from ordermill.plans import forecast, order_jobs
from ordermill.session import HadoopFS
from ordermill.sources.pages import unwrap_stock_pages


def test_stock_numbers_keep_their_text_and_valid_responses_stay(spark):
    record = r'{"a": 12345678.55, "b": 12.50, "c": "x: 7, \"8\" -9", "d": -1e3, "e": null, "f": true, "a2": 12345678901234.5678}'
    responses = [f'{{"code":200,"result":{{"data":[{record}]}}}}', '{"result":{"data":[{"k":1,"k":1}]}}', "{broken", None, '{"result":{}}']
    rows = [(i, "w", 0, 200, None, "ok", r) for i, r in enumerate(responses)]
    pages = spark.createDataFrame(rows, "request_id long, warehouse_code string, page_index int, code int, sub_code string, msg string, response string")
    records, rejected = unwrap_stock_pages(pages.withColumn("requested_at", F.current_timestamp()))
    got = {r.request_id: r.record for r in records.collect()}
    assert got[0] == {"a": "12345678.55", "b": "12.50", "c": 'x: 7, "8" -9', "d": "-1e3", "e": None, "f": "true", "a2": "12345678901234.5678"}
    assert got[1] == {"k": "1"} and len(got) == 2
    assert sorted(r.request_id for r in rejected.collect()) == [2, 3]


def test_quotients_are_rounded_once(spark):
    row = spark.sql("SELECT CAST(0.3333 AS DECIMAL(28,4)) a, CAST(0.9999 AS DECIMAL(28,4)) b, CAST(3333334999999 AS DECIMAL(28,4)) c, "
                    "CAST(10000000000000 AS DECIMAL(28,4)) d, CAST(0 AS DECIMAL(28,4)) z")
    got = row.select(ratio("a", "b", 6, 10), ratio("c", "d", 6, 10), ratio("a", "z", 6, 10)).first()
    assert tuple(got) == (Decimal("0.333333"), Decimal("0.333333"), None)


def test_missing_spellings_count_as_cast_errors(spark):
    rows = [(v,) for v in ("12", "nan", "None", "NaT", "x", "", None)]
    out = cast_to_contract(spark.createDataFrame(rows, "n string"), {"n": "int"}).collect()
    assert [(r.n, r.cast_errors) for r in out] == [(12, 0), (None, 1), (None, 1), (None, 1), (None, 1), (None, 0), (None, 0)]


def test_a_commit_file_appears_whole_and_is_never_replaced(spark, scratch):
    path = f"{scratch('commit')}/v1.json"
    fs = HadoopFS(spark, path)
    fs.create_text(path, "one")
    with pytest.raises(Exception, match="exist"):
        fs.create_text(path, "two")
    assert fs.read_text(path) == "one"


def test_lines_without_a_warehouse_are_forecast(spark):
    daily = spark.createDataFrame([("g", None, "2026-07-31", 4.0), ("g", "w", "2026-07-30", 8.0)], "goods_no string, warehouse_name string, day string, qty double")
    got = forecast.seasonal_average_forecast(daily.withColumn("day", F.to_date("day")), "2026-07-31", horizon=7).where("forecast_qty > 0").collect()
    assert sorted((str(r.warehouse_name), str(r.forecast_date), r.forecast_qty) for r in got) == [("None", "2026-08-07", 1.0), ("w", "2026-08-06", 2.0)]


def test_load_counts_agree_with_the_batch(spark, tiny):
    row = order_jobs.load_counts(spark, tiny).first()
    batch = order_jobs._batch_lines(spark, tiny, order_jobs.LAST_BATCH)
    assert row.batch_rows == row.inserted_rows == batch.count()
