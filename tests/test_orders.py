"""The order pipeline on the smallest landed tables."""

import duckdb
from pyspark.sql import functions as F

from ordermill.contracts import source_schema
from ordermill.plans import orders as po
from ordermill.plans.order_jobs import order_history
from ordermill.sources.tables import read_table, table_path


def _feeds(spark, tiny):
    return read_table(spark, tiny, "trade_orders"), read_table(spark, tiny, "order_pages")


def test_flatten_keeps_orders_without_lines(spark, tiny):
    from ordermill.operators.reshape import flatten_order_lines

    orders = read_table(spark, tiny, "trade_orders")
    want = orders.select(F.sum(F.greatest(F.coalesce(F.size("goodsDetail"), F.lit(0)), F.lit(1)))).first()[0]
    assert flatten_order_lines(orders).count() == want


def test_history_one_pass_equals_batch_fold(spark, tiny, scratch):
    orders, pages = _feeds(spark, tiny)
    one = po.current_order_lines(orders, pages)
    fold = po.publish_order_history(spark, orders, pages, scratch("hist"), scratch("stage")).table
    cols = list(one.columns)
    assert one.exceptAll(fold.select(*cols)).count() == 0
    assert fold.select(*cols).exceptAll(one).count() == 0


def test_trailing_fact_keys_unique_and_metrics_match_sql(spark, tiny, scratch):
    from ordermill.plans.oracles import ORACLES

    orders, pages = _feeds(spark, tiny)
    fact = po.sales_order_lines(orders, pages, "2026-07-31")
    assert fact.count() == fact.select("trade_no", "sub_trade_id").distinct().count()
    con = duckdb.connect()
    for t in ("trade_orders", "order_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tiny, t)}')")
    want = con.execute(ORACLES["sales_order_detail"]).fetchall()
    got = fact.select("trade_no", "sub_trade_id", "goods_no", "share_favourable_after_fee", "allocated_unit_price",
                      "gross_profit_amount", "gross_profit_rate").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_publish_job_reports_and_skips_empty(spark, tiny, scratch):
    orders, pages = _feeds(spark, tiny)
    root = scratch("sod")
    res = po.publish_sales_order_detail(spark, orders, pages, "2026-07-31", root, scratch("csv"))
    assert res.metrics["published"] and res.metrics["rows"] == res.table.count() > 0
    assert len(res.table.columns) == 54
    empty = po.publish_sales_order_detail(spark, orders, pages, "2020-01-01", root)
    assert not empty.metrics["published"]


def test_named_columns_equal_the_whole_history_and_read_less(spark, tiny):
    whole = order_history(spark, tiny).cache()
    for columns in (["trade_no", "sub_trade_id", "is_gift"], ["goods_no", "gross_profit_rate", "allocated_unit_price"],
                    ["online_order_no", "display_warehouse_name", "order_time", "data_date"], list(whole.columns)):
        some = order_history(spark, tiny, *columns)
        assert some.columns == columns
        assert some.exceptAll(whole.select(*columns)).isEmpty() and whole.select(*columns).exceptAll(some).isEmpty()
    whole.unpersist()
    fields = {f.name for f in po.feed_schema_for(["is_gift"])["goodsDetail"].dataType.elementType}
    assert fields == {"subTradeId", "goodsNo", "isGift"}


def test_lines_of_an_order_are_made_unique_where_they_lie(spark):
    schema = source_schema("trade_orders")
    orders = spark.createDataFrame([tuple(None for _ in schema)], schema)
    pages = spark.createDataFrame([(1, 200, "")], "page_id long, code int, sub_code string")
    for lines in (po.current_order_lines(orders, pages), po.history_batch_lines(po.batch_records(orders, pages))):
        after_flattening = lines._jdf.queryExecution().executedPlan().toString().split("Generate ")[0]
        assert "Exchange" not in after_flattening
