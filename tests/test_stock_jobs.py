"""Stock, lot and master-data jobs on made-up feeds, compared with values worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermill.contracts import LOT_STOCK_COLUMNS, ORDER_LINE_CONTRACT, STOCK_CONTRACT, labels, source_schema
from ordermill.operators.reshape import label_columns, nested_to_json, select_nested_fields
from ordermill.plans import order_jobs, stock_jobs
from ordermill.plans.publishing import ensure_table
from ordermill.sinks.csv import write_csv
from ordermill.sinks.publish import PublishedTable

#: Warehouse, goods, available, in stock, value, last stocked; numbers arrive as such or as text.
RECORDS = {
    31: [("North", "a", 5, "7.5", "10.005", ""), ("North", "b", None, 2, 4, None), ("South", "a", "1", "1", "x", "2026-07-01 10:00:00")],
    1: [("North", "a", 5, "8.5", "10.005", "2026-07-01 10:00:00"), ("North", "a", 1, 1, 1, ""), ("South", "c", "2.5", 3, None, "soon"), ("", "d", 9, 9, 9, None), ("South", "", 4, 4, 4, None)]}
KEYS = ["warehouseName", "goodsNo", "canUseQuantity", "currentQuantity", "costValue", "lastStockInTime"]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('stock')}"

    def land(name, rows):
        schema = source_schema(name)
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")

    pages = []
    for day, records in RECORDS.items():
        at = dt.datetime(2026, 7 if day > 1 else 8, day, 6)
        page = {"warehouse_code": "w", "page_index": 0, "requested_at": at, "sub_code": "", "msg": ""}
        body = json.dumps({"code": 200, "result": {"data": [dict(zip(KEYS, r)) | ({"extra": i} if i else {}) for i, r in enumerate(records)]}})
        pages += [page | {"request_id": day, "code": 200, "response": body}, page | {"request_id": day + 100, "code": 500, "response": None}]
    land("stock_pages", pages)
    warehouse = {"isBlockup": 0, "isDelete": 0, "warehouseId": "1"}
    land("warehouses", [warehouse | {"warehouseCode": c, "warehouseName": n, **more} for c, n, more in (
        ("02", "North", {}), ("01", "North", {}), ("00", "North", {"isDelete": 1}), ("", "South", {}), ("x", "Shut", {"isBlockup": 1}), ("y", "Odd", {"isDelete": None, "isBlockup": None}))])
    land("channels", [{"channelId": "1", "channelCode": "", "channelName": "n ", "channelType": "t", "isBlockup": 0, "gmtModified": "2026-07-01 00:00:00"}])
    lot = dict.fromkeys(LOT_STOCK_COLUMNS, "") | {"warehouse_name": "North", "goods_no": "a"}
    land("lot_stock", [lot | more for more in (
        {"lot_no": "old", "exported_at": dt.datetime(2026, 7, 25)},
        {"lot_no": "new", "exported_at": dt.datetime(2026, 8, 1), "stock_qty": "2.5", "total_qty": "3.5", "days_left_pct": "33.335%", "expires_on": "2026/09/01", "produced_on": "2026-13-01"})])
    order = {"page_id": 1, "fetched_at": dt.datetime(2026, 8, 1), "isDelete": 0}
    land("trade_orders", [order | {"tradeNo": no, "tradeTime": at, "goodsDetail": [tuple({"goodsNo": g, "sellCount": n, "subTradeId": no + g}.get(f.name) for f in source_schema("trade_orders")["goodsDetail"].dataType.elementType)
                                                                              for g, n in goods]} for no, at, goods in (
        ("1", "2026-07-31 10:00:00", [("a", "3"), ("z", "1")]), ("2", "2026-07-02 00:00:00", [("a", "3")]), ("3", "2026-07-01 23:59:59", [("a", "50")]), ("4", "2026-05-03 00:00:00", [("b", "1")]), ("5", "2026-05-02 23:00:00", [("c", "1")]))])
    land("order_pages", [{"page_id": 1, "code": 200, "page_index": 0}])
    return folder


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) if columns else tuple(r) for r in df.collect()), key=repr)


def test_a_days_stock_keeps_records_as_delivered(spark, landed):
    got = stock_jobs.warehouse_stock(spark, landed)
    assert rows(got, "warehouse_name", "goods_no", "available_qty", "stock_qty", "stock_value", "data_date") == sorted(
        ((w or None, g or None, None if a is None else D(a), D(q), None if v is None else D(v), dt.date(2026, 8, 1)) for w, g, a, q, v, _ in RECORDS[1]), key=repr)
    assert [f.name for f in got.schema] == [c for c, _, _ in STOCK_CONTRACT]


def test_typed_stock_from_the_feed_and_from_a_labelled_export(spark, landed, scratch):
    time = dt.datetime(2026, 7, 1, 10)
    want = sorted([("North", "a", D(5), D(8), D("10.01"), time), ("North", "a", D(1), D(1), D(1), None), ("South", "c", D(2), D(3), None, None),
                   (None, "d", D(9), D(9), D(9), None), ("South", None, D(4), D(4), D(4), None)], key=repr)
    columns = ["仓库", "货品编号", "可用库存", "库存数量", "库存金额", "最近入库时间"]
    got = stock_jobs.warehouse_stock_snapshot(spark, landed)
    assert rows(got, *columns) == want and got.columns[-1] == "updatetime" and "数据日期" not in got.columns
    export = label_columns(stock_jobs.stock_snapshot(spark, landed), labels(STOCK_CONTRACT))
    text = export.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in export.columns]).withColumn("备注", F.lit("dropped"))
    assert rows(stock_jobs.publish_warehouse_stock(PublishedTable(spark, scratch("typed")), text), *columns) == want


def test_stock_reports(spark, landed):
    value = rows(stock_jobs.stock_value_by_warehouse(spark, landed))
    assert value == sorted([("North", "01", 1, D("9.5"), D("11.005")), ("South", "", 1, D(7), D(4)), (None, None, 1, D(9), D(9))], key=repr)
    changes = {r.goods_no + r.warehouse_name[0]: (r.change, r.qty_before, r.qty_after, r.delta) for r in stock_jobs.stock_pull_changes(spark, landed).collect()}
    assert changes == {"aN": ("changed", D("7.5"), D("9.5"), D(2)), "bN": ("removed", D(2), None, D(-2)), "aS": ("removed", D(1), None, D(-1)), "cS": ("added", None, D(3), D(3))}
    cover = {r.goods_no: (r.available, r.sold_30d, r.days_of_cover) for r in stock_jobs.stock_days_of_cover(spark, landed).collect()}
    assert cover == {"a": (D(6), D(6), D(30)), "c": (D("2.5"), D(0), None), "d": (D(9), D(0), None), "z": (D(0), D(1), D(0))}
    assert rows(stock_jobs.unsold_stock(spark, landed), "goods_no", "warehouses", "stock_qty") == [("c", 1, D(3)), ("d", 0, D(9))]


def test_total_stock_and_newest_lots(spark, landed):
    total = {r.goods_no: (r.warehouses, r.stock_qty, r.stock_value, r.cost_price) for r in stock_jobs.total_stock_snapshot(spark, landed).collect()}
    assert total == {"a": (1, D(10), D("11.01"), D("1.16")), "c": (1, D(3), None, None), "d": (0, D(9), D(9), D(1))}
    lots = stock_jobs.batch_stock_snapshot(spark, landed)
    assert rows(lots, "批次", "库存数量", "总库存量", "剩余有效天数占比(%)", "到期日期", "生产日期", "条码") == [("new", D(2), D(4), D("33.34"), dt.date(2026, 9, 1), None, None)]


def test_masters(spark, landed):
    assert rows(stock_jobs.warehouse_list(spark, landed), "warehouse_code") == [("01",), ("02",), ("y",)]
    assert rows(stock_jobs.channel_snapshot(spark, landed), "channelCode", "channelName", "companyName", "gmtModified") == [(None, "n ", None, dt.datetime(2026, 7, 1))]


@pytest.mark.parametrize("job", [stock_jobs.stock_records_to_table, stock_jobs.union_batches])
def test_records_become_one_table_over_all_keys(spark, landed, job):
    table = job(spark, landed)
    assert set(table.columns) == {"request_id", "pos", "extra", *KEYS}
    text = lambda v: None if v is None else str(v)
    assert rows(table, "request_id", "pos", *KEYS, "extra") == sorted(
        ((day, i, *map(text, r), str(i) if i else None) for day, records in RECORDS.items() for i, r in enumerate(records)), key=repr)


def test_ensuring_a_table_never_changes_it(spark, scratch):
    schema = spark.createDataFrame([], "a int, b string").schema
    name, location = f"made_{scratch('x')[-12:]}", scratch("ensured")
    with pytest.raises(ValueError):
        ensure_table(spark, name, "t", location)
    assert not spark.catalog.databaseExists(name) and ensure_table(spark, name, "t", location, schema)
    spark.sql(f"INSERT INTO {name}.t VALUES (1, 'x')")
    assert not ensure_table(spark, name, "t", location, spark.createDataFrame([], "c int").schema) and not ensure_table(spark, name, "t", location)
    assert rows(spark.table(f"{name}.t")) == [(1, "x")] and spark.table(f"{name}.t").columns == ["a", "b"]


def test_nested_fields(spark):
    orders = spark.createDataFrame([("1", ["é", "b"], [("g", "2")]), ("2", [], []), ("3", None, None)], "no string, tags array<string>, goodsDetail array<struct<goodsNo: string, n: string>>")
    narrow = select_nested_fields(orders, ["no", "absent", "goodsDetail.goodsNo", "goodsDetail.gone"])
    assert rows(narrow) == [("1", None, [("g", None)]), ("2", None, []), ("3", None, None)]
    assert rows(nested_to_json(orders.drop("goodsDetail"))) == [("1", '["é","b"]'), ("2", None), ("3", None)]


def test_an_exported_file_comes_back_with_its_blank_keys_repaired(spark, landed, scratch):
    fact = order_jobs.trailing_fact(spark, landed)
    blank = fact.withColumn("sub_trade_id", F.when(F.col("trade_no") == "1", " ").otherwise(F.col("sub_trade_id")))
    for i, export in enumerate((blank, label_columns(blank, labels(ORDER_LINE_CONTRACT)))):  # by column name or by label
        write_csv(export, path := scratch(f"csv{i}"))
        result, repaired = order_jobs.reimport_order_lines(spark, path, root := scratch(f"back{i}"))
        back = PublishedTable(spark, root).read()
        assert repaired == 2 and result.rows == 4 and back.schema.fieldNames() == fact.schema.fieldNames()
        assert rows(back, "trade_no", "sub_trade_id") == [("1", "1_a_0"), ("1", "1_z_1"), ("2", "2a"), ("3", "3a")]
        assert rows(back.drop("sub_trade_id")) == rows(fact.drop("sub_trade_id"))
