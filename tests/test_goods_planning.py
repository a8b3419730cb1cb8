import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.operators.merge import union_batches
from ordermill.plans.goods_planning import GOODS_ATTRIBUTES, barcode_conflicts, cost_bases, even_cover, merge_mentions, unsold_at_expiry
from ordermill.plans.order_reports import page_calls, retention_cohorts, window_retries


def test_lots_sell_first_expired_first(spark):
    rng, today = random.Random(3), dt.date(2026, 8, 1)
    lots = [(f"w{i % 3}", f"g{i % 5}", str(i), today + dt.timedelta(rng.randrange(-20, 300)), rng.randrange(1, 400)) for i in range(60)]
    sales = {f"g{i}": rng.randrange(0, 900) for i in range(4)}  # g4 has none
    want, sold = {}, {}
    for w, g, lot, day, qty in sorted(lots, key=lambda x: (x[1], x[3], x[0], x[2])):
        demand = max(0, sales.get(g, 0) * (day - today).days // 90)
        want[lot] = min(qty, max(0, demand - sold.get(g, 0)))
        sold[g] = sold.get(g, 0) + want[lot]
    got = unsold_at_expiry(
        spark.createDataFrame(lots, "warehouse_name string, goods_no string, lot_no string, expires_on date, stock_qty long"),
        spark.createDataFrame(list(sales.items()), "goods_no string, sales_90d long"), today).collect()
    assert {r.lot_no: r.expected_sold for r in got} == want
    assert all(r.expected_sold + r.expected_left == r.stock_qty for r in got)


def test_shortages_are_filled_from_the_largest_surplus(spark):
    rng = random.Random(4)
    stock = [(f"g{g}", f"w{w}", rng.randrange(0, 60), rng.choice([0, 0, 3, 7, 20])) for g in range(12) for w in range(6)]
    want = {}
    for g in {s[0] for s in stock}:
        rows = [s[1:] for s in stock if s[0] == g]
        available, sales = sum(r[1] for r in rows), sum(r[2] for r in rows)
        over = {w: a - available * s // sales for w, a, s in rows} if sales else {}
        giving = sorted(([w, x] for w, x in over.items() if x > 0), key=lambda y: (-y[1], y[0]))
        for w, x in sorted(((w, -x) for w, x in over.items() if x < 0), key=lambda y: (-y[1], y[0])):
            for source in giving:
                if moved := min(x, source[1]):
                    want[g, source[0], w] = moved
                    source[1] -= moved
                    x -= moved
    table = spark.createDataFrame(stock, "goods_no string, warehouse_name string, available long, sales long")
    assert {tuple(r)[:3]: r.quantity for r in even_cover(table).collect()} == want


def test_goods_take_each_attribute_from_its_latest_mention(spark):
    early, late = dt.datetime(2026, 7, 1), dt.datetime(2026, 8, 1)
    rows = [("g", early, "orders", "old", "1", "x"), ("g", late, "stock", "new", None, None), ("g", late, "lots", "newer", "2", None),
            ("h", early, "lots", None, "3", None)]
    mentions = spark.createDataFrame(rows * 2, "goods_no string, seen_at timestamp_ntz, feed string, goods_name string, barcode string, category string")
    mentions = mentions.withColumns({a: F.lit(None).cast("string") for a in GOODS_ATTRIBUTES if a not in mentions.columns})
    got = {r.goods_no: r for r in merge_mentions(mentions).collect()}
    g = got["g"]
    assert (g.goods_name, g.barcode, g.category, g.spec_name, g.barcodes) == ("new", "2", "x", None, 2)
    assert (g.first_seen, g.last_seen, g.in_orders, got["h"].in_orders, got["h"].in_lots) == (early, late, True, False, True)
    assert sorted(r.barcode for r in barcode_conflicts(mentions).collect()) == ["1", "2"]


def test_calls_count_failures_before_the_first_success(spark):
    def at(seconds):
        return dt.datetime(2026, 8, 2) + dt.timedelta(seconds=seconds)

    rows = [(1, 1, at(0), at(1), 429, None), (2, 1, at(4), at(64), None, None), (3, 1, at(70.5), at(71), 200, ""), (4, 1, at(80), at(81), 500, None),
            (5, 2, at(0), at(1), 200, None), (6, 3, at(0), at(1), 200, "busy"), (7, 3, at(4), at(9), 500, None)]
    attempts = spark.createDataFrame(rows, "attempt_id long, call_id long, started_at timestamp_ntz, ended_at timestamp_ntz, code int, sub_code string")
    calls = page_calls(attempts.withColumns({"window_start": F.lit("a"), "window_end": F.lit("b"), "page_index": F.lit(0)}))
    got = {r.call_id: tuple(r)[4:] for r in calls.collect()}
    assert got == {1: (True, 2, 1, 1, 70.5), 2: (True, 0, 0, 0, 0.0), 3: (False, 2, 0, 0, 9.0)}
    total = window_retries(calls).first()
    assert (total.calls, total.failed_attempts, total.lost_seconds, total.partly_unread) == (3, 4, 79.5, True)


def test_cohorts_follow_customers_from_their_first_week(spark):
    rows = [("a", "2026-07-05 23:00:00", "1", 5), ("a", "2026-07-06 00:00:00", "2", None), ("a", "2026-07-06 00:00:00", "2", 3),
            ("b", "2026-06-29 10:00:00", "3", None), (None, "2026-06-29 10:00:00", "4", 1), ("b", None, "5", 1)]
    lines = spark.createDataFrame(rows, "customer_code string, t string, trade_no string, share_favourable_after_fee int")
    got = retention_cohorts(lines.withColumn("order_time", F.col("t").cast("timestamp_ntz"))).orderBy("week_no").collect()
    monday = dt.date(2026, 6, 29)
    assert [tuple(r) for r in got] == [(monday, 0, 2, 2, 2, Decimal(5), 1.0), (monday, 1, 2, 1, 1, Decimal(3), 0.5)]


def test_union_aligns_columns_by_name(spark):
    a, b = spark.createDataFrame([(1, "x")], "i int, k string"), spark.createDataFrame([("y", 2), ("y", 2)], "m string, i int")
    assert sorted(map(tuple, union_batches([a, b]).collect())) == [(1, "x", None), (2, None, "y"), (2, None, "y")]


def test_profit_at_both_costs(spark):
    money = "goods_no string, sales_qty decimal(18,4), share_favourable_after_fee decimal(18,4), cost_amount decimal(18,4)"
    number = lambda *values: tuple(None if v is None else Decimal(v) for v in values)
    lines = spark.createDataFrame([("a", *number(2, 10, 4)), ("a", *number(1, 5, None)), ("a", *number(1, "2.5", 3)), ("b", *number(None, 1, 1)), ("c", *number(3, 9, 1)), (None, *number(1, 1, 1))], money)
    stock = spark.createDataFrame([("a", *number(3, 10)), ("a", *number(3, None)), ("a", *number(0, 0)), ("c", *number(0, 5)), ("d", *number(1, 1)), (None, *number(1, 1))],
                                  "goods_no string, stock_qty decimal(18,4), stock_value decimal(18,4)")
    assert sorted(map(tuple, cost_bases(lines, stock).collect())) == [
        ("a", 3, 1, *number(3, "12.5", "3.3333", "5.5", "2.5001")), ("b", 1, 0, None, None, None, None, None), ("c", 1, 0, *number(3, 9, None, 8, None))]
