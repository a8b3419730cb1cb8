import datetime as dt
import random

from pyspark.sql import functions as F

from ordermill.contracts import ORDER_LINE_COLUMNS, source_schema
from ordermill.plans import order_sync, orders
from ordermill.plans.order_jobs import feeds

KEY = ("trade_no", "sub_trade_id")


def test_changes_turn_the_table_before_the_last_batch_into_the_one_after_it(spark, tiny):
    records, pages = feeds(spark, tiny)
    newest = orders.batch_records(records, pages).agg(F.max("batch_date")).first()[0]

    def table(before=None):
        rows = orders.current_order_lines(records, pages, before=before).collect()
        return {tuple(r[k].lower() for k in KEY): {c: r[c] for c in ORDER_LINE_COLUMNS if c != "data_date"} for r in rows}

    before, after = table(newest), table()
    changes = order_sync.order_line_changes(spark, tiny).collect()
    assert {r.change for r in changes} >= {"insert", "update"}
    for r in changes:
        key = tuple(r[k].lower() for k in KEY)
        row = {c: r[c] for c in before[next(iter(before))]}
        old = before.pop(key, None)
        assert (old is None) == (r.change == "insert")
        if r.change == "delete":
            assert row == old and r.changed_columns is None
            continue
        assert r.changed_columns == (None if old is None else [c for c in row if row[c] != old[c]]) and r.changed_columns != []
        before[key] = row
    assert before == after


def test_kinds_of_line_changes(spark):
    def lines(*rows):
        columns = ("trade_no", "sub_trade_id", "goods_no", "data_date")
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).select(
            *[F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in ORDER_LINE_COLUMNS])

    before = lines(("A", "1", "g", "1"), ("A", "2", "g", "1"), ("A", "3", None, "1"), ("A", "4", "g", "1"))
    after = lines(("A", "1", "g", "2"), ("a", "2", "g", "2"), ("A", "3", "G", "2"), ("A", "5", "g", "2"))
    got = {(r.change, r.trade_no, r.sub_trade_id): r.changed_columns for r in order_sync.line_changes(before, after).collect()}
    assert got == {("update", "a", "2"): ["trade_no"], ("update", "A", "3"): ["goods_no"], ("delete", "A", "4"): None, ("insert", "A", "5"): None}
    assert order_sync.line_changes(after, after).isEmpty()


def test_ranges_to_fetch_again_match_a_count_by_the_hour(spark):
    rng, first = random.Random(4), dt.datetime(2026, 7, 1)
    hour = dt.timedelta(hours=1)
    rows, calls = [], []
    for call in range(60):
        start = rng.randrange(0, 200)
        end = start + rng.choice([0, 5, 24, 48, 90])
        night = rng.randrange(5)
        codes = [(rng.choice([200, 429, None]), rng.choice(["", None, "busy"])) for _ in range(rng.randint(1, 3))]
        calls.append((night, start, end, any(c == 200 and not s for c, s in codes)))
        for n, (code, sub) in enumerate(codes):  # later attempts may run into the next day
            began = dt.datetime(2026, 8, 1 + night + (n > 0), 2)
            rows.append((call * 10 + n, call, first + start * hour, first + end * hour, 0, "", began, began, code, sub, "m"))
    want, open_range = [], None
    for h in range(300):
        reads = {}
        for night, start, end, answered in calls:
            if start <= h < end:
                reads[night] = reads.get(night, True) and answered
        due = bool(reads) and not reads[max(reads)]
        last = max((n for n, read in reads.items() if read), default=None)
        if due and open_range and open_range[1] == h and open_range[2] == last:
            open_range[1] = h + 1
        elif due:
            open_range = [h, h + 1, last]
            want.append(open_range)
    want = [(first + a * hour, first + b * hour, None if n is None else dt.date(2026, 8, 1 + n)) for a, b, n in want]
    attempts = spark.createDataFrame(rows, source_schema("page_attempts"))
    assert sorted(map(tuple, order_sync.refetch_ranges(attempts).collect())) == want and len(want) > 5
    assert order_sync.refetch_ranges(attempts.withColumns({"code": F.lit(200), "sub_code": F.lit("")})).isEmpty()
