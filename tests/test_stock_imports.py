import datetime as dt
import random
import re

import pytest

from ordermill.contracts import STOCK_CONTRACT
from ordermill.operators.schema import infer_column_types
from ordermill.plans import stock_imports as si
from ordermill.sinks.publish import PublishedTable

SCHEMA = "file_id long, landed_at timestamp_ntz, cells array<struct<header: string, value: string>>"
MISSING = (None, "", "nan", "None", "NaT")


def is_time(v, form):
    try:
        return dt.datetime.strptime(v, form).strftime(form) == v
    except ValueError:
        return False


TIME, DAY = "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"
FITS = {
    "decimal": lambda v: re.fullmatch(r"-?\d+(\.\d+)?", v), "bigint": lambda v: re.fullmatch(r"-?\d+", v), "boolean": lambda v: v.lower() in ("true", "false"),
    "date": lambda v: is_time(v, DAY), "timestamp": lambda v: is_time(v, TIME), "string": lambda v: True}


def guess(name, values):
    if values and all(re.fullmatch(r"-?(0|[1-9]\d*)", v) for v in values):
        return "bigint"
    if values and all(re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", v) for v in values):
        return "decimal(18,6)"
    if values and all(is_time(v, TIME) for v in values):
        return "timestamp"
    if values and all(v.lower() in ("true", "false") for v in values):
        return "boolean"
    return "date" if "日期" in name or name.lower().endswith("date") else "string"


def fold(lines):
    """The table's columns after each day, one day after the other."""
    columns, rows = [(label, kind) for _, kind, label in STOCK_CONTRACT], []
    for day in sorted({at.date() for _, at, _ in lines}):
        places, values = {}, {}
        for file_id, at, cells in lines:
            if at.date() == day:
                for i, (name, value) in enumerate(cells):
                    places[name] = min(places.get(name, (file_id, i)), (file_id, i))
                    values.setdefault(name, []).extend([value] if value not in MISSING else [])
        known = {name for name, _ in columns}
        new = sorted((place, name) for name, place in places.items() if name and name not in known)
        columns += [(name, guess(name, values[name])) for _, name in new]
        for i, (name, kind) in enumerate(columns, 1):
            change = "kept" if name in known and (name in places or name == "数据日期") else "absent" if name in known else "added"
            misfits = 0 if name == "数据日期" else sum(not FITS[kind.split("(")[0]](v) for v in values.get(name, []))
            rows.append((day, name, i, kind, change, misfits))
    return columns, sorted(rows)


@pytest.fixture(scope="module")
def lines():
    """Made-up export lines whose extra columns come, go, move and change their kind."""
    rng = random.Random(8)
    kinds = [["7", "-3", "007", ""], ["1.5", "2", "nan"], ["true", "FALSE", None], ["2026-07-30", "2026-02-30", "x"], ["2026-07-30 10:00:00", "None"], ["note\n2", ' "q" ', "12"]]
    extra = ["货位", "盘点日期", "Load_Date", "毛重(kg)", "a`b", "c.d", "停用", "数据日期", ""]
    found = []
    for file_id in range(9):
        at = dt.datetime(2026, 7, 30 - file_id % 3, 9, file_id)
        headers = ["仓库", "货品编号", "库存数量", *rng.sample(extra, 4)]
        rng.shuffle(headers)
        kind = {h: rng.choice(kinds) for h in headers}
        found += [(file_id, at, [(h, rng.choice(kind[h])) for h in headers]) for _ in range(rng.randint(1, 4))]
    return found + found[:2]


def test_columns_change_as_in_a_fold_over_days(spark, lines):
    got = si.import_column_history(spark.createDataFrame(lines, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == fold(lines)[1]


def test_imports_end_with_the_columns_of_the_fold(spark, lines, scratch):
    exports, table = spark.createDataFrame(lines, SCHEMA), PublishedTable(spark, scratch("import"))
    days = sorted({at.date() for _, at, _ in lines})
    for day in days:
        si.import_day(table, exports, day)
    columns, _ = fold(lines)
    assert [(f.name, f.dataType.simpleString()) for f in table.schema().fields] == columns
    rows, last = table.read().collect(), [cells for _, at, cells in lines if at.date() == days[-1]]
    assert len(rows) == len(last) and {r["数据日期"] for r in rows} == {days[-1]}
    fitting = lambda name, kind: sorted(str(v) for cells in last for n, v in cells if n == name and v not in MISSING and FITS[kind](v))
    assert sorted(r["仓库"] for r in rows if r["仓库"] is not None) == fitting("仓库", "string")
    assert sum(r["库存数量"] is not None for r in rows) == len(fitting("库存数量", "decimal"))


def test_no_exports(spark):
    assert si.import_column_history(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gaps_between_sources(spark):
    table = lambda *rows: spark.createDataFrame(rows, "warehouse_name string, goods_no string, qty int").withColumn("qty", si.F.col("qty").cast("decimal(18,4)"))
    got = si.stock_gaps(table(("w", "a", 5), ("w", "b", 1), (None, "a", 9), ("w", "c", 2)), table(("w", "a", 5), ("w", "a", 5), ("w", "b", 1), ("w", "", 3)),
                        table(("w", "a", None), ("w", "b", 1), ("w", "d", 0)))
    text = lambda v: None if v is None else int(v)
    assert sorted((r.goods_no, text(r.api_qty), text(r.export_qty), text(r.lot_qty), int(r.gap)) for r in got.collect()) == [
        ("a", 5, 10, None, 10), ("c", 2, None, None, 2)]


def test_types_of_text_columns(spark):
    columns = {"whole": ["1", "-2", None], "code": ["01", "2", ""], "price": ["1.50", "2", ""], "at": ["2026-01-01 00:00:00", None, ""], "flag": ["TRUE", "false", ""],
               "due_date": ["", None, ""], "盘点日期": ["soon", "", ""], "huge": ["99999999999999999999", "1", ""], "other": ["x", "1", "2"]}
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{n}` string" for n in columns))
    got = {r.column_name: r.spark_type for r in infer_column_types(table).collect()}
    assert got == {"whole": "bigint", "code": "string", "price": "decimal(18,6)", "at": "timestamp", "flag": "boolean", "due_date": "date", "盘点日期": "date",
                   "huge": "decimal(18,6)", "other": "string"}
