"""Every report on made-up orders, compared with plain Python over the same lines."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.contracts import source_schema
from ordermill.plans import order_reports as reports
from ordermill.plans.order_jobs import order_history

LATE = dt.datetime(2026, 7, 9, 3)


def made_up_orders():
    """Records of 40 orders, some fetched again later with another state; nulls, blanks, ties and repeated rows included."""
    rng = random.Random(6)
    at = lambda: f"2026-0{rng.choice('67')}-{rng.randint(1, 8):02} {rng.randint(0, 23):02}:00:0{rng.randint(0, 9)}"
    amount = lambda *odd: rng.choice([f"{rng.randint(-40, 900) / 8}", "10", "0", *odd])
    records = []
    for n in range(40):
        lines = [{
            "subTradeId": rng.choice([f"{n}-{i}"] * 6 + ["", None, " "]), "goodsNo": rng.choice(["g1", "g1", "g2", "g3", "g4", None]), "goodsName": rng.choice(["x", "y", None]),
            "refundStatus": rng.choice(["退款成功", "无退款", None]), "isGift": rng.choice(["0", "0", "1", None]), "sellCount": amount(None), "actualSendCount": amount(""),
            "cost": amount(None, "nan"), "shareFavourableAfterFee": amount(None), "divideSellTotal": amount(None), "sellTotal": amount(None, "bad"),
            "inventoryWarehouseName": rng.choice(["W", None])} for i in range(rng.randint(0, 5))]
        record = {
            "tradeNo": f"T{n:02}", "tradeStatus": rng.choice([1030, 1050, None]), "tradeTime": at(), "payTime": rng.choice([at(), None, "soon"]), "consignTime": rng.choice([at(), ""]),
            "lastShipTime": rng.choice([at(), None]), "gmtModified": "2026-07-01 00:00:00", "shopCode": rng.choice(["s1", "s2", None]), "customerCode": rng.choice(["c1", "c2", "c3", None]),
            "warehouseName": rng.choice(["V", None]), "logisticName": rng.choice(["fast", None]), "grossProfit": amount(None), "isDelete": rng.choice([0, 0, 0, 1, None]),
            "goodsDetail": rng.choice([lines] * 9 + [None]), "page_id": 1, "fetched_at": dt.datetime(2026, 7, 8, 3)}
        records.append(record)
        if n % 3 == 0:
            records.append(record | {"page_id": 2, "fetched_at": LATE, "tradeStatus": rng.choice([record["tradeStatus"], 9090]), "isDelete": rng.choice([0, 1]),
                                     "gmtModified": rng.choice([record["gmtModified"], "2026-07-08 00:00:00"])})
        if n % 7 == 0:
            records.append(records[-1])
        if n % 10 == 0:  # on a page that was not accepted
            records.append(record | {"page_id": 3, "fetched_at": LATE, "tradeStatus": 1})
    return records


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('landed')}"

    def land(name, rows):
        schema = source_schema(name)
        whole = lambda row, fields: tuple(
            [whole(x, f.dataType.elementType) for x in row[f.name]] if f.name == "goodsDetail" and row.get(f.name) is not None else row.get(f.name) for f in fields)
        spark.createDataFrame([whole(r, schema) for r in rows], schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    land("trade_orders", made_up_orders())
    window = {"window_start": dt.datetime(2026, 7, 1), "window_end": dt.datetime(2026, 7, 8), "fetched_at": LATE, "msg": "m", "scroll_id": "", "next_scroll_id": "", "page_index": 0}
    land("order_pages", [window | {"page_id": p, "code": 200, "sub_code": s} for p, s in ((1, None), (2, ""), (3, "busy"), (4, None))])
    land("channels", [{"channelId": c, "channelCode": c, "channelName": c, "channelType": t, "isBlockup": 0} for c, t in (("s1", "shop"), ("s3", "live"))])
    return folder


@pytest.fixture(scope="module")
def lines(spark, landed):
    return order_history(spark, landed).collect()


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def over(a, b, places=6):
    return None if a is None or not b else (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def by(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(k(r) if callable(k) else r[k] for k in keys)].append(r)
    return groups.items()


def month(r):
    return r.order_time.strftime("%Y-%m")


def margins(rows):
    profit = total(r.gross_profit_amount for r in rows)
    with_profit = total(r.share_favourable_after_fee for r in rows if r.gross_profit_amount is not None)
    return (total(r.sales_qty for r in rows), total(r.share_favourable_after_fee for r in rows), total(r.cost_amount for r in rows), profit, over(profit, with_profit))


def orders(rows):
    return len({r.trade_no for r in rows})


NET, DONE = "share_favourable_after_fee", "退款成功"
net = lambda rows: total(r[NET] for r in rows)


def pairs(lines):
    found = Counter()
    for _, rows in by(lines, "trade_no"):
        found.update(combinations(sorted({r.goods_no for r in rows if r.goods_no and r.is_gift != "1"}), 2))
    return [(*pair, n) for pair, n in found.items() if n >= 2]


def top_goods(lines):
    sums = [(shop, goods, net(rows) or 0) for (shop, goods), rows in by([r for r in lines if r.goods_no], "shop_code", "goods_no")]
    return [(shop, i, goods, n) for (shop,), rows in by(sums, 0) for i, (_, goods, n) in enumerate(sorted(rows, key=lambda r: (-r[2], r[1]))[:2], 1)]


def quantile(values, share):
    values = sorted(values)
    return float(values[max(0, -(-len(values) * int(share * 10) // 10) - 1)])


def frequent(lines):
    counts = Counter(r.goods_no for r in lines if r.goods_no is not None)
    return [(g, float(n), n / counts.total()) for g, n in counts.items() if n >= 0.25 * counts.total()]


LINE_REPORTS = {
    "margin_by_shop_month": lambda ls: [(*k, orders(rs), len(rs), *margins(rs)) for k, rs in by(ls, "shop_code", month)],
    "margin_by_goods": lambda ls: [(*k, min((r.goods_name for r in rs if r.goods_name), default=None), orders(rs), *margins(rs)) for k, rs in by(ls, "goods_no")],
    "daily_sales_by_warehouse": lambda ls: [(*k, orders(rs), total(r.sales_qty for r in rs), net(rs)) for k, rs in by(ls, "display_warehouse_name", lambda r: r.order_time.date())],
    "net_sales_by_channel_type": lambda ls: [(*k, orders(rs), net(rs), total(r.gross_profit_amount for r in rs)) for k, rs in by(ls, lambda r: "shop" if r.shop_code == "s1" else None, month)],
    "refund_rate_by_goods": lambda ls: [(*k, len(rs), len(d := [r for r in rs if r.refund_status == DONE]), len(d) / len(rs), net(d) or 0) for k, rs in by([r for r in ls if r.goods_no], "goods_no")],
    "gift_cost_by_shop": lambda ls: [(*k, len(rs), total(r.sales_qty for r in rs), total(r.cost_amount for r in rs)) for k, rs in by([r for r in ls if r.is_gift == "1"], "shop_code")],
    "loss_making_lines": lambda ls: [tuple(r[c] for c in ("trade_no", "sub_trade_id", "goods_no", "shop_code", NET, "cost_amount", "gross_profit_amount", "gross_profit_rate"))
                                     for r in ls if r.gross_profit_amount is not None and r.gross_profit_amount < 0],
    "api_profit_gap": lambda ls: [(*k, api, own, api - own, sum(r.gross_profit_amount is None for r in rs)) for k, rs in by(ls, "trade_no")
                                  if (api := rs[0].api_gross_profit) is not None and (own := total(r.gross_profit_amount for r in rs)) is not None],
    "customer_order_summary": lambda ls: [(*k, orders(rs), len(rs), net(rs), min(r.order_time for r in rs), max(r.order_time for r in rs)) for k, rs in by(ls, "customer_code")],
    "top_goods_by_shop": top_goods,
    "goods_pairs_in_orders": pairs,
    "exclude_gifts": lambda ls: [(r.trade_no, r.sub_trade_id, r.is_gift) for r in ls if r.is_gift != "1"],
    "filter_refund_status": lambda ls: [(r.trade_no, r.sub_trade_id, r.refund_status, r[NET]) for r in ls if r.refund_status != DONE],
    "select_measure_basis": lambda ls: [(r.trade_no, r.sub_trade_id, r.actual_send_count, r.sales_amount, None if r.gross_profit_rate is None else f"{over(r.gross_profit_rate * 100, 1, 2)}%") for r in ls],
    "approx_distinct_buyers_by_shop_day": lambda ls: [(*k, float(len({r.customer_code for r in rs}))) for k, rs in by([r for r in ls if r.customer_code], "shop_code", lambda r: r.order_time.date())],
    "approx_unit_price_quantiles": lambda ls: [(*k, len(p := [r.allocated_unit_price for r in rs]), quantile(p, 0.5), quantile(p, 0.9))
                                               for k, rs in by([r for r in ls if r.goods_no and r.allocated_unit_price is not None], "goods_no")],
    "frequent_goods_sketch": frequent,
}


def plain(rows):
    """Rows in one order, with numbers that compare whatever their type."""
    value = lambda v: round(float(v), 6) if isinstance(v, (Decimal, float)) or isinstance(v, int) and not isinstance(v, bool) else v
    return sorted((tuple(map(value, r)) for r in rows), key=repr)


@pytest.mark.parametrize("name", LINE_REPORTS)
def test_report_on_order_lines(spark, landed, lines, name):
    options = {"top_goods_by_shop": {"top": 2}, "frequent_goods_sketch": {"share": 0.25}}.get(name, {})
    got = getattr(reports, name)(spark, landed, **options).collect()
    assert plain(got) == plain(LINE_REPORTS[name](lines)) and got


def test_lines_of_chosen_states(spark, landed, lines):
    kept = reports.filter_refund_status(spark, landed, mode="keep")
    assert plain(kept.collect()) == plain((r.trade_no, r.sub_trade_id, r.refund_status, r[NET]) for r in lines if r.refund_status == DONE)
    basis = reports.select_measure_basis(spark, landed, "ordered", "net").collect()
    assert plain(tuple(r)[:4] for r in basis) == plain((r.trade_no, r.sub_trade_id, r.sales_qty, r[NET]) for r in lines)
    statuses = spark.createDataFrame([(1030,), (1030,), (None,)], "status int")
    valid = reports.filter_valid_status(order_history(spark, landed, "trade_no", "sub_trade_id", "trade_status"), statuses)
    assert plain((r.trade_no, r.sub_trade_id) for r in valid.collect()) == plain((r.trade_no, r.sub_trade_id) for r in lines if r.trade_status == 1030)


@pytest.fixture(scope="module")
def versions():
    """Accepted records of each order, oldest first."""
    return {k: sorted(rs, key=lambda r: (r["fetched_at"], r["page_id"])) for (k,), rs in by([r for r in made_up_orders() if r["page_id"] != 3], "tradeNo")}


def time(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_fulfilment_latency(spark, landed, versions):
    live = [v[-1] for v in versions.values() if v[-1]["isDelete"] != 1]
    sent = [r | {"hours": (time(r["consignTime"]) - time(r["payTime"])).total_seconds() / 3600} for r in live if time(r["payTime"]) and time(r["consignTime"])]
    want = []
    for k, rs in by(sent, "warehouseName", "logisticName"):
        hours, late = [r["hours"] for r in rs], sum(bool(time(r["lastShipTime"]) and time(r["consignTime"]) > time(r["lastShipTime"])) for r in rs)
        want.append((*k, len(rs), sum(hours) / len(rs), max(hours), late, late / len(rs)))
    assert plain(reports.fulfilment_latency(spark, landed).collect()) == plain(want) and want


def test_changes_and_history_of_orders(spark, landed, versions):
    state = lambda r: (r["tradeStatus"], r["isDelete"])
    changed, history = [], []
    for no, rs in versions.items():
        first, last = rs[0], rs[-1]
        if any(first[c] != last[c] for c in ("tradeStatus", "isDelete", "gmtModified", "consignTime")):
            changed.append((no, len({r["fetched_at"] for r in rs}), first["fetched_at"], last["fetched_at"], first["tradeStatus"], last["tradeStatus"], first["isDelete"], last["isDelete"]))
        runs = [r for i, r in enumerate(rs) if not i or state(r) != state(rs[i - 1])]
        history += [(no, r["fetched_at"], after and after["fetched_at"], *state(r), after is None) for r, after in zip(runs, [*runs[1:], None])]
    assert plain(reports.late_order_changes(spark, landed).collect()) == plain(changed) and changed
    assert plain(reports.order_status_history(spark, landed).collect()) == plain(history)


def test_quality_of_raw_fields(spark, landed):
    records = made_up_orders()
    got = {r.field: tuple(r)[1:] for r in reports.feed_quality_report(spark, landed).collect()}
    profile = lambda values, bad=lambda v: False: (len(values), values.count(None), sum(v is not None and not str(v).strip() for v in values),
                                                   sum(v is not None and bool(str(v).strip()) and bad(v) for v in values))
    assert got["payTime"] == profile([r["payTime"] for r in records], lambda v: time(v) is None)
    assert got["isDelete"] == profile([r["isDelete"] for r in records])
    goods = [g for r in records for g in r["goodsDetail"] or []]
    assert got["goodsDetail.subTradeId"] == profile([g["subTradeId"] for g in goods])
    assert got["goodsDetail.cost"] == profile([g["cost"] for g in goods], lambda v: v == "nan")


def test_pages_and_their_records(spark, landed):
    counts = Counter(r["page_id"] for r in made_up_orders())
    got = reports.unwrap_order_pages(spark, landed).collect()
    assert plain(got) == plain([(1, True, None, counts[1]), (2, True, None, counts[2]), (3, False, "200:busy:m", counts[3]), (4, True, None, 0)])


def test_chains_of_pages(spark):
    day, start = dt.datetime(2026, 7, 9), [dt.datetime(2026, 7, i) for i in range(1, 7)]
    page = lambda w, i, cursor, after, code=200: (start[w], start[w], i, cursor, after, code, "", day)
    rows = [page(0, 0, "", "a"), page(0, 1, "a", "b", 500), page(0, 1, "a", "b"), page(0, 2, "b", ""),  # whole, one page retried
            page(1, 0, "", "a"), page(1, 2, "b", ""), page(2, 0, "", "a"), page(2, 1, "x", ""),  # a gap; a wrong cursor
            page(3, 0, "", "a"), page(4, 0, "", ""), page(4, 0, "", ""), page(5, 0, "", "", 500)]  # unfinished; read twice; never read
    pages = spark.createDataFrame(rows, "window_start timestamp_ntz, window_end timestamp_ntz, page_index int, scroll_id string, next_scroll_id string, code int, sub_code string, fetched_at timestamp_ntz")
    got = {r.window_start.day: (r.pages, r.failed_attempts, r.complete) for r in reports.chain_op(pages).collect()}
    assert got == {1: (3, 1, True), 2: (2, 0, False), 3: (2, 0, False), 4: (1, 0, False), 5: (2, 0, False)}


def test_pairs_of_baskets_larger_than_a_chunk(spark):
    baskets = {"a": range(11), "b": range(3, 10), "c": range(4), "d": [7]}
    items = spark.createDataFrame([(b, f"g{i:02}") for b, found in baskets.items() for i in found], "basket string, item string")
    want = Counter(pair for found in baskets.values() for pair in combinations([f"g{i:02}" for i in found], 2))
    for chunk in (1, 3, 4, 100):
        got = reports.pairs_in_baskets(items, "basket", "item", chunk).collect()
        assert {(a, b): n for a, b, n in got} == want and len(got) == len(want)
