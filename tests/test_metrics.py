from decimal import Decimal as D

from ordermill.operators.metrics import line_margin_metrics, resolve_line_fallbacks

# (after_fee, divided, total, qty, cost) -> (net, unit price, profit, rate), worked out by hand.
CASES = [
    (("90", "95", "100", "3", "60"), (D("90"), D("30.0000"), D("30"), D("0.333333"))),
    ((None, "95", "100", "2", "60"), (D("95"), D("47.5000"), D("35"), D("0.368421"))),
    (("", None, "100", "4", "120"), (D("100"), D("25.0000"), D("-20"), D("-0.200000"))),
    (("0", "95", "100", "1", "10"), (D("0"), D("0.0000"), D("-10"), None)),
    (("50", None, "50", "0", "20"), (D("50"), None, D("30"), D("0.600000"))),
    (("50", None, "50", "2", None), (D("50"), D("25.0000"), None, None)),
    (("0.01", None, None, "8", "0"), (D("0.01"), D("0.0013"), D("0.01"), D("1.000000"))),
    (("0.01", None, None, "1", "200"), (D("0.01"), D("0.0100"), D("-199.99"), None)),
]


def test_margin_edge_cases(spark):
    rows = [(i, None, None, None, None, *inp) for i, (inp, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, ls string, ho string, lw string, hw string, "
                                     "af string, dv string, tot string, qty string, cost string")
    res = resolve_line_fallbacks(df, line_source_no="ls", header_online_no="ho", line_warehouse="lw",
                                 header_warehouse="hw", after_fee="af", divided_total="dv", sell_total="tot")
    res = res.selectExpr("*", "try_cast(qty as decimal(18,4)) sales_qty", "try_cast(cost as decimal(18,4)) cost_amount")
    out = {r["i"]: r for r in line_margin_metrics(res).collect()}
    for i, (_, (net, price, profit, rate)) in enumerate(CASES):
        r = out[i]
        assert r["share_favourable_after_fee"] == net, i
        assert r["allocated_unit_price"] == price, i
        assert r["gross_profit_amount"] == profit, i
        assert r["gross_profit_rate"] == rate, i
