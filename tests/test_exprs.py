from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.functions import is_blank, null_tokens, parse_decimal, parse_timestamp


def test_parse_timestamp_is_strict(spark):
    rows = [("2026-07-31 10:11:12",), ("2026-07-31",), ("",), (None,), ("bad",), ("2026-02-30 10:00:00",),
            ("2026-07-31 24:00:00",), (" 2026-07-31 10:11:12",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert str(got[0]) == "2026-07-31 10:11:12"
    assert got[1:] == [None] * 7


def test_null_tokens_exact_without_trim(spark):
    rows = [("nan",), ("None",), ("NaT",), ("",), (" ",), ("NaN",), ("x",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(null_tokens("s")).collect()]
    assert got == [None, None, None, None, " ", "NaN", "x", None]


def test_blank_is_unicode_whitespace(spark):
    rows = [("",), (" ",), ("\t",), ("　",), (" a ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(is_blank("s")).collect()]
    assert got == [True, True, True, True, False, True]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    rows = [("1.00005",), ("-1.00005",), ("12",), ("",), ("abc",), ("99999999999999999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_decimal("s")).collect()]
    assert got == [Decimal("1.0001"), Decimal("-1.0001"), Decimal("12.0000"), None, None, None]


def test_collated_grouping_merges_case_and_accents(spark):
    from ordermill.operators.merge import distinct_keys

    df = spark.createDataFrame([("T1",), ("t1",), ("TÍ",), ("ti",), (None,)], "k string")
    got = sorted(r[0] for r in distinct_keys(df, ["k"]).collect())
    assert got == ["T1", "TÍ"]
    assert df.select(F.count("*")).first()[0] == 5
