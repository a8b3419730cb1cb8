"""Cleaning: missing-value tokens, contract casts with error counts, rounding by
column class, soft-delete filtering and surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ordermill.functions import (
    as_col,
    is_blank,
    null_tokens,
    parse_date_any,
    parse_decimal,
    parse_timestamp,
    to_missing_empty,
)


def _q(name: str) -> str:
    return f"`{name}`"


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Before a write: the text ``''``, ``nan``, ``None`` and ``NaT`` become null, and
    NaN or infinite floats become null. No trimming, no case folding."""
    cols = set(columns) if columns is not None else set(df.columns)
    out = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        if f.name in cols and isinstance(f.dataType, StringType):
            c = null_tokens(c)
        elif f.name in cols and isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def blank_text_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """On re-import: in text columns, null and ``nan``/``None``/``NaT`` become ``''``."""
    cols = set(columns) if columns is not None else set(df.columns)
    return df.select(*[
        (to_missing_empty(F.col(_q(f.name))) if f.name in cols and isinstance(f.dataType, StringType)
         else F.col(_q(f.name))).alias(f.name)
        for f in df.schema.fields
    ])


def cast_value(c: str | Column, spark_type: str, clean: bool = False) -> Column:
    """Coerce text to a declared type: null for missing tokens or unparsable text.

    Timestamps follow ``yyyy-MM-dd HH:mm:ss``; decimals round half away from
    zero; integers accept integral decimal text such as ``12.0``. With
    ``clean`` the input has had its missing tokens nulled already.
    """
    c = as_col(c)
    t = spark_type.lower().replace(" ", "")
    text = c.cast("string") if clean else null_tokens(c.cast("string"))
    if t in ("timestamp_ntz", "timestamp", "datetime"):
        return parse_timestamp(text)
    if t == "date":
        return parse_date_any(text)
    if t.startswith("decimal"):
        p, s = t[t.index("(") + 1:-1].split(",")
        return text.try_cast(f"decimal({int(p)},{int(s)})")
    if t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        d = text.try_cast("decimal(38,6)")
        return F.when(d == F.floor(d), d).try_cast("bigint" if t in ("bigint", "long") else "int")
    if t == "boolean":
        return F.when(F.lower(text).isin("true", "1"), True).when(F.lower(text).isin("false", "0"), False)
    if t == "string":
        return text
    return text.try_cast(t)


def cast_to_contract(df: DataFrame, types: Mapping[str, str], *, strict: bool = False,
                     error_column: str | None = "cast_errors",
                     observation: Observation | None = None, clean: bool = False) -> DataFrame:
    """Cast the listed columns to their declared types.

    A value that is present but does not fit becomes null and counts as one
    error: per row in ``error_column`` and per column in ``observation`` (read
    it after an action). With ``strict`` such a value raises instead. Each
    typed value is computed once, in its own column, and then referenced.
    """
    names = list(types)
    typed = df.withColumns({f"_t_{n}": cast_value(F.col(_q(n)), t, clean) for n, t in types.items()})
    present = {n: F.coalesce(F.col(_q(n)).cast("string") != "", F.lit(False)) for n in names}
    flagged = typed.withColumns({f"_f_{n}": present[n] & F.col(f"_t_{n}").isNull() for n in names})
    if strict:
        flagged = flagged.withColumns({
            f"_t_{n}": F.when(F.col(f"_f_{n}"), F.raise_error(F.concat(
                F.lit(f"value does not fit {types[n]} in column {n}: "), F.col(_q(n)).cast("string"))))
            .otherwise(F.col(f"_t_{n}")) for n in names})
    if observation is not None:
        flagged = flagged.observe(observation, *[F.count_if(F.col(f"_f_{n}")).alias(n) for n in names])
    if error_column:
        total = F.lit(0)
        for n in names:
            total = total + F.col(f"_f_{n}").cast("int")
        flagged = flagged.withColumn(error_column, total)
    out = flagged.withColumns({n: F.col(f"_t_{n}") for n in names})
    return out.drop(*[f"_t_{n}" for n in names], *[f"_f_{n}" for n in names])


def round_by_column_class(df: DataFrame, quantities: Iterable[str] = (), percents: Iterable[str] = (),
                          dates: Iterable[str] = (), times: Iterable[str] = ()) -> DataFrame:
    """Round by column class: quantities to whole numbers (half to even),
    percentages and money to two places (half away from zero), dates and times
    parsed to ``date``/``timestamp_ntz``. Blank or unparsable text gives null."""
    out = {}
    for c in quantities:
        d = parse_decimal(F.col(_q(c)), 38, 10)
        out[c] = F.bround(d, 0).try_cast("decimal(18,0)")
    for c in percents:
        out[c] = parse_decimal(F.regexp_replace(F.col(_q(c)), "%$", ""), 18, 2)
    for c in dates:
        out[c] = parse_date_any(null_tokens(F.col(_q(c))))
    for c in times:
        out[c] = parse_timestamp(F.col(_q(c)))
    return df.withColumns(out)


def filter_soft_deleted(df: DataFrame, flag: str = "isDelete") -> DataFrame:
    """Drop rows whose delete flag is 1; a missing flag is kept."""
    return df.where(~F.col(_q(flag)).try_cast("bigint").eqNullSafe(1))


def fill_surrogate_key(df: DataFrame, id_col: str, order_col: str, goods_col: str, pos_col: str = "pos",
                       out: str = "sub_trade_id", repaired: str | None = "repaired") -> DataFrame:
    """Replace a missing or all-white-space line id with ``<order>_<goods>_<pos>``.

    ``goods`` is empty when missing. Non-blank ids are kept exactly (no trim).
    ``repaired`` flags the rows that got a surrogate.
    """
    blank = is_blank(F.col(_q(id_col)))
    surrogate = F.concat(F.col(_q(order_col)), F.lit("_"), F.coalesce(F.col(_q(goods_col)), F.lit("")),
                         F.lit("_"), F.col(_q(pos_col)).cast("string"))
    cols = {out: F.when(blank, surrogate).otherwise(F.col(_q(id_col)))}
    if repaired:
        cols[repaired] = blank
    return df.withColumns(cols)
