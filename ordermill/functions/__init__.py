"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage codegen on the JVM.
"""

from ordermill.functions.exprs import (
    CI_AI,
    MISSING_TOKENS,
    TS_FORMAT_REGEX,
    as_col,
    blank_to_null,
    ci_key,
    decimal_div,
    is_blank,
    null_tokens,
    parse_date_any,
    parse_decimal,
    parse_timestamp,
    ratio,
    round_half_up,
    sum_or_null,
    to_missing_empty,
)

__all__ = [
    "CI_AI",
    "MISSING_TOKENS",
    "TS_FORMAT_REGEX",
    "as_col",
    "blank_to_null",
    "ci_key",
    "decimal_div",
    "is_blank",
    "null_tokens",
    "parse_date_any",
    "parse_decimal",
    "parse_timestamp",
    "ratio",
    "round_half_up",
    "sum_or_null",
    "to_missing_empty",
]
