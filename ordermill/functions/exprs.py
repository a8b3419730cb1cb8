"""Scalar column expressions: missing-value tokens, strict parsing, exact decimals.

All helpers take a column name or a ``Column`` and return a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that an exported frame writes for a missing value: the empty
# string and pandas' spellings of NaN, None and NaT. Compared exactly, untrimmed.
MISSING_TOKENS = ("", "nan", "None", "NaT")

# Case- and accent-insensitive comparison, the collation of the published keys.
CI_AI = "UNICODE_CI_AI"

# The upstream's one time format, yyyy-MM-dd HH:mm:ss, as a full-match regex.
TS_FORMAT_REGEX = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

# A value with no character other than Unicode white space (tab, space, U+3000...).
_BLANK_REGEX = r"(?U)^\s*$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens; other text unchanged."""
    c = as_col(c)
    return F.when(~c.isin(*tokens), c)


def to_missing_empty(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The inverse view used on re-import: null and the tokens become ``''``."""
    c = as_col(c)
    return F.when(c.isNull() | c.isin(*tokens), F.lit("")).otherwise(c)


def blank_to_null(c: str | Column) -> Column:
    """Null for ``''`` only; every other value kept exactly."""
    c = as_col(c)
    return F.when(c != "", c)


def is_blank(c: str | Column) -> Column:
    """True for null or for text made only of Unicode white space."""
    c = as_col(c)
    return c.isNull() | c.rlike(_BLANK_REGEX)


def parse_timestamp(c: str | Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Anything else - blank, a bare date, an impossible date - is null. The text
    becomes wall-clock fields directly, so the result never depends on the session
    time zone (no daylight-saving gaps).
    """
    c = as_col(c)
    return F.when(c.rlike(TS_FORMAT_REGEX), c.try_cast("timestamp_ntz"))


def parse_date_any(c: str | Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "yyyy/MM/dd")) -> Column:
    """Parse a date written in any of ``formats``; null when none fits."""
    c = as_col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Decimal text (or a number) to ``decimal(p,s)``, rounding half away from zero.

    Missing tokens, unparsable text and overflowing values give null.
    """
    c = as_col(c)
    return null_tokens(c.cast("string")).try_cast(f"decimal({precision},{scale})")


def round_half_up(c: str | Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero to ``scale`` and fit it in ``decimal(precision, scale)``.

    Values that do not fit give null instead of raising.
    """
    return F.round(as_col(c), scale).try_cast(f"decimal({precision},{scale})")


def decimal_div(num: str | Column, den: str | Column, scale: int, precision: int) -> Column:
    """Exact decimal quotient rounded half away from zero; null for a zero or null divisor."""
    return round_half_up(F.try_divide(as_col(num), as_col(den)), scale, precision)


def ratio(num: str | Column, den: str | Column, scale: int, precision: int) -> Column:
    """Quotient of two amounts of at most four places, rounded once, half away from zero.

    A wide decimal leaves its quotient few places, which would round it before its time;
    so amounts that fit are narrowed first. Null for a zero or null divisor.
    """
    num, den = as_col(num), as_col(den)
    narrow = F.try_divide(num.try_cast("decimal(18,4)"), den.try_cast("decimal(18,4)"))
    return F.coalesce(round_half_up(narrow, scale, precision), decimal_div(num, den, scale, precision))


def sum_or_null(c: str | Column, precision: int = 28, scale: int = 4) -> Column:
    """Sum skipping nulls (null when every value is null), typed ``decimal(p,s)``."""
    return F.sum(as_col(c)).cast(f"decimal({precision},{scale})")


def ci_key(c: str | Column) -> Column:
    """The column under the case- and accent-insensitive key collation."""
    return F.collate(as_col(c), CI_AI)
