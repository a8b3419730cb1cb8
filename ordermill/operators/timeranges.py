"""Time ranges: split fetch ranges into windows, trailing-days and month-to-date
filters, and halving of export windows that reach a row cap.

All times are zone-less (``timestamp_ntz``); arithmetic is in whole seconds
from the epoch, so no session time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import as_col

_EPOCH = "1970-01-01 00:00:00"


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds between two zone-less times, whatever the session's time zone."""
    return (as_col(end) - as_col(start)).cast("interval second").cast("bigint")


def epoch_seconds(ts: str | Column) -> Column:
    return seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def from_epoch_seconds(seconds: str | Column) -> Column:
    return F.timestamp_add("SECOND", as_col(seconds), F.lit(_EPOCH).cast("timestamp_ntz"))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def split_time_range(ranges: DataFrame, start: str = "range_start", end: str = "range_end",
                     max_days: float = 7) -> DataFrame:
    """Cut each ``[start, end)`` range into consecutive windows of at most ``max_days``.

    Windows start at the range start and step by ``max_days``; the last is
    clipped to the range end. A range shorter than a step, even of zero
    length, is one window; a range of exactly k steps gives k windows.
    Adds ``n`` (0-based), ``window_start`` and ``window_end``.
    """
    step = int(round(max_days * 86400))
    s, e = epoch_seconds(start), epoch_seconds(end)
    count = F.greatest(F.lit(1), F.ceil((e - s) / F.lit(step)).cast("int"))
    return (ranges
            .withColumn("n", F.explode(F.sequence(F.lit(0), count - 1)))
            .withColumn("window_start", from_epoch_seconds(s + F.col("n") * step))
            .withColumn("window_end", from_epoch_seconds(F.least(s + (F.col("n") + 1) * step, e))))


def trailing_days_bounds(as_of, days: int = 30) -> tuple[Column, Column]:
    """``[as_of - days 00:00, as_of + 1 day 00:00)``: ``days + 1`` calendar days."""
    d = as_date(as_of)
    return ntz(d - dt.timedelta(days=days)), ntz(d + dt.timedelta(days=1))


def month_to_date_bounds(as_of) -> tuple[Column, Column]:
    """``[first of as_of's month 00:00, as_of + 1 day 00:00)``."""
    d = as_date(as_of)
    return ntz(d.replace(day=1)), ntz(d + dt.timedelta(days=1))


def filter_between(df: DataFrame, ts: str | Column, bounds: tuple[Column, Column]) -> DataFrame:
    """Rows whose time lies in the half-open bounds; null times are dropped."""
    c = as_col(ts)
    return df.where((c >= bounds[0]) & (c < bounds[1]))


def filter_trailing_days(df: DataFrame, ts: str | Column, as_of, days: int = 30) -> DataFrame:
    return filter_between(df, ts, trailing_days_bounds(as_of, days))


def filter_month_to_date(df: DataFrame, ts: str | Column, as_of) -> DataFrame:
    return filter_between(df, ts, month_to_date_bounds(as_of))


def split_windows_by_row_cap(times: DataFrame, ts: str, range_start, range_end, *,
                             base_days: float = 7, max_rows: int, min_length_seconds: int = 3600) -> DataFrame:
    """Split export windows whose row count reaches ``max_rows`` by repeated halving.

    Base windows of ``base_days`` tile ``[range_start, range_end)`` (the last
    clipped). A window with ``rows >= max_rows`` and length at least twice the
    minimum is replaced by its two halves, the first half's length floored to
    whole seconds; this repeats until nothing splits. Returns every final
    window with its row count, empty windows included.

    Every row is assigned its window at each halving depth in one pass and the
    counts are rolled up with one aggregation; a window is final when its
    parent split and it does not. The depth is bounded by the parameters
    (``log2(base / min_length)``), not by the data.
    """
    step = int(round(base_days * 86400))
    r0 = int((dt.datetime.fromisoformat(str(range_start)) - dt.datetime(1970, 1, 1)).total_seconds())
    r1 = int((dt.datetime.fromisoformat(str(range_end)) - dt.datetime(1970, 1, 1)).total_seconds())
    depth, length = 0, step
    while length >= 2 * min_length_seconds:
        length = (length + 1) // 2
        depth += 1

    t = epoch_seconds(ts)
    rows = times.select(t.alias("t")).where((F.col("t") >= r0) & (F.col("t") < r1))
    base_n = F.floor((F.col("t") - r0) / step)
    s0 = (F.lit(r0) + base_n * step).cast("bigint")
    e0 = F.least(s0 + step, F.lit(r1)).cast("bigint")
    first = F.struct(F.lit(0).alias("level"), s0.alias("ws"), e0.alias("we"))

    def halve(acc, level):
        last = F.element_at(acc, -1)
        ws, we = last.getField("ws"), last.getField("we")
        mid = ws + F.floor((we - ws) / 2).cast("bigint")
        left = F.col("t") < mid
        nxt = F.struct(level.alias("level"), F.when(left, ws).otherwise(mid).alias("ws"),
                       F.when(left, mid).otherwise(we).alias("we"))
        return F.concat(acc, F.array(nxt))

    levels = (F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.array(first), halve)
              if depth > 0 else F.array(first))
    counts = (rows.select(F.explode(levels).alias("w"))
              .groupBy("w.level", "w.ws", "w.we").agg(F.count(F.lit(1)).alias("rows")))

    spark = times.sparkSession
    n_base = max(1, -(-(r1 - r0) // step))
    base = (spark.range(n_base).select(
        F.lit(0).alias("level"),
        (F.lit(r0) + F.col("id") * step).cast("bigint").alias("ws"),
        F.least(F.lit(r0) + (F.col("id") + 1) * step, F.lit(r1)).cast("bigint").alias("we")))
    splits = (counts.where((F.col("rows") >= max_rows) & ((F.col("we") - F.col("ws")) >= 2 * min_length_seconds)
                           & (F.col("level") < depth))
              .select("level", "ws", "we"))
    children = splits.select(
        F.explode(F.array(
            F.struct((F.col("level") + 1).alias("level"), F.col("ws"),
                     (F.col("ws") + F.floor((F.col("we") - F.col("ws")) / 2)).cast("bigint").alias("we")),
            F.struct((F.col("level") + 1).alias("level"),
                     (F.col("ws") + F.floor((F.col("we") - F.col("ws")) / 2)).cast("bigint").alias("ws"),
                     F.col("we")),
        )).alias("c")).select("c.level", "c.ws", "c.we")
    reached = base.unionByName(children)
    final = (reached.join(splits, ["level", "ws", "we"], "left_anti")
             .join(counts, ["level", "ws", "we"], "left")
             .select(from_epoch_seconds("ws").alias("window_start"),
                     from_epoch_seconds("we").alias("window_end"),
                     F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    return final
