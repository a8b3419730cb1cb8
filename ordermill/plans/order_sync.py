"""What to fetch again from upstream, and what to send on downstream, after a nightly fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.contracts import ORDER_LINE_COLUMNS
from ordermill.functions import ci_key
from ordermill.operators.merge import distinct_keys, semi_by_keys
from ordermill.plans import orders as po
from ordermill.plans.order_jobs import feeds
from ordermill.sources.pages import accepted_order_records
from ordermill.sources.tables import read_table

LINE_KEY = ("trade_no", "sub_trade_id")


# -- lines that a copy of the order-line table lacks ----------------------------------

def line_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that turn the order lines ``before`` into ``after``.

    Lines match by key without case or accents; all other values compare exactly, and a
    changed ``data_date`` alone is no change. Each row has the values to write, or those
    to delete; ``changed_columns`` names what an update changes.
    """
    def side(lines: DataFrame, name: str) -> DataFrame:
        keys = [ci_key(k).alias(f"{name}_{k}") for k in LINE_KEY]
        return lines.select(*keys, F.struct(*ORDER_LINE_COLUMNS).alias(name))

    same_key = [F.col(f"old_{k}") == F.col(f"new_{k}") for k in LINE_KEY]
    both = side(before, "old").join(side(after, "new"), same_key, "full_outer")

    def differs(column: str) -> Column:
        old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
        return F.when(~old.eqNullSafe(new), F.lit(column))

    changed = F.array_compact(F.array(*[differs(c) for c in ORDER_LINE_COLUMNS if c != "data_date"]))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(F.size("changed") > 0, "update"))
    return (both.withColumn("changed", changed).withColumn("change", change).where(F.col("change").isNotNull())
            .select("change", F.when(F.col("change") == "update", F.col("changed")).alias("changed_columns"),
                    F.coalesce("new", "old").alias("line"))
            .select("change", "changed_columns", "line.*"))


def order_line_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines that a copy of the order-line history must insert, update or delete after the newest fetch.

    Only orders of that fetch can have changed, so only their records are compared.
    """
    orders, pages = feeds(spark, base_dir)
    fetched = accepted_order_records(orders.select("tradeNo", "page_id", "fetched_at"), pages)
    newest = fetched.select(F.max(F.to_date("fetched_at"))).first()[0]
    if newest is None:
        return line_changes(po.current_order_lines(orders, pages), po.current_order_lines(orders, pages))
    touched = fetched.where(F.to_date("fetched_at") == F.lit(newest)).select("tradeNo")
    records = semi_by_keys(orders, distinct_keys(touched, ["tradeNo"]), ["tradeNo"])
    return line_changes(po.current_order_lines(records, pages, before=newest), po.current_order_lines(records, pages))


# -- ranges of order time that are still to be read --------------------------------------

def call_windows(attempts: DataFrame) -> DataFrame:
    """The half-open windows asked for on each date, and whether every call for them was answered."""
    first = F.struct("started_at", "attempt_id")
    answered = F.coalesce((F.col("code") == 200) & (F.coalesce("sub_code", F.lit("")) == ""), F.lit(False))
    calls = attempts.groupBy("call_id").agg(
        F.min_by(F.struct("window_start", "window_end", F.to_date("started_at").alias("asked_on")), first).alias("call"),
        F.max(answered).alias("answered"))
    return calls.groupBy("call.asked_on", "call.window_start", "call.window_end").agg(F.min("answered").alias("answered"))


def _joined_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges that touch, with the same ``last_read_on``, as one; compared inside groups of ``within``."""
    group = Window.partitionBy(*within, "last_read_on").orderBy("range_start")
    starts = ~F.col("range_start").eqNullSafe(F.lag("range_end").over(group))
    return (ranges.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(group))
            .groupBy(*within, "last_read_on", "run")
            .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end")).drop("run"))


def refetch_ranges(attempts: DataFrame) -> DataFrame:
    """Longest ranges of order time not read completely on the last date they were asked for.

    ``last_read_on`` is the latest date on which the range was read, null if it never was.
    Windows are cut at midnights, so each day of order time is worked out by itself; only
    what is due of each day, already joined, meets that of other days.
    """
    windows = call_windows(attempts).where("window_start < window_end")
    last_moment = F.col("window_end") - F.expr("INTERVAL '0.000001' SECOND")
    midnight = F.col("day").cast("timestamp_ntz")
    daily = (windows
             .withColumn("day", F.explode(F.sequence(F.to_date("window_start"), F.to_date(last_moment))))
             .select("day", "asked_on", "answered", F.greatest("window_start", midnight).alias("start"),
                     F.least("window_end", F.date_add("day", 1).cast("timestamp_ntz")).alias("end")))
    # Between two neighbouring ends of windows, every moment was asked for by the same calls.
    cuts = daily.select("day", F.explode(F.array("start", "end")).alias("range_start")).distinct()
    spans = cuts.withColumn("range_end", F.lead("range_start").over(Window.partitionBy("day").orderBy("range_start")))
    asked = spans.join(daily, "day").where("start <= range_start AND range_end <= end")
    by_date = asked.groupBy("day", "range_start", "range_end", "asked_on").agg(F.min("answered").alias("read"))
    due = (by_date.groupBy("day", "range_start", "range_end")
           .agg(F.max_by("read", "asked_on").alias("read"), F.max(F.when(F.col("read"), F.col("asked_on"))).alias("last_read_on"))
           .where("NOT read"))
    return _joined_ranges(_joined_ranges(due, "day").drop("day")).select("range_start", "range_end", "last_read_on")


def order_refetch_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of order time that the nightly fetches have yet to read, so that only these are fetched again."""
    return refetch_ranges(read_table(spark, base_dir, "page_attempts"))
