"""Replenishment forecast: daily quantity per goods item and warehouse for the
next days, from the order-line history.

The model is a seasonal average, computed entirely with aggregations: a day's
forecast is the mean quantity on that weekday over the last ``lookback`` days
(days without sales count as zero). Lines without a warehouse are a series too. Each series is one (goods, warehouse) pair; the work per series is a
few aggregate rows, and the horizon is generated with ``sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.timeranges import as_date
from ordermill.plans.order_jobs import AS_OF, order_history


def daily_demand(lines: DataFrame) -> DataFrame:
    """Quantity sold per (goods, warehouse, day); lines without goods or time are skipped."""
    return (lines.where(F.col("goods_no").isNotNull() & F.col("order_time").isNotNull())
            .groupBy("goods_no", F.col("display_warehouse_name").alias("warehouse_name"),
                     F.to_date("order_time").alias("day"))
            .agg(F.sum("sales_qty").cast("double").alias("qty")))


def seasonal_average_forecast(daily: DataFrame, as_of, horizon: int = 30, lookback: int = 28) -> DataFrame:
    """Forecast ``horizon`` days after ``as_of`` from the ``lookback`` days up to it."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=lookback - 1)
    hist = daily.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
    weeks = lookback / 7.0
    series = ["goods_no", "warehouse_name"]
    level = hist.groupBy(*series).agg((F.sum("qty") / lookback).alias("level"))
    dow = (hist.groupBy(*series, F.dayofweek("day").alias("dow"))
           .agg((F.sum("qty") / weeks).alias("dow_mean")))
    days = level.select(*series, "level", F.explode(F.sequence(
        F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon)))).alias("forecast_date"))
    days = days.withColumn("dow", F.dayofweek("forecast_date"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*series, "dow")]
    return days.alias("d").join(dow.alias("w"), same, "left").select(
        *[f"d.{c}" for c in series], "forecast_date", F.round(F.coalesce("dow_mean", F.lit(0.0)), 4).alias("forecast_qty"),
        F.round("level", 4).alias("daily_level"))


def sku_demand_forecast(spark: SparkSession, base_dir: str, as_of=AS_OF, horizon: int = 30) -> DataFrame:
    """Daily quantity forecast per goods item and shipping warehouse for the next
    ``horizon`` days after ``as_of``."""
    lines = order_history(spark, base_dir, "goods_no", "display_warehouse_name", "order_time", "sales_qty")
    return seasonal_average_forecast(daily_demand(lines), as_of, horizon)
