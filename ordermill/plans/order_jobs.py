"""Runnable order jobs: each takes a session and the folder of landed tables.

Run parameters (run date, windows) are keyword arguments whose defaults are
the dates of the landed feed snapshot. Jobs that publish write under the
session's checkpoint folder and return the published rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.contracts import LINE_PREFIX, ORDER_LINE_COLUMNS, ORDER_LINE_CONTRACT, labels, types
from ordermill.functions import null_tokens, parse_decimal, parse_timestamp
from ordermill.operators.clean import fill_surrogate_key as surrogate_key_op
from ordermill.operators.clean import filter_soft_deleted as soft_delete_op
from ordermill.operators.merge import delete_by_keys as delete_by_keys_op
from ordermill.operators.merge import distinct_keys as distinct_keys_op
from ordermill.operators.merge import latest_per_key
from ordermill.operators.metrics import line_margin_metrics as margin_op
from ordermill.operators.metrics import resolve_line_fallbacks as fallbacks_op
from ordermill.operators.reshape import flatten_order_lines, nested_to_json as nested_to_json_op
from ordermill.operators.reshape import select_nested_fields as select_nested_op
from ordermill.operators.timeranges import as_date, filter_trailing_days as trailing_op, ntz
from ordermill.plans import orders as po
from ordermill.session import work_dir
from ordermill.sinks.keyed import publish_replace_by_keys, publish_replace_time_window, publish_upsert
from ordermill.sinks.publish import PublishedTable
from ordermill.sources.pages import accepted_order_records, order_page_accepted
from ordermill.sources.tables import read_table

# Run date of the trailing-window fact in the landed snapshot.
AS_OF = "2026-07-31"
# Fetch date of the newest batch in the landed snapshot.
LAST_BATCH = "2026-08-01"


def feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "trade_orders"), read_table(spark, base_dir, "order_pages")


def order_history(spark: SparkSession, base_dir: str, *columns: str, before=None, working: bool = False) -> DataFrame:
    """The all-time order-line fact (one pass over the feed), or just some ``columns`` of it.

    A report that names its columns reads only the feed fields behind them.
    """
    schema = po.feed_schema_for(columns) if columns else None
    return po.current_order_lines(read_table(spark, base_dir, "trade_orders", schema), read_table(spark, base_dir, "order_pages"),
                                  before=before, working=working, columns=columns)


def trailing_fact(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """The trailing 31-day order-line fact, unpublished."""
    orders, pages = feeds(spark, base_dir)
    return po.sales_order_lines(orders, pages, as_of)


# -- the flagship and its history --------------------------------------------

def sales_order_detail(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Landed nested orders -> the 54-column order-line fact for the trailing 31
    days, exported as CSV and published whole by snapshot swap."""
    orders, pages = feeds(spark, base_dir)
    res = po.publish_sales_order_detail(spark, orders, pages, as_of, work_dir(spark, "sales_order_detail"),
                                        work_dir(spark, "sales_order_detail_csv"))
    return res.table


def sales_order_detail_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time order-line fact kept by replacing each fetch batch's orders."""
    orders, pages = feeds(spark, base_dir)
    res = po.publish_order_history(spark, orders, pages, work_dir(spark, "order_history"),
                                   work_dir(spark, "order_history_stage"))
    return res.table.select("trade_no", "sub_trade_id", "goods_no", "trade_status", "order_time",
                            "share_favourable_after_fee", "cost_amount", "gross_profit_amount",
                            "gross_profit_rate", "data_date")


# -- line-level operators over the whole feed --------------------------------

def _flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_order_lines(read_table(spark, base_dir, "trade_orders"))


def fill_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flattened line with its line id, or a surrogate when the id is blank."""
    lines = _flat(spark, base_dir)
    keyed = surrogate_key_op(lines, LINE_PREFIX + "subTradeId", "tradeNo", LINE_PREFIX + "goodsNo", "pos")
    return keyed.select("tradeNo", "page_id", "pos", "sub_trade_id", "repaired")


def resolve_line_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _flat(spark, base_dir)
    out = fallbacks_op(lines, line_source_no=LINE_PREFIX + "sourceTradeNo", header_online_no="onlineTradeNo",
                       line_warehouse=LINE_PREFIX + "inventoryWarehouseName", header_warehouse="warehouseName",
                       after_fee=LINE_PREFIX + "shareFavourableAfterFee",
                       divided_total=LINE_PREFIX + "divideSellTotal", sell_total=LINE_PREFIX + "sellTotal")
    return out.select("tradeNo", "page_id", "pos", "online_order_no", "display_warehouse_name",
                      "share_favourable_after_fee")


def line_margin_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _flat(spark, base_dir)
    out = fallbacks_op(lines, line_source_no=LINE_PREFIX + "sourceTradeNo", header_online_no="onlineTradeNo",
                       line_warehouse=LINE_PREFIX + "inventoryWarehouseName", header_warehouse="warehouseName",
                       after_fee=LINE_PREFIX + "shareFavourableAfterFee",
                       divided_total=LINE_PREFIX + "divideSellTotal", sell_total=LINE_PREFIX + "sellTotal")
    out = out.withColumns({"sales_qty": parse_decimal(LINE_PREFIX + "sellCount"),
                           "cost_amount": parse_decimal(LINE_PREFIX + "cost")})
    return margin_op(out).select("tradeNo", "page_id", "pos", "allocated_unit_price", "gross_profit_amount",
                                 "gross_profit_rate")


def conform_order_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    conformed = po.conform_order_columns(_flat(spark, base_dir))
    return conformed.select("trade_no", "sub_trade_id", "goods_no", "shop_code", "order_time", "after_fee_raw",
                            "line_source_trade_no", "is_delete", "brand_id")


def filter_soft_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = read_table(spark, base_dir, "trade_orders")
    return soft_delete_op(orders, "isDelete").select("tradeNo", "page_id", F.col("isDelete").alias("is_delete"))


def filter_trailing_days(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    orders = read_table(spark, base_dir, "trade_orders").withColumn("order_time", parse_timestamp("tradeTime"))
    return trailing_op(orders, "order_time", as_of).select("tradeNo", "page_id", "order_time")


def nested_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = read_table(spark, base_dir, "trade_orders").select("tradeNo", "page_id", "customerTags")
    return nested_to_json_op(orders, ["customerTags"]).withColumnRenamed("customerTags_json", "customer_tags_json")


# Fields requested from the order feed in the narrow-read example.
NESTED_FIELDS = ("tradeNo", "tradeTime", "shopCode", "goodsDetail.goodsNo", "goodsDetail.sellCount",
                 "goodsDetail.cost")


def select_nested_fields(spark: SparkSession, base_dir: str, fields=NESTED_FIELDS) -> DataFrame:
    return select_nested_op(read_table(spark, base_dir, "trade_orders"), fields)


# -- keys and merges -----------------------------------------------------------

def _batch_records(spark: SparkSession, base_dir: str, day=LAST_BATCH) -> DataFrame:
    orders, pages = feeds(spark, base_dir)
    return accepted_order_records(orders, pages).where(F.to_date("fetched_at") == F.lit(as_date(day)))


def distinct_keys(spark: SparkSession, base_dir: str, day=LAST_BATCH) -> DataFrame:
    """Distinct order keys of one fetch batch, compared without case or accents."""
    recs = _batch_records(spark, base_dir, day).select(F.col("tradeNo").alias("trade_no"))
    return distinct_keys_op(recs, ["trade_no"])


def dedupe_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per (order, line id) over accepted records: latest fetch wins."""
    orders, pages = feeds(spark, base_dir)
    lines = flatten_order_lines(accepted_order_records(orders, pages))
    keyed = surrogate_key_op(lines, LINE_PREFIX + "subTradeId", "tradeNo", LINE_PREFIX + "goodsNo", "pos")
    slim = keyed.select(F.col("tradeNo").alias("trade_no"), "sub_trade_id", "page_id", "pos", "fetched_at")
    return latest_per_key(slim, ["trade_no", "sub_trade_id"], ["fetched_at", "page_id", "pos"])


def delete_by_keys(spark: SparkSession, base_dir: str, as_of=AS_OF, day=LAST_BATCH) -> DataFrame:
    """The trailing fact without the orders of the newest batch."""
    target = trailing_fact(spark, base_dir, as_of)
    keys = distinct_keys(spark, base_dir, day)
    return delete_by_keys_op(target, keys, ["trade_no"]).select("trade_no", "sub_trade_id", "order_time")


def _history_before(spark: SparkSession, base_dir: str, day, name: str, working: bool = False) -> PublishedTable:
    """Publish the history built from batches before ``day`` as a new table."""
    table = PublishedTable(spark, work_dir(spark, name), partition_by=po.HISTORY_PARTITION, key_columns=["trade_no"])
    table.replace(po.with_order_month(order_history(spark, base_dir, before=day, working=working)))
    return table


def _batch_lines(spark: SparkSession, base_dir: str, day, working: bool = False) -> DataFrame:
    recs = po.batch_records(*feeds(spark, base_dir)).where(F.col("batch_date") == F.lit(as_date(day)))
    return po.with_order_month(po.history_batch_lines(recs, working)).drop("batch_date")


def replace_by_keys(spark: SparkSession, base_dir: str, day=LAST_BATCH) -> DataFrame:
    """Apply the newest batch to the history of earlier batches by order key."""
    table = _history_before(spark, base_dir, day, "replace_by_keys")
    publish_replace_by_keys(table, _batch_lines(spark, base_dir, day), ["trade_no"])
    return table.read().select("trade_no", "sub_trade_id", "trade_status", "share_favourable_after_fee",
                               "data_date")


def load_counts(spark: SparkSession, base_dir: str, day=LAST_BATCH) -> DataFrame:
    """Rows loaded, replaced, inserted and keys repaired for the newest batch."""
    table = _history_before(spark, base_dir, day, "load_counts", working=True)
    batch = _batch_lines(spark, base_dir, day, working=True)
    res = publish_replace_by_keys(table, batch, ["trade_no"])
    repaired = table.read().where(F.col("data_date") == F.lit(as_date(day))).where("repaired").count()
    _, pages = feeds(spark, base_dir)
    rejected = pages.where(F.to_date("fetched_at") == F.lit(as_date(day))) \
        .where(~F.coalesce(order_page_accepted(), F.lit(False))).count()
    inserted = res.info.get("inserted", 0)  # the publish itself also rewrites other rows of the same months
    row = (inserted, res.info.get("replaced", 0), inserted, repaired, rejected)
    return spark.createDataFrame([row], "batch_rows bigint, replaced_rows bigint, inserted_rows bigint, "
                                        "repaired_keys bigint, rejected_pages bigint")


def upsert_by_primary_key(spark: SparkSession, base_dir: str, day=LAST_BATCH) -> DataFrame:
    """Row-level upsert of the newest batch's lines (deleted ones included)."""
    table = _history_before(spark, base_dir, day, "upsert", working=True)
    recs = po.batch_records(*feeds(spark, base_dir)).where(F.col("batch_date") == F.lit(as_date(day)))
    lines = po.with_order_month(po.order_lines(recs, F.col("batch_date")))
    batch = lines.select(*table.read().columns)
    publish_upsert(table, batch, ["trade_no", "sub_trade_id"], ["fetched_at", "page_id", "pos"])
    return table.read().select("trade_no", "sub_trade_id", "trade_status", "is_delete", "data_date")


# Month replaced by the window example: July 2026.
WINDOW = ("2026-07-01 00:00:00", "2026-08-01 00:00:00")


def replace_time_window(spark: SparkSession, base_dir: str, as_of=AS_OF, window=WINDOW) -> DataFrame:
    """Replace the history's rows in a half-open window with the trailing fact's rows in it."""
    table = PublishedTable(spark, work_dir(spark, "replace_time_window"), partition_by=po.HISTORY_PARTITION, key_columns=["trade_no"])
    table.replace(po.with_order_month(order_history(spark, base_dir)))
    batch = po.with_order_month(trailing_fact(spark, base_dir, as_of))
    publish_replace_time_window(table, batch, "order_time", ntz(window[0]), ntz(window[1]))
    return table.read().select("trade_no", "sub_trade_id", "order_time", "trade_status", "data_date")


# -- reimport ------------------------------------------------------------------

def reimport_order_lines(spark: SparkSession, csv_path: str, table_root: str):
    """Reload an exported order-line CSV, repair blank keys, publish it whole.

    The header may hold column names or display labels. Text is read as text; null and ``nan``/``None``/``NaT`` become ``''``; a
    blank ``sub_trade_id`` becomes ``<trade_no>_<goods_no>_<k>``, k counting
    from 0 over the order's blank-key rows ordered by all columns; then empty
    text becomes null and columns are cast back to the contract types.
    Metrics and stamps are taken from the file. One row per key (the first by
    that order). The table is created if absent and gains any new columns.
    """
    from ordermill.operators.clean import blank_text_nulls, normalize_nulls
    from ordermill.plans.publishing import publish_evolving
    from ordermill.sinks.csv import cast_columns, read_csv_text
    from ordermill.functions import is_blank
    from pyspark.sql import Window

    names = {label: c for c, label in labels(ORDER_LINE_CONTRACT).items()}
    text = blank_text_nulls(read_csv_text(spark, csv_path).withColumnsRenamed(names))
    order_all = [F.col(f"`{c}`") for c in text.columns]
    blank = is_blank("sub_trade_id")
    w = Window.partitionBy("trade_no", blank).orderBy(*order_all)
    k = (F.row_number().over(w) - 1).cast("string")
    repaired = text.withColumns({
        "repaired": blank,
        "sub_trade_id": F.when(blank, F.concat_ws("_", "trade_no", "goods_no", k)).otherwise(F.col("sub_trade_id")),
    })
    typed = cast_columns(normalize_nulls(repaired, [c for c in text.columns]), types(ORDER_LINE_CONTRACT))
    one = _first_per_key(typed, ["trade_no", "sub_trade_id"], text.columns)
    repaired_count = one.where("repaired").count()
    result = publish_evolving(spark, one.drop("repaired"), table_root)
    return result, repaired_count


def _first_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the first by the listed columns (as text, ascending)."""
    rank = F.struct(*[F.col(f"`{c}`").cast("string") for c in order_cols])
    grouped = df.groupBy(*[F.collate(F.col(k), "UNICODE_CI_AI").alias(f"_k{i}") for i, k in enumerate(keys)])
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return grouped.agg(F.min_by(row, rank).alias("_r")).select("_r.*")
