"""Order jobs: landed nested orders to the 54-column order-line fact.

* ``sales_order_lines`` - the trailing-window fact as a lazy DataFrame.
* ``publish_sales_order_detail`` - the job: fact, CSV export, atomic publish.
* ``current_order_lines`` - the all-time fact in one pass (what replacing each
  fetch batch's orders in date order leaves behind).
* ``publish_order_history`` - the incremental job: one key replacement per batch.

Stages: accepted pages -> latest record per order -> flatten lines -> conform
to the contract -> null tokens -> fallbacks -> casts -> metrics -> stamps ->
surrogate keys -> soft-delete filter -> one row per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ordermill.contracts import (
    COST_NOTE,
    LINE_PREFIX,
    ORDER_HEADER_MAP,
    ORDER_LINE_COLUMNS,
    ORDER_LINE_CONTRACT,
    ORDER_LINE_KEY,
    ORDER_LINE_MAP,
    ORDER_WORKING_DEFAULTS,
    labels,
    source_schema,
    types,
)
from ordermill.functions import ci_key, parse_timestamp
from ordermill.operators.clean import cast_to_contract, fill_surrogate_key, filter_soft_deleted, normalize_nulls
from ordermill.operators.merge import latest_per_key
from ordermill.operators.metrics import line_margin_metrics, resolve_line_fallbacks
from ordermill.operators.reshape import flatten_order_lines, label_columns, rename_to_contract
from ordermill.operators.timeranges import as_date, trailing_days_bounds
from ordermill.session import short_methods
from ordermill.sinks.csv import write_csv
from ordermill.sinks.keyed import publish_replace_by_keys
from ordermill.sinks.publish import PublishedTable
from ordermill.sources.pages import accepted_order_records, order_page_accepted

# Columns carried through the line stages next to the contract columns.
WORKING_COLUMNS = ("pos", "page_id", "fetched_at", "is_delete", "repaired", "cast_errors")
PASS_THROUGH = ("pos", "page_id", "fetched_at", "batch_date", "record")

# The published history is partitioned by order month so that a batch rewrites
# only the months its orders live in.
HISTORY_PARTITION = "order_month"


@dataclass
class JobResult:
    """A job's main output plus the figures it reports."""

    table: DataFrame
    metrics: dict = field(default_factory=dict)


def conform_order_columns(flat: DataFrame) -> DataFrame:
    """Rename flattened order fields to the contract's working columns.

    Header fields map by name, line fields (prefixed) by name; the line's
    sourceTradeNo, shareFavourableAfterFee and the delete flag keep working
    names. Absent contract columns are added as null (``is_delete`` as 0);
    existing nulls are not filled; unmapped fields are dropped. ``pos``,
    ``page_id`` and ``fetched_at`` pass through when present.
    """
    mapping = {**ORDER_HEADER_MAP, **{LINE_PREFIX + k: v for k, v in ORDER_LINE_MAP.items()}}
    typed_defaults = {"is_delete": "bigint", "trade_status": "int"}
    keep = [c for c in PASS_THROUGH if c in flat.columns]
    return rename_to_contract(flat, {**mapping, **{c: c for c in keep}},
                              {**ORDER_WORKING_DEFAULTS, **{c: None for c in keep}}, typed_defaults)


# Declared types of the text working columns (the rest are text).
_CAST_TYPES = {
    c: t for c, t, _ in ORDER_LINE_CONTRACT
    if t != "string" and c not in (
        "trade_status", "share_favourable_after_fee", "allocated_unit_price",
        "gross_profit_amount", "gross_profit_rate", "data_date")
}


def order_lines(records: DataFrame, data_date: Column, cast_errors: Observation | None = None) -> DataFrame:
    """Raw order records -> typed order lines: every contract column plus the
    working columns, before the soft-delete filter and key de-duplication."""
    flat = flatten_order_lines(records)
    conformed = conform_order_columns(flat)
    text_cols = [c for c, t in ORDER_WORKING_DEFAULTS.items() if c not in ("is_delete", "trade_status")]
    clean = normalize_nulls(conformed, text_cols)
    resolved = resolve_line_fallbacks(
        clean, line_source_no="line_source_trade_no", header_online_no="online_trade_no",
        line_warehouse="inventory_warehouse_name", header_warehouse="warehouse_name",
        after_fee="after_fee_raw", divided_total="divide_sell_total", sell_total="sales_amount")
    typed = cast_to_contract(resolved, _CAST_TYPES, observation=cast_errors, clean=True)
    measured = line_margin_metrics(typed)
    stamped = measured.withColumns({"cost_note": F.lit(COST_NOTE), "data_date": data_date.cast("date")})
    keyed = fill_surrogate_key(stamped, "sub_trade_id", "trade_no", "goods_no", "pos")
    extra = [c for c in (*WORKING_COLUMNS, "batch_date", "record") if c in keyed.columns]
    return keyed.select(*ORDER_LINE_COLUMNS, *extra)


# Feed fields, by working name, that derived columns are computed from.
_DERIVED_FROM = {
    "online_order_no": ("line_source_trade_no", "online_trade_no"),
    "display_warehouse_name": ("inventory_warehouse_name", "warehouse_name"),
    "share_favourable_after_fee": ("after_fee_raw", "divide_sell_total", "sales_amount"),
    "allocated_unit_price": ("share_favourable_after_fee", "sales_qty"),
    "gross_profit_amount": ("share_favourable_after_fee", "cost_amount"),
    "gross_profit_rate": ("gross_profit_amount",),
}


def feed_schema_for(columns: Iterable[str]) -> StructType:
    """The part of the order feed's schema that ``columns`` of the order-line fact need.

    Choosing one row per order keeps whole records together, so Spark cannot drop
    unused fields by itself; a scan with this schema never reads them.
    """
    needed, todo = set(), ["trade_no", "is_delete", "sub_trade_id", "goods_no", *columns]
    while todo:
        needed.add(column := todo.pop())
        todo += _DERIVED_FROM.get(column, ())
    feed = source_schema("trade_orders")
    lines = [f for f in feed["goodsDetail"].dataType.elementType if ORDER_LINE_MAP.get(f.name) in needed]
    header = [f for f in feed if ORDER_HEADER_MAP.get(f.name) in needed or f.name in PASS_THROUGH]
    return StructType([*header, StructField("goodsDetail", ArrayType(StructType(lines)))])


def finalize_lines(lines: DataFrame, working: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop soft-deleted lines, keep one row per key (lowest line position), project.

    The lines come from :func:`chosen_records`, one record per order. So lines of one order
    are those of one ``record``, and they already lie together.
    """
    live = filter_soft_deleted(lines, "is_delete")
    cols = [c for c in ORDER_LINE_COLUMNS if c in live.columns] + ([c for c in WORKING_COLUMNS if c in live.columns] if working else [])
    one = latest_per_key(live.select(*dict.fromkeys([*cols, *extra, "pos", "page_id", "record"])), ["page_id", "record", "sub_trade_id"], [-F.col("pos")])
    return one.select(*cols, *extra)


def record_mark() -> Column:
    """What tells records apart, in the order that makes one of them the latest."""
    return F.struct("fetched_at", "page_id", "tradeNo")


def latest_marks(records: DataFrame, *keys: str) -> DataFrame:
    """``record``, the latest one's :func:`record_mark`, per order number and ``keys``, and whether it is ``live``.

    Reads only the few columns that this takes.
    """
    live = ~F.col("isDelete").try_cast("bigint").eqNullSafe(1)
    return (records.select(*keys, ci_key("tradeNo").alias("order_key"), record_mark().alias("record"), live.alias("live"))
            .groupBy(*keys, "order_key").agg(F.max("record").alias("record"), F.max_by("live", "record").alias("live")))


def chosen_records(records: DataFrame, marks: DataFrame) -> DataFrame:
    """The whole records that ``marks`` name.

    This is the one step that moves nested lines between tasks. There are about as many marks as
    orders, so they are never broadcast, however small Spark guesses them to be.
    """
    named = marks.select("record.page_id", "record").hint("merge")
    return records.withColumn("record", record_mark()).join(named, ["page_id", "record"], "left_semi")


def latest_records(records: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The latest record per order number (fetched_at, then page_id), per extra key."""
    return latest_per_key(records, [*extra_keys, "tradeNo"], ["fetched_at", "page_id", "tradeNo"])


def sales_order_lines(orders: DataFrame, pages: DataFrame, as_of, days: int = 30,
                      cast_errors: Observation | None = None, working: bool = False) -> DataFrame:
    """The order-line fact for orders placed in the trailing ``days + 1`` calendar days.

    Records of rejected pages are ignored; per order the latest record is used
    and kept when its order time is in range.
    """
    records = accepted_order_records(orders, pages)
    start, end = trailing_days_bounds(as_of, days)
    time = parse_timestamp("tradeTime")
    # Times are text in one form, so the same range holds for the text; the scan skips what is outside.
    text = [F.date_format(bound, "yyyy-MM-dd HH:mm:ss") for bound in (start, end)]
    in_range = records.where((F.col("tradeTime") >= text[0]) & (F.col("tradeTime") < text[1]) & (time >= start) & (time < end))
    latest = chosen_records(in_range, latest_marks(records))
    return finalize_lines(order_lines(latest, F.lit(as_date(as_of)), cast_errors), working)


def publish_sales_order_detail(spark: SparkSession, orders: DataFrame, pages: DataFrame, as_of,
                               table_root: str, export_dir: str | None = None, days: int = 30) -> JobResult:
    """The trailing-window job: build the fact, publish it whole, export it as CSV under its display labels.

    Reports rejected pages, cast failures per column and repaired keys, all
    gathered while the publish runs. Nothing is published when no record is in
    range; readers keep the old version.
    """
    page_obs, cast_obs, line_obs = Observation("pages"), Observation("casts"), Observation("lines")
    pages_seen = pages.observe(page_obs, F.count_if(~F.coalesce(order_page_accepted(), F.lit(False)))
                               .alias("rejected_pages"))
    lines = sales_order_lines(orders, pages_seen, as_of, days, cast_obs, working=True)
    fact = (lines.observe(line_obs, F.count_if(F.col("repaired")).alias("repaired_keys"))
            .select(*ORDER_LINE_COLUMNS))
    table = PublishedTable(spark, table_root)
    result = table.replace(fact, info={"as_of": str(as_date(as_of))})
    metrics = {
        "published": result.published,
        "version": result.version,
        "rows": result.rows,
        "rejected_pages": int(page_obs.get.get("rejected_pages") or 0),
        "repaired_keys": int(line_obs.get.get("repaired_keys") or 0),
        "cast_errors": {k: int(v or 0) for k, v in cast_obs.get.items()},
    }
    if result.version is None:
        return JobResult(spark.createDataFrame([], fact.schema), metrics)
    published = table.read()
    if export_dir and result.published:
        write_csv(label_columns(published, labels(ORDER_LINE_CONTRACT)), export_dir)
        metrics["export"] = export_dir
    return JobResult(published, metrics)


# ---------------------------------------------------------------------------
# All-time history.
# ---------------------------------------------------------------------------

def batch_records(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Accepted records with their fetch batch (the date of ``fetched_at``)."""
    return accepted_order_records(orders, pages).withColumn("batch_date", F.to_date("fetched_at"))


def history_batch_lines(records: DataFrame, working: bool = False) -> DataFrame:
    """Every batch's lines at once: latest record per (batch, order), soft-deleted
    orders dropped, one row per (batch, key). Carries ``batch_date``."""
    latest = chosen_records(records, latest_marks(records, "batch_date"))
    return finalize_lines(order_lines(latest, F.col("batch_date")), working, ("batch_date",))


def current_order_lines(orders: DataFrame, pages: DataFrame, before=None, working: bool = False,
                        columns: Sequence[str] = ()) -> DataFrame:
    """The order-line history in one pass.

    Replacing each batch's orders in date order leaves, per order, the lines of
    the latest batch whose latest record for it is live. So: latest record per
    (batch, order), drop deleted ones, then the latest remaining batch per
    order. Both steps read a few columns and are combined map-side. With
    ``before`` only batches before that date count. With ``columns`` only those
    are returned, and ``orders`` needs just the fields of :func:`feed_schema_for`.
    """
    recs = batch_records(orders, pages)
    if before is not None:
        recs = recs.where(F.col("batch_date") < F.lit(as_date(before)))
    return lines_after_batches(recs, working, columns)


def lines_after_batches(recs: DataFrame, working: bool = False, columns: Sequence[str] = ()) -> DataFrame:
    """:func:`current_order_lines` of accepted records that carry their ``batch_date``."""
    live = latest_marks(recs, "batch_date").where("live")
    current = chosen_records(recs, live.groupBy("order_key").agg(F.max("record").alias("record")))
    lines = order_lines(current, F.col("batch_date"))
    if columns:
        lines = lines.select(*dict.fromkeys([*columns, *ORDER_LINE_KEY, "pos", "is_delete", "page_id", "record"]))
        return finalize_lines(lines).select(*columns)
    return finalize_lines(lines, working)


def with_order_month(df: DataFrame) -> DataFrame:
    return df.withColumn(HISTORY_PARTITION, F.date_format("order_time", "yyyy-MM"))


def publish_order_history(spark: SparkSession, orders: DataFrame, pages: DataFrame, table_root: str,
                          stage_dir: str, dates: list[dt.date] | None = None) -> JobResult:
    """Apply fetch batches in date order, replacing each batch's orders by key.

    The lines of every batch are built in one pass over the feed and staged
    partitioned by batch date (so the feed is read once, and each batch reads
    only its partition). Each batch is then published atomically: target rows
    whose trade_no is in the batch are removed and the batch inserted,
    rewriting only the order months involved. Re-applying a batch leaves the
    table unchanged. Reports rows replaced and inserted per batch.
    """
    staged = with_order_month(history_batch_lines(batch_records(orders, pages)))
    with short_methods(spark):
        staged.write.partitionBy("batch_date").parquet(stage_dir)
    stage = spark.read.parquet(stage_dir)
    if dates is None:
        dates = sorted(r["batch_date"] for r in stage.select("batch_date").distinct().collect())
    table = PublishedTable(spark, table_root, partition_by=HISTORY_PARTITION, key_columns=["trade_no"])
    reports = []
    for d in dates:
        batch = stage.where(F.col("batch_date") == F.lit(d)).drop("batch_date")
        res = publish_replace_by_keys(table, batch, ["trade_no"], info={"batch_date": str(d)}, stored=True)
        reports.append({"batch_date": str(d), **res.info})
    out = table.read().drop(HISTORY_PARTITION) if table.exists() else None
    return JobResult(out, {"batches": reports})
