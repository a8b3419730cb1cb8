"""Stock and master-data jobs: stock API pages to the 22-column snapshot, daily
history, comparisons and stock reports, warehouse and channel masters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.contracts import STOCK_CONTRACT, STOCK_RECORD_MAP, labels, types
from ordermill.functions import blank_to_null, parse_decimal, parse_timestamp, ratio, round_half_up
from ordermill.operators.clean import round_by_column_class as round_op
from ordermill.operators.reshape import label_columns
from ordermill.operators.timeranges import as_date
from ordermill.plans.order_jobs import AS_OF, order_history
from ordermill.session import work_dir
from ordermill.sinks.csv import write_csv
from ordermill.sinks.publish import PublishedTable
from ordermill.sources.pages import records_to_table, unwrap_stock_pages as unwrap_op
from ordermill.sources.tables import read_table

# Day of the newest stock pull in the landed snapshot, and the one before it.
STOCK_DAY = "2026-08-01"
PREVIOUS_STOCK_DAY = "2026-07-31"


def conform_stock_records(records: DataFrame, data_date: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stock records (maps of key -> text) to the snapshot columns.

    Mapped keys become typed columns: quantities and prices ``decimal(18,4)``
    (JSON numbers or text; absent, null, ``''`` or unparsable give null), text
    with ``''`` as null and no trimming. Other keys are dropped.
    """
    t = types(STOCK_CONTRACT)
    out = [F.col(k) for k in keep]
    for key, col in STOCK_RECORD_MAP.items():
        raw = F.col("record").getItem(key)
        out.append((parse_decimal(raw, 18, 4) if t[col].startswith("decimal") else blank_to_null(raw)).alias(col))
    out.append(data_date.cast("date").alias("data_date"))
    return records.select(*out)


def stock_records(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return unwrap_op(read_table(spark, base_dir, "stock_pages"))


def stock_snapshot(spark: SparkSession, base_dir: str, as_of=STOCK_DAY) -> DataFrame:
    """The 22-column stock snapshot of one pull day (records kept as delivered)."""
    records, _ = stock_records(spark, base_dir)
    day = records.where(F.to_date("requested_at") == F.lit(as_date(as_of)))
    return conform_stock_records(day, F.lit(as_date(as_of)))


def all_stock_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pull day's snapshot at once, ``data_date`` telling the day."""
    records, _ = stock_records(spark, base_dir)
    return conform_stock_records(records, F.to_date("requested_at"))


def warehouse_stock(spark: SparkSession, base_dir: str, as_of=STOCK_DAY) -> DataFrame:
    """One day's stock pages -> the snapshot, exported as labelled CSV and
    published whole; failed requests are kept as a side table."""
    records, rejected = stock_records(spark, base_dir)
    day = F.to_date("requested_at") == F.lit(as_date(as_of))
    snap = conform_stock_records(records.where(day), F.lit(as_date(as_of)))
    table = PublishedTable(spark, work_dir(spark, "warehouse_stock"))
    res = table.replace(snap, info={"as_of": str(as_date(as_of))})
    PublishedTable(spark, work_dir(spark, "warehouse_stock_rejected")).replace(rejected.where(day), allow_empty=True)
    if not res.published:
        return spark.createDataFrame([], snap.schema)
    published = table.read()
    write_csv(label_columns(published, labels(STOCK_CONTRACT)), work_dir(spark, "warehouse_stock_csv"))
    return published


def load_stock_days(table: PublishedTable, stock_pages: DataFrame) -> None:
    """Replace the snapshot of every day that ``stock_pages`` has a successful response for.

    A day whose responses hold no records ends up empty; other days stay as they are.
    """
    snaps = conform_stock_records(unwrap_op(stock_pages)[0], F.to_date("requested_at"))
    pulled = stock_pages.where("code = 200").select(F.to_date("requested_at")).distinct()
    table.replace_partitions(snaps, [r[0] for r in pulled.collect()])


def stock_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot per pull day, published as one partition per ``data_date``;
    reloading a day replaces exactly that day's partition."""
    table = PublishedTable(spark, work_dir(spark, "stock_history"), partition_by="data_date")
    load_stock_days(table, read_table(spark, base_dir, "stock_pages"))
    return table.read().select("warehouse_name", "goods_no", "available_qty", "stock_qty", "stock_value",
                               "data_date")


def replace_snapshot(spark: SparkSession, base_dir: str,
                     days=("2026-07-30", "2026-07-31", "2026-08-01")) -> DataFrame:
    """Publish several days' snapshots in turn, then a publish that fails part-way;
    the readable table is the last good version."""
    table = PublishedTable(spark, work_dir(spark, "replace_snapshot"))
    for d in days:
        table.replace(stock_snapshot(spark, base_dir, d))
    failing = stock_snapshot(spark, base_dir, days[-1]).withColumn(
        "stock_qty", F.when(F.col("goods_no").isNotNull(), F.raise_error(F.lit("simulated writer failure")))
        .otherwise(F.col("stock_qty")).cast("decimal(18,4)"))
    try:
        table.replace(failing)
    except Exception:
        pass
    return table.read().select("warehouse_name", "goods_no", "stock_qty", "data_date")


def stock_value_by_warehouse(spark: SparkSession, base_dir: str, as_of=STOCK_DAY) -> DataFrame:
    snap = stock_snapshot(spark, base_dir, as_of)
    agg = snap.groupBy("warehouse_name").agg(
        F.count_distinct("goods_no").alias("goods"),
        F.sum("stock_qty").cast("decimal(28,4)").alias("stock_qty"),
        F.sum("stock_value").cast("decimal(28,4)").alias("stock_value"))
    codes = (read_table(spark, base_dir, "warehouses").where(~F.col("isDelete").eqNullSafe(1))
             .groupBy(F.col("warehouseName").alias("warehouse_name"))
             .agg(F.min("warehouseCode").alias("warehouse_code")))
    return agg.join(codes, "warehouse_name", "left").select(
        "warehouse_name", "warehouse_code", "goods", "stock_qty", "stock_value")


def stock_days_of_cover(spark: SparkSession, base_dir: str, as_of=AS_OF, stock_day=STOCK_DAY,
                        days: int = 30) -> DataFrame:
    """Available stock against the average daily quantity sold in the last ``days`` days."""
    from ordermill.operators.timeranges import filter_trailing_days

    stock = (stock_snapshot(spark, base_dir, stock_day).where(F.col("goods_no").isNotNull())
             .groupBy("goods_no").agg(F.sum("available_qty").alias("available")))
    sold = (filter_trailing_days(order_history(spark, base_dir, "goods_no", "order_time", "sales_qty"), "order_time", as_of, days - 1)
            .where(F.col("goods_no").isNotNull())
            .groupBy("goods_no").agg(F.sum("sales_qty").alias("sold_30d")))
    both = stock.join(sold, "goods_no", "full_outer").select(
        "goods_no",
        F.coalesce("available", F.lit(0)).cast("decimal(28,4)").alias("available"),
        F.coalesce("sold_30d", F.lit(0)).cast("decimal(28,4)").alias("sold_30d"))
    cover = ratio(F.col("available") * days, "sold_30d", 2, 18)
    return both.withColumn("days_of_cover", cover)


def unsold_stock(spark: SparkSession, base_dir: str, as_of=AS_OF, stock_day=STOCK_DAY, days: int = 90) -> DataFrame:
    """Stock on hand for goods with no live sales in the last ``days`` days."""
    from ordermill.operators.timeranges import filter_trailing_days

    stock = stock_snapshot(spark, base_dir, stock_day).where(
        (F.col("stock_qty") > 0) & F.col("goods_no").isNotNull())
    sold = (filter_trailing_days(order_history(spark, base_dir, "goods_no", "order_time"), "order_time", as_of, days - 1)
            .where(F.col("goods_no").isNotNull()).select("goods_no").distinct())
    return stock.join(sold, "goods_no", "left_anti").groupBy("goods_no").agg(
        F.count_distinct("warehouse_name").alias("warehouses"),
        F.sum("stock_qty").cast("decimal(28,4)").alias("stock_qty"),
        F.sum("stock_value").cast("decimal(28,4)").alias("stock_value"))


def stock_pull_changes(spark: SparkSession, base_dir: str, before=PREVIOUS_STOCK_DAY, after=STOCK_DAY) -> DataFrame:
    """What was added, removed or changed between two pulls per warehouse and goods."""
    def side(day, name):
        return (stock_snapshot(spark, base_dir, day)
                .where(F.col("warehouse_name").isNotNull() & F.col("goods_no").isNotNull())
                .groupBy("warehouse_name", "goods_no")
                .agg(F.sum("stock_qty").cast("decimal(28,4)").alias(name), F.lit(True).alias(f"has_{name}")))

    j = side(before, "qty_before").join(side(after, "qty_after"), ["warehouse_name", "goods_no"], "full_outer")
    change = (F.when(F.col("has_qty_before").isNull(), "added")
              .when(F.col("has_qty_after").isNull(), "removed")
              .when(~F.col("qty_before").eqNullSafe(F.col("qty_after")), "changed"))
    delta = (F.coalesce("qty_after", F.lit(0)) - F.coalesce("qty_before", F.lit(0))).cast("decimal(28,4)")
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("warehouse_name", "goods_no", "change", "qty_before", "qty_after", delta.alias("delta")))


def warehouse_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active warehouses with a code: the codes that drive the stock fetch.
    Codes are text (leading zeros kept) and are not de-duplicated."""
    w = read_table(spark, base_dir, "warehouses")
    active = (~w.isDelete.eqNullSafe(1) & ~w.isBlockup.eqNullSafe(1)
              & w.warehouseCode.isNotNull() & (w.warehouseCode != ""))
    return w.where(active).select(F.col("warehouseId").alias("warehouse_id"),
                                  F.col("warehouseCode").alias("warehouse_code"),
                                  F.col("warehouseName").alias("warehouse_name"))


# Time the channel master is published at in the example run.
CHANNEL_RUN_TIME = "2026-08-01 08:00:00"


def channel_snapshot(spark: SparkSession, base_dir: str, run_time=CHANNEL_RUN_TIME) -> DataFrame:
    """The channel master with an update time, published whole."""
    c = read_table(spark, base_dir, "channels")
    text = ["channelId", "channelCode", "channelName", "channelType", "companyName", "departName"]
    snap = c.select(*[blank_to_null(t).alias(t) for t in text], F.col("isBlockup").cast("bigint"),
                    parse_timestamp("gmtModified").alias("gmtModified"),
                    F.lit(run_time).cast("timestamp_ntz").alias("updatetime"))
    table = PublishedTable(spark, work_dir(spark, "channel_snapshot"))
    table.replace(snap, allow_empty=True)
    return table.read()


def total_stock_snapshot(spark: SparkSession, base_dir: str, as_of=STOCK_DAY, run_time=CHANNEL_RUN_TIME) -> DataFrame:
    """The overall stock report: per goods item across all warehouses, whole
    quantities (half to even) and two-place money, published whole."""
    snap = stock_snapshot(spark, base_dir, as_of).where(F.col("goods_no").isNotNull())
    qty = ["available_qty", "stock_qty", "reserved_qty", "purchase_in_transit", "transfer_in_transit",
           "return_in_transit", "sales_7d", "sales_30d", "sales_90d"]
    agg = snap.groupBy("goods_no").agg(
        F.min("goods_name").alias("goods_name"), F.min("brand_name").alias("brand_name"),
        F.count_distinct("warehouse_name").alias("warehouses"),
        *[F.bround(F.sum(q), 0).cast("decimal(18,0)").alias(q) for q in qty],
        round_half_up(F.sum("stock_value"), 2, 18).alias("stock_value"),
        ratio(F.sum("stock_value"), F.sum("stock_qty"), 2, 18).alias("cost_price"),
        round_half_up(F.max("price_with_tax"), 2, 18).alias("price_with_tax"),
        round_half_up(F.max("price_without_tax"), 2, 18).alias("price_without_tax"))
    agg = agg.select(*[c for c in agg.columns if c != "cost_price"], "cost_price",
                     F.lit(run_time).cast("timestamp_ntz").alias("updatetime"))
    table = PublishedTable(spark, work_dir(spark, "total_stock_snapshot"))
    table.replace(agg, allow_empty=True)
    return table.read()


# The snapshot's columns that are not plain text, by how they are rounded.
STOCK_QUANTITIES = ("available_qty", "stock_qty", "reserved_qty", "purchase_in_transit", "transfer_in_transit",
                    "return_in_transit", "sales_7d", "sales_30d", "sales_90d")
STOCK_MONEY = ("cost_price", "stock_value", "price_with_tax", "price_without_tax")


def publish_warehouse_stock(table: PublishedTable, stock: DataFrame, run_time=CHANNEL_RUN_TIME) -> DataFrame:
    """Publish stock per warehouse whole, from the stock feed or from an export workbook.

    Quantities become whole (half to even), money gets two places, the last stock-in time is a time. Columns carry
    their display labels; ``updatetime`` is added. ``stock`` names its columns or has their labels; others are dropped.
    """
    label = labels(STOCK_CONTRACT)
    stock = stock.withColumnsRenamed({text: c for c, text in label.items()})
    typed = round_op(stock, quantities=STOCK_QUANTITIES, percents=STOCK_MONEY, times=["last_stock_in_time"])
    columns = [c for c in label if c != "data_date"]
    table.replace(label_columns(typed.select(*columns), label).withColumn("updatetime", F.lit(run_time).cast("timestamp_ntz")))
    return table.read()


def warehouse_stock_snapshot(spark: SparkSession, base_dir: str, as_of=STOCK_DAY, run_time=CHANNEL_RUN_TIME) -> DataFrame:
    """One day's stock per warehouse, typed and labelled for readers, published whole."""
    return publish_warehouse_stock(
        PublishedTable(spark, work_dir(spark, "warehouse_stock_snapshot")), stock_snapshot(spark, base_dir, as_of), run_time)


def unwrap_stock_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_records(spark, base_dir)[0]


def stock_records_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock records as one table over the union of their keys."""
    return records_to_table(stock_records(spark, base_dir)[0])


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of all warehouses in one table, in one pass over the feed. A key
    that a warehouse's records lack reads null there."""
    return records_to_table(stock_records(spark, base_dir)[0])


def round_by_column_class(spark: SparkSession, base_dir: str) -> DataFrame:
    lots = read_table(spark, base_dir, "lot_stock")
    out = round_op(lots, quantities=["stock_qty", "available_qty"], percents=["days_left_pct"],
                   dates=["produced_on", "expires_on"])
    return out.select("warehouse_name", "lot_no", "goods_no", "exported_at", "stock_qty", "available_qty",
                      "days_left_pct", "produced_on", "expires_on")



def ensure_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-if-absent on a catalog table seeded with the warehouse list: a second
    ensure with a wider schema leaves rows and columns untouched."""
    from ordermill.plans.publishing import ensure_table_example

    return ensure_table_example(spark, warehouse_list(spark, base_dir), work_dir(spark, "ensure_table"))


# Display labels of the lot-stock snapshot, in column order.
LOT_LABELS = {
    "warehouse_name": "仓库", "lot_no": "批次", "goods_no": "货品编号", "goods_name": "货品名称", "spec": "规格",
    "barcode": "条码", "brand": "品牌", "total_qty": "总库存量", "stock_qty": "库存数量", "available_qty": "可用库存",
    "produced_on": "生产日期", "expires_on": "到期日期", "shelf_life": "保质期", "shelf_life_unit": "保质期单位",
    "days_left": "剩余有效天数", "days_left_pct": "剩余有效天数占比(%)", "category": "货品分类",
}


def batch_stock_snapshot(spark: SparkSession, base_dir: str, run_time=CHANNEL_RUN_TIME) -> DataFrame:
    """Stock per lot from the newest lot-stock export: whole quantities (half to
    even), two-place percentages, calendar dates, display labels and an update
    time, published whole."""
    lots = read_table(spark, base_dir, "lot_stock")
    newest = lots.select(F.max("exported_at")).scalar()
    latest = lots.where(F.col("exported_at") == newest)
    typed = round_op(latest, quantities=["total_qty", "stock_qty", "available_qty", "shelf_life", "days_left"],
                     percents=["days_left_pct"], dates=["produced_on", "expires_on"])
    text = [c for c in LOT_LABELS if c not in ("total_qty", "stock_qty", "available_qty", "shelf_life", "days_left",
                                                 "days_left_pct", "produced_on", "expires_on")]
    typed = typed.withColumns({c: blank_to_null(c) for c in text})
    snap = label_columns(typed.select(*LOT_LABELS), LOT_LABELS).withColumn(
        "updatetime", F.lit(run_time).cast("timestamp_ntz"))
    table = PublishedTable(spark, work_dir(spark, "batch_stock_snapshot"))
    table.replace(snap, allow_empty=True)
    return table.read()
