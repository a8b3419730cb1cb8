"""Planning over the stock and lot feeds: the goods master, stock that will expire
unsold, and transfers that even out the cover of warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import blank_to_null, null_tokens, ratio, round_half_up
from ordermill.operators.clean import round_by_column_class
from ordermill.operators.timeranges import as_date, ntz
from ordermill.plans.order_jobs import AS_OF
from ordermill.plans.orders import feed_schema_for, sales_order_lines
from ordermill.plans.stock_jobs import STOCK_DAY, stock_records, stock_snapshot
from ordermill.sources.pages import accepted_order_records
from ordermill.sources.tables import read_table

GOODS_ATTRIBUTES = ("goods_name", "spec_name", "brand_name", "barcode", "unit_name", "category")


def goods_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mention of a goods item: its attributes there, when (``seen_at``) and in which ``feed``."""

    def mentions(df: DataFrame, feed: str, seen_at: str, goods_no: Column, **values: Column) -> DataFrame:
        attributes = [null_tokens(values[a]) if a in values else F.lit(None).cast("string") for a in GOODS_ATTRIBUTES]
        return df.select(blank_to_null(goods_no).alias("goods_no"), F.col(seen_at).alias("seen_at"), F.lit(feed).alias("feed"),
                         *[c.alias(a) for c, a in zip(attributes, GOODS_ATTRIBUTES)]).where("goods_no IS NOT NULL")

    orders = read_table(spark, base_dir, "trade_orders", feed_schema_for(["goods_name", "spec_name", "brand_name", "barcode"]))
    lines = accepted_order_records(orders, read_table(spark, base_dir, "order_pages")).select(
        "fetched_at", F.explode("goodsDetail").alias("g"))
    line, record = F.col("g").getField, F.col("record").getItem
    return (mentions(lines, "orders", "fetched_at", line("goodsNo"), goods_name=line("goodsName"), spec_name=line("specName"),
                     brand_name=line("brandName"), barcode=line("barcode"))
            .union(mentions(stock_records(spark, base_dir)[0], "stock", "requested_at", record("goodsNo"),
                            goods_name=record("goodsName"), spec_name=record("skuName"), brand_name=record("brandName"),
                            barcode=record("skuBarcode"), unit_name=record("unitName")))
            .union(mentions(read_table(spark, base_dir, "lot_stock"), "lots", "exported_at", F.col("goods_no"),
                            goods_name=F.col("goods_name"), spec_name=F.col("spec"), brand_name=F.col("brand"),
                            barcode=F.col("barcode"), category=F.col("category"))))


def merge_mentions(mentions: DataFrame) -> DataFrame:
    """One row per goods item. Each attribute by itself has the value of its latest mention;
    of several at that time, the smallest. Repeated mentions change nothing."""
    age = ntz("3000-01-01 00:00:00") - F.col("seen_at")

    def latest(attribute: str) -> Column:
        value = F.col(attribute)
        return F.min(F.when(value.isNotNull(), F.struct(age.alias("age"), value.alias("value")))).getField("value").alias(attribute)

    return mentions.groupBy("goods_no").agg(
        *[latest(a) for a in GOODS_ATTRIBUTES], F.count_distinct("barcode").alias("barcodes"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
        *[F.max(F.col("feed") == feed).alias(f"in_{feed}") for feed in ("orders", "stock", "lots")])


def barcode_conflicts(mentions: DataFrame) -> DataFrame:
    """The barcodes of goods that have more than one: ``goods_no, barcode`` and when each was last seen."""
    seen = mentions.where("barcode IS NOT NULL").groupBy("goods_no", "barcode").agg(F.max("seen_at").alias("last_seen"))
    several = seen.groupBy("goods_no").count().where("count > 1")
    return seen.join(several, "goods_no", "left_semi")


def goods_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods items of orders, stock and lots with their latest attributes."""
    return merge_mentions(goods_mentions(spark, base_dir))


def unsold_at_expiry(lots: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    """What each lot will have sold, and have left, when it expires.

    ``lots`` has ``warehouse_name, goods_no, lot_no, expires_on, stock_qty``, one row per lot;
    ``sales`` has ``goods_no, sales_90d``. Lots of an item sell one after the other, first
    expired first. By then, demand or the lots themselves have set a limit to what was sold: the total
    sold after a lot is the stock up to it, less the largest excess of stock over demand so far.
    """
    order = Window.partitionBy("goods_no").orderBy("expires_on", "warehouse_name", "lot_no")
    days = F.greatest(F.date_diff("expires_on", F.lit(as_date(as_of))), F.lit(0))
    demand = F.greatest(F.coalesce("sales_90d", F.lit(0)), F.lit(0)).cast("decimal(24,4)") * days
    known = lots.join(sales, "goods_no", "left").withColumn("demand", F.floor(demand / 90).cast("decimal(28,0)"))
    stock = known.withColumn("stock", F.sum("stock_qty").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    excess = F.max(F.greatest(F.col("stock") - F.col("demand"), F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = stock.withColumn("sold", F.col("stock") - excess)
    sold = F.col("sold") - F.coalesce(F.lag("sold").over(order), F.lit(0))
    return total.withColumn("expected_sold", sold.cast("decimal(28,0)")).select(
        "warehouse_name", "goods_no", "lot_no", "expires_on", F.col("stock_qty").cast("decimal(28,0)").alias("stock_qty"),
        "expected_sold", (F.col("stock_qty") - F.col("expected_sold")).cast("decimal(28,0)").alias("expected_left"))


def lot_expiry_forecast(spark: SparkSession, base_dir: str, as_of=STOCK_DAY) -> DataFrame:
    """Stock of the newest lot export that recent sales will not clear before it expires."""
    lots = read_table(spark, base_dir, "lot_stock")
    newest = lots.where(F.col("exported_at") == lots.select(F.max("exported_at")).scalar()).distinct()
    typed = round_by_column_class(newest, quantities=["stock_qty"], dates=["expires_on"]).where(
        "stock_qty IS NOT NULL AND expires_on IS NOT NULL")
    per_lot = typed.groupBy("warehouse_name", "goods_no", blank_to_null("lot_no").alias("lot_no"), "expires_on").agg(
        F.sum("stock_qty").alias("stock_qty")).where("stock_qty > 0")
    sales = stock_snapshot(spark, base_dir, as_of).groupBy("goods_no").agg(F.sum("sales_90d").alias("sales_90d"))
    return unsold_at_expiry(per_lot, sales, as_of)


def even_cover(stock: DataFrame) -> DataFrame:
    """Transfers after which every warehouse has stock in proportion to its sales.

    ``stock`` has ``goods_no, warehouse_name, available, sales``, one row per pair, in whole
    available units and none below 0. Surpluses and shortages of an item are laid end to end on
    one line each, largest first; where two overlap, that much moves from the one to the other.
    An item has one row per warehouse, so its windows stay small.
    """
    item = Window.partitionBy("goods_no")
    totals = stock.withColumns({"all_available": F.sum("available").over(item).cast("decimal(18,0)"),
                                "all_sales": F.sum("sales").over(item).cast("decimal(18,4)")}).where("all_sales > 0")
    over = totals.withColumn("over", F.col("available") - F.expr("all_available * CAST(sales AS decimal(18,4)) div all_sales"))

    def line(rows: DataFrame, name: str, amount: Column) -> DataFrame:
        rows = rows.select("goods_no", F.col("warehouse_name").alias(name), amount.alias("amount")).where("amount > 0")
        upto = F.sum("amount").over(item.orderBy(F.desc("amount"), name).rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn(f"{name}_end", upto).withColumn(f"{name}_start", upto - F.col("amount")).drop("amount")

    giving, taking = line(over, "from_warehouse", F.col("over")), line(over, "to_warehouse", -F.col("over"))
    quantity = F.least("from_warehouse_end", "to_warehouse_end") - F.greatest("from_warehouse_start", "to_warehouse_start")
    return giving.join(taking, "goods_no").withColumn("quantity", quantity.cast("decimal(28,0)")).where("quantity > 0").select(
        "goods_no", "from_warehouse", "to_warehouse", "quantity")


def stock_rebalance_plan(spark: SparkSession, base_dir: str, as_of=STOCK_DAY) -> DataFrame:
    """Transfers between warehouses that bring each goods item to the same cover everywhere."""
    snap = stock_snapshot(spark, base_dir, as_of).where("goods_no IS NOT NULL AND warehouse_name IS NOT NULL")
    total = lambda c: F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(0))
    return even_cover(snap.groupBy("goods_no", "warehouse_name").agg(
        F.floor(total("available_qty")).cast("decimal(18,0)").alias("available"), total("sales_30d").cast("decimal(18,4)").alias("sales")))


def cost_bases(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Profit per goods item at the order lines' own cost, and at the average cost of what is in stock.

    Only lines with a quantity, a net amount and a cost count towards the sums; ``lines_without_cost`` tells how many have no
    cost. The stock's unit cost is its whole value over its whole quantity, null unless that is above 0.
    """
    whole = F.col("sales_qty").isNotNull() & F.col("share_favourable_after_fee").isNotNull() & F.col("cost_amount").isNotNull()
    total = lambda c: F.sum(F.when(whole, F.col(c))).cast("decimal(28,4)")
    sold = lines.where("goods_no IS NOT NULL").groupBy("goods_no").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("cost_amount").isNull()).alias("lines_without_cost"),
        total("sales_qty").alias("qty"), total("share_favourable_after_fee").alias("net"), total("cost_amount").alias("cost"))
    held = stock.where("stock_value IS NOT NULL AND stock_qty IS NOT NULL").groupBy("goods_no").agg(
        F.sum("stock_value").alias("value"), F.sum("stock_qty").alias("held"))
    unit_cost = F.when(F.col("held") > 0, ratio("value", "held", 4, 18))
    return sold.join(held, "goods_no", "left").withColumn("stock_unit_cost", unit_cost).select(
        "goods_no", "lines", "lines_without_cost", "qty", "net", "stock_unit_cost",
        (F.col("net") - F.col("cost")).cast("decimal(28,4)").alias("profit_at_order_cost"),
        round_half_up(F.col("net") - F.col("qty").cast("decimal(19,4)") * F.col("stock_unit_cost"), 4, 28).alias("profit_at_stock_cost"))


def cost_basis_comparison(spark: SparkSession, base_dir: str, as_of=AS_OF, stock_day=STOCK_DAY) -> DataFrame:
    """How each goods item's profit in the trailing 31 days changes if its cost comes from current stock."""
    columns = ["goods_no", "order_time", "sales_qty", "share_favourable_after_fee", "cost_amount"]
    lines = sales_order_lines(read_table(spark, base_dir, "trade_orders", feed_schema_for(columns)), read_table(spark, base_dir, "order_pages"), as_of)
    return cost_bases(lines, stock_snapshot(spark, base_dir, stock_day))
