"""Reports on the order-line history and on the raw order feed.

Every report is one declarative plan: aggregations combine partially before
their shuffle, so a shop, goods item or customer holding a large share of the
rows is reduced map-side. Master tables join by equality; Spark broadcasts a
side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import is_blank, parse_decimal, parse_timestamp, ratio, round_half_up, sum_or_null
from ordermill.operators.merge import latest_per_key
from ordermill.operators.timeranges import seconds_between
from ordermill.plans.order_jobs import AS_OF, feeds, order_history
from ordermill.sources.pages import accepted_order_records, order_page_chain_check as chain_op
from ordermill.sources.pages import unwrap_order_pages as unwrap_op
from ordermill.sources.tables import read_table

# Refund status meaning the refund went through ("refund succeeded").
REFUND_DONE = "退款成功"


def _margin_rate(profit: str = "profit", net_with_profit: str = "net_p") -> F.Column:
    return ratio(profit, net_with_profit, 6, 10)


# What the margin sums need.
MARGIN_COLUMNS = ("sales_qty", "share_favourable_after_fee", "cost_amount", "gross_profit_amount")


def _margin_aggs() -> list[F.Column]:
    return [
        sum_or_null("sales_qty").alias("qty"),
        sum_or_null("share_favourable_after_fee").alias("net"),
        sum_or_null("cost_amount").alias("cost"),
        sum_or_null("gross_profit_amount").alias("profit"),
        F.sum(F.when(F.col("gross_profit_amount").isNotNull(), F.col("share_favourable_after_fee"))).alias("net_p"),
    ]


def margin_by_shop_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales, cost, gross profit and margin per shop and order month."""
    lines = order_history(spark, base_dir, "shop_code", "order_time", "trade_no", *MARGIN_COLUMNS).withColumn("month", F.date_format("order_time", "yyyy-MM"))
    agg = lines.groupBy("shop_code", "month").agg(
        F.count_distinct("trade_no").alias("orders"), F.count(F.lit(1)).alias("lines"), *_margin_aggs())
    return agg.select("shop_code", "month", "orders", "lines", "qty", "net", "cost", "profit",
                      _margin_rate().alias("margin_rate"))


def margin_by_goods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, net sales, gross profit and margin per goods item."""
    agg = order_history(spark, base_dir, "goods_no", "goods_name", "trade_no", *MARGIN_COLUMNS).groupBy("goods_no").agg(
        F.min("goods_name").alias("goods_name"), F.count_distinct("trade_no").alias("orders"), *_margin_aggs())
    return agg.select("goods_no", "goods_name", "orders", "qty", "net", "cost", "profit",
                      _margin_rate().alias("margin_rate"))


def daily_sales_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = order_history(spark, base_dir, "display_warehouse_name", "order_time", "trade_no", "sales_qty", "share_favourable_after_fee").withColumn("order_date", F.to_date("order_time"))
    return lines.groupBy("display_warehouse_name", "order_date").agg(
        F.count_distinct("trade_no").alias("orders"),
        sum_or_null("sales_qty").alias("qty"),
        sum_or_null("share_favourable_after_fee").alias("net"))


def net_sales_by_channel_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and gross profit per channel type and order month."""
    channels = read_table(spark, base_dir, "channels").select(
        F.col("channelCode").alias("shop_code"), F.col("channelType").alias("channel_type"))
    lines = order_history(spark, base_dir, "shop_code", "order_time", "trade_no", "share_favourable_after_fee", "gross_profit_amount").join(channels, "shop_code", "left")
    lines = lines.withColumn("month", F.date_format("order_time", "yyyy-MM"))
    return lines.groupBy("channel_type", "month").agg(
        F.count_distinct("trade_no").alias("orders"),
        sum_or_null("share_favourable_after_fee").alias("net"),
        sum_or_null("gross_profit_amount").alias("profit"))


def refund_rate_by_goods(spark: SparkSession, base_dir: str) -> DataFrame:
    refunded = F.col("refund_status") == REFUND_DONE
    agg = order_history(spark, base_dir, "goods_no", "refund_status", "share_favourable_after_fee").where(F.col("goods_no").isNotNull()).groupBy("goods_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(refunded).alias("refunded_lines"),
        F.coalesce(F.sum(F.when(refunded, F.col("share_favourable_after_fee"))),
                   F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("refunded_net"))
    return agg.select("goods_no", "lines", "refunded_lines",
                      (F.col("refunded_lines") / F.col("lines")).alias("refund_rate"), "refunded_net")


def gift_cost_by_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    gifts = order_history(spark, base_dir, "shop_code", "is_gift", "sales_qty", "cost_amount").where(F.col("is_gift") == "1")
    return gifts.groupBy("shop_code").agg(
        F.count(F.lit(1)).alias("gift_lines"),
        sum_or_null("sales_qty").alias("gift_qty"),
        sum_or_null("cost_amount").alias("gift_cost"))


def loss_making_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_history(
        spark, base_dir, "trade_no", "sub_trade_id", "goods_no", "shop_code", "share_favourable_after_fee", "cost_amount",
        "gross_profit_amount", "gross_profit_rate").where(F.col("gross_profit_amount") < 0)


def api_profit_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upstream's per-order profit (taken once) against the sum of line profits."""
    agg = order_history(spark, base_dir, "trade_no", "api_gross_profit", "gross_profit_amount").groupBy("trade_no").agg(
        F.max("api_gross_profit").alias("api_profit"),
        sum_or_null("gross_profit_amount").alias("computed_profit"),
        F.count_if(F.col("gross_profit_amount").isNull()).alias("null_lines"))
    both = agg.where(F.col("api_profit").isNotNull() & F.col("computed_profit").isNotNull())
    return both.select("trade_no", "api_profit", "computed_profit",
                       (F.col("api_profit") - F.col("computed_profit")).cast("decimal(29,4)").alias("gap"),
                       "null_lines")


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_history(spark, base_dir, "customer_code", "trade_no", "share_favourable_after_fee", "order_time").groupBy("customer_code").agg(
        F.count_distinct("trade_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        sum_or_null("share_favourable_after_fee").alias("net"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"))


def retention_cohorts(lines: DataFrame) -> DataFrame:
    """Per week of first order and week since then: customers who came back, their orders and net sales.

    Lines are first summed per customer and week, so a customer with very many
    orders is a few rows by the time their first week is looked up.
    """
    day = F.to_date("order_time")
    weekly = lines.where("customer_code IS NOT NULL AND order_time IS NOT NULL").groupBy(
        "customer_code", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.count_distinct("trade_no").alias("orders"), F.sum("share_favourable_after_fee").alias("net"))
    weekly = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_code")))
    weeks = weekly.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), sum_or_null("net").alias("net"))
    customers = F.max(F.when(F.col("week_no") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("customers", customers).select(
        "cohort_week", "week_no", "customers", "active", "orders", "net", (F.col("active") / F.col("customers")).alias("retention"))


def customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers come back in the weeks after their first order, and what they spend."""
    return retention_cohorts(order_history(
        spark, base_dir, "customer_code", "order_time", "trade_no", "share_favourable_after_fee"))


def top_goods_by_shop(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` goods by net sales in each shop (ties by goods number).

    Ranking runs over per-(shop, goods) totals, so a window group holds one row
    per goods item of a shop, never the shop's lines.
    """
    per = (order_history(spark, base_dir, "shop_code", "goods_no", "share_favourable_after_fee").where(F.col("goods_no").isNotNull())
           .groupBy("shop_code", "goods_no")
           .agg(F.coalesce(F.sum("share_favourable_after_fee"), F.lit(0)).cast("decimal(28,4)").alias("net")))
    w = Window.partitionBy("shop_code").orderBy(F.col("net").desc(), F.col("goods_no").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("shop_code", F.col("rank").cast("int"), "goods_no", "net"))


def goods_pairs_in_orders(spark: SparkSession, base_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of goods found together in at least ``min_orders`` orders.

    Each order counts a goods item once. A pair can only reach ``min_orders``
    when both items do, so items in fewer orders are dropped first (exact
    pruning).
    """
    lines = (order_history(spark, base_dir, "trade_no", "goods_no", "is_gift")
             .where(F.col("goods_no").isNotNull() & ~F.col("is_gift").eqNullSafe("1"))
             .select("trade_no", "goods_no").distinct())
    frequent = lines.groupBy("goods_no").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = lines.where(F.col("trade_no").isNotNull()).join(frequent.select("goods_no"), "goods_no", "left_semi")
    return pairs_in_baskets(kept, "trade_no", "goods_no").where(F.col("orders") >= min_orders)


def pairs_in_baskets(items: DataFrame, basket: str, item: str, chunk: int = 500) -> DataFrame:
    """In how many baskets (``orders``) two items stand together, ``goods_a`` before ``goods_b``.

    ``items`` has each item of a basket once. A basket of up to ``chunk`` items forms its pairs in
    place. A larger one is cut into chunks, and each two chunks meet as a group of their own, so
    the pairs of one huge basket are the work of many tasks.
    """
    baskets = items.groupBy(basket).agg(F.sort_array(F.collect_list(item)).alias("goods")).where(F.size("goods") >= 2)
    small = baskets.where(F.size("goods") <= chunk).select(F.col("goods").alias("a"), F.col("goods").alias("b"), F.lit(True).alias("same"))
    starts = F.sequence(F.lit(1), F.size("goods"), F.lit(chunk))
    chunks = baskets.where(F.size("goods") > chunk).select(
        basket, F.size(starts).alias("chunks"), F.posexplode(F.transform(starts, lambda at: F.slice("goods", at, chunk))).alias("at", "part"))
    met = chunks.select(basket, "at", "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    large = met.groupBy(basket, F.least("at", "other").alias("low"), F.greatest("at", "other").alias("high")).agg(
        F.min_by("part", "at").alias("a"), F.max_by("part", "at").alias("b")).select("a", "b", (F.col("low") == F.col("high")).alias("same"))
    firsts = small.union(large).select("b", "same", F.posexplode("a").alias("at", "goods_a"))
    later = F.when(F.col("same"), F.slice("b", F.col("at") + 2, F.size("b"))).otherwise(F.col("b"))
    return firsts.select("goods_a", F.explode(later).alias("goods_b")).groupBy("goods_a", "goods_b").agg(F.count(F.lit(1)).alias("orders"))


def exclude_gifts(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = order_history(spark, base_dir, "trade_no", "sub_trade_id", "is_gift")
    return lines.where(~F.col("is_gift").eqNullSafe("1")).select("trade_no", "sub_trade_id", "is_gift")


def filter_valid_status(lines: DataFrame, statuses: DataFrame, status_col: str = "status") -> DataFrame:
    """Keep lines whose ``trade_status`` is in the caller's status table.

    A semi-join: repeated statuses never repeat lines; a null status never
    matches. The status table is small and broadcast by size.
    """
    s = statuses.select(F.col(status_col).alias("trade_status"))
    return lines.join(s, "trade_status", "left_semi")


def filter_refund_status(spark: SparkSession, base_dir: str, statuses=(REFUND_DONE,), mode: str = "drop") -> DataFrame:
    """Keep (``mode='keep'``) or drop lines by refund status; amounts are untouched.
    A null status is kept when dropping and dropped when keeping."""
    lines = order_history(spark, base_dir, "trade_no", "sub_trade_id", "refund_status", "share_favourable_after_fee")
    hit = F.col("refund_status").isin(*statuses)
    out = lines.where(~F.coalesce(hit, F.lit(False))) if mode == "drop" else lines.where(hit)
    return out.select("trade_no", "sub_trade_id", "refund_status", "share_favourable_after_fee")


def select_measure_basis(spark: SparkSession, base_dir: str, quantity: str = "shipped",
                         amount: str = "list") -> DataFrame:
    """Pick the report basis: shipped or ordered quantity, list or net amount;
    the margin rate shown as a percentage text such as ``33.33%``."""
    qty = {"shipped": "actual_send_count", "ordered": "sales_qty"}[quantity]
    amt = {"list": "sales_amount", "net": "share_favourable_after_fee"}[amount]
    pct = round_half_up(F.col("gross_profit_rate") * 100, 2, 12)
    return order_history(spark, base_dir, "trade_no", "sub_trade_id", qty, amt, "gross_profit_rate").select(
        "trade_no", "sub_trade_id", F.col(qty).alias("measure_qty"), F.col(amt).alias("measure_amount"),
        F.when(pct.isNotNull(), F.concat(pct.cast("string"), F.lit("%"))).alias("margin_pct"))


# -- the raw order feed -------------------------------------------------------------

def _latest_live_orders(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    """``fields`` of each order's latest accepted record, if that is not deleted."""
    records = accepted_order_records(*feeds(spark, base_dir)).select("tradeNo", "fetched_at", "page_id", "isDelete", *fields)
    latest = latest_per_key(records, ["tradeNo"], ["fetched_at", "page_id", "tradeNo"])
    return latest.where(~F.col("isDelete").eqNullSafe(1))


def fulfilment_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from payment to dispatch and the share of late dispatches per
    shipping warehouse and carrier."""
    fields = ("warehouseName", "logisticName", "payTime", "consignTime", "lastShipTime")
    o = _latest_live_orders(spark, base_dir, *fields).select(
        F.col("warehouseName").alias("warehouse_name"), F.col("logisticName").alias("logistics_name"),
        parse_timestamp("payTime").alias("pay"), parse_timestamp("consignTime").alias("sent"),
        parse_timestamp("lastShipTime").alias("due"))
    o = o.where(F.col("pay").isNotNull() & F.col("sent").isNotNull())
    seconds = seconds_between("pay", "sent")
    agg = o.groupBy("warehouse_name", "logistics_name").agg(
        F.count(F.lit(1)).alias("shipped"),
        (F.avg(seconds) / 3600.0).alias("avg_hours"),
        (F.max(seconds) / 3600.0).alias("max_hours"),
        F.count_if(F.col("due").isNotNull() & (F.col("sent") > F.col("due"))).alias("late"))
    return agg.select("warehouse_name", "logistics_name", "shipped", "avg_hours", "max_hours", "late",
                      (F.col("late") / F.col("shipped")).alias("late_share"))


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, pages = feeds(spark, base_dir)
    return accepted_order_records(orders, pages).select(
        F.col("tradeNo").alias("trade_no"), "fetched_at", "page_id",
        F.col("tradeStatus").alias("status"), F.col("isDelete").alias("is_delete"),
        F.col("gmtModified").alias("gmt_modified"), F.col("consignTime").alias("consign_time"))


def late_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status, modification time, dispatch time or delete flag
    differ between their first and latest accepted versions."""
    v = _versions(spark, base_dir)
    rank = F.struct("fetched_at", "page_id")
    state = F.struct("fetched_at", "status", "is_delete", "gmt_modified", "consign_time")
    agg = v.groupBy("trade_no").agg(
        F.count_distinct("fetched_at").alias("versions"),
        F.min_by(state, rank).alias("f"), F.max_by(state, rank).alias("l"))
    changed = ~(F.col("f.status").eqNullSafe(F.col("l.status")) & F.col("f.is_delete").eqNullSafe(F.col("l.is_delete"))
                & F.col("f.gmt_modified").eqNullSafe(F.col("l.gmt_modified"))
                & F.col("f.consign_time").eqNullSafe(F.col("l.consign_time")))
    return agg.where(changed).select(
        "trade_no", "versions", F.col("f.fetched_at").alias("first_fetched_at"),
        F.col("l.fetched_at").alias("last_fetched_at"), F.col("f.status").alias("first_status"),
        F.col("l.status").alias("last_status"), F.col("f.is_delete").alias("first_is_delete"),
        F.col("l.is_delete").alias("last_is_delete"))


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each order's (status, delete flag) across fetches.

    Versions are ordered per order; a run starts where the state differs from
    the previous version's (null equal to null). An order's versions are few,
    so the window per order is small.
    """
    v = _versions(spark, base_dir)
    w = Window.partitionBy("trade_no").orderBy("fetched_at", "page_id")
    prev_same = (F.lag("status").over(w).eqNullSafe(F.col("status"))
                 & F.lag("is_delete").over(w).eqNullSafe(F.col("is_delete"))
                 & F.lag("fetched_at").over(w).isNotNull())
    starts = v.withColumn("_same", prev_same).where(~F.col("_same"))
    w2 = Window.partitionBy("trade_no").orderBy("fetched_at", "page_id")
    runs = starts.withColumn("valid_to", F.lead("fetched_at").over(w2))
    return runs.select("trade_no", F.col("fetched_at").alias("valid_from"), "valid_to",
                       F.col("status").alias("trade_status"), "is_delete",
                       F.col("valid_to").isNull().alias("is_current"))


# Raw order fields profiled by the feed-quality report: (field, kind).
HEADER_FIELDS = (("tradeTime", "time"), ("payTime", "time"), ("consignTime", "time"), ("shopCode", "text"),
                 ("customerCode", "text"), ("isDelete", "id"))
LINE_FIELDS = (("subTradeId", "text"), ("sellCount", "amount"), ("cost", "amount"),
               ("shareFavourableAfterFee", "amount"), ("divideSellTotal", "amount"))


def _profile(value: F.Column, kind: str) -> list[F.Column]:
    text = value.cast("string")
    blank = text.isNotNull() & is_blank(text)
    if kind == "time":
        bad = ~blank & text.isNotNull() & parse_timestamp(text).isNull()
    elif kind == "amount":
        bad = ~blank & text.isNotNull() & parse_decimal(text).isNull()
    else:
        bad = F.lit(False)
    return [F.count(F.lit(1)), F.count_if(text.isNull()), F.count_if(blank), F.count_if(bad)]


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw field: values, nulls, blanks and unparsable values, over every
    landed row (header fields) and every line element (line fields)."""
    orders = read_table(spark, base_dir, "trade_orders")
    h = orders.agg(*[c.alias(f"{f}_{i}") for f, k in HEADER_FIELDS for i, c in enumerate(_profile(F.col(f), k))])
    lines = orders.select(F.explode("goodsDetail").alias("g"))
    ln = lines.agg(*[c.alias(f"{f}_{i}") for f, k in LINE_FIELDS
                     for i, c in enumerate(_profile(F.col("g").getField(f), k))])

    def unpivot(df, fields, prefix):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(prefix + f).alias("field"), *[F.col(f"{f}_{i}").cast("bigint").alias(n)
                                                       for i, n in enumerate(("values", "nulls", "blanks", "bad"))])
            for f, _ in fields])).alias("r")).select("r.*")

    return unpivot(h, HEADER_FIELDS, "").unionByName(unpivot(ln, LINE_FIELDS, "goodsDetail."))


def unwrap_order_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per response page: accepted, reason and records carried."""
    orders, pages = feeds(spark, base_dir)
    return unwrap_op(orders, pages)[1]


def order_page_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_op(read_table(spark, base_dir, "order_pages"))


def page_calls(attempts: DataFrame) -> DataFrame:
    """One row per call for a page: failed attempts before its first success, and the time they took.

    A call has a handful of attempts, so its window is small.
    """
    attempt = F.struct("started_at", "attempt_id")
    ok = F.coalesce((F.col("code") == 200) & (F.coalesce("sub_code", F.lit("")) == ""), F.lit(False))
    known = attempts.withColumns({"attempt": attempt, "ok": ok})
    known = known.withColumn("success", F.min(F.when(F.col("ok"), F.col("attempt"))).over(Window.partitionBy("call_id")))
    failed = F.col("success").isNull() | (F.col("attempt") < F.col("success"))
    calls = known.groupBy("call_id").agg(
        F.min_by(F.struct("window_start", "window_end", "page_index"), "attempt").alias("first"),
        F.max("ok").alias("succeeded"), F.count_if(failed).alias("failed_attempts"),
        F.count_if(failed & (F.col("code") == 429)).alias("rate_limited"),
        F.count_if(failed & F.col("code").isNull()).alias("unanswered"),
        F.min("started_at").alias("began"),
        F.coalesce(F.min("success.started_at"), F.max_by("ended_at", "attempt")).alias("until"))
    lost = (F.col("until") - F.col("began")).cast("interval second").cast("decimal(18,6)").cast("double")
    return calls.select("call_id", "first.*", "succeeded", "failed_attempts", "rate_limited", "unanswered", lost.alias("lost_seconds"))


def window_retries(calls: DataFrame) -> DataFrame:
    """Totals of :func:`page_calls` per requested window; ``partly_unread`` where a call never succeeded."""
    return calls.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("calls"), *[F.sum(c).alias(c) for c in ("failed_attempts", "rate_limited", "unanswered", "lost_seconds")],
        F.max(~F.col("succeeded")).alias("partly_unread"))


def order_pages_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed attempts before each order page, and the time lost to them."""
    return page_calls(read_table(spark, base_dir, "page_attempts"))


# -- estimates ---------------------------------------------------------------------

def approx_distinct_buyers_by_shop_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per shop and order day."""
    lines = order_history(spark, base_dir, "shop_code", "customer_code", "order_time").where(F.col("customer_code").isNotNull() & F.col("order_time").isNotNull())
    return lines.groupBy("shop_code", F.to_date("order_time").alias("order_date")).agg(
        F.approx_count_distinct("customer_code", rsd).cast("double").alias("buyers_est"))


def approx_unit_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per goods item.

    ``percentile_approx`` keeps a mergeable summary per group (rank error at
    most n / accuracy), so it combines map-side like any other aggregate.
    """
    lines = order_history(spark, base_dir, "goods_no", "allocated_unit_price").where(
        F.col("goods_no").isNotNull() & F.col("allocated_unit_price").isNotNull())
    price = F.col("allocated_unit_price").cast("double")
    q = F.percentile_approx(price, [0.5, 0.9], accuracy)
    return lines.groupBy("goods_no").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "goods_no", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def frequent_goods_sketch(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Goods making up at least ``share`` of all live order lines.

    Counts are exact (a partially aggregated count per item), which is within
    any error bound; the total is a scalar subquery, not a driver round trip.
    """
    lines = order_history(spark, base_dir, "goods_no").where(F.col("goods_no").isNotNull())
    total = lines.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = lines.groupBy("goods_no").agg(F.count(F.lit(1)).cast("double").alias("lines_est"))
    return counts.where(F.col("lines_est") >= F.lit(share) * total).select(
        "goods_no", "lines_est", (F.col("lines_est") / total).alias("share_est"))

