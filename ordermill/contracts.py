"""Table contracts: declared source schemas, field mappings, target columns and labels.

A contract lists, per target column, its name, Spark type and display label.
The mappings say which upstream field feeds which column. Operators take these
as arguments, so one transform chain serves every table.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# ---------------------------------------------------------------------------
# Declared schemas of the landed feeds (DDL strings, parsed by Spark).
# ---------------------------------------------------------------------------

ORDER_LINE_FIELDS = (
    "subTradeId", "goodsNo", "goodsName", "skuNo", "specName", "barcode", "brandName",
    "brandId", "tradeGoodsName", "platGoodsId", "inventoryWarehouseName", "refundStatus",
    "isGift", "isFit", "sourceSubtradeNo", "sourceTradeNo", "actualSendCount", "sellCount",
    "sellPrice", "discountFee", "sellTotal", "cost", "shareFavourableFee",
    "shareFavourableAfterFee", "divideSellTotal", "shareOrderDiscountFee",
)

TRADE_ORDERS_DDL = (
    "tradeNo string, tradeId string, tradeStatus int, tradeStatusExplain string, "
    "tradeType string, tradeTime string, payTime string, consignTime string, "
    "lastShipTime string, gmtCreate string, gmtModified string, shopName string, "
    "shopId string, shopCode string, logisticName string, mainPostid string, "
    "warehouseName string, customerCode string, customerName string, "
    "onlineTradeNo string, sourceTradeNo string, grossProfit string, isDelete bigint, "
    "customerTags array<string>, "
    "packageDetail array<struct<packageNo: string, weight: string>>, "
    "goodsDetail array<struct<" + ", ".join(f"{f}: string" for f in ORDER_LINE_FIELDS) + ">>, "
    "page_id bigint, fetched_at timestamp_ntz"
)

ORDER_PAGES_DDL = (
    "page_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, page_index int, "
    "scroll_id string, next_scroll_id string, code int, sub_code string, msg string, "
    "fetched_at timestamp_ntz"
)

PAGE_ATTEMPTS_DDL = (
    "attempt_id bigint, call_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, page_index int, "
    "scroll_id string, started_at timestamp_ntz, ended_at timestamp_ntz, code int, sub_code string, msg string"
)

STOCK_PAGES_DDL = (
    "request_id bigint, warehouse_code string, page_index int, requested_at timestamp_ntz, "
    "code int, sub_code string, msg string, response string"
)

LOT_STOCK_COLUMNS = (
    "warehouse_name", "lot_no", "goods_no", "goods_name", "spec", "barcode", "brand",
    "total_qty", "stock_qty", "available_qty", "produced_on", "expires_on", "shelf_life",
    "shelf_life_unit", "days_left", "days_left_pct", "category",
)
LOT_STOCK_DDL = ", ".join(f"{c} string" for c in LOT_STOCK_COLUMNS) + ", exported_at timestamp_ntz"

HEADER_EXPORT_TEXT_COLUMNS = (
    "flag", "order_no", "order_status", "settle_status", "shop_name", "handling_time",
    "paid_time", "ship_warehouse", "carrier", "tracking_no", "shop_order_no", "shipped_time",
    "order_type", "amount_due", "goods_count", "goods_summary", "merge_note", "order_time",
    "channel_type", "amount_paid", "city",
)
HEADER_EXPORTS_DDL = (
    "export_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
    "exported_at timestamp_ntz, " + ", ".join(f"{c} string" for c in HEADER_EXPORT_TEXT_COLUMNS)
)

WAREHOUSES_DDL = (
    "warehouseId string, warehouseCode string, warehouseName string, isBlockup bigint, "
    "isDelete bigint, gmtModified string"
)

STOCK_EXPORTS_DDL = (
    "row_id long, file_id long, file_name string, landed_at timestamp_ntz, row_no long, "
    "cells array<struct<header: string, value: string>>"
)

CHANNELS_DDL = (
    "channelId string, channelCode string, channelName string, channelType string, "
    "companyName string, departName string, isBlockup bigint, gmtModified string"
)

SOURCE_DDL = {
    "trade_orders": TRADE_ORDERS_DDL,
    "order_pages": ORDER_PAGES_DDL,
    "page_attempts": PAGE_ATTEMPTS_DDL,
    "stock_pages": STOCK_PAGES_DDL,
    "lot_stock": LOT_STOCK_DDL,
    "header_exports": HEADER_EXPORTS_DDL,
    "stock_exports": STOCK_EXPORTS_DDL,
    "warehouses": WAREHOUSES_DDL,
    "channels": CHANNELS_DDL,
}


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])


# ---------------------------------------------------------------------------
# Order lines.
# ---------------------------------------------------------------------------

# Prefix that flattening puts before every line field ("goods_" in the upstream's labels).
LINE_PREFIX = "货品_"

# Header API field -> order-line column. Two spellings of the shop code exist
# upstream; both feed shop_code.
ORDER_HEADER_MAP = {
    "tradeNo": "trade_no",
    "tradeId": "trade_id",
    "sourceTradeNo": "source_trade_no",
    "onlineTradeNo": "online_trade_no",
    "shopName": "shop_name",
    "shopId": "shop_id",
    "shopcode": "shop_code",
    "shopCode": "shop_code",
    "logisticName": "logistics_name",
    "mainPostid": "logistics_no",
    "warehouseName": "warehouse_name",
    "customerCode": "customer_code",
    "customerName": "customer_name",
    "tradeStatus": "trade_status",
    "tradeStatusExplain": "trade_status_explain",
    "tradeType": "trade_type",
    "tradeTime": "order_time",
    "payTime": "pay_time",
    "consignTime": "consign_time",
    "lastShipTime": "last_ship_time",
    "gmtCreate": "gmt_create",
    "gmtModified": "gmt_modified",
    "grossProfit": "api_gross_profit",
    "isDelete": "is_delete",
}

# Line API field -> order-line column. sourceTradeNo and shareFavourableAfterFee
# are kept under working names; they feed derived columns and are not published.
ORDER_LINE_MAP = {
    "subTradeId": "sub_trade_id",
    "goodsNo": "goods_no",
    "goodsName": "goods_name",
    "skuNo": "sku_no",
    "specName": "spec_name",
    "barcode": "barcode",
    "brandName": "brand_name",
    "brandId": "brand_id",
    "tradeGoodsName": "trade_goods_name",
    "platGoodsId": "plat_goods_id",
    "inventoryWarehouseName": "inventory_warehouse_name",
    "refundStatus": "refund_status",
    "isGift": "is_gift",
    "isFit": "is_fit",
    "sourceSubtradeNo": "source_sub_trade_no",
    "sourceTradeNo": "line_source_trade_no",
    "actualSendCount": "actual_send_count",
    "sellCount": "sales_qty",
    "sellPrice": "sales_price",
    "discountFee": "discount_fee",
    "sellTotal": "sales_amount",
    "cost": "cost_amount",
    "shareFavourableFee": "share_favourable_fee",
    "shareFavourableAfterFee": "after_fee_raw",
    "divideSellTotal": "divide_sell_total",
    "shareOrderDiscountFee": "share_order_discount_fee",
}

# Working columns of the conformed (pre-metric) order lines, as text, with the
# default used when the input lacks them (None means null).
ORDER_WORKING_DEFAULTS = {
    **{c: None for c in dict.fromkeys(ORDER_HEADER_MAP.values())},
    **{c: None for c in ORDER_LINE_MAP.values()},
    "is_delete": 0,
}

# The published order-line fact: (column, Spark type, display label), in order.
ORDER_LINE_CONTRACT = (
    ("trade_no", "string", "订单编号"),
    ("trade_id", "string", "订单ID"),
    ("online_order_no", "string", "网店订单号"),
    ("source_trade_no", "string", "来源订单号"),
    ("online_trade_no", "string", "网店订单号_订单级"),
    ("shop_name", "string", "渠道名称"),
    ("shop_id", "string", "渠道ID"),
    ("shop_code", "string", "渠道编码"),
    ("logistics_name", "string", "物流公司"),
    ("logistics_no", "string", "物流单号"),
    ("warehouse_name", "string", "发货仓库_订单级"),
    ("display_warehouse_name", "string", "发货仓库"),
    ("customer_code", "string", "客户编号"),
    ("customer_name", "string", "客户名称"),
    ("trade_status", "int", "订单状态"),
    ("trade_status_explain", "string", "订单状态描述"),
    ("trade_type", "string", "订单类型"),
    ("order_time", "timestamp_ntz", "下单时间"),
    ("pay_time", "timestamp_ntz", "付款时间"),
    ("consign_time", "timestamp_ntz", "发货时间"),
    ("last_ship_time", "timestamp_ntz", "承诺发货时间"),
    ("gmt_create", "timestamp_ntz", "创建时间"),
    ("gmt_modified", "timestamp_ntz", "最后修改时间"),
    ("sub_trade_id", "string", "子订单ID"),
    ("goods_no", "string", "货品编号"),
    ("goods_name", "string", "货品名称"),
    ("sku_no", "string", "规格编号"),
    ("spec_name", "string", "规格名称"),
    ("barcode", "string", "货品条码"),
    ("brand_name", "string", "品牌名称"),
    ("brand_id", "string", "品牌ID"),
    ("trade_goods_name", "string", "交易名称"),
    ("plat_goods_id", "string", "商品链接ID"),
    ("inventory_warehouse_name", "string", "货品仓库"),
    ("refund_status", "string", "退款状态"),
    ("is_gift", "string", "是否赠品"),
    ("is_fit", "string", "是否组合装"),
    ("source_sub_trade_no", "string", "来源子订单号"),
    ("actual_send_count", "decimal(18,4)", "实际发货数量"),
    ("sales_qty", "decimal(18,4)", "销售数量"),
    ("sales_price", "decimal(18,4)", "单价"),
    ("discount_fee", "decimal(18,4)", "优惠折扣"),
    ("sales_amount", "decimal(18,4)", "销售金额"),
    ("cost_amount", "decimal(18,4)", "货品成本"),
    ("share_favourable_fee", "decimal(18,4)", "分摊金额"),
    ("share_favourable_after_fee", "decimal(18,4)", "分摊后金额"),
    ("divide_sell_total", "decimal(18,4)", "分摊销售总额"),
    ("share_order_discount_fee", "decimal(18,4)", "分摊订单优惠"),
    ("allocated_unit_price", "decimal(18,4)", "分摊后单价"),
    ("cost_note", "string", "成本口径"),
    ("gross_profit_amount", "decimal(18,4)", "毛利额"),
    ("gross_profit_rate", "decimal(10,6)", "毛利率"),
    ("api_gross_profit", "decimal(18,4)", "API毛利"),
    ("data_date", "date", "数据日期"),
)
ORDER_LINE_COLUMNS = tuple(c for c, _, _ in ORDER_LINE_CONTRACT)
ORDER_LINE_KEY = ("trade_no", "sub_trade_id")

# The fixed cost-basis note stamped on every line ("to be confirmed").
COST_NOTE = "待确认"

# ---------------------------------------------------------------------------
# Stock snapshot.
# ---------------------------------------------------------------------------

# Stock record key -> snapshot column, in contract order. The upstream labels
# threedayQuantity as 30-day sales and field5 as 90-day sales.
STOCK_RECORD_MAP = {
    "warehouseName": "warehouse_name",
    "brandName": "brand_name",
    "goodsNo": "goods_no",
    "goodsName": "goods_name",
    "skuName": "sku_name",
    "canUseQuantity": "available_qty",
    "costPrice": "cost_price",
    "costValue": "stock_value",
    "currentQuantity": "stock_qty",
    "unitName": "unit_name",
    "distrubuteQuantity": "reserved_qty",
    "purchasingQuantity": "purchase_in_transit",
    "allocateQuantity": "transfer_in_transit",
    "salesReturnQuantity": "return_in_transit",
    "weekQuantity": "sales_7d",
    "threedayQuantity": "sales_30d",
    "field5": "sales_90d",
    "lastStockInTime": "last_stock_in_time",
    "skuBarcode": "barcode",
    "price6": "price_with_tax",
    "price7": "price_without_tax",
}

# Keys the stock API returns that the snapshot does not keep.
STOCK_DROPPED_KEYS = (
    "totalSaleQuantity", "orderingQuantity", "stockOutQuantity", "stockInQuantity", "lockingQuantity",
)

STOCK_CONTRACT = (
    ("warehouse_name", "string", "仓库"),
    ("brand_name", "string", "品牌"),
    ("goods_no", "string", "货品编号"),
    ("goods_name", "string", "货品名称"),
    ("sku_name", "string", "规格"),
    ("available_qty", "decimal(18,4)", "可用库存"),
    ("cost_price", "decimal(18,4)", "当前成本价"),
    ("stock_value", "decimal(18,4)", "库存金额"),
    ("stock_qty", "decimal(18,4)", "库存数量"),
    ("unit_name", "string", "单位"),
    ("reserved_qty", "decimal(18,4)", "渠道预留"),
    ("purchase_in_transit", "decimal(18,4)", "采购在途"),
    ("transfer_in_transit", "decimal(18,4)", "调拨在途"),
    ("return_in_transit", "decimal(18,4)", "退货在途"),
    ("sales_7d", "decimal(18,4)", "近7天销量"),
    ("sales_30d", "decimal(18,4)", "近30天销量"),
    ("sales_90d", "decimal(18,4)", "近90天销量(库存公式)"),
    ("last_stock_in_time", "string", "最近入库时间"),
    ("barcode", "string", "条码"),
    ("price_with_tax", "decimal(18,4)", "含税价"),
    ("price_without_tax", "decimal(18,4)", "不含税价"),
    ("data_date", "date", "数据日期"),
)
STOCK_COLUMNS = tuple(c for c, _, _ in STOCK_CONTRACT)

# Labels of the stock keys the snapshot drops, used by workbook imports that keep them.
STOCK_DROPPED_LABELS = {
    "totalSaleQuantity": "总销量",
    "orderingQuantity": "订购数量",
    "stockOutQuantity": "出库数量",
    "stockInQuantity": "入库数量",
    "lockingQuantity": "锁定数量",
}


def labels(contract) -> dict[str, str]:
    """Column -> display label of a contract."""
    return {c: label for c, _, label in contract}


def types(contract) -> dict[str, str]:
    """Column -> Spark type of a contract."""
    return {c: t for c, t, _ in contract}
