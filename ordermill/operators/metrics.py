"""Line-level derived values: fallback resolution and exact-decimal margin metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import decimal_div, null_tokens, parse_decimal, round_half_up


def resolve_line_fallbacks(df: DataFrame, *, line_source_no: str, header_online_no: str,
                           line_warehouse: str, header_warehouse: str,
                           after_fee: str, divided_total: str, sell_total: str) -> DataFrame:
    """Resolve each line's shop order number, display warehouse and net amount.

    * ``online_order_no``: the line's source order number, else the header's.
    * ``display_warehouse_name``: the line's stock warehouse, else the header's.
    * ``share_favourable_after_fee`` (net): after-discount amount, else divided
      total, else sell total, each as ``decimal(18,4)``. Zero is a value and
      does not fall through; missing tokens and unparsable text do.
    """
    return df.withColumns({
        "online_order_no": F.coalesce(null_tokens(line_source_no), null_tokens(header_online_no)),
        "display_warehouse_name": F.coalesce(null_tokens(line_warehouse), null_tokens(header_warehouse)),
        "share_favourable_after_fee": F.coalesce(
            parse_decimal(after_fee), parse_decimal(divided_total), parse_decimal(sell_total)),
    })


# A margin rate must fit decimal(10,6): magnitudes of 10,000 or more are null.
RATE_LIMIT = 10000


def line_margin_metrics(df: DataFrame, *, net: str = "share_favourable_after_fee", quantity: str = "sales_qty",
                        cost: str = "cost_amount") -> DataFrame:
    """Allocated unit price, gross profit and gross margin rate in exact decimals.

    * ``allocated_unit_price`` = net / quantity, half away from zero to 4 places;
      null when quantity is 0 or null.
    * ``gross_profit_amount`` = net - cost (cost is already a line total); null
      when either is null. Losses stay negative.
    * ``gross_profit_rate`` = profit / net to 6 places; null when net is 0 or
      null, profit is null, or the rate's magnitude reaches 10,000.
    """
    profit = round_half_up(F.col(net) - F.col(cost), 4, 18)
    rate = F.round(F.try_divide(profit, F.col(net)), 6)
    return df.withColumns({
        "allocated_unit_price": decimal_div(net, quantity, 4, 18),
        "gross_profit_amount": profit,
        "gross_profit_rate": F.when(F.abs(rate) < RATE_LIMIT, rate).try_cast("decimal(10,6)"),
    })
