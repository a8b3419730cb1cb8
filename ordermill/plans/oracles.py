"""Reference SQL (DuckDB dialect) stating what some queries return.

Each entry reads the landed tables registered as views under their names and
is an independent statement of the query's rules, used to test the Spark
plans. Decimal division is done in integer arithmetic, since rounding a
binary float result is not exact: round-half-away-from-zero of a / b to k
places is ``sign * ((2*|a|*10^k + |b|) // (2*|b|))`` on the scaled integers.
"""

# The order-line fact's key, net amount and margin metrics, trailing 31 days to 2026-07-31.
SALES_ORDER_DETAIL_SQL = r"""
WITH accepted AS (
    SELECT t.* FROM trade_orders t
    WHERE t.page_id IN (SELECT page_id FROM order_pages WHERE code = 200 AND coalesce(sub_code, '') = '')
), latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(tradeNo))
                               ORDER BY fetched_at DESC, page_id DESC, tradeNo DESC) = 1
), in_range AS (
    SELECT * FROM latest
    WHERE try_strptime(tradeTime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-07-01 00:00:00'
      AND try_strptime(tradeTime, '%Y-%m-%d %H:%M:%S') <  TIMESTAMP '2026-08-01 00:00:00'
      AND isDelete IS DISTINCT FROM 1
), lines AS (
    SELECT r.tradeNo, s.i - 1 AS pos,
           CASE WHEN coalesce(len(r.goodsDetail), 0) >= s.i THEN r.goodsDetail[s.i] END AS g
    FROM in_range r,
         LATERAL (SELECT unnest(range(1, greatest(coalesce(len(r.goodsDetail), 0), 1) + 1)) AS i) s
), clean AS (
    SELECT tradeNo, pos,
           CASE WHEN g.subTradeId IN ('', 'nan', 'None', 'NaT') THEN NULL ELSE g.subTradeId END AS sub,
           CASE WHEN g.goodsNo IN ('', 'nan', 'None', 'NaT') THEN NULL ELSE g.goodsNo END AS goods_no,
           coalesce(
               TRY_CAST(CASE WHEN g.shareFavourableAfterFee IN ('', 'nan', 'None', 'NaT') THEN NULL
                             ELSE g.shareFavourableAfterFee END AS DECIMAL(18, 4)),
               TRY_CAST(CASE WHEN g.divideSellTotal IN ('', 'nan', 'None', 'NaT') THEN NULL
                             ELSE g.divideSellTotal END AS DECIMAL(18, 4)),
               TRY_CAST(CASE WHEN g.sellTotal IN ('', 'nan', 'None', 'NaT') THEN NULL
                             ELSE g.sellTotal END AS DECIMAL(18, 4))) AS net,
           TRY_CAST(CASE WHEN g.sellCount IN ('', 'nan', 'None', 'NaT') THEN NULL ELSE g.sellCount END
                    AS DECIMAL(18, 4)) AS qty,
           TRY_CAST(CASE WHEN g.cost IN ('', 'nan', 'None', 'NaT') THEN NULL ELSE g.cost END
                    AS DECIMAL(18, 4)) AS cost
    FROM lines
), keyed AS (
    SELECT *,
           CASE WHEN sub IS NULL OR regexp_matches(sub, '^[\s\x{3000}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{0085}\x{000b}]*$')
                THEN tradeNo || '_' || coalesce(goods_no, '') || '_' || CAST(pos AS VARCHAR)
                ELSE sub END AS sub_trade_id,
           CAST(net * 10000 AS HUGEINT) AS n4,
           CAST(qty * 10000 AS HUGEINT) AS q4,
           CAST((net - cost) * 10000 AS HUGEINT) AS p4
    FROM clean
), one AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(tradeNo)), lower(strip_accents(sub_trade_id))
                               ORDER BY pos) = 1
)
SELECT tradeNo AS trade_no, sub_trade_id, goods_no,
       net AS share_favourable_after_fee,
       CASE WHEN q4 <> 0 THEN CAST(CAST(sign(n4) * sign(q4) * ((2 * abs(n4) * 10000 + abs(q4)) // (2 * abs(q4)))
                                        AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4)) END AS allocated_unit_price,
       CAST(net - cost AS DECIMAL(18, 4)) AS gross_profit_amount,
       CASE WHEN n4 <> 0 AND p4 IS NOT NULL
             AND abs(sign(p4) * sign(n4) * ((2 * abs(p4) * 1000000 + abs(n4)) // (2 * abs(n4)))) < 10000000000
            THEN CAST(CAST(sign(p4) * sign(n4) * ((2 * abs(p4) * 1000000 + abs(n4)) // (2 * abs(n4)))
                           AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(10, 6)) END AS gross_profit_rate
FROM one
"""

FILTER_SOFT_DELETED_SQL = """
SELECT tradeNo, page_id, isDelete AS is_delete FROM trade_orders WHERE isDelete IS DISTINCT FROM 1
"""

FILTER_TRAILING_DAYS_SQL = """
SELECT tradeNo, page_id, try_strptime(tradeTime, '%Y-%m-%d %H:%M:%S') AS order_time
FROM trade_orders
WHERE try_strptime(tradeTime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-07-01 00:00:00'
  AND try_strptime(tradeTime, '%Y-%m-%d %H:%M:%S') <  TIMESTAMP '2026-08-01 00:00:00'
"""

FILTER_MONTH_TO_DATE_SQL = """
SELECT export_id, order_no, try_strptime(order_time, '%Y-%m-%d %H:%M:%S') AS order_time
FROM header_exports
WHERE try_strptime(order_time, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-07-01 00:00:00'
  AND try_strptime(order_time, '%Y-%m-%d %H:%M:%S') <  TIMESTAMP '2026-07-21 00:00:00'
"""

WAREHOUSE_LIST_SQL = """
SELECT warehouseId AS warehouse_id, warehouseCode AS warehouse_code, warehouseName AS warehouse_name
FROM warehouses
WHERE isDelete IS DISTINCT FROM 1 AND isBlockup IS DISTINCT FROM 1 AND coalesce(warehouseCode, '') <> ''
"""

UNWRAP_ORDER_PAGES_SQL = """
WITH counts AS (SELECT page_id, count(*) AS records FROM trade_orders GROUP BY page_id)
SELECT p.page_id,
       (p.code = 200 AND coalesce(p.sub_code, '') = '') AS accepted,
       CASE WHEN p.code = 200 AND coalesce(p.sub_code, '') = '' THEN NULL
            ELSE CAST(p.code AS VARCHAR) || CASE WHEN coalesce(p.sub_code, '') <> '' THEN ':' || p.sub_code ELSE '' END
                 || ':' || coalesce(p.msg, '') END AS reason,
       coalesce(c.records, 0) AS records
FROM order_pages p LEFT JOIN counts c USING (page_id)
UNION ALL
SELECT NULL, false, 'unknown page', sum(c.records)
FROM counts c WHERE c.page_id IS NULL OR c.page_id NOT IN (SELECT page_id FROM order_pages)
HAVING sum(c.records) > 0
"""

BLANK_TEXT_NULLS_SQL = """
SELECT export_id,
       CASE WHEN order_no IS NULL OR order_no IN ('nan', 'None', 'NaT') THEN '' ELSE order_no END AS order_no,
       CASE WHEN shipped_time IS NULL OR shipped_time IN ('nan', 'None', 'NaT') THEN '' ELSE shipped_time END
           AS shipped_time,
       CASE WHEN merge_note IS NULL OR merge_note IN ('nan', 'None', 'NaT') THEN '' ELSE merge_note END AS merge_note,
       CASE WHEN order_time IS NULL OR order_time IN ('nan', 'None', 'NaT') THEN '' ELSE order_time END AS order_time,
       CASE WHEN flag IS NULL OR flag IN ('nan', 'None', 'NaT') THEN '' ELSE flag END AS flag
FROM header_exports
"""

ORACLES: dict[str, str] = {
    "sales_order_detail": SALES_ORDER_DETAIL_SQL,
    "filter_soft_deleted": FILTER_SOFT_DELETED_SQL,
    "filter_trailing_days": FILTER_TRAILING_DAYS_SQL,
    "warehouse_list": WAREHOUSE_LIST_SQL,
    "unwrap_order_pages": UNWRAP_ORDER_PAGES_SQL,
}
