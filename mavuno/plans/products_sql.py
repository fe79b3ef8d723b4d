"""DuckDB reference SQL for the product reports, over views named like the tables."""

from mavuno.plans.sql_parts import (
    CURRENT_LINES_CTE,
    LINE_REVENUE_UNITS as LINE_REVENUE,
    MARGIN2,
    MARGIN_SUMS,
    MARKET_LINES_CTE,
    QUALIFIED_CTE,
    REJECT2,
    REV2,
    p2,
    r2,
    units,
    with_ctes,
)

_BASE = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE)

SKU_CATALOG_SQL = """
SELECT uv.id AS variant_id, p.id AS product_id, p.name AS product_name, c.id AS category_id,
       c.name AS category_name, uv.grade, uv.unit, uv.buying_price, p.shelf_life_days
FROM unit_variants uv LEFT JOIN products p ON uv.product_id = p.id LEFT JOIN categories c ON p.category_id = c.id"""

_PERF = f"""perf AS (
  SELECT p.name AS product_name, c.name AS category, ml.variant_id,
         count(DISTINCT ml.order_id) AS times_ordered, count(DISTINCT ml.month) AS months_active,
         {MARGIN_SUMS}, count(quantity_dispatched) AS n_u
  FROM ml JOIN unit_variants uv ON ml.variant_id = uv.id JOIN products p ON uv.product_id = p.id
       JOIN categories c ON p.category_id = c.id
  WHERE ml.market = 'Maasai Mara'
  GROUP BY ALL
), perf2 AS (
  SELECT product_name, category, variant_id, CAST(times_ordered AS BIGINT) AS times_ordered,
         CAST(months_active AS BIGINT) AS months_active, {REV2} AS total_revenue,
         {MARGIN2} AS gross_margin_pct, {REJECT2} AS rejection_rate_pct,
         {r2("qty_u", "n_u * 1000")} AS avg_qty_per_order
  FROM perf
)"""

SKU_PERFORMANCE_SQL = _BASE + ", " + _PERF + " SELECT * FROM perf2"

_VOL = f"""vol AS (
  SELECT p.name AS product_name, ml.variant_id, count(DISTINCT month) AS m, count(DISTINCT order_id) AS o,
         min(selling_price) AS pmin, max(selling_price) AS pmax, sum({units('selling_price', 2)}) AS ps,
         count(selling_price) AS pn,
         min(quantity_dispatched) AS qmin, max(quantity_dispatched) AS qmax,
         sum({units('quantity_dispatched', 3)}) AS qs, count(quantity_dispatched) AS qn
  FROM ml JOIN unit_variants uv ON ml.variant_id = uv.id JOIN products p ON uv.product_id = p.id
  WHERE ml.market = 'Maasai Mara'
  GROUP BY ALL HAVING count(DISTINCT month) >= 3
), vol2 AS (
  SELECT product_name, variant_id, CAST(m AS BIGINT) AS months_with_orders, CAST(o AS BIGINT) AS total_orders,
         {r2("o", "m", 1)} AS avg_orders_per_month,
         CAST(pmin AS DECIMAL(38,2)) AS min_price, CAST(pmax AS DECIMAL(38,2)) AS max_price,
         {p2(f"({units('pmax - pmin', 2)}) * pn", "ps")} AS price_volatility_pct,
         {r2(units('qmin', 3), "1000")} AS min_qty, {r2(units('qmax', 3), "1000")} AS max_qty,
         {p2(f"({units('qmax - qmin', 3)}) * qn", "qs")} AS qty_volatility_pct
  FROM vol
)"""

SKU_VOLATILITY_SQL = _BASE + ", " + _VOL + " SELECT * FROM vol2"

_FLAGS = """flags AS (
  SELECT perf2.variant_id, perf2.gross_margin_pct, vol2.price_volatility_pct,
         perf2.gross_margin_pct < 0 AS below_cost, perf2.gross_margin_pct > 85 AS implausible_margin,
         vol2.price_volatility_pct > 30 AS volatile_price
  FROM perf2 LEFT JOIN vol2 ON perf2.variant_id = vol2.variant_id
)"""

SKU_RISK_FLAGS_SQL = _BASE + ", " + _PERF + ", " + _VOL + ", " + _FLAGS + " SELECT * FROM flags"

SKU_TIERS_SQL = _BASE + ", " + _PERF + ", " + _VOL + ", " + _FLAGS + """
SELECT perf2.variant_id, perf2.product_name, perf2.gross_margin_pct, perf2.rejection_rate_pct, perf2.months_active,
       p.shelf_life_days,
       CASE WHEN perf2.gross_margin_pct < 20 OR flags.implausible_margin THEN 'avoid'
            WHEN perf2.gross_margin_pct > 40 AND p.shelf_life_days > 7 AND perf2.rejection_rate_pct < 1
                 AND perf2.months_active >= 15 AND flags.volatile_price = false THEN 'launch'
            ELSE 'pilot' END AS tier
FROM perf2 JOIN flags ON perf2.variant_id = flags.variant_id
     LEFT JOIN unit_variants uv ON uv.id = perf2.variant_id LEFT JOIN products p ON p.id = uv.product_id"""

SKU_LEADERS_SQL = _BASE + ", " + _PERF + """,
long AS (
  SELECT category, variant_id, 'most_ordered' AS measure, CAST(times_ordered AS DECIMAL(38,2)) AS value, 1 AS sgn FROM perf2
  UNION ALL SELECT category, variant_id, 'highest_revenue', total_revenue, 1 FROM perf2
  UNION ALL SELECT category, variant_id, 'highest_margin', gross_margin_pct, 1 FROM perf2
  UNION ALL SELECT category, variant_id, 'lowest_rejection', rejection_rate_pct, -1 FROM perf2
), scoped AS (
  SELECT category, variant_id, measure, value, sgn FROM long WHERE value IS NOT NULL
  UNION ALL SELECT NULL, variant_id, measure, value, sgn FROM long WHERE value IS NOT NULL
)
SELECT category, measure, variant_id, value FROM scoped
QUALIFY row_number() OVER (PARTITION BY category, measure ORDER BY value * sgn DESC, variant_id) = 1"""

_LOSS = """loss AS (
  SELECT id, product_unit_variant_id AS variant_id, reason, quantity, created_at,
    coalesce(lower(reason) LIKE '%overprocurement%' OR lower(reason) LIKE '%poor storage%'
      OR lower(reason) LIKE '%cold room%' OR lower(reason) LIKE '%lack of cold%'
      OR lower(reason) LIKE '%poor sorting%' OR lower(reason) LIKE '%poor handling%'
      OR lower(reason) LIKE '%forecasting%' OR lower(reason) LIKE '%semi-processing%', false) AS wh,
    coalesce(lower(reason) LIKE '%customer rejection%' OR lower(reason) LIKE '%customer order cancellation%', false) AS cu
  FROM stock_adjustments WHERE deleted_at IS NULL AND category = 'loss'
)"""

_WASTAGE = with_ctes(CURRENT_LINES_CTE, _LOSS) + """,
rs AS (
  SELECT DISTINCT cur.product_unit_variant_id AS sku
  FROM cur JOIN order_headers o ON cur.order_id = o.id JOIN companies c ON o.company_id = c.id
  WHERE cur.deleted_at IS NULL AND o.deleted_at IS NULL AND o.total_amount > 0 AND c.customer_group_id IN (1, 5)
), ws AS (
  SELECT p.name AS product_name, loss.variant_id,
         CAST(coalesce(sum(quantity) FILTER (WHERE wh), 0) AS DECIMAL(38,3)) AS warehouse_wastage_qty,
         CAST(count(*) FILTER (WHERE wh) AS BIGINT) AS warehouse_incidents,
         CAST(coalesce(sum(quantity) FILTER (WHERE cu), 0) AS DECIMAL(38,3)) AS customer_rejection_qty,
         CAST(count(*) FILTER (WHERE cu) AS BIGINT) AS customer_rejection_incidents,
         CAST(round(sum(quantity), 2) AS DECIMAL(38,2)) AS total_adjusted_qty
  FROM loss JOIN unit_variants uv ON loss.variant_id = uv.id JOIN products p ON uv.product_id = p.id
  WHERE loss.variant_id IN (SELECT sku FROM rs)
  GROUP BY ALL HAVING sum(quantity) > 0
)
"""

WASTAGE_SPLIT_SQL = _WASTAGE + "SELECT * FROM ws"

WASTAGE_SUMMARY_SQL = _WASTAGE + f"""
SELECT CAST(count(*) AS BIGINT) AS skus, CAST(sum(total_adjusted_qty) AS DECIMAL(38,2)) AS total_adjusted_qty,
       {p2(f"sum({units('warehouse_wastage_qty', 3)})", f"sum({units('total_adjusted_qty', 2)}) * 10")} AS warehouse_share_pct,
       CASE WHEN count(*) FILTER (WHERE customer_rejection_qty <> 0) > 0
            THEN arg_max(variant_id, (customer_rejection_qty, -variant_id)) END AS top_rejection_variant_id,
       CASE WHEN count(*) FILTER (WHERE customer_rejection_qty <> 0) > 0
            THEN arg_max(product_name, (customer_rejection_qty, -variant_id)) END AS top_rejection_product,
       CASE WHEN count(*) FILTER (WHERE customer_rejection_qty <> 0) > 0
            THEN CAST(max(customer_rejection_qty) AS DECIMAL(38,3)) END AS top_rejection_qty
FROM ws"""

SKU_WASTAGE_RATE_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, _LOSS) + f""",
sold AS (
  SELECT product_unit_variant_id AS variant_id, sum(quantity_dispatched) AS d
  FROM cur WHERE deleted_at IS NULL AND quantity_dispatched > 0 AND order_id IN (SELECT id FROM q)
  GROUP BY 1 HAVING sum(quantity_dispatched) > 0
), l AS (SELECT variant_id, sum(quantity) AS lq FROM loss GROUP BY 1)
SELECT sold.variant_id, CAST(d AS DECIMAL(38,3)) AS dispatched_qty,
       CAST(coalesce(lq, 0) AS DECIMAL(38,3)) AS loss_qty,
       {p2(units('coalesce(lq, 0)', 3), units('d', 3))} AS wastage_rate_pct
FROM sold LEFT JOIN l ON sold.variant_id = l.variant_id"""

WASTAGE_BY_MONTH_SQL = with_ctes(_LOSS) + """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CASE WHEN wh AND cu THEN 'both' WHEN wh THEN 'warehouse' WHEN cu THEN 'customer' ELSE 'other' END AS cause,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(quantity) AS DECIMAL(38,3)) AS quantity
FROM loss GROUP BY ALL"""

CATEGORY_MARGIN_ROLLUP_SQL = _BASE + f"""
SELECT c.name AS category, ml.market, CAST(count(DISTINCT ml.order_id) AS BIGINT) AS orders,
       {REV2.replace('rev_u', f'sum({LINE_REVENUE})')} AS revenue, CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs,
       {MARGIN2.replace('rev_u', f'sum({LINE_REVENUE})').replace('cogs_u', f"(sum({units('cogs', 2)}) * 1000)")} AS gross_margin_pct
FROM ml JOIN unit_variants uv ON ml.variant_id = uv.id JOIN products p ON uv.product_id = p.id
     JOIN categories c ON p.category_id = c.id
GROUP BY ROLLUP (c.name, ml.market)"""

SKU_PRICE_HISTORY_SQL = _BASE + f"""
SELECT variant_id, month, CAST(count(*) AS BIGINT) AS lines, min(selling_price) AS min_price,
       max(selling_price) AS max_price, {r2(f"sum({units('selling_price', 2)})", "count(*) * 100")} AS avg_price
FROM ml WHERE selling_price IS NOT NULL GROUP BY ALL"""
