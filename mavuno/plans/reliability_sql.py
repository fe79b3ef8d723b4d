"""DuckDB reference SQL for the reliability reports, over views named like the tables."""

from mavuno.plans.costs_sql import REPAIRED_CTE, TAGGED
from mavuno.plans.sql_parts import CURRENT_LINES_CTE, LINE_REVENUE_UNITS, MARKET_LINES_CTE, QUALIFIED_CTE, p2, r2, units, with_ctes

_MARGIN = lambda side: p2(f"{side}_rev - {side}_cogs", f"{side}_rev")

MONTH_END_RESTATEMENT_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE) + f"""
, closed AS (
  SELECT l.*, q.market, CAST(date_trunc('month', q.order_date) AS DATE) AS month, date_trunc('month', q.order_date) + INTERVAL 1 MONTH AS month_end
  FROM order_lines l JOIN q ON l.order_id = q.id WHERE l.updated_at < date_trunc('month', q.order_date) + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.updated_at DESC) = 1
), facts AS (
  SELECT market, month, {LINE_REVENUE_UNITS} AS then_rev, {units('cogs', 2)} * 1000 AS then_cogs, NULL AS now_rev, NULL AS now_cogs, 0 AS late
  FROM closed WHERE (deleted_at IS NULL OR deleted_at >= month_end) AND quantity_dispatched > 0 AND cogs > 0
  UNION ALL
  SELECT market, month, NULL, NULL, {LINE_REVENUE_UNITS}, {units('cogs', 2)} * 1000, CAST(id NOT IN (SELECT id FROM closed) AS INT) FROM ml
), sums AS (
  SELECT market, month, sum(then_rev) AS then_rev, sum(then_cogs) AS then_cogs, sum(now_rev) AS now_rev, sum(now_cogs) AS now_cogs, sum(late) AS late
  FROM facts GROUP BY ALL
)
SELECT market, month, {r2('then_rev', '100000')} AS reported_revenue, {_MARGIN('then')} AS reported_margin_pct,
       {r2('now_rev', '100000')} AS current_revenue, {_MARGIN('now')} AS current_margin_pct,
       {_MARGIN('now')} - {_MARGIN('then')} AS change_pts, CAST(late AS BIGINT) AS late_lines
FROM sums"""

MARKET_CONFIDENCE_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE) + """
, parts AS (
  SELECT market, company_id, 'gross_margin_pct' AS metric, sum(coalesce(CAST(selling_price * quantity_dispatched AS DOUBLE), 0) - CAST(cogs AS DOUBLE)) AS a,
         sum(coalesce(CAST(selling_price * quantity_dispatched AS DOUBLE), 0)) AS b, true AS known FROM ml WHERE synthetic = false GROUP BY ALL
  UNION ALL SELECT market, company_id, 'rejection_rate_pct', sum(coalesce(CAST(quantity_rejected AS DOUBLE), 0)), sum(CAST(quantity_dispatched AS DOUBLE)),
         count(quantity_rejected) > 0 FROM ml WHERE synthetic = false GROUP BY market, company_id
  UNION ALL SELECT market, company_id, 'otif_pct', count(*) FILTER (WHERE on_time_delivery), count(*), true
  FROM q WHERE synthetic = false AND on_time_delivery IS NOT NULL GROUP BY market, company_id
), ratios AS (
  SELECT market, metric, count(*) AS n, sum(b) AS all_b, CASE WHEN bool_or(known) THEN sum(a) / nullif(sum(b), 0) END AS r FROM parts GROUP BY ALL
), errors AS (
  SELECT market, metric, n, r, 100 * sqrt(n / (n - 1) * sum((a - r * b) ** 2)) / abs(all_b) AS se
  FROM parts JOIN ratios USING (market, metric) WHERE n > 1 GROUP BY market, metric, n, r, all_b
)
SELECT market, metric, CAST(ratios.n AS BIGINT) AS companies, 100 * ratios.r AS estimate, se AS standard_error,
       100 * ratios.r - 1.96 * se AS low, 100 * ratios.r + 1.96 * se AS high
FROM ratios LEFT JOIN errors USING (market, metric)"""

BUYING_PRICE_CHECK_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, REPAIRED_CTE) + f"""
, recorded AS (
  SELECT product_unit_variant_id AS sku, count(*) AS n, median(CAST(cogs AS DOUBLE) / CAST(quantity_dispatched AS DOUBLE)) AS unit_cost
  FROM cur WHERE deleted_at IS NULL AND quantity_dispatched > 0 AND cogs > 0 AND NOT {TAGGED} GROUP BY 1
), repaired AS (
  SELECT rep.product_unit_variant_id AS sku, count(*) AS n, sum(rep.cogs) AS cost, CAST(sum(rep.quantity_dispatched) AS DOUBLE) AS qty
  FROM rep JOIN rep0 USING (id) WHERE rep0.repair GROUP BY 1
)
SELECT uv.id AS variant_id, buying_price, CAST(coalesce(recorded.n, 0) AS BIGINT) AS recorded_lines, unit_cost AS recorded_unit_cost,
       CAST(buying_price AS DOUBLE) / unit_cost AS price_ratio, CAST(coalesce(repaired.n, 0) AS BIGINT) AS repaired_lines,
       CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS repaired_cost, CASE WHEN repaired.n IS NULL THEN 0 ELSE unit_cost * qty END AS expected_cost
FROM unit_variants uv LEFT JOIN recorded ON recorded.sku = uv.id LEFT JOIN repaired ON repaired.sku = uv.id"""
