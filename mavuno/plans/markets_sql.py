"""DuckDB reference SQL for the market reports, over views named like the tables."""

from mavuno.plans.sql_parts import (
    CURRENT_LINES_CTE,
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

QUALIFIED_ORDERS_SQL = with_ctes(QUALIFIED_CTE) + """
SELECT id, company_id, order_number, order_date, status, total_amount, shipping_cost,
       on_time_delivery, dispatched_at, market, synthetic
FROM q"""

CURRENT_ORDER_LINES_SQL = with_ctes(CURRENT_LINES_CTE) + "SELECT * FROM cur"

MARKET_MARGIN_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE) + f"""
SELECT market, orders_with_line_items, {REV2} AS gross_revenue, cogs_sum AS total_cogs,
       {MARGIN2} AS gross_margin_pct, {REJECT2} AS rejection_rate_pct
FROM (SELECT market, count(DISTINCT order_id) AS orders_with_line_items, {MARGIN_SUMS}
      FROM ml GROUP BY market)"""

MARKET_MONTHLY_MARGIN_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE) + f"""
SELECT market, month, orders, {REV2} AS gross_revenue, cogs_sum AS total_cogs,
       {MARGIN2} AS gross_margin_pct, {REJECT2} AS rejection_rate_pct
FROM (SELECT market, month, count(DISTINCT order_id) AS orders, {MARGIN_SUMS}
      FROM ml GROUP BY market, month)"""

_ORDER_METRICS = f"""m AS (
  SELECT market, count(*) AS total_orders, count(DISTINCT company_id) AS unique_customers,
         {r2(f"sum({units('total_amount', 2)})", "count(total_amount) * 100")} AS avg_order_value,
         {r2("CAST(2 * median(" + units('total_amount', 2) + ") AS HUGEINT)", "200")} AS median_order_value,
         {r2(f"sum({units('shipping_cost', 2)})", "count(shipping_cost) * 100")} AS avg_shipping_cost,
         CAST(count(*) FILTER (WHERE on_time_delivery) AS BIGINT) AS on_time_orders,
         {p2("count(*) FILTER (WHERE on_time_delivery)", "count(on_time_delivery)")} AS otif_pct
  FROM q GROUP BY market
)"""

MARKET_ORDER_METRICS_SQL = with_ctes(QUALIFIED_CTE, _ORDER_METRICS) + "SELECT * FROM m"

MARKET_SCORECARD_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE, _ORDER_METRICS) + f"""
SELECT m.market, total_orders, unique_customers, avg_order_value, median_order_value, otif_pct,
       gross_revenue, gross_margin_pct, rejection_rate_pct,
       {r2("CAST(gross_revenue * 100 AS HUGEINT)", "orders_li * 100")} AS revenue_per_order
FROM m LEFT JOIN (
  SELECT market, orders_li, {REV2} AS gross_revenue, {MARGIN2} AS gross_margin_pct, {REJECT2} AS rejection_rate_pct
  FROM (SELECT market, count(DISTINCT order_id) AS orders_li, {MARGIN_SUMS} FROM ml GROUP BY market)
) l ON m.market = l.market"""

DATA_SCOPE_SQL = with_ctes(QUALIFIED_CTE) + """
SELECT market, origin, count(*) AS orders, count(DISTINCT company_id) AS customers,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT *, CASE WHEN synthetic THEN 'synthetic' WHEN NOT synthetic THEN 'real' ELSE 'unknown' END AS origin FROM q)
GROUP BY ROLLUP (market, origin)"""

EXCLUSION_AUDIT_SQL = """
WITH j AS (
  SELECT o.*, c.id AS cid, c.name AS cname FROM order_headers o LEFT JOIN companies c ON o.company_id = c.id
), f AS (
  SELECT deleted_at IS NOT NULL AS r_deleted,
         coalesce(total_amount <= 0, true) AS r_total,
         cid IS NULL AS r_missing,
         cid IS NOT NULL AND NOT coalesce(cname IS NOT NULL
           AND cname NOT ILIKE '%[company_internal]%' AND cname NOT ILIKE '%[test_account_1]%'
           AND cname NOT ILIKE '%[test_account_2]%' AND cname NOT ILIKE '%[tech_account_1]%'
           AND cname NOT ILIKE '%[tech_account_2]%' AND cname NOT ILIKE '%[staff_account]%', false) AS r_name,
         NOT coalesce(NOT (status = 'Cancelled' AND cancellation_reason IN (
           'My plans and requirements have changed', 'The delivery times no longer work for me',
           'I have concerns with the pricing')), false) AS r_cancel
  FROM j
)
SELECT 'deleted' AS rule, 'orders' AS subject, CAST(count(*) FILTER (WHERE r_deleted) AS BIGINT) AS count FROM f
UNION ALL SELECT 'non_positive_total', 'orders', CAST(count(*) FILTER (WHERE r_total) AS BIGINT) FROM f
UNION ALL SELECT 'missing_company', 'orders', CAST(count(*) FILTER (WHERE r_missing) AS BIGINT) FROM f
UNION ALL SELECT 'excluded_name', 'orders', CAST(count(*) FILTER (WHERE r_name) AS BIGINT) FROM f
UNION ALL SELECT 'preference_cancellation', 'orders', CAST(count(*) FILTER (WHERE r_cancel) AS BIGINT) FROM f
UNION ALL SELECT 'any', 'orders', CAST(count(*) FILTER (WHERE r_deleted OR r_total OR r_missing OR r_name OR r_cancel) AS BIGINT) FROM f
UNION ALL SELECT 'null_group_lost_by_not_in', 'companies', CAST(count(*) FILTER (WHERE customer_group_id IS NULL) AS BIGINT) FROM companies"""

FIELD_COVERAGE_SQL = with_ctes(CURRENT_LINES_CTE) + f"""
, o AS (
  SELECT o.id, CASE WHEN c.customer_group_id IN (1, 5) THEN 'Maasai Mara' ELSE 'Core (Nairobi)' END AS market,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.on_time_delivery
  FROM order_headers o JOIN companies c ON o.company_id = c.id WHERE o.deleted_at IS NULL
), oa AS (
  SELECT market, month, count(*) AS orders, count(on_time_delivery) AS assessed_orders FROM o GROUP BY ALL
), la AS (
  SELECT market, month, count(*) AS lines, count(cogs) AS costed_lines
  FROM cur JOIN o ON cur.order_id = o.id WHERE cur.deleted_at IS NULL GROUP BY ALL
)
SELECT oa.market, oa.month, CAST(orders AS BIGINT) AS orders, CAST(assessed_orders AS BIGINT) AS assessed_orders,
       {p2("assessed_orders", "orders")} AS on_time_coverage_pct,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(costed_lines, 0) AS BIGINT) AS costed_lines,
       {p2("costed_lines", "lines")} AS cogs_coverage_pct
FROM oa LEFT JOIN la ON oa.market = la.market AND oa.month = la.month"""

CUSTOMER_CONCENTRATION_SQL = with_ctes(QUALIFIED_CTE) + f"""
, per AS (
  SELECT market, company_id, count(*) AS orders, sum(total_amount) AS order_value,
         sum({units('total_amount', 2)}) AS v_u FROM q GROUP BY ALL
)
SELECT market, company_id, CAST(orders AS BIGINT) AS orders, CAST(order_value AS DECIMAL(38,2)) AS order_value,
       {p2("orders", "sum(orders) OVER (PARTITION BY market)")} AS order_share_pct,
       {p2("v_u", "sum(v_u) OVER (PARTITION BY market)")} AS value_share_pct,
       CAST(rank() OVER (PARTITION BY market ORDER BY v_u DESC) AS INTEGER) AS value_rank
FROM per"""

ORDER_VALUE_GROWTH_SQL = with_ctes(QUALIFIED_CTE) + f"""
, m AS (
  SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n,
         sum({units('total_amount', 2)}) AS s FROM q GROUP BY ALL
), f AS (SELECT market, arg_min(s, month) AS fs, arg_min(n, month) AS fn FROM m GROUP BY market)
SELECT market, month, CAST(n AS BIGINT) AS orders, {r2("s", "n * 100")} AS avg_order_value,
       {p2("s * fn - fs * n", "fs * n")} AS growth_pct
FROM m JOIN f USING (market)"""

CANCELLATION_BREAKDOWN_SQL = """
SELECT CASE WHEN c.customer_group_id IN (1, 5) THEN 'Maasai Mara' ELSE 'Core (Nairobi)' END AS market,
       o.status, o.cancellation_reason, count(*) AS orders,
       NOT coalesce(NOT (o.status = 'Cancelled' AND o.cancellation_reason IN (
           'My plans and requirements have changed', 'The delivery times no longer work for me',
           'I have concerns with the pricing')), false) AS removed
FROM order_headers o JOIN companies c ON o.company_id = c.id
WHERE o.deleted_at IS NULL
GROUP BY ALL"""

CUSTOMER_MARGIN_RANKING_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE) + f"""
SELECT market, company_id, orders, {REV2} AS revenue, cogs_sum AS cogs, {MARGIN2} AS gross_margin_pct,
       CAST(rank() OVER (PARTITION BY market ORDER BY rev_u DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT market, company_id, count(DISTINCT order_id) AS orders, {MARGIN_SUMS} FROM ml GROUP BY ALL)"""

ORDER_TOTAL_RECONCILIATION_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE) + f"""
, per AS (
  SELECT order_id, count(*) AS lines, sum({units('selling_price', 2)} * {units('quantity_dispatched', 3)}) AS rev_u
  FROM cur WHERE deleted_at IS NULL GROUP BY order_id
)
SELECT q.id AS order_id, q.market, CAST(per.lines AS BIGINT) AS lines, q.total_amount,
       {r2("rev_u", "100000")} AS line_revenue,
       CAST(q.total_amount - {r2("rev_u", "100000")} AS DECIMAL(38,2)) AS difference
FROM q JOIN per ON per.order_id = q.id"""

CUSTOMER_COHORT_RETENTION_SQL = with_ctes(QUALIFIED_CTE) + f"""
, act AS (SELECT DISTINCT market, company_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM q)
, first AS (SELECT market, company_id, min(month) AS cohort_month FROM act GROUP BY ALL)
, horizon AS (SELECT max(month) AS h FROM act)
, flags AS (
  SELECT f.market, f.cohort_month, f.company_id,
         max(CASE WHEN a.month = f.cohort_month + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS r1,
         max(CASE WHEN a.month = f.cohort_month + INTERVAL 3 MONTH THEN 1 ELSE 0 END) AS r3,
         max(CASE WHEN a.month = f.cohort_month + INTERVAL 6 MONTH THEN 1 ELSE 0 END) AS r6
  FROM first f JOIN act a USING (market, company_id) GROUP BY ALL
)
, g AS (SELECT market, cohort_month, count(*) AS n, sum(r1) AS r1, sum(r3) AS r3, sum(r6) AS r6 FROM flags GROUP BY ALL)
SELECT market, cohort_month, CAST(n AS BIGINT) AS new_customers,
       CAST(CASE WHEN cohort_month + INTERVAL 1 MONTH <= h THEN r1 END AS BIGINT) AS retained_1m,
       CAST(CASE WHEN cohort_month + INTERVAL 3 MONTH <= h THEN r3 END AS BIGINT) AS retained_3m,
       CAST(CASE WHEN cohort_month + INTERVAL 6 MONTH <= h THEN r6 END AS BIGINT) AS retained_6m,
       CASE WHEN cohort_month + INTERVAL 1 MONTH <= h THEN {p2("r1", "n")} END AS retention_1m_pct,
       CASE WHEN cohort_month + INTERVAL 3 MONTH <= h THEN {p2("r3", "n")} END AS retention_3m_pct,
       CASE WHEN cohort_month + INTERVAL 6 MONTH <= h THEN {p2("r6", "n")} END AS retention_6m_pct
FROM g, horizon"""

MARKET_WEEKDAY_PROFILE_SQL = with_ctes(QUALIFIED_CTE) + f"""
, g AS (
  SELECT market, CAST(isodow(order_date) AS INTEGER) AS iso_weekday, dayname(order_date) AS weekday,
         count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS order_value,
         {r2(f"sum({units('total_amount', 2)})", "count(total_amount) * 100")} AS avg_order_value,
         count(*) FILTER (WHERE on_time_delivery) AS ot, count(on_time_delivery) AS assessed
  FROM q GROUP BY 1, 2, 3
)
SELECT market, iso_weekday, weekday, orders, order_value, avg_order_value,
       {p2("orders", "sum(orders) OVER (PARTITION BY market)")} AS order_share_pct,
       {p2("ot", "assessed")} AS on_time_pct
FROM g"""
