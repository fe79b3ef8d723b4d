"""DuckDB reference SQL for the expansion and history reports, over views named like the tables."""

from mavuno.plans.history import VALUES
from mavuno.plans.logistics_sql import DISPATCH_DAYS_CTE, TRIP_COSTS_SQL
from mavuno.plans.products_sql import SKU_TIERS_SQL
from mavuno.plans.markets_sql import MARKET_MARGIN_SQL
from mavuno.plans.sql_parts import CURRENT_LINES_CTE, LINE_REVENUE_UNITS, QUALIFIED_CTE, p2, r2, units, with_ctes

ORDER_LINE_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT ON (id, updated_at) * FROM order_lines)
SELECT id, CAST(row_number() OVER w AS INT) AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUES)}],
                                                                  lambda x: x IS NOT NULL) END AS changed,
       {', '.join(VALUES)}
FROM versions WINDOW w AS (PARTITION BY id ORDER BY updated_at)"""

LAUNCH_RANGE_COVERAGE_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, f"tiers AS ({SKU_TIERS_SQL})") + f"""
, lines AS (
  SELECT q.company_id, l.order_id, tier, coalesce({LINE_REVENUE_UNITS}, 0) AS rev_u
  FROM cur l JOIN q ON l.order_id = q.id LEFT JOIN tiers ON tiers.variant_id = l.product_unit_variant_id
  WHERE q.market = 'Maasai Mara' AND l.deleted_at IS NULL AND l.quantity_dispatched > 0
), ranges AS (SELECT * FROM (VALUES ('launch', ['launch']), ('launch_and_pilot', ['launch', 'pilot'])) r(range, tiers)),
per_order AS (
  SELECT company_id, range, order_id, bool_and(coalesce(list_contains(tiers, tier), false)) AS whole, sum(rev_u) AS rev_u,
         coalesce(sum(rev_u) FILTER (WHERE list_contains(tiers, tier)), 0) AS cov_u
  FROM lines, ranges GROUP BY ALL
)
SELECT company_id, range, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE whole) AS BIGINT) AS full_orders,
       {r2('sum(rev_u)', '100000')} AS revenue, {r2('sum(cov_u)', '100000')} AS covered_revenue, {p2('sum(cov_u)', 'sum(rev_u)')} AS covered_pct
FROM per_order GROUP BY ALL"""

# X = 10^4 x contribution in cents: revenue_c x margin_c - cost_c x 10^4 x trips.
_X = "(rev_c * margin_c - route_cost * 1000000 * trips)"

EXPANSION_STRESS_TEST_SQL = with_ctes(QUALIFIED_CTE, f"mm AS ({MARKET_MARGIN_SQL})") + f"""
, o AS (
  SELECT company_id, CAST(dispatched_at AS DATE) AS day, {units('total_amount', 2)} AS rev_c
  FROM q WHERE market = 'Maasai Mara' AND dispatched_at IS NOT NULL AND synthetic = false
), anchor AS (SELECT company_id AS a FROM o GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1),
scenarios AS (SELECT * FROM (VALUES (35000::HUGEINT), (40000)) c(route_cost), (VALUES (false), (true)) l(anchor_lost)),
m AS (SELECT max({units('gross_margin_pct', 2)}) AS margin_c FROM mm WHERE market = 'Maasai Mara'),
days AS (
  SELECT route_cost, anchor_lost, day, count(*) AS n, sum(rev_c) AS rev_c
  FROM scenarios, o WHERE NOT (anchor_lost AND company_id = (SELECT a FROM anchor)) GROUP BY ALL
), sums AS (
  SELECT s.route_cost, s.anchor_lost, margin_c, count(day) AS trips, coalesce(sum(n), 0) AS orders, sum(rev_c) AS rev_c,
         count(*) FILTER (WHERE rev_c * margin_c < s.route_cost * 1000000) AS losing
  FROM scenarios s LEFT JOIN days d ON s.route_cost = d.route_cost AND s.anchor_lost = d.anchor_lost, m GROUP BY ALL
), accounts AS (
  SELECT anchor_lost, count(DISTINCT company_id) AS accounts
  FROM (VALUES (false), (true)) l(anchor_lost) LEFT JOIN o ON NOT (anchor_lost AND company_id = (SELECT a FROM anchor)) GROUP BY 1
)
SELECT CAST(route_cost AS DECIMAL(18,2)) AS route_cost, anchor_lost, CAST(trips AS BIGINT) AS trips, CAST(orders AS BIGINT) AS orders,
       CAST(accounts AS BIGINT) AS accounts, {r2('rev_c', '100')} AS revenue, {r2(_X, '1000000')} AS contribution,
       {r2(_X, 'rev_c * 100')} AS contribution_pct, CASE WHEN margin_c IS NOT NULL OR trips = 0 THEN CAST(losing AS BIGINT) END AS losing_trips,
       accounts >= 8 AS enough_accounts
FROM sums JOIN accounts USING (anchor_lost)"""

CONFIRM_MODELLED_TRIPS_SQL = f"""
WITH trips AS ({TRIP_COSTS_SQL}),
tagged AS (SELECT * FROM fleet_expenses WHERE starts_with(reference, 'LE-2026-05-')),
crew AS (
  SELECT CASE WHEN min(vehicle_id) = max(vehicle_id) THEN min(vehicle_id) END AS vehicle_id,
         CASE WHEN min(driver_id) = max(driver_id) THEN min(driver_id) END AS driver_id FROM tagged
), loaded AS (
  SELECT date, vehicle_id, driver_id, cost, false AS added FROM tagged
  UNION ALL SELECT dispatch_date, vehicle_id, driver_id, trip_cost, true FROM trips, crew WHERE dispatch_date NOT IN (SELECT date FROM tagged)
)
SELECT dispatch_date, trip_cost, bool_or(added) AS added, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE vehicle_id IN (SELECT id FROM vehicles) AND driver_id IN (SELECT id FROM drivers)) AS BIGINT) AS confirmed_records,
       CAST(sum(cost) AS DECIMAL(38,2)) AS recorded_cost, sum(cost) = trip_cost AS cost_matches
FROM trips JOIN loaded ON date = dispatch_date GROUP BY dispatch_date, trip_cost"""


COLOAD_DISPATCHES_SQL = with_ctes(QUALIFIED_CTE, DISPATCH_DAYS_CTE) + """
, labelled AS (
  SELECT *, orders_dispatched >= 13 AS community, CASE WHEN any_north THEN 33750 ELSE 27500 END AS cost FROM days
), placed AS (
  SELECT d.*, CASE WHEN NOT d.community AND d.batch_revenue < 70800 THEN
           (SELECT min(h.dispatch_date) FROM labelled h WHERE h.community AND h.dispatch_date > d.dispatch_date AND h.dispatch_date <= d.dispatch_date + 7) END AS host
  FROM labelled d
)
SELECT coalesce(host, dispatch_date) AS dispatch_date, CAST(count(host) AS BIGINT) AS joined_days, CAST(sum(orders_dispatched) AS BIGINT) AS orders,
       CAST(sum(batch_revenue) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(max(host - placed.dispatch_date), 0) AS INT) AS longest_wait,
       CASE WHEN bool_or(any_north) THEN 'combined' ELSE 'south_only' END AS trip_type,
       CAST(CASE WHEN bool_or(any_north) THEN 33750 ELSE 27500 END AS DECIMAL(18,2)) AS trip_cost,
       CAST(sum(cost) - CASE WHEN bool_or(any_north) THEN 33750 ELSE 27500 END AS DECIMAL(38,2)) AS saved_cost
FROM placed GROUP BY coalesce(host, dispatch_date)"""

COLD_HUB_SIZING_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE) + """
, o AS (SELECT id, CAST(dispatched_at AS DATE) AS day FROM q WHERE market = 'Maasai Mara' AND dispatched_at IS NOT NULL AND synthetic = false),
moves AS (
  SELECT day, product_unit_variant_id AS sku, quantity_dispatched AS demand, 0 AS loss, 0 AS cold
  FROM cur JOIN o ON cur.order_id = o.id WHERE deleted_at IS NULL AND quantity_dispatched > 0
  UNION ALL
  SELECT CAST(created_at AS DATE), product_unit_variant_id, 0, quantity, CASE WHEN regexp_matches(reason, 'cold room|lack of cold', 'i') THEN quantity ELSE 0 END
  FROM stock_adjustments WHERE deleted_at IS NULL AND category = 'loss' AND quantity IS NOT NULL
), weighed AS (
  SELECT day, CASE WHEN lower(trim(storage)) IN ('chilled', 'ambient') THEN lower(trim(storage)) ELSE 'unknown' END AS storage, demand, loss, cold,
         CASE WHEN weight_kg > 0 THEN weight_kg END AS kg
  FROM moves LEFT JOIN unit_variants uv ON uv.id = sku LEFT JOIN product_storage ps ON ps.product_id = uv.product_id
       LEFT JOIN unit_weights w ON w.product_unit_variant_id = sku
), per_day AS (
  SELECT day, storage, coalesce(sum(demand * kg), 0) AS demand, coalesce(sum(loss * kg), 0) AS loss, coalesce(sum(cold * kg), 0) AS cold,
         count(*) FILTER (WHERE kg IS NULL) AS unweighed
  FROM weighed GROUP BY ALL
), volume AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS n FROM o GROUP BY 1)
SELECT CAST(date_trunc('week', day) AS DATE) AS week, storage, sum(demand) AS demand_kg, max(demand) AS peak_day_kg, sum(loss) AS loss_kg, sum(cold) AS cold_loss_kg,
       CAST(sum(unweighed) AS BIGINT) AS unweighed, CAST(coalesce(any_value(n), 0) AS BIGINT) AS week_orders, coalesce(any_value(n), 0) >= 400 AS hub_viable
FROM per_day LEFT JOIN volume ON volume.week = CAST(date_trunc('week', day) AS DATE) GROUP BY 1, 2"""


SKU_AFFINITY_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE) + """
, b AS (
  SELECT DISTINCT market, order_id, product_unit_variant_id AS sku FROM cur JOIN q ON cur.order_id = q.id
  WHERE synthetic = false AND cur.deleted_at IS NULL AND quantity_dispatched > 0
), single AS (SELECT market, sku, count(*) AS n FROM b GROUP BY ALL), total AS (SELECT market, count(DISTINCT order_id) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.market, x.sku AS variant_a, y.sku AS variant_b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL
)
SELECT p.market, variant_a, variant_b, CAST(p.n AS BIGINT) AS baskets_together, CAST(sa.n AS BIGINT) AS baskets_a, CAST(sb.n AS BIGINT) AS baskets_b,
       CAST(p.n AS DOUBLE) * total.n / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM pairs p JOIN single sa ON sa.market = p.market AND sa.sku = variant_a JOIN single sb ON sb.market = p.market AND sb.sku = variant_b
     JOIN total ON total.market = p.market"""
