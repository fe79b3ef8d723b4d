"""DuckDB reference SQL for the delivery reports, over views named like the tables."""

from mavuno.functions.geo import haversine_sql
from mavuno.plans.sql_parts import CURRENT_LINES_CTE, LINE_REVENUE_UNITS, MARKET_LINES_CTE, QUALIFIED_CTE, r2, units, with_ctes

LINK_ORDERS_TO_ROUTES_SQL = f"""
WITH unlinked AS (
  SELECT o.id AS order_id, CAST(dispatched_at AS DATE) AS day, latitude AS lat, longitude AS lon
  FROM order_headers o LEFT JOIN companies c ON o.company_id = c.id
  WHERE deleted_at IS NULL AND dispatched_at IS NOT NULL AND o.id NOT IN (SELECT id FROM route_orders)
), served AS (
  SELECT DISTINCT r.id AS route_id, r.date AS day, c.latitude AS lat, c.longitude AS lon
  FROM routes r JOIN route_orders ro ON ro.route_id = r.id JOIN order_headers o ON o.id = ro.id JOIN companies c ON o.company_id = c.id
  WHERE r.deleted_at IS NULL AND r.type = 'last_mile' AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
), ranked AS (
  SELECT u.order_id, s.route_id, CASE WHEN s.route_id IS NOT NULL THEN {haversine_sql('u.lat', 'u.lon', 's.lat', 's.lon')} END AS distance_km
  FROM unlinked u LEFT JOIN served s ON u.day = s.day AND u.lat IS NOT NULL AND u.lon IS NOT NULL
)
SELECT order_id, route_id, distance_km FROM ranked
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY distance_km, route_id) = 1"""

STOCK_LOSS_PER_ROUTE_SQL = with_ctes(CURRENT_LINES_CTE) + """
, carried AS (
  SELECT r.date AS day, l.product_unit_variant_id AS sku, r.id AS route_id, CAST(sum(l.quantity_dispatched) AS DOUBLE) AS qty
  FROM (SELECT DISTINCT id, route_id FROM route_orders) ro JOIN routes r ON ro.route_id = r.id JOIN cur l ON l.order_id = ro.id
  WHERE r.deleted_at IS NULL AND l.deleted_at IS NULL AND l.quantity_dispatched > 0 GROUP BY ALL
), shares AS (SELECT *, qty / sum(qty) OVER (PARTITION BY day, sku) AS share FROM carried),
losses AS (
  SELECT *, CAST(created_at AS DATE) AS loss_date,
         regexp_matches(coalesce(reason, ''), 'overprocurement|poor storage|cold room|lack of cold|poor sorting|poor handling|forecasting|semi-processing', 'i') AS wh,
         regexp_matches(coalesce(reason, ''), 'customer rejection|customer order cancellation', 'i') AS cu
  FROM stock_adjustments WHERE deleted_at IS NULL AND category = 'loss' AND quantity IS NOT NULL
)
SELECT loss_date, route_id, CASE WHEN wh AND cu THEN 'both' WHEN wh THEN 'warehouse' WHEN cu THEN 'customer' ELSE 'other' END AS cause,
       CAST(count(*) AS BIGINT) AS losses, sum(CAST(quantity AS DOUBLE) * coalesce(share, 1)) AS loss_qty
FROM losses LEFT JOIN shares ON loss_date = day AND product_unit_variant_id = sku
GROUP BY ALL"""

COST_TO_SERVE_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE) + f"""
, placed AS (
  SELECT DISTINCT r.vehicle_id, r.date, q.id AS order_id, q.market, q.company_id
  FROM route_orders ro JOIN routes r ON ro.route_id = r.id JOIN q ON q.id = ro.id WHERE r.deleted_at IS NULL
), costs AS (SELECT id, vehicle_id, date, CAST(cost AS DOUBLE) AS cost FROM fleet_expenses WHERE deleted_at IS NULL AND cost > 0 AND cost < 100000),
shared AS (
  SELECT c.cost / count(p.order_id) OVER (PARTITION BY c.id) AS part, p.market, p.company_id, p.order_id, c.cost
  FROM costs c LEFT JOIN placed p ON p.vehicle_id = c.vehicle_id AND p.date = c.date
), facts AS (
  SELECT market, company_id, 1 AS orders, 0 AS rev_u, 0 AS cogs_c, 0.0 AS delivery FROM q
  UNION ALL SELECT market, company_id, 0, coalesce({LINE_REVENUE_UNITS}, 0), {units('cogs', 2)}, 0.0 FROM ml
  UNION ALL SELECT market, company_id, 0, 0, 0, part FROM shared WHERE order_id IS NOT NULL
), sums AS (
  SELECT market, company_id, sum(orders) AS orders, sum(rev_u) AS rev_u, sum(cogs_c) AS cogs_c, sum(delivery) AS delivery
  FROM facts GROUP BY GROUPING SETS ((market, company_id), (market))
  UNION ALL SELECT NULL, NULL, 0, 0, 0, coalesce(sum(cost), 0) FROM shared WHERE order_id IS NULL
), money AS (
  SELECT market, company_id, CAST(orders AS BIGINT) AS orders, {r2('rev_u', '100000')} AS revenue, {r2('cogs_c', '100')} AS cogs, delivery AS delivery_cost
  FROM sums
)
SELECT *, CAST(revenue - cogs AS DOUBLE) - delivery_cost AS contribution,
       100 * (CAST(revenue - cogs AS DOUBLE) - delivery_cost) / nullif(CAST(revenue AS DOUBLE), 0) AS contribution_pct
FROM money"""


BACKFILL_ROUTE_COSTS_SQL = f"""
WITH recorded AS (
  SELECT DISTINCT reference, vehicle_id, driver_id, date, type, cost, first_mileage, last_mileage, total_mileage, notes, status
  FROM fleet_expenses
  WHERE deleted_at IS NULL AND vehicle_id IS NOT NULL AND cost > 0 AND cost < 100000 AND notes IS DISTINCT FROM 'SYNTHETIC'
), days AS (SELECT vehicle_id, date, sum({units('cost', 2)}) AS c FROM recorded GROUP BY ALL),
typed AS (SELECT days.*, vehicle_type FROM days LEFT JOIN vehicles ON vehicles.id = vehicle_id),
gaps AS (
  SELECT DISTINCT vehicle_id, date FROM routes r WHERE deleted_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM days d WHERE d.vehicle_id = r.vehicle_id AND d.date = r.date)
    AND NOT EXISTS (SELECT 1 FROM fleet_expenses e WHERE e.vehicle_id = r.vehicle_id AND e.date = r.date AND e.deleted_at IS NULL AND e.notes = 'SYNTHETIC')
), by_vehicle AS (SELECT vehicle_id, CAST(2 * median(c) AS HUGEINT) AS m, count(*) AS n FROM typed GROUP BY 1),
by_type AS (SELECT vehicle_type, CAST(2 * median(c) AS HUGEINT) AS m, count(*) AS n FROM typed WHERE vehicle_type IS NOT NULL GROUP BY 1),
fleet AS (SELECT CAST(2 * median(c) AS HUGEINT) AS m, count(*) AS n FROM typed)
SELECT g.vehicle_id, g.date, {r2('coalesce(v.m, ty.m, f.m)', '200')} AS estimated_cost,
       CASE WHEN v.n IS NOT NULL THEN 'vehicle' WHEN ty.n IS NOT NULL THEN 'vehicle_type' WHEN f.n > 0 THEN 'fleet' END AS basis,
       CAST(coalesce(v.n, ty.n, f.n) AS BIGINT) AS recorded_days
FROM gaps g LEFT JOIN vehicles ON vehicles.id = g.vehicle_id LEFT JOIN by_vehicle v ON v.vehicle_id = g.vehicle_id
     LEFT JOIN by_type ty ON ty.vehicle_type = vehicles.vehicle_type, fleet f"""
