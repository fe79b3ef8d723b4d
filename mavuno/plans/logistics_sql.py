"""DuckDB reference SQL for the logistics reports, over views named like the tables."""

from mavuno.plans.sql_parts import (
    CURRENT_LINES_CTE,
    LINE_REVENUE_UNITS,
    MARGIN_SUMS,
    MARKET_LINES_CTE,
    QUALIFIED_CTE,
    p2,
    r2,
    units,
    with_ctes,
)

_BENCH = f"""bench AS (
  SELECT e.date, v.registration_number, v.vehicle_type, e.first_mileage, e.last_mileage, e.cost,
         count(ro.id) AS n
  FROM fleet_expenses e
  JOIN vehicles v ON e.vehicle_id = v.id
  JOIN routes r ON r.vehicle_id = e.vehicle_id AND r.date = e.date
  LEFT JOIN route_orders ro ON ro.route_id = r.id
  WHERE e.deleted_at IS NULL AND e.type = 'fuel' AND e.first_mileage IS NOT NULL AND e.last_mileage IS NOT NULL
    AND e.last_mileage - e.first_mileage > 400 AND e.cost > 0 AND e.cost < 100000
    AND v.vehicle_type = 'closed_box_truck' AND r.deleted_at IS NULL AND r.type = 'last_mile'
  GROUP BY ALL HAVING count(ro.id) > 0
), bench2 AS (
  SELECT date, registration_number, {r2(units('last_mileage - first_mileage', 3), '1000')} AS actual_trip_km,
         cost AS route_fuel_cost,
         {r2(units('cost', 2) + ' * 10', units('last_mileage - first_mileage', 3))} AS fuel_cost_per_km,
         CAST(n AS BIGINT) AS orders_on_route, {r2(units('cost', 2), 'n * 100')} AS fuel_cost_per_order
  FROM bench
)"""

ROUTE_COST_BENCHMARK_SQL = with_ctes(_BENCH) + "SELECT * FROM bench2"

_TAGGED = """tagged AS (
  SELECT e.reference, e.date, e.type, v.registration_number, d.name AS driver_name, e.total_mileage, e.cost,
         e.notes, e.status
  FROM fleet_expenses e JOIN vehicles v ON e.vehicle_id = v.id JOIN drivers d ON e.driver_id = d.id
  WHERE starts_with(e.reference, 'LE-2026-05-')
)"""

TAGGED_EXPENSES_SQL = with_ctes(_TAGGED) + "SELECT * FROM tagged"

DISPATCH_DAYS_CTE = f"""days AS (
  SELECT CAST(dispatched_at AS DATE) AS dispatch_date, CAST(count(*) AS BIGINT) AS orders_dispatched,
         {r2(f"sum({units('total_amount', 2)})", "100")} AS batch_revenue,
         {r2(f"sum({units('total_amount', 2)})", "count(*) * 100")} AS avg_order_value,
         string_agg(DISTINCT company_name, ', ' ORDER BY company_name) AS customers,
         coalesce(bool_or(zone = 'north'), false) AS any_north
  FROM q WHERE market = 'Maasai Mara' AND dispatched_at IS NOT NULL AND synthetic = false
  GROUP BY 1
)"""

DISPATCH_BATCHES_SQL = with_ctes(QUALIFIED_CTE, DISPATCH_DAYS_CTE) + """
SELECT dispatch_date, orders_dispatched, batch_revenue, avg_order_value, customers FROM days"""

DISPATCH_POLICY_SQL = with_ctes(QUALIFIED_CTE, DISPATCH_DAYS_CTE) + """
SELECT dispatch_date, orders_dispatched, batch_revenue,
       CASE WHEN orders_dispatched >= 13 THEN 'community' WHEN orders_dispatched BETWEEN 1 AND 2 THEN 'standalone'
            ELSE 'mixed' END AS run_type,
       batch_revenue < 70800 AS below_minimum
FROM days"""

_TRIPS = """trips AS (
  SELECT dispatch_date, CASE WHEN any_north THEN 'combined' ELSE 'south_only' END AS trip_type,
         orders_dispatched AS orders, batch_revenue AS revenue
  FROM days WHERE dispatch_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
), trips2 AS (
  SELECT dispatch_date, trip_type, orders, revenue,
         CAST(CASE WHEN trip_type = 'combined' THEN 18000 ELSE 15000 END AS DECIMAL(18,2)) AS fuel,
         CAST(CASE WHEN trip_type = 'combined' THEN 13000 ELSE 10000 END AS DECIMAL(18,2)) AS on_demand,
         CAST(2000 AS DECIMAL(18,2)) AS lunch,
         CAST(CASE WHEN trip_type = 'combined' THEN 750 ELSE 500 END AS DECIMAL(18,2)) AS parking,
         CAST(CASE WHEN trip_type = 'combined' THEN 33750 ELSE 27500 END AS DECIMAL(18,2)) AS trip_cost
  FROM trips
)"""

TRIP_COSTS_SQL = with_ctes(QUALIFIED_CTE, DISPATCH_DAYS_CTE, _TRIPS) + """
SELECT dispatch_date, trip_type, orders, fuel, on_demand, lunch, parking, trip_cost FROM trips2"""

_MARGIN = f"""mm AS (
  SELECT {p2("rev_u - cogs_u", "rev_u")} AS margin_pct
  FROM (SELECT {MARGIN_SUMS} FROM ml WHERE market = 'Maasai Mara')
  WHERE rev_u IS NOT NULL OR cogs_sum IS NOT NULL
)"""

_ALL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE, DISPATCH_DAYS_CTE, _TRIPS, _MARGIN)

# X = 10^6 x contribution in cent-scaled units: revenue_c x margin_c - trip_cost_c x 10^4.
_X = f"({units('revenue', 2)} * {units('margin_pct', 2)} - {units('trip_cost', 2)} * 10000)"

_CONTRIB = f"""contrib AS (
  SELECT dispatch_date, trip_type, orders, revenue, trip_cost, margin_pct,
         {r2(_X, '1000000')} AS contribution,
         {r2(_X, units('revenue', 2) + ' * 100')} AS contribution_pct
  FROM trips2 LEFT JOIN mm ON true
)"""

TRIP_CONTRIBUTION_SQL = _ALL + ", " + _CONTRIB + """
SELECT dispatch_date, trip_type, orders, revenue, trip_cost, contribution, contribution_pct FROM contrib"""

_XS = (
    f"(sum({units('revenue', 2)}) * max({units('margin_pct', 2)}) - sum({units('trip_cost', 2)}) * 10000)"
)

CONTRIBUTION_SUMMARY_SQL = _ALL + ", " + _CONTRIB + f"""
SELECT CAST(count(*) AS BIGINT) AS trips, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(trip_cost) AS DECIMAL(38,2)) AS logistics_cost,
       {r2(_XS, '1000000')} AS contribution,
       {r2(_XS, f"sum({units('revenue', 2)}) * 100", 1)} AS contribution_pct,
       arg_max(dispatch_date, (contribution_pct, -epoch(dispatch_date))) AS best_trip_date,
       arg_min(dispatch_date, (contribution_pct, epoch(dispatch_date))) AS weakest_trip_date
FROM contrib"""

BREAK_EVEN_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE, _MARGIN) + f"""
, m1 AS (SELECT (SELECT margin_pct FROM mm) AS margin_pct)
SELECT trip_type, CAST(trip_cost AS DECIMAL(18,2)) AS trip_cost, margin_pct,
       CASE WHEN margin_pct > 0 THEN {r2(f"{units('trip_cost', 2)} * 100", units('margin_pct', 2), 0)} END AS break_even_value,
       CASE WHEN margin_pct > 0 THEN CAST({r2(f"{units('trip_cost', 2)} * 1055", units('margin_pct', 2) + ' * 1000', 0)} * 100 AS DECIMAL(38,0)) END AS minimum_order_value
FROM (VALUES ('combined', 33750), ('south_only', 27500)) AS r(trip_type, trip_cost), m1"""

UNLINKED_RECORDS_SQL = """
SELECT 'order_without_route' AS kind, id, CAST(1 AS BIGINT) AS rows
FROM order_headers WHERE deleted_at IS NULL AND dispatched_at IS NOT NULL AND id NOT IN (SELECT id FROM route_orders)
UNION ALL
SELECT 'unregistered_vehicle', CAST(vehicle_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT vehicle_id FROM routes WHERE deleted_at IS NULL
      UNION ALL SELECT vehicle_id FROM fleet_expenses WHERE deleted_at IS NULL)
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
GROUP BY vehicle_id"""

UNCOSTED_DISPATCHES_SQL = with_ctes(QUALIFIED_CTE) + """
SELECT market, CAST(dispatched_at AS DATE) AS dispatch_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS order_value
FROM q
WHERE dispatched_at IS NOT NULL
  AND CAST(dispatched_at AS DATE) NOT IN (SELECT date FROM fleet_expenses WHERE deleted_at IS NULL)
GROUP BY ALL"""

_SPEND = """spend AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(cost) AS DECIMAL(38,2)) AS logistics_spend,
         CAST(coalesce(sum(cost) FILTER (WHERE type = 'fuel'), 0) AS DECIMAL(38,2)) AS fuel_spend,
         sum(CAST(cost * 100 AS HUGEINT)) AS spend_c
  FROM fleet_expenses WHERE deleted_at IS NULL AND cost IS NOT NULL GROUP BY 1
)"""

LOGISTICS_RUN_RATE_SQL = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, MARKET_LINES_CTE, _SPEND) + f"""
, gp AS (
  SELECT month, sum({LINE_REVENUE_UNITS}) - sum({units('cogs', 2)}) * 1000 AS gp_u FROM ml GROUP BY month
)
SELECT coalesce(spend.month, gp.month) AS month, logistics_spend, fuel_spend, {r2('gp_u', '100000')} AS gross_profit,
       {p2('spend_c * 1000', 'gp_u')} AS spend_pct_of_profit
FROM spend FULL OUTER JOIN gp ON spend.month = gp.month"""

SHIPPING_FEE_RECOVERY_SQL = with_ctes(QUALIFIED_CTE, _SPEND) + f"""
, fees AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS fees_charged,
         sum({units('shipping_cost', 2)}) AS fees_c
  FROM q WHERE shipping_cost IS NOT NULL GROUP BY 1
)
SELECT coalesce(fees.month, spend.month) AS month, fees_charged, logistics_spend, {p2('fees_c', 'spend_c')} AS recovery_pct
FROM fees FULL OUTER JOIN spend ON fees.month = spend.month"""

COST_PER_KM_CHECK_SQL = with_ctes(_BENCH, _TAGGED) + f"""
, rec AS (SELECT sum({units('route_fuel_cost', 2)}) AS rc, sum({units('actual_trip_km', 2)}) AS rk FROM bench2),
mod AS (
  SELECT sum({units('cost', 2)}) AS mc, sum({units('total_mileage', 3)}) AS mk
  FROM tagged WHERE cost IS NOT NULL AND total_mileage IS NOT NULL AND total_mileage > 0
)
SELECT {r2('rc', 'rk')} AS recorded_cost_per_km, {r2('mc * 10', 'mk')} AS modelled_cost_per_km,
       {r2('mc * rk * 10', 'mk * rc')} AS ratio
FROM rec, mod"""

VEHICLE_COST_PER_KM_SQL = f"""
SELECT vehicle_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS expenses,
       CAST(sum(last_mileage - first_mileage) AS DECIMAL(38,3)) AS km, CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
       {r2(f"sum({units('cost', 2)}) * 10", f"sum({units('last_mileage - first_mileage', 3)})")} AS cost_per_km
FROM fleet_expenses
WHERE deleted_at IS NULL AND vehicle_id IS NOT NULL AND type = 'fuel' AND first_mileage IS NOT NULL
  AND last_mileage IS NOT NULL AND last_mileage > first_mileage AND cost > 0 AND cost < 100000
GROUP BY ALL"""

DUPLICATE_EXPENSES_SQL = """
SELECT min(id) AS first_id, reference, date, cost, CAST(count(*) AS BIGINT) AS copies,
       CAST(cost * (count(*) - 1) AS DECIMAL(38,2)) AS excess_cost
FROM fleet_expenses WHERE deleted_at IS NULL
GROUP BY reference, vehicle_id, driver_id, date, type, cost, first_mileage, last_mileage, total_mileage, notes, status
HAVING count(*) >= 2"""

ROUTE_DENSITY_SQL = f"""
WITH r AS (SELECT id, vehicle_id, CAST(date_trunc('month', date) AS DATE) AS month FROM routes WHERE deleted_at IS NULL),
runs AS (
  SELECT vehicle_id, month, count(*) AS routes,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM route_orders ro WHERE ro.route_id = r.id)) AS empty_routes
  FROM r GROUP BY ALL
), carried AS (
  SELECT vehicle_id, month, count(DISTINCT ro.id) AS orders FROM r JOIN route_orders ro ON ro.route_id = r.id GROUP BY ALL
)
SELECT runs.vehicle_id, runs.month, CAST(routes AS BIGINT) AS routes, CAST(empty_routes AS BIGINT) AS empty_routes,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, {r2('coalesce(orders, 0)', 'routes')} AS orders_per_route
FROM runs LEFT JOIN carried ON runs.vehicle_id = carried.vehicle_id AND runs.month = carried.month"""

DISPATCH_LEAD_TIME_SQL = with_ctes(QUALIFIED_CTE) + f"""
SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS dispatched_orders,
       CAST(count(*) FILTER (WHERE dispatched_at < created_at) AS BIGINT) AS early_dispatches,
       {r2("sum(epoch_us(dispatched_at) - epoch_us(created_at)) FILTER (WHERE dispatched_at >= created_at)",
           "count(*) FILTER (WHERE dispatched_at >= created_at) * 3600000000")} AS avg_lead_hours
FROM q WHERE dispatched_at IS NOT NULL GROUP BY ALL"""
