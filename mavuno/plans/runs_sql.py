"""DuckDB reference SQL for the published report sets, over views named like the tables."""

from mavuno.plans.integrity_sql import PSEUDONYMISE_SQL
from mavuno.plans.sql_parts import QUALIFIED_CTE, with_ctes

PUBLISH_ANONYMISED_REPORTS_SQL = with_ctes(QUALIFIED_CTE, f"labels AS ({PSEUDONYMISE_SQL})") + """
, tagged AS (
  SELECT e.id, e.vehicle_id, e.driver_id
  FROM fleet_expenses e JOIN vehicles v ON e.vehicle_id = v.id JOIN drivers d ON e.driver_id = d.id WHERE starts_with(e.reference, 'LE-2026-05-')
), bench AS (
  SELECT DISTINCT e.vehicle_id, e.date, e.first_mileage, e.last_mileage, e.cost
  FROM fleet_expenses e JOIN vehicles v ON e.vehicle_id = v.id JOIN routes r ON r.vehicle_id = e.vehicle_id AND r.date = e.date
       JOIN route_orders ro ON ro.route_id = r.id
  WHERE e.deleted_at IS NULL AND e.type = 'fuel' AND e.last_mileage - e.first_mileage > 400 AND e.cost > 0 AND e.cost < 100000
    AND v.vehicle_type = 'closed_box_truck' AND r.deleted_at IS NULL AND r.type = 'last_mile'
), named AS (
  SELECT DISTINCT 'dispatch_batches' AS report, 'customer' AS entity, company_id AS id, CAST(CAST(dispatched_at AS DATE) AS VARCHAR) AS row_key
  FROM q WHERE market = 'Maasai Mara' AND dispatched_at IS NOT NULL AND synthetic = false
  UNION ALL SELECT 'tagged_expenses', 'driver', driver_id, CAST(id AS VARCHAR) FROM tagged
  UNION ALL SELECT 'tagged_expenses', 'vehicle', vehicle_id, CAST(id AS VARCHAR) FROM tagged
  UNION ALL SELECT 'route_cost_benchmark', 'vehicle', vehicle_id, CAST(bench AS VARCHAR) FROM bench
)
SELECT report, label, CAST(count(*) AS BIGINT) AS rows FROM named JOIN labels USING (entity, id) GROUP BY ALL"""
