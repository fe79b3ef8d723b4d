"""DuckDB reference SQL for the data-integrity jobs, over views named like the tables."""

from mavuno.plans.integrity import RELATIONS
from mavuno.plans.sql_parts import CURRENT_LINES_CTE, with_ctes

REFERENTIAL_GAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM {c}"""
    for c, col, p, k in RELATIONS
)

EXPENSE_QUALITY_CHECK_SQL = """
SELECT e.id,
  CASE WHEN e.vehicle_id IS NULL OR e.vehicle_id NOT IN (SELECT id FROM vehicles) THEN 'unregistered_vehicle'
       WHEN e.cost IS NULL OR e.cost <= 0 OR e.cost >= 100000 THEN 'cost_out_of_range'
       WHEN e.first_mileage IS NULL OR e.last_mileage IS NULL THEN 'odometer_missing'
       WHEN e.last_mileage <= e.first_mileage THEN 'odometer_backwards'
       WHEN e.total_mileage IS NOT NULL AND e.total_mileage <> e.last_mileage - e.first_mileage THEN 'mileage_mismatch'
  END AS issue
FROM fleet_expenses e"""

CURATE_ORDER_LINES_SQL = with_ctes(CURRENT_LINES_CTE) + """
SELECT id,
  CASE WHEN order_id NOT IN (SELECT id FROM order_headers) THEN 'orphan_order'
       WHEN product_unit_variant_id NOT IN (SELECT id FROM unit_variants) THEN 'unknown_sku'
       WHEN quantity_dispatched IS NULL OR quantity_dispatched < 0 THEN 'bad_quantity'
       WHEN metadata IS NOT NULL AND NOT (CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' ELSE false END)
         THEN 'bad_metadata'
  END AS reason
FROM cur"""

PSEUDONYMISE_SQL = """
SELECT 'customer' AS entity, id, 'Customer ' || row_number() OVER (ORDER BY id) AS label FROM companies
UNION ALL SELECT 'driver', CAST(id AS BIGINT), 'Driver ' || row_number() OVER (ORDER BY id) FROM drivers
UNION ALL SELECT 'vehicle', CAST(id AS BIGINT), 'Vehicle ' || row_number() OVER (ORDER BY id) FROM vehicles"""
