"""DuckDB reference SQL for the cost-repair reports, over views named like the tables.

The repaired line table is restated as a CTE (``rep``) carrying the repaired
cost and whether the line ends up tagged as backfilled; the run timestamp does
not enter these reports.
"""

from mavuno.plans.sql_parts import (
    CURRENT_LINES_CTE,
    LINE_REVENUE_UNITS,
    MARGIN_SUMS,
    QUALIFIED_CTE,
    p2,
    units,
    with_ctes,
)

_IS_OBJECT = "(CASE WHEN json_valid({m}) THEN json_type({m}) = 'OBJECT' ELSE false END)"
TAGGED = (
    "coalesce(CASE WHEN " + _IS_OBJECT.format(m="metadata")
    + " THEN json_extract_string(metadata, '$.cogs_source') = 'BACKFILLED_FROM_BUYING_PRICE' END, false)"
)

REPAIRED_CTE = f"""rep0 AS (
  SELECT cur.*, uv.buying_price AS bp,
         coalesce(cur.deleted_at IS NULL AND cur.cogs IS NULL AND cur.quantity_dispatched > 0 AND uv.buying_price > 0
                  AND q.synthetic = false
                  AND (cur.metadata IS NULL OR {_IS_OBJECT.format(m="cur.metadata")}), false) AS repair
  FROM cur LEFT JOIN q ON cur.order_id = q.id LEFT JOIN unit_variants uv ON cur.product_unit_variant_id = uv.id
), rep AS (
  SELECT id, order_id, product_unit_variant_id, selling_price, quantity_dispatched, quantity_rejected,
         CASE WHEN repair THEN CAST(round(bp * quantity_dispatched, 2) AS DECIMAL(18,2)) ELSE cogs END AS cogs,
         metadata, updated_at, deleted_at,
         repair OR {TAGGED} AS tagged
  FROM rep0
)"""

_BASE = with_ctes(CURRENT_LINES_CTE, QUALIFIED_CTE, REPAIRED_CTE)

COGS_BACKFILL_SCOPE_SQL = with_ctes(CURRENT_LINES_CTE) + f"""
SELECT CAST(count(*) AS BIGINT) AS total_null_cogs,
       CAST(count(*) FILTER (WHERE uv.buying_price > 0) AS BIGINT) AS can_backfill,
       CAST(count(*) FILTER (WHERE uv.buying_price IS NULL OR uv.buying_price = 0) AS BIGINT) AS cannot_backfill,
       {p2("count(*) FILTER (WHERE uv.buying_price > 0)", "count(*)")} AS pct_backfillable
FROM cur JOIN unit_variants uv ON cur.product_unit_variant_id = uv.id
WHERE cur.deleted_at IS NULL AND cur.cogs IS NULL AND cur.quantity_dispatched > 0
  AND cur.order_id IN (SELECT id FROM order_headers WHERE deleted_at IS NULL AND NOT starts_with(order_number, 'SYN-MM-'))"""

_VALIDATION = f"""val AS (
  SELECT CASE WHEN tagged THEN 'Backfilled' ELSE 'Original' END AS cogs_source,
         CASE WHEN c.customer_group_id IN (1, 5) THEN 'Maasai Mara' ELSE 'Core (Nairobi)' END AS market,
         count(DISTINCT rep.order_id) AS orders, {MARGIN_SUMS}
  FROM rep JOIN order_headers o ON rep.order_id = o.id JOIN companies c ON o.company_id = c.id
  WHERE rep.deleted_at IS NULL AND rep.cogs > 0 AND rep.quantity_dispatched > 0 AND o.deleted_at IS NULL
  GROUP BY ALL
), val2 AS (
  SELECT cogs_source, market, CAST(orders AS BIGINT) AS orders, {p2("rev_u - cogs_u", "rev_u")} AS gross_margin_pct
  FROM val
)"""

COGS_BACKFILL_VALIDATION_SQL = _BASE + ", " + _VALIDATION + " SELECT * FROM val2"

BACKFILL_GAP_CHECK_SQL = _BASE + ", " + _VALIDATION + """
SELECT market, original_margin_pct, backfilled_margin_pct, CAST(original_margin_pct - backfilled_margin_pct AS DECIMAL(38,2)) AS gap_pts,
       abs(original_margin_pct - backfilled_margin_pct) <= 3 AS within_tolerance
FROM (SELECT market, max(gross_margin_pct) FILTER (WHERE cogs_source = 'Original') AS original_margin_pct,
             max(gross_margin_pct) FILTER (WHERE cogs_source = 'Backfilled') AS backfilled_margin_pct
      FROM val2 GROUP BY market)"""

BACKFILL_MARGIN_IMPACT_SQL = _BASE + f""",
before AS (
  SELECT q.market, sum({LINE_REVENUE_UNITS}) AS rev_u, sum({units('coalesce(cogs, 0)', 2)}) * 1000 AS cogs_u
  FROM cur JOIN q ON cur.order_id = q.id WHERE cur.deleted_at IS NULL AND cur.quantity_dispatched > 0 GROUP BY ALL
), after AS (
  SELECT q.market, {MARGIN_SUMS}
  FROM rep JOIN q ON rep.order_id = q.id WHERE rep.deleted_at IS NULL AND rep.quantity_dispatched > 0 AND rep.cogs > 0
  GROUP BY ALL
), b2 AS (SELECT market, {p2("rev_u - cogs_u", "rev_u")} AS naive_margin_pct FROM before),
a2 AS (SELECT market, {p2("rev_u - cogs_u", "rev_u")} AS repaired_margin_pct FROM after)
SELECT coalesce(b2.market, a2.market) AS market, naive_margin_pct, repaired_margin_pct,
       CAST(naive_margin_pct - repaired_margin_pct AS DECIMAL(38,2)) AS overstatement_pts
FROM b2 FULL OUTER JOIN a2 ON b2.market = a2.market"""

METADATA_KEY_INVENTORY_SQL = with_ctes(CURRENT_LINES_CTE) + f"""
SELECT 'null' AS kind, CAST(NULL AS VARCHAR) AS key, CAST(count(*) FILTER (WHERE metadata IS NULL) AS BIGINT) AS lines FROM cur
UNION ALL
SELECT 'not_object', NULL, CAST(count(*) FILTER (WHERE metadata IS NOT NULL AND NOT coalesce({_IS_OBJECT.format(m="metadata")}, false)) AS BIGINT) FROM cur
UNION ALL
SELECT 'key', key, CAST(count(DISTINCT id) AS BIGINT)
FROM (SELECT id, unnest(CASE WHEN {_IS_OBJECT.format(m="metadata")} THEN json_keys(metadata) END) AS key FROM cur)
GROUP BY key"""
