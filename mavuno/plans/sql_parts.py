"""Building blocks of the DuckDB reference SQL that the reports are tested against.

DuckDB divides decimals as doubles, so the reference SQL rounds with scaled
integers instead: every measure is brought to an exact HUGEINT count of its
smallest unit, and ``r2`` rounds an integer quotient half away from zero.
"""

from __future__ import annotations


def r2(n: str, d: str, places: int = 2) -> str:
    """SQL for ``n / d`` (integer expressions) rounded half away from zero to ``places``."""
    f = 10**places
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((abs({n}) * {2 * f} + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * {1 / f:.{places}f} "
        f"AS DECIMAL(38,{places})) END)"
    )


def p2(n: str, d: str, places: int = 2) -> str:
    """SQL for ``100 * n / d`` rounded half away from zero."""
    return r2(f"(100 * ({n}))", d, places)


def units(expr: str, scale: int) -> str:
    """An exact decimal expression as a HUGEINT count of 10^-scale units."""
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)"


# Revenue of one line in 10^-5 units (price has 2 places, quantity 3).
LINE_REVENUE_UNITS = f"({units('selling_price', 2)} * {units('quantity_dispatched', 3)})"

CURRENT_LINES_CTE = """cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)"""

QUALIFIED_CTE = """q AS (
  SELECT o.*, c.name AS company_name, c.customer_group_id, c.zone, c.latitude, c.longitude,
         CASE WHEN c.customer_group_id IN (1, 5) THEN 'Maasai Mara' ELSE 'Core (Nairobi)' END AS market,
         starts_with(o.order_number, 'SYN-MM-') AS synthetic
  FROM order_headers o JOIN companies c ON o.company_id = c.id
  WHERE o.deleted_at IS NULL AND o.total_amount > 0
    AND c.name IS NOT NULL
    AND c.name NOT ILIKE '%[company_internal]%' AND c.name NOT ILIKE '%[test_account_1]%'
    AND c.name NOT ILIKE '%[test_account_2]%' AND c.name NOT ILIKE '%[tech_account_1]%'
    AND c.name NOT ILIKE '%[tech_account_2]%' AND c.name NOT ILIKE '%[staff_account]%'
    AND NOT (o.status = 'Cancelled' AND o.cancellation_reason IN (
      'My plans and requirements have changed',
      'The delivery times no longer work for me',
      'I have concerns with the pricing'))
)"""

MARKET_LINES_CTE = """ml AS (
  SELECT l.*, l.product_unit_variant_id AS variant_id, q.company_id, q.order_date, q.market, q.synthetic,
         CAST(date_trunc('month', q.order_date) AS DATE) AS month
  FROM cur l JOIN q ON l.order_id = q.id
  WHERE l.deleted_at IS NULL AND l.quantity_dispatched > 0 AND l.cogs > 0
)"""

# Exact sums behind the margin measures, in 10^-5 units.
MARGIN_SUMS = f"""sum({LINE_REVENUE_UNITS}) AS rev_u,
  sum({units('cogs', 2)}) * 1000 AS cogs_u,
  sum({units('quantity_rejected', 3)}) AS rej_u,
  sum({units('quantity_dispatched', 3)}) AS qty_u,
  CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs_sum"""

REV2 = r2("rev_u", "100000")
MARGIN2 = p2("rev_u - cogs_u", "rev_u")
REJECT2 = p2("rej_u", "qty_u")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
