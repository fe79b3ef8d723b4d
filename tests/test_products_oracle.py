"""Product reports agree with their DuckDB reference SQL on the sf0.01 tables and the odd tables."""

import pytest
from pyspark.sql import functions as F

from mavuno.plans import products as p
from mavuno.plans import products_sql as sql
from mavuno.sources.tables import SCHEMAS, Tables
from mavuno.testing import diff_rows, most_rows_out, run_sql


def catalog(spark, d):
    return p.catalog_from(Tables(spark, d))


CASES = [
    (catalog, sql.SKU_CATALOG_SQL),
    (p.sku_performance, sql.SKU_PERFORMANCE_SQL),
    (p.sku_volatility, sql.SKU_VOLATILITY_SQL),
    (p.sku_risk_flags, sql.SKU_RISK_FLAGS_SQL),
    (p.sku_tiers, sql.SKU_TIERS_SQL),
    (p.sku_leaders, sql.SKU_LEADERS_SQL),
    (p.wastage_split, sql.WASTAGE_SPLIT_SQL),
    (p.wastage_summary, sql.WASTAGE_SUMMARY_SQL),
    (p.sku_wastage_rate, sql.SKU_WASTAGE_RATE_SQL),
    (p.wastage_by_month, sql.WASTAGE_BY_MONTH_SQL),
    (p.category_margin_rollup, sql.CATEGORY_MARGIN_ROLLUP_SQL),
    (p.sku_price_history, sql.SKU_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, fn, ref):
    d = request.getfixturevalue(folder)
    df = fn(spark, d)
    cols, expected = run_sql(d, ref)
    assert df.columns == cols
    assert diff_rows(df.collect(), expected) == ""


def test_category_orders_are_counted_without_a_table_of_orders(spark):
    def table(name, rows, columns):
        df = spark.createDataFrame(rows, columns)
        return df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]))

    # Order 0 is stored twice, for a customer of either market. Every order has two lines of category A and one of B.
    orders = [(0, 2, "2025-01-01", 10, "x"), *((i, 1, "2025-01-01", 10, "x") for i in range(2000))]
    t = Tables(spark, None, {
        "companies": table("companies", [(1, "One", 9), (2, "Two", 1)], "id long, name string, customer_group_id long"),
        "order_headers": table("order_headers", orders, "id long, company_id long, order_date string, total_amount long, status string"),
        "order_lines": table("order_lines", [(3 * i + k, i, k, 2, 1, 1) for i in range(2000) for k in range(3)], "id long, order_id long, product_unit_variant_id long, selling_price long, quantity_dispatched long, cogs long"),
        "unit_variants": table("unit_variants", [(k, k) for k in range(3)], "id long, product_id long"),
        "products": table("products", [(0, 1), (1, 2), (2, 1)], "id long, category_id long"),
        "categories": table("categories", [(1, "A"), (2, "B")], "id long, name string"),
    })
    found = p.category_margin_rollup_from(t)
    core, remote = "Core (Nairobi)", "Maasai Mara"
    assert {(r.category, r.market): (r.orders, int(r.revenue), int(r.cogs)) for r in found.collect()} == {
        ("A", core): (2000, 8000, 4000), ("A", remote): (1, 4, 2), ("A", None): (2000, 8004, 4002),
        ("B", core): (2000, 4000, 2000), ("B", remote): (1, 2, 1), ("B", None): (2000, 4002, 2001),
        (None, None): (2000, 12006, 6003),
    }
    assert most_rows_out(found, "AggregateExec") < 200
