"""Market reports agree with their DuckDB reference SQL on the sf0.01 tables and the odd tables."""

import pytest

from mavuno.plans import markets as m
from mavuno.plans import markets_sql as sql
from mavuno.testing import diff_rows, run_sql

CASES = [
    (m.qualified_orders_report, sql.QUALIFIED_ORDERS_SQL),
    (m.market_margin, sql.MARKET_MARGIN_SQL),
    (m.market_monthly_margin, sql.MARKET_MONTHLY_MARGIN_SQL),
    (m.market_order_metrics, sql.MARKET_ORDER_METRICS_SQL),
    (m.market_scorecard, sql.MARKET_SCORECARD_SQL),
    (m.data_scope, sql.DATA_SCOPE_SQL),
    (m.exclusion_audit, sql.EXCLUSION_AUDIT_SQL),
    (m.field_coverage, sql.FIELD_COVERAGE_SQL),
    (m.customer_concentration, sql.CUSTOMER_CONCENTRATION_SQL),
    (m.order_value_growth, sql.ORDER_VALUE_GROWTH_SQL),
    (m.cancellation_breakdown, sql.CANCELLATION_BREAKDOWN_SQL),
    (m.customer_margin_ranking, sql.CUSTOMER_MARGIN_RANKING_SQL),
    (m.order_total_reconciliation, sql.ORDER_TOTAL_RECONCILIATION_SQL),
    (m.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION_SQL),
    (m.market_weekday_profile, sql.MARKET_WEEKDAY_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, fn, ref):
    d = request.getfixturevalue(folder)
    df = fn(spark, d)
    cols, expected = run_sql(d, ref)
    assert df.columns == cols
    assert diff_rows(df.collect(), expected) == ""
