"""Expansion and reliability reports, line history and confirmed trips: reference SQL agreement, laws and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mavuno.plans import expansion as X
from mavuno.plans import expansion_sql as sql
from mavuno.plans import history as H
from mavuno.plans import logistics as L
from mavuno.plans import reliability as R
from mavuno.plans import reliability_sql
from mavuno.plans.base import current_lines
from mavuno.sources.tables import SCHEMAS, Tables
from mavuno.testing import diff_rows, run_sql

CASES = [
    (H.order_line_history, sql.ORDER_LINE_HISTORY_SQL),
    (X.launch_range_coverage, sql.LAUNCH_RANGE_COVERAGE_SQL),
    (X.expansion_stress_test, sql.EXPANSION_STRESS_TEST_SQL),
    (L.confirm_modelled_trips, sql.CONFIRM_MODELLED_TRIPS_SQL),
    (X.coload_dispatches, sql.COLOAD_DISPATCHES_SQL),
    (X.sku_affinity, sql.SKU_AFFINITY_SQL),
    (X.cold_hub_sizing, sql.COLD_HUB_SIZING_SQL),
    (R.month_end_restatement, reliability_sql.MONTH_END_RESTATEMENT_SQL),
    (R.market_confidence, reliability_sql.MARKET_CONFIDENCE_SQL),
    (R.buying_price_check, reliability_sql.BUYING_PRICE_CHECK_SQL),
]


@pytest.mark.parametrize("fn,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, fn, ref):
    d = request.getfixturevalue(folder)
    df = fn(spark, d)
    cols, expected = run_sql(d, ref)
    assert df.columns == cols
    plain = lambda rows: [[tuple(v) if isinstance(v, list) else v for v in r] for r in rows]
    assert diff_rows(plain(df.collect()), plain(expected)) == ""


def test_last_versions_are_the_current_lines(spark, sf001):
    t = Tables(spark, sf001)
    history = H.order_line_history(spark, sf001)
    latest = H.lines_as_of(history, dt.datetime(2100, 1, 1))
    assert diff_rows(latest.collect(), current_lines(t).collect()) == ""
    middle = dt.datetime(2025, 6, 1)
    then = H.lines_as_of(history, middle)
    seen = t.order_lines.filter(F.col("updated_at") <= F.lit(middle)).groupBy("id").agg(F.max("updated_at").alias("updated_at"))
    assert diff_rows(then.select("id", "updated_at").collect(), seen.collect()) == ""


def test_changed_columns_of_a_line(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    line = lambda day, price, cogs, meta: (1, 10, 20, price, None, None, cogs, meta, at(day), None)
    rows = [line(3, 5, 1, "a"), line(1, None, None, "a"), line(2, 5, None, "A"), line(2, 5, None, "A")]
    schema = ", ".join(f"{f.name} {'int' if f.name in ('selling_price', 'cogs') else f.dataType.simpleString()}" for f in SCHEMAS["order_lines"])
    t = Tables(spark, None, {"order_lines": spark.createDataFrame(rows, schema)})
    found = [(r.version, r.valid_from, r.valid_to, r.changed) for r in H.order_line_history_from(t).orderBy("version").collect()]
    assert found == [(1, at(1), at(2), []), (2, at(2), at(3), ["selling_price", "metadata"]), (3, at(3), None, ["cogs", "metadata"])]


def test_stress_test_without_dispatches(spark, sf001):
    t = Tables(spark, sf001)
    found = X.expansion_stress_test_from(t.with_table("order_headers", t.order_headers.filter("false"))).collect()
    assert len(found) == 4
    assert {tuple(r)[2:] for r in found} == {(0, 0, 0, None, None, None, 0, False)}


def test_confirming_again_adds_nothing(spark, sf001, tmp_path):
    first = L.confirm_modelled_trips(spark, sf001, str(tmp_path / "a")).collect()
    again = L.confirm_modelled_trips(spark, sf001, str(tmp_path / "b"), str(tmp_path / "a" / "fleet_expenses")).collect()
    assert not any(r.added for r in again) and all(r.records >= 1 for r in again)
    without = lambda rows: sorted((*r[:2], *r[3:]) for r in rows)
    assert without(first) == without(again)
