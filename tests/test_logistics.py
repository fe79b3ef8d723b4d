"""Logistics reports: reference SQL agreement, tour brute force, and append/rerun behaviour."""

import math
import os

import pytest
from pyspark.sql import functions as F

from mavuno.plans import logistics as L
from mavuno.plans import logistics_sql as sql
from mavuno.plans.base import qualified_orders_wide
from mavuno.sources.tables import Tables
from mavuno.testing import diff_rows, run_sql

CASES = [
    (L.route_cost_benchmark, sql.ROUTE_COST_BENCHMARK_SQL),
    (L.tagged_expenses, sql.TAGGED_EXPENSES_SQL),
    (L.dispatch_batches, sql.DISPATCH_BATCHES_SQL),
    (L.dispatch_policy, sql.DISPATCH_POLICY_SQL),
    (L.trip_costs, sql.TRIP_COSTS_SQL),
    (L.trip_contribution, sql.TRIP_CONTRIBUTION_SQL),
    (L.contribution_summary, sql.CONTRIBUTION_SUMMARY_SQL),
    (L.break_even, sql.BREAK_EVEN_SQL),
    (L.unlinked_records, sql.UNLINKED_RECORDS_SQL),
    (L.uncosted_dispatches, sql.UNCOSTED_DISPATCHES_SQL),
    (L.logistics_run_rate, sql.LOGISTICS_RUN_RATE_SQL),
    (L.shipping_fee_recovery, sql.SHIPPING_FEE_RECOVERY_SQL),
    (L.cost_per_km_check, sql.COST_PER_KM_CHECK_SQL),
    (L.vehicle_cost_per_km, sql.VEHICLE_COST_PER_KM_SQL),
    (L.duplicate_expenses, sql.DUPLICATE_EXPENSES_SQL),
    (L.route_density, sql.ROUTE_DENSITY_SQL),
    (L.dispatch_lead_time, sql.DISPATCH_LEAD_TIME_SQL),
]


@pytest.mark.parametrize("fn,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, fn, ref):
    d = request.getfixturevalue(folder)
    df = fn(spark, d)
    cols, expected = run_sql(d, ref)
    assert df.columns == cols
    assert diff_rows(df.collect(), expected) == ""


def test_break_even_of_known_costs(spark):
    # 27,500 at a 40.96% margin: 67,139 to break even, 70,800 with the 5.5% buffer.
    rows = spark.sql(
        "select * from values ('a', 27500.00BD, 40.96BD), ('b', 27500.00BD, 0.00BD), ('c', 27500.00BD, null) t(trip_type, trip_cost, margin_pct)"
    ).selectExpr("trip_type", "cast(trip_cost as decimal(18,2)) trip_cost", "cast(margin_pct as decimal(38,2)) margin_pct")
    found = {r.trip_type: (r.break_even_value, r.minimum_order_value) for r in L.with_break_even(rows).collect()}
    assert found == {"a": (67139, 70800), "b": (None, None), "c": (None, None)}


def _hav(a, b, r=6371.0):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tours_against_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = Tables(spark, d)
    q = (
        qualified_orders_wide(t)
        .filter((F.col("market") == "Maasai Mara") & F.col("dispatched_at").isNotNull() & (F.col("synthetic") == F.lit(False)))
        .withColumn("day", F.to_date("dispatched_at"))
        .filter((F.col("day") >= "2026-01-01") & (F.col("day") <= "2026-03-31"))
        .select("day", "company_id", "latitude", "longitude")
        .collect()
    )
    days = {}
    for r in q:
        days.setdefault(r["day"], {})
        if r["latitude"] is not None and r["longitude"] is not None:
            days[r["day"]][r["company_id"]] = (r["latitude"], r["longitude"])
    expected_seq, expected_km = [], {}
    for day, stops in days.items():
        here, left, total, n = (-1.30, 36.80), dict(stops), 0.0, 0
        while left:
            cid = min(left, key=lambda k: (_hav(here, left[k]), k))
            leg = _hav(here, left[cid])
            n += 1
            expected_seq.append((day, cid, n, leg))
            total += leg
            here = left.pop(cid)
        if stops:
            total += _hav(here, (-1.30, 36.80))
        expected_km[day] = (len(stops), 1.4 * total)
    got_km = {r["dispatch_date"]: (r["stops"], r["road_km"]) for r in L.trip_distances(spark, d).collect()}
    assert set(got_km) == set(expected_km)
    for day, (n, km) in expected_km.items():
        assert got_km[day][0] == n
        assert got_km[day][1] == pytest.approx(km, rel=1e-9, abs=1e-9)
    got_seq = sorted((r["dispatch_date"], r["company_id"], r["stop_number"], r["leg_km"])
                     for r in L.trip_stop_sequence(spark, d).collect())
    exp = sorted(expected_seq)
    assert [g[:3] for g in got_seq] == [e[:3] for e in exp]
    for g, e in zip(got_seq, exp):
        assert g[3] == pytest.approx(e[3], rel=1e-9, abs=1e-9)


def test_modelled_expenses_append_once(spark, sf001, tmp_path):
    first = L.load_modelled_expenses(spark, sf001, out_dir=str(tmp_path / "a"))
    raw = Tables(spark, sf001).fleet_expenses
    added = first.join(raw, "id", "left_anti")
    trips = L.trip_costs(spark, sf001)
    tagged_days = {r["date"] for r in raw.filter(F.col("reference").startswith("LE-2026-05-")).collect()}
    expected = {r["dispatch_date"] for r in trips.collect()} - tagged_days
    new_rows = added.collect()
    assert {r["date"] for r in new_rows} == expected
    assert all(r["reference"].startswith("LE-2026-05-") and r["notes"] == "SYNTHETIC" and r["status"] == "pending"
               for r in new_rows)
    assert first.select("id").distinct().count() == first.count()
    assert first.select("reference").filter(F.col("reference").startswith("LE-2026-05-")).distinct().count() == (
        first.filter(F.col("reference").startswith("LE-2026-05-")).count()
    )
    again = L.load_modelled_expenses(spark, sf001, out_dir=str(tmp_path / "b"),
                                     expenses_path=os.path.join(str(tmp_path / "a"), "fleet_expenses"))
    assert again.count() == first.count()


def test_route_economics_run_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "econ")
    first = L.route_economics_run(spark, sf001, out_dir=out).collect()
    second = L.route_economics_run(spark, sf001, out_dir=out).collect()
    assert first == second
    assert diff_rows(first, L.contribution_summary(spark, sf001).collect()) == ""
    written = spark.read.parquet(os.path.join(out, "trip_contribution"))
    assert diff_rows(written.collect(), L.trip_contribution(spark, sf001).collect()) == ""
    costs = spark.read.parquet(os.path.join(out, "trip_costs"))
    assert diff_rows(costs.collect(), L.trip_costs(spark, sf001).collect()) == ""
    be = spark.read.parquet(os.path.join(out, "break_even"))
    assert diff_rows(be.collect(), L.break_even(spark, sf001).collect()) == ""
