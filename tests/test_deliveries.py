"""Delivery reports: reference SQL agreement, tours against brute force, and whole sums after sharing out."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mavuno.operators.nearest import nearest_places
from mavuno.plans import deliveries as D
from mavuno.plans import deliveries_sql as sql
from mavuno.sources.tables import Tables
from mavuno.testing import diff_rows, most_rows_out, run_sql

CASES = [
    (D.link_orders_to_routes, sql.LINK_ORDERS_TO_ROUTES_SQL),
    (D.stock_loss_per_route, sql.STOCK_LOSS_PER_ROUTE_SQL),
    (D.cost_to_serve, sql.COST_TO_SERVE_SQL),
    (D.backfill_route_costs, sql.BACKFILL_ROUTE_COSTS_SQL),
]


@pytest.mark.parametrize("fn,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, fn, ref):
    d = request.getfixturevalue(folder)
    df = fn(spark, d)
    cols, expected = run_sql(d, ref)
    assert df.columns == cols
    assert diff_rows(df.collect(), expected) == ""


def km(a, b):
    (p1, l1), (p2, l2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_place_far_and_near(spark):
    # Points by the poles, across the date line, in an empty region, on a shared spot and in a group without places.
    points = [(1, i, lat, lon) for i, (lat, lon) in enumerate([(0.05, 179.99), (89.9, 10.0), (-1.3, 36.8), (-1.3, 36.95), (50.0, 8.0), (-89.99, 0.0)])] + [(2, 9, 0.0, 0.0)]
    places = [(1, i, lat, lon) for i, (lat, lon) in enumerate([(0.05, -179.99), (89.9, -170.0), (-1.3, 36.8), (-1.3, 36.8), (-1.31, 37.04), (40.0, 8.0), (-80.0, 90.0)])] + [(3, 1, 0.0, 0.0)]
    found = nearest_places(
        spark.createDataFrame(points, "day int, point_id int, lat double, lon double"), spark.createDataFrame(places, "day int, place_id int, lat double, lon double"), "day"
    )
    expected = {p[1]: min((km(p[2:], q[2:]), q[1]) for q in places if q[0] == 1) for p in points if p[0] == 1}
    got = {r.point_id: (r.distance_km, r.place_id) for r in found.collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in expected.items()}
    assert all(got[k][0] == pytest.approx(v[0], abs=1e-6) for k, v in expected.items())


def test_nearest_place_in_crowded_and_in_distant_towns(spark):
    # Day 1: points and places crowd in one town. Day 2: they crowd in two towns far apart.
    rng = random.Random(5)
    spots = lambda lat, lon, n: [(lat + rng.random() / 20, lon + rng.random() / 20) for _ in range(n)]
    points = {1: spots(-1.3, 36.8, 1500), 2: spots(-1.3, 36.8, 1500)}
    places = {1: spots(-1.3, 36.8, 1500), 2: spots(-1.6, 35.1, 1500)}
    rows = lambda days: [(day, i, *spot) for day, spots in days.items() for i, spot in enumerate(spots)]
    found = nearest_places(
        spark.createDataFrame(rows(points), "day int, point_id int, lat double, lon double"), spark.createDataFrame(rows(places), "day int, place_id int, lat double, lon double"), "day"
    )
    got = {(r.day, r.point_id): r.place_id for r in found.collect()}
    assert len(got) == 3000
    for day, i in [(day, i) for day in points for i in range(0, 1500, 10)]:
        assert got[day, i] == min(range(1500), key=lambda p: km(points[day][i], places[day][p]))
    assert most_rows_out(found, "JoinExec") < 100_000


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_driven_and_modelled_stops_against_brute_force(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    t, depot = Tables(spark, d), (-1.30, 36.80)
    where = {r.id: (r.latitude, r.longitude) for r in t.companies.collect()}
    runs = {r.id: r.date for r in t.routes.filter("deleted_at is null and type = 'last_mile'").collect()}
    logs = {}
    for r in sorted(t.route_stops.collect(), key=lambda r: (r.stop_number, r.id)):
        logs.setdefault(r.route_id, []).append((r.company_id, r.odometer))
    expected = {}
    for route, log in logs.items():
        customers = [c for c, _ in log if c is not None]
        ends = log[0], log[-1]
        if route not in runs or not customers or any(c is not None or o is None for c, o in ends) or any(None in where.get(c, (None,)) for c in customers):
            continue
        path = [depot if c is None else where[c] for c, _ in log]
        visits, tour, here, total = list(dict.fromkeys(customers)), [], depot, 0.0
        while len(tour) < len(visits):
            leg, nearest = min((km(here, where[c]), c) for c in visits if c not in tour)
            tour.append(nearest)
            total, here = total + leg, where[nearest]
        total += km(here, depot)
        driven = float(log[-1][1] - log[0][1])
        ordered = sum(km(a, b) for a, b in zip(path, path[1:]))
        expected[route] = (len(visits), driven, ordered, total, driven / total if total else None, sum(a == b for a, b in zip(visits, tour)))
    found = {r.route_id: tuple(r)[2:] for r in D.route_stop_comparison(spark, d, str(tmp_path / folder)).collect()}
    assert set(found) == set(expected) and len(expected) > 50
    for route, values in expected.items():
        assert [None if v is None else float(v) for v in found[route]] == pytest.approx(values, rel=1e-9, abs=1e-6)
    factors = sorted(v[4] for v in expected.values() if v[4] is not None)
    middle = (factors[(len(factors) - 1) // 2] + factors[len(factors) // 2]) / 2
    written = spark.read.parquet(str(tmp_path / folder / "road_factor")).first()
    assert (written.runs, written.road_factor) == (len(factors), pytest.approx(middle))


def test_shares_add_up_to_the_whole(spark, sf001):
    t = Tables(spark, sf001)
    lost = t.stock_adjustments.filter("deleted_at is null and category = 'loss'").agg(F.sum("quantity")).first()[0]
    assert D.stock_loss_per_route(spark, sf001).agg(F.sum("loss_qty")).first()[0] == pytest.approx(float(lost))
    spent = t.fleet_expenses.filter("deleted_at is null and cost > 0 and cost < 100000").agg(F.sum("cost")).first()[0]
    served = D.cost_to_serve(spark, sf001).filter("company_id is null")
    assert served.agg(F.sum("delivery_cost")).first()[0] == pytest.approx(float(spent))


def test_estimated_costs_are_added_once(spark, sf001, tmp_path):
    gaps = D.backfill_route_costs(spark, sf001, str(tmp_path / "a"))
    written = spark.read.parquet(str(tmp_path / "a" / "fleet_expenses"))
    added = written.join(Tables(spark, sf001).fleet_expenses, "id", "left_anti")
    assert diff_rows(added.select("vehicle_id", "date", "cost").collect(), gaps.select("vehicle_id", "date", "estimated_cost").collect()) == ""
    assert written.select("id").distinct().count() == written.count() and added.filter("reference like 'LE-2026-05-%' or notes <> 'SYNTHETIC'").count() == 0
    assert D.backfill_route_costs(spark, sf001, str(tmp_path / "b"), str(tmp_path / "a" / "fleet_expenses")).count() == 0
