"""Great-circle distance and a nearest-neighbour tour, as Spark column expressions.

The tour runs inside one row: a trip's stops are gathered into an array
(bounded by the customers served that day) and folded with ``F.aggregate``;
each step picks the nearest unvisited stop with ``array_min`` over
(distance, id) structs, so ties go to the smallest id. Everything stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = 6371.0) -> str:
    """The same distance as SQL text, for reference queries."""
    return (
        f"{2 * radius_km} * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once (bound through a one-element ``transform``)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def nearest_neighbour_tour(stops: Column, depot_lat: float, depot_lon: float, radius_km: float = 6371.0) -> Column:
    """Visiting order of ``stops`` (array of struct<id, lat, lon>) from the depot.

    Returns struct<legs: array<struct<id, leg_km>>, back_km: double>: the stops
    in visiting order with the distance from the previous point, and the
    distance from the last stop back to the depot (0 with no stops).
    """
    leg_t = "array<struct<id:bigint,leg_km:double>>"
    init = F.struct(
        F.lit(depot_lat).cast("double").alias("lat"),
        F.lit(depot_lon).cast("double").alias("lon"),
        stops.alias("left"),
        F.array().cast(leg_t).alias("legs"),
    )

    def step(acc, _):
        cands = F.transform(
            acc["left"],
            lambda s: F.struct(
                haversine_km(acc["lat"], acc["lon"], s["lat"], s["lon"], radius_km).alias("d"),
                s["id"].alias("id"),
                s["lat"].alias("lat"),
                s["lon"].alias("lon"),
            ),
        )
        return let(
            F.array_min(cands),
            lambda best: F.struct(
                best["lat"].alias("lat"),
                best["lon"].alias("lon"),
                F.filter(acc["left"], lambda s: s["id"] != best["id"]).alias("left"),
                F.concat(acc["legs"], F.array(F.struct(best["id"].alias("id"), best["d"].alias("leg_km")))).alias(
                    "legs"
                ),
            ),
        )

    done = F.aggregate(F.array_repeat(F.lit(0), F.size(stops)), init, step)
    return let(
        done,
        lambda d: F.struct(
            d["legs"].alias("legs"),
            F.when(F.size(d["legs"]) > 0, haversine_km(d["lat"], d["lon"], F.lit(depot_lat), F.lit(depot_lon), radius_km))
            .otherwise(F.lit(0.0))
            .alias("back_km"),
        ),
    )
