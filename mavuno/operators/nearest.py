"""Nearest-neighbour join: for each point the closest place of its group, exactly.

Comparing every point with every place of a group grows with the product of
their numbers. Here both fall into cells of a grid on the globe that is refined
step by step. For each cell of points only those cells of places are followed
that can hold the nearest place of one of its points, so a point meets a few
places at last, however many its group has and however far away they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mavuno.functions.geo import haversine_km, let
from mavuno.session import new_run_dir
from mavuno.sources.snapshots import write_snapshot

#: Cells per degree in each step; the last cells are about 430 m wide.
GRIDS = (1, 4, 16, 64, 256)


def _cell(per_degree: int) -> Column:
    return F.struct(F.floor(F.col("lat") * per_degree).alias("row"), F.floor(F.col("lon") * per_degree).alias("column"))


def _circle(radius_km: float) -> Column:
    """A circle around all rows of a group: its centre and radius ``r`` in km."""
    middle = lambda c: (F.min(c) + F.max(c)) / 2
    half = lambda c: F.radians(F.max(c) - F.min(c)) / 2
    chord = F.sqrt(F.pow(half("lat"), 2) + F.pow(half("lon"), 2))
    return F.struct(middle("lat").alias("lat"), middle("lon").alias("lon"), (2 * radius_km * F.asin(F.least(F.lit(1.0), chord / 2))).alias("r"))


def _in_reach(lat: Column, lon: Column, r: Column, pool: Column, radius_km: float) -> Column:
    """The cells of ``pool`` that can hold the nearest place of a point within ``r`` km of (lat, lon)."""
    km = lambda c: haversine_km(lat, lon, c["circle"]["lat"], c["circle"]["lon"], radius_km)
    measured = F.transform(pool, lambda c: F.struct(c.alias("place"), km(c).alias("km")))
    # The last term outweighs rounding, which is largest between opposite ends of the globe.
    limit = lambda cells: F.array_min(F.transform(cells, lambda c: c["km"] + c["place"]["circle"]["r"])) + 2 * r + radius_km * 1e-7
    kept = let(measured, lambda cells: let(limit(cells), lambda most: F.filter(cells, lambda c: c["km"] - c["place"]["circle"]["r"] <= most)))
    return F.transform(kept, lambda c: c["place"])


def nearest_places(points: DataFrame, places: DataFrame, group: str, radius_km: float = 6371.0) -> DataFrame:
    """``points`` (group, point_id, lat, lon) with ``place_id`` and ``distance_km`` of the nearest of ``places`` (group, place_id, lat, lon).

    Ties go to the smallest place_id. Points whose group has no place are left
    out. No coordinate may be null. Every grid reads both inputs, so they are
    first written to a new folder.
    """
    run = new_run_dir(points.sparkSession, "nearest_places")
    points = write_snapshot(points.select(group, "point_id", "lat", "lon").distinct(), f"{run}/points")
    places = write_snapshot(places.groupBy(group, "lat", "lon").agg(F.min("place_id").alias("place_id")), f"{run}/places")

    def cells(rows: DataFrame, wide: int, fine: int) -> DataFrame:
        return rows.groupBy(group, _cell(wide).alias("wide"), _cell(fine).alias("cell")).agg(_circle(radius_km).alias("circle"))

    # No pool is ever empty. ``explode`` would check that, and work each pool out again to do so; ``explode_outer`` doesn't.
    pool = F.collect_list(F.struct("cell", "circle")).alias("pool")
    followed = _in_reach(F.col("circle.lat"), F.col("circle.lon"), F.col("circle.r"), F.col("pool"), radius_km).alias("pool")
    # The first pool of a group has at most the inhabited square degrees of the globe.
    near = cells(points, 1, 1).join(cells(places, 1, 1).groupBy(group).agg(pool), group).select(group, "cell", followed)
    for wide, fine in zip(GRIDS, GRIDS[1:]):
        parts = near.select(group, F.col("cell").alias("from"), F.explode_outer("pool.cell").alias("wide")).join(cells(places, wide, fine), [group, "wide"])
        pools = parts.groupBy(group, F.col("from").alias("wide")).agg(pool)
        near = cells(points, wide, fine).join(pools, [group, "wide"]).select(group, "cell", followed)

    own = _in_reach(F.col("lat"), F.col("lon"), F.lit(0.0), F.col("pool"), radius_km)
    visits = points.withColumn("cell", _cell(GRIDS[-1])).join(near, [group, "cell"]).select(group, "point_id", "lat", "lon", F.explode_outer(own["cell"]).alias("cell"))
    # The different places within one street block, on which no group has many.
    blocks = places.groupBy(group, _cell(GRIDS[-1]).alias("cell")).agg(F.collect_list(F.struct("lat", "lon", "place_id")).alias("block"))
    km = lambda p: haversine_km(F.col("lat"), F.col("lon"), p["lat"], p["lon"], radius_km)
    closest = F.array_min(F.transform("block", lambda p: F.struct(km(p).alias("distance_km"), p["place_id"].alias("place_id"))))
    found = visits.join(blocks, [group, "cell"]).select(group, "point_id", "lat", "lon", closest.alias("closest"))
    return found.groupBy(group, "point_id", "lat", "lon").agg(F.min("closest").alias("best")).select(group, "point_id", "best.place_id", "best.distance_km")
