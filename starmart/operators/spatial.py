"""Nearest-neighbour search within a radius, as a grid equi-join.

Points and candidates are placed on a grid of latitude bands, each band
``radius`` tall and cut into longitude cells at least ``radius`` wide at the
band's poleward edge (so cells widen in degrees towards the poles, and the
band touching a pole is one cell).  A candidate goes to its one cell.  A
point probes every cell that meets its bounding box (the exact box of all
points within the radius on a sphere, widened by one cell in longitude to
absorb rounding), which covers the antimeridian and the poles.

The join is an equi-join on (band, cell): hash-partitioned, no cartesian
product, and adaptive execution splits a cell that holds a large share of
the candidates.  The exact great-circle filter and the choice of the
nearest candidate (ties to the lower id) follow; the choice is a
``min_by`` aggregation with a map-side partial step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_M, haversine_m


class _Grid:
    def __init__(self, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M):
        self.delta_rad = radius_m / earth_radius_m * (1.0 + 1e-6)
        self.h = math.degrees(self.delta_rad)
        self.n_bands = int(math.ceil(180.0 / self.h))

    def band(self, lat: Column) -> Column:
        b = F.floor((lat + F.lit(90.0)) / F.lit(self.h))
        return F.least(F.greatest(b, F.lit(0)), F.lit(self.n_bands - 1)).cast("long")

    def cells_in_band(self, b: Column) -> Column:
        lat_lo = F.lit(-90.0) + b.cast("double") * F.lit(self.h)
        lat_hi = F.least(lat_lo + F.lit(self.h), F.lit(90.0))
        edge = F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(90.0))
        n = F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / F.lit(self.h))
        return F.greatest(n, F.lit(1)).cast("long")

    def cell(self, lon: Column, b: Column) -> Column:
        n = self.cells_in_band(b)
        x = F.pmod(lon + F.lit(180.0), F.lit(360.0))
        return F.pmod(F.floor(x / (F.lit(360.0) / n.cast("double"))), n).cast("long")

    def probes(self, lat: Column, lon: Column) -> Column:
        """Array of (band, cell) structs a point at (lat, lon) must search."""
        d = F.lit(math.degrees(self.delta_rad))
        lat_min, lat_max = lat - d, lat + d
        cos_lat = F.cos(F.radians(lat))
        sin_d = F.lit(math.sin(self.delta_rad))
        polar = (lat_max >= 90.0) | (lat_min <= -90.0) | (cos_lat <= sin_d)
        dlon = F.degrees(F.asin(F.least(sin_d / cos_lat, F.lit(1.0))))
        x = F.pmod(lon + F.lit(180.0), F.lit(360.0))
        bands = F.sequence(self.band(F.greatest(lat_min, F.lit(-90.0))),
                           self.band(F.least(lat_max, F.lit(90.0))))

        def cells_for(b: Column) -> Column:
            n = self.cells_in_band(b)
            w = F.lit(360.0) / n.cast("double")
            lo = F.floor((x - dlon) / w).cast("long") - 1
            hi = F.floor((x + dlon) / w).cast("long") + 1
            every = F.sequence(F.lit(0).cast("long"), n - 1)
            some = F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, n))
            chosen = F.when(polar | (hi - lo + 1 >= n), every).otherwise(some)
            return F.transform(F.array_distinct(chosen), lambda c: F.struct(b.alias("band"), c.alias("cell")))

        return F.flatten(F.transform(bands, cells_for))


def _on_sphere(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same point with a latitude within -90 to 90: beyond a pole, one comes down on the other side."""
    folded = F.when(F.abs(lat) <= 90, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat)))))
    return folded, F.when((F.abs(lat) > 90) & (F.cos(F.radians(lat)) < 0), lon + 180).otherwise(lon)


#: How far the search widens at each step, and how many steps it takes to the full radius.
WIDENING, STEPS = 4.0, 4


def nearest_within(points: DataFrame, candidates: DataFrame, *, point_id: str, point_lat: str,
                   point_lon: str, cand_id: str, cand_lat: str, cand_lon: str,
                   radius_m: float, carry: list[str] | None = None,
                   earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """For every point, the nearest candidate within ``radius_m`` (inclusive).

    Returns one row per distinct point id: ``point_id``, ``cand_id`` (NULL
    when none is in range or a coordinate is NULL), ``distance_m`` and the
    ``carry`` columns of the chosen candidate.  Ties in distance go to the
    lower candidate id.

    The search starts with a small radius, and only points that found nothing
    go on to the next.  Whatever a step finds is the nearest, since it saw every
    candidate that close.  So a point meets few candidates where they are dense.
    Each step's finds, a row per point at most, are checkpointed.
    """
    carry = list(carry or [])
    clat, clon = F.col(cand_lat), F.col(cand_lon)
    placed = (
        candidates.filter(clat.isNotNull() & clon.isNotNull())
        .groupBy(clat.alias("_clat"), clon.alias("_clon"))  # at one spot, the lowest id wins any tie
        .agg(F.min_by(F.struct(F.col(cand_id).alias("_cid"), *[F.col(c).alias(f"_c_{c}") for c in carry]),
                      F.col(cand_id)).alias("_cand"))
    )
    left = points.select(F.col(point_id).alias("_pid"), F.col(point_lat).alias("_plat"), F.col(point_lon).alias("_plon"))
    left, found = left.filter(F.col("_plat").isNotNull() & F.col("_plon").isNotNull()), None
    for step in reversed(range(STEPS)):
        best = _nearest(left, placed, radius_m / WIDENING ** step, earth_radius_m)
        if step:
            best = best.checkpoint()
            left = left.join(best, "_pid", "left_anti")
        found = best if found is None else found.unionByName(best)
    chosen = found.select(
        F.col("_pid"), F.col("_best._cand._cid").alias(cand_id), F.col("_best._dist").alias("distance_m"),
        *[F.col(f"_best._cand._c_{c}").alias(c) for c in carry],
    )
    ids = points.select(F.col(point_id).alias("_pid")).distinct()
    return ids.join(chosen, "_pid", "left").withColumnRenamed("_pid", point_id)


def _nearest(points: DataFrame, placed: DataFrame, radius_m: float, earth_radius_m: float) -> DataFrame:
    """(_pid, _best) of the points that have a candidate within ``radius_m``."""
    grid = _Grid(radius_m, earth_radius_m)
    probes = (
        points.withColumn("_probe", F.explode(grid.probes(*_on_sphere(F.col("_plat"), F.col("_plon")))))
        .select("_pid", "_plat", "_plon", F.col("_probe.band").alias("_band"), F.col("_probe.cell").alias("_cell"))
    )
    grid_lat, grid_lon = _on_sphere(F.col("_clat"), F.col("_clon"))
    band = grid.band(grid_lat)
    cells = placed.withColumn("_band", band).withColumn("_cell", grid.cell(grid_lon, band))
    dist = haversine_m(F.col("_plat"), F.col("_plon"), F.col("_clat"), F.col("_clon"), earth_radius_m)
    in_range = probes.join(cells, ["_band", "_cell"]).withColumn("_dist", dist).filter(F.col("_dist") <= F.lit(float(radius_m)))
    return in_range.groupBy("_pid").agg(
        F.min_by(F.struct("_cand", "_dist"), F.struct(F.col("_dist"), F.col("_cand._cid"))).alias("_best"))
