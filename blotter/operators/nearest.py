"""The nearest of many points, for any number of places and points."""

from __future__ import annotations

from functools import reduce
from math import asin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, on_globe
from blotter.sources.writers import shared_work_dir

# How much wider the cells get for places whose nearest point is not sure yet.
WIDEN = 4
# Cells this wide, in Earth radii, hold all points in the cells around any place.
WHOLE_GLOBE = 2.0
# Distances may be compared rounded to whole metres, which moves them by half a metre.
ROUNDING_KM = 0.001


def _spacing(points: DataFrame) -> float:
    """A cell width near the usual distance between neighbouring points."""
    middle = [F.percentile_approx(v, [0.05, 0.95]) for v in on_globe("p_lat", "p_lon")]
    row = points.agg(F.count(F.lit(1)), *middle).first()
    width = max(high - low for low, high in row[1:]) / sqrt(row[0]) if row[0] else 0.0
    return min(width, WHOLE_GLOBE) or WHOLE_GLOBE


def with_nearest(places: DataFrame, points: DataFrame, decimals: int | None = None) -> DataFrame:
    """``places`` plus ``nearest``, a struct of ``km`` and ``rank``, ties to the smallest rank.

    ``places`` has ``lat``, ``lon`` and any other columns, and no row twice; ``points`` has ``p_lat``,
    ``p_lon`` and ``rank``. Distances are compared as they are, or rounded to ``decimals`` (3 at least).
    Space is cut into cubes, and a place is compared with the points of the 27 cubes around it. The best
    of them is sure when it is closer than a cube is wide; other places try again with wider cubes.
    Places without coordinates get NULL, and points without a rank or coordinates are never the nearest.
    """
    shared_work_dir(places.sparkSession)
    known = points.select("rank", "p_lat", "p_lon").dropna()
    width, pending, found = _spacing(known), places, []
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    km: Column = haversine_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
    km = km if decimals is None else F.round(km, decimals)
    while True:
        x, y, z = (F.floor(v / width) for v in on_globe("p_lat", "p_lon"))
        around = known.withColumn("x", F.explode(F.transform(steps, lambda s: x + s)))
        around = around.withColumn("y", F.explode(F.transform(steps, lambda s: y + s)))
        around = around.withColumn("z", F.explode(F.transform(steps, lambda s: z + s)))
        around = around.select("rank", "p_lat", "p_lon", F.struct("x", "y", "z").alias("cube"))
        cube = F.struct(*[F.floor(v / width).alias(name) for name, v in zip("xyz", on_globe("lat", "lon"))])
        nearest = F.min(F.when(F.col("rank").isNotNull(), F.struct(km.alias("km"), F.col("rank"))))
        tried = (
            pending.withColumn("cube", cube).join(around, "cube", "left").groupBy(*places.columns).agg(nearest.alias("nearest")).checkpoint()
        )
        # A little below the cube's width, so that rounding cannot hide an equally near point.
        reach = 2 * EARTH_RADIUS_KM * asin(width / 2) * (1 - 1e-9) - (0 if decimals is None else ROUNDING_KM)
        placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
        sure = F.lit(width >= WHOLE_GLOBE) | ~placed | F.coalesce(F.col("nearest.km") < reach, F.lit(False))
        found.append(tried.where(sure))
        pending = tried.where(~sure).drop("nearest")
        if width >= WHOLE_GLOBE or pending.isEmpty():
            break
        width = min(width * WIDEN, WHOLE_GLOBE)
    return reduce(DataFrame.unionByName, found)
