"""Proposing sites for the police stations from where reports occur."""

from __future__ import annotations

from math import asin, cos, radians, sin, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, is_located, on_globe
from blotter.sources.tables import DataLocation, read_reports, read_table
from blotter.sources.writers import shared_work_dir

Site = tuple[float, float]

# Sites have settled once none lies further than this from the middle of its reports.
SETTLED_KM = 0.05
# Decimals of a degree that sites are kept at (0.1 m), so that reruns take the same path.
SITE_DECIMALS = 6
MOST_STEPS = 500


def _nearest(sites: list[Site]) -> Column:
    """(apart, site): squared straight-line distance to the nearest of ``sites`` and its index; ties to the lower index."""
    spots = []
    for lat, lon in sites:
        phi, lam = radians(lat), radians(lon)
        spots.append(f"array({cos(phi) * cos(lam)!r}D, {cos(phi) * sin(lam)!r}D, {sin(phi)!r}D)")
    apart = "(x - s[0]) * (x - s[0]) + (y - s[1]) * (y - s[1]) + (z - s[2]) * (z - s[2])"
    return F.expr(f"array_min(transform(array({', '.join(spots)}), (s, i) -> struct({apart} AS apart, i AS site)))")


def settle_sites(places: DataFrame, sites: list[Site], settled_km: float = SETTLED_KM) -> list[tuple[float, float, int]]:
    """(lat, lon, reports) of as many sites as given, moved to the middle of the reports nearest to them.

    ``places`` has lat, lon, n (reports there) and x, y, z (the place on a globe), and no row twice. Each
    step is one grouped count over the places; only the sites, one row per station, come to the driver. A
    site that no report is nearest to moves to the place that adds most to the squared distances, so none
    is wasted. There are fewer sites only where there are fewer places. Should sites still move after
    ``MOST_STEPS`` steps, they stay where they are.
    """
    for step in range(1, MOST_STEPS + 1):
        if not sites:
            break
        near = _nearest(sites)
        middle = [F.round(F.sum(F.col(c) * F.col("n")) / F.sum("n"), SITE_DECIMALS).alias(c) for c in ("lat", "lon")]
        found = {r["site"]: r for r in places.groupBy(near["site"].alias("site")).agg(*middle, F.sum("n").alias("reports")).collect()}
        if len(found) < len(sites):
            costly = places.withColumn("apart", near["apart"]).where("apart > 0").orderBy(F.desc(F.col("apart") * F.col("n")), "lat", "lon")
            fresh = costly.select("lat", "lon").limit(len(sites) - len(found)).collect()
            sites = [sites[i] for i in sorted(found)] + [tuple(r) for r in fresh]
            continue
        moved = [(found[i]["lat"], found[i]["lon"]) for i in range(len(sites))]
        if step == MOST_STEPS or max(map(_km, sites, moved)) <= settled_km:
            return [(*site, found[i]["reports"]) for i, site in enumerate(sites)]
        sites = moved
    return []


def _km(a: Site, b: Site) -> float:
    (lat1, lon1), (lat2, lon2) = (map(radians, site) for site in (a, b))
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * asin(min(1.0, sqrt(h)))


def propose_station_sites(spark: SparkSession, data: DataLocation) -> DataFrame:
    """As many station sites as there are stations, each in the middle of the located reports nearest to it.

    Starts from today's stations and only moves sites to where the squared distances to all reports
    shrink, so the proposal is never worse than today. ``reports`` is the number of reports nearest to
    the site.
    """
    shared_work_dir(spark)
    located = read_reports(spark, data).where(is_located(F.col("lat"), F.col("lon")))
    places = located.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    on_a_globe = places.select("*", *[v.alias(a) for a, v in zip("xyz", on_globe("lat", "lon"))]).checkpoint()
    stations = [(r["y"], r["x"]) for r in read_table(spark, data, "police_stations").select("y", "x").orderBy("y", "x").collect()]
    return spark.createDataFrame(settle_sites(on_a_globe, stations), "lat double, lon double, reports bigint")
