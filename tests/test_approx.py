"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.functions.text import normalize_address
from blotter.plans import approx, distance
from blotter.sources.tables import read_reports, read_table


def test_distinct_places_within_five_percent(spark, sf001):
    exact = {
        r["area"]: r["n"]
        for r in read_reports(spark, sf001)
        .where(is_located(F.col("lat"), F.col("lon")))
        .groupBy("area")
        .agg(F.count_distinct("lat", "lon").alias("n"))
        .collect()
    }
    for r in approx.approx_distinct_locations_per_area(spark, sf001).collect():
        assert abs(r["distinct_places"] - exact[r["area"]]) <= 0.05 * exact[r["area"]]


def test_top_locations_within_error(spark, sf001):
    reports = read_reports(spark, sf001)
    total = reports.count()
    exact = {
        r["location"]: r["n"]
        for r in reports.select(normalize_address(F.col("location")).alias("location"))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = approx.approx_top_locations(spark, sf001).collect()
    assert len(got) == 20
    error = 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r["location"] for r in got}
    for r in got:
        assert abs(r["reports_estimate"] - exact[r["location"]]) <= error
        assert exact[r["location"]] >= twentieth - error
    for loc, n in exact.items():
        if n > twentieth + error:
            assert loc in listed


def test_distance_quantiles_rank_error(spark, sf001):
    joined = distance.located_with_station(read_reports(spark, sf001), read_table(spark, sf001, "police_stations"))
    dists = joined.select("division", "distance_km").toPandas()
    for r in distance.approx_station_distance_quantiles(spark, sf001).collect():
        d = dists[dists.division == r["division"]].distance_km.sort_values().to_numpy()
        n = len(d)
        for q, value in ((0.5, r["p50_km"]), (0.9, r["p90_km"])):
            lo = (d < value).sum()
            hi = (d <= value).sum()
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
