"""Approximate summaries with bounded per-task state: distinct places and frequent addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.functions.text import normalize_address
from blotter.sources.tables import DataLocation, read_reports

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Addresses each frequent-items sketch tracks.
TRACKED_ADDRESSES = 100_000


def approx_distinct_locations_per_area(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per area, the estimated number of distinct (lat, lon) places of its located reports.

    HyperLogLog++ sketches (1 % relative standard deviation) are merged per area,
    so the shuffle carries one fixed-size sketch per area and task.
    """
    located = read_reports(spark, data).where(is_located(F.col("lat"), F.col("lon")))
    return located.groupBy("area").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), DISTINCT_RSD).cast("double").alias("distinct_places")
    )


def approx_top_locations(spark: SparkSession, data: DataLocation, n: int = 20) -> DataFrame:
    """The estimated ``n`` most reported street addresses with their estimated counts.

    Frequent-items sketches of fixed size are merged, so the shuffle does not grow
    with the number of addresses.
    """
    addresses = read_reports(spark, data).select(normalize_address(F.col("location")).alias("location"))
    top = F.expr(f"approx_top_k(location, {int(n)}, {TRACKED_ADDRESSES})")
    counts = addresses.where(F.col("location").isNotNull()).agg(top.alias("top")).select(F.inline("top"))
    return counts.select(F.col("item").alias("location"), F.col("count").alias("reports_estimate")).orderBy(
        F.col("reports_estimate").desc(), "location"
    )
