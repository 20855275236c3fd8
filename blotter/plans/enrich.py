"""Filling in what reports lack: coordinates from other reports, and the one wide table for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_time
from blotter.functions.day_part import day_part
from blotter.functions.descent import descent_label
from blotter.functions.geo import is_located
from blotter.functions.text import normalize_address
from blotter.operators.geocode import clean_income
from blotter.operators.stations import own_station_km
from blotter.plans.geocodes import dedupe_geocodes
from blotter.sources.tables import DataLocation, read_reports, read_table
from blotter.sources.writers import fresh_output_path, write_parquet_new


def usual_places(reports: DataFrame) -> DataFrame:
    """(address, lat, lon, support): where most located reports of an address lie; ties to the smaller lat, then lon.

    Counted per address and place first, so that an address with very many reports is a few rows when
    its best place is picked.
    """
    located = reports.where(is_located(F.col("lat"), F.col("lon")) & F.col("address").isNotNull())
    places = located.groupBy("address", "lat", "lon").agg(F.count(F.lit(1)).alias("support"))
    best = F.max(F.struct("support", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west")))
    return places.groupBy("address").agg(best.alias("best")).select(
        "address", (-F.col("best.south")).alias("lat"), (-F.col("best.west")).alias("lon"), "best.support"
    )


def recover_coordinates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every report row without usable coordinates, with those that most reports of the same address carry.

    ``support`` says how many reports back them; it is 0, and the coordinates NULL, where no located
    report has the address. Addresses match after outer blanks are dropped and inner runs made one.
    """
    reports = read_reports(spark, data).select("incident_id", normalize_address(F.col("location")).alias("address"), "lat", "lon")
    missing = reports.where(~is_located(F.col("lat"), F.col("lon"))).select("incident_id", "address")
    return missing.join(usual_places(reports), "address", "left").select(
        "incident_id", "lat", "lon", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def enrich_reports(spark: SparkSession, data: DataLocation, target: str | None = None) -> DataFrame:
    """Write one wide Parquet table with exactly one row per report row, and return it.

    Each report gets its parsed date, part of day, descent label, the ZIP code and income of its place,
    and the division of and distance (km, 3 decimals) to its own station; whatever has no match stays
    NULL. Every table joined has one row per key, so no report is ever repeated. ``target`` (default:
    a new folder under the shared work folder) must not exist yet.
    """
    income = clean_income(read_table(spark, data, "zip_income")).groupBy("zip_code").agg(F.max("income").alias("income"))
    places = dedupe_geocodes(spark, data).join(income, "zip_code", "left")
    station = F.min(F.struct("division", F.col("y").alias("station_lat"), F.col("x").alias("station_lon"))).alias("station")
    stations = read_table(spark, data, "police_stations").groupBy(F.col("prec").alias("area")).agg(station).select("area", "station.*")
    joined = read_reports(spark, data).join(places, ["lat", "lon"], "left").join(stations, "area", "left")
    wide = joined.select(
        "incident_id",
        parse_report_time(F.col("reported_at")).alias("reported_at"),
        day_part(F.col("time_occ")).alias("day_part"),
        descent_label(F.col("descent")).alias("descent_label"),
        "zip_code",
        "income",
        "division",
        F.when(is_located(F.col("lat"), F.col("lon")), F.round(own_station_km(), 3)).alias("distance_km"),
    )
    target = target or fresh_output_path(spark, "enriched_reports")
    write_parquet_new(wide, target)
    return spark.read.parquet(target)
