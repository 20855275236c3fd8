"""Cleaning and auditing of the reverse-geocoding and ZIP income tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.functions.text import parse_coordinate
from blotter.operators.geocode import clean_geocodes as _clean_geocodes
from blotter.operators.geocode import clean_income as _clean_income
from blotter.operators.nearest import with_nearest
from blotter.sources.tables import DataLocation, read_reports, read_table


def clean_income(spark: SparkSession, data: DataLocation) -> DataFrame:
    """zip_code, community and the median income text parsed to whole dollars."""
    return _clean_income(read_table(spark, data, "zip_income"))


def clean_geocodes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Geocode rows with numeric lat, lon and digit-only ZIP text as an int; repeats kept."""
    return _clean_geocodes(read_table(spark, data, "geo_points"))


def dedupe_geocodes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """One row per numeric (lat, lon) pair with its largest known ZIP (NULL if none)."""
    geo = _clean_geocodes(read_table(spark, data, "geo_points"))
    return (
        geo.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.max("zip_code").alias("zip_code"))
    )


def geocode_key_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """One row: geocode rows, distinct numeric coordinate pairs, and whether any pair repeats.

    A pair with a NULL or non-number part counts as one shared key. Any repeated
    pair sets ``has_duplicates``, even one repeated with the same ZIP.
    """
    geo = _clean_geocodes(read_table(spark, data, "geo_points"))
    key = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    per_key = geo.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
    ).withColumn("has_duplicates", F.col("row_count") != F.col("key_count"))


def geocode_conflicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Numeric coordinate pairs mapped to two or more different ZIP texts (NULL counts as a value)."""
    geo = read_table(spark, data, "geo_points").select(
        parse_coordinate(F.col("lat")).alias("lat"),
        parse_coordinate(F.col("lon")).alias("lon"),
        "zip_code",
    )
    per_pair = (
        geo.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(
            (F.count_distinct("zip_code") + F.max(F.col("zip_code").isNull().cast("int"))).alias("zip_values"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return per_pair.where(F.col("zip_values") >= 2).select(
        "lat", "lon", F.col("zip_values").cast("bigint"), "rows"
    )


def zip_income_rank(spark: SparkSession, data: DataLocation) -> DataFrame:
    """ZIP codes with a known income ranked richest-first (``rank_desc``) and poorest-first (``rank_asc``).

    ``rank_desc`` breaks income ties by the smaller ZIP; ``rank_asc`` is its exact
    mirror, so ``rank_desc + rank_asc`` is always the row count plus one. The ZIP
    income table describes one city and has a fixed size, so the two global
    windows run on a single small partition by design.
    """
    income = _clean_income(read_table(spark, data, "zip_income")).where(F.col("income").isNotNull())
    desc = Window.orderBy(F.col("income").desc(), F.col("zip_code").asc())
    asc = Window.orderBy(F.col("income").asc(), F.col("zip_code").desc())
    return income.select(
        "zip_code",
        "income",
        F.row_number().over(desc).alias("rank_desc"),
        F.row_number().over(asc).alias("rank_asc"),
    )


def nearest_zip_per_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every located report row with the ZIP code of the nearest geocoded point, and its distance in km.

    Keeps reports in income jobs whose exact coordinates were never geocoded. Points count if their
    coordinates are numbers and their ZIP is digits above 0. Distances are rounded to 3 decimals, and
    ties go to the larger ZIP; both columns are NULL if there is no such point. The search runs once
    per place, however many reports it has.
    """
    points = dedupe_geocodes(spark, data).where("zip_code > 0")
    points = points.select(F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), (-F.col("zip_code")).alias("rank"))
    located = read_reports(spark, data).where(is_located(F.col("lat"), F.col("lon"))).select("incident_id", "lat", "lon")
    places = with_nearest(located.select("lat", "lon").distinct(), points, decimals=3)
    return located.join(places, ["lat", "lon"]).select(
        "incident_id", (-F.col("nearest.rank")).alias("zip_code"), F.col("nearest.km").alias("distance_km")
    )
