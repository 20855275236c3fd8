"""Reverse geocoding: typed geocode and income dimensions and the coordinate join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import parse_coordinate, parse_income, parse_zip


def clean_geocodes(geo_points: DataFrame) -> DataFrame:
    """(lat, lon, zip_code) with coordinate text read as numbers and digit-only ZIP text as an int."""
    return geo_points.select(
        parse_coordinate(F.col("lat")).alias("lat"),
        parse_coordinate(F.col("lon")).alias("lon"),
        parse_zip(F.col("zip_code")).alias("zip_code"),
    )


def clean_income(zip_income: DataFrame) -> DataFrame:
    """(zip_code, community, income) with the money text parsed to whole dollars."""
    return zip_income.select("zip_code", "community", parse_income(F.col("median_income")).alias("income"))


def geocode_income(geo_points: DataFrame, zip_income: DataFrame) -> DataFrame:
    """One row per matching (geocode row, income row): (lat, lon, zip_code, income).

    Repeated geocode rows are kept: every matching pair counts.
    """
    geo = clean_geocodes(geo_points).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    income = clean_income(zip_income).select("zip_code", "income")
    return geo.join(income, "zip_code", "inner").select("lat", "lon", "zip_code", "income")


def join_on_coordinates(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Inner join of ``facts`` to ``places`` on numeric (lat, lon) equality.

    Callers that only need counts should aggregate ``facts`` per coordinate first,
    which makes a hot place a single row before any shuffle.
    """
    return facts.join(places, ["lat", "lon"], "inner")
