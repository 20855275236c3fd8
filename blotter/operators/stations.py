"""Police stations: the own-area station join and the nearest station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.operators.nearest import with_nearest


def join_own_station(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Reports joined to the station whose ``prec`` equals their ``area`` (inner join).

    Adds ``division``, ``station_lat`` (y) and ``station_lon`` (x).
    """
    side = stations.select(
        F.col("prec").alias("area"),
        "division",
        F.col("y").alias("station_lat"),
        F.col("x").alias("station_lon"),
    )
    return reports.join(side, "area", "inner")


def own_station_km(lat: str = "lat", lon: str = "lon") -> Column:
    """Distance in km from a report to its joined own station."""
    return haversine_km(F.col(lat), F.col(lon), F.col("station_lat"), F.col("station_lon"))


def with_nearest_station(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``places`` plus ``nearest_prec`` and ``nearest_km``, ties to the smaller ``prec``.

    ``places`` has ``lat``, ``lon`` and any other columns, and no row twice. Places without
    coordinates get NULL, and stations without ``prec`` or coordinates are never the nearest.
    """
    points = stations.select(F.col("prec").alias("rank"), F.col("y").alias("p_lat"), F.col("x").alias("p_lon"))
    return with_nearest(places, points).select(
        *places.columns, F.col("nearest.rank").alias("nearest_prec"), F.col("nearest.km").alias("nearest_km")
    )
