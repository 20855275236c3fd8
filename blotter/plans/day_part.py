"""Reports by part of the day of their occurrence time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_calendar, year_of
from blotter.functions.day_part import day_part
from blotter.sources.tables import DataLocation, read_reports

# Premise code of reports on the street.
STREET_PREMISE = 101


def street_day_parts(reports: DataFrame) -> DataFrame:
    """Street reports with their ``time_of_day`` label; NULL premises are dropped by the filter."""
    return reports.where(F.col("premise_code") == STREET_PREMISE).withColumn(
        "time_of_day", day_part(F.col("time_occ"))
    )


def street_incidents_by_day_part_of(reports: DataFrame) -> DataFrame:
    counts = street_day_parts(reports).groupBy("time_of_day").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("time_of_day").asc())


def street_incidents_by_day_part(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Street reports (premise 101) per part of the day over all years, largest first.

    The premise filter reaches the Parquet scan as a pushed filter; only
    ``premise_code`` and ``time_occ`` are read.
    """
    return street_incidents_by_day_part_of(read_reports(spark, data))


def report_day_part(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every report row with its part of the day: incident_id, time_occ, day_part."""
    return read_reports(spark, data).select(
        "incident_id", "time_occ", day_part(F.col("time_occ")).alias("day_part")
    )


def street_day_part_by_year(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Street reports per year of report date and part of day; NULL year is a group."""
    rows = street_day_parts(read_reports(spark, data)).withColumn(
        "year", year_of(parse_report_calendar(F.col("reported_at")))
    )
    return rows.groupBy("year", "time_of_day").agg(F.count(F.lit(1)).alias("count"))


def street_day_part_by_area(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Street reports per area and part of day; NULL area is a group."""
    rows = street_day_parts(read_reports(spark, data))
    return rows.groupBy("area", "time_of_day").agg(F.count(F.lit(1)).alias("count"))


def crime_share_by_part_of_day(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reports per crime code and part of day, all premises."""
    rows = read_reports(spark, data).select("crime_code", day_part(F.col("time_occ")).alias("time_of_day"))
    return rows.groupBy("crime_code", "time_of_day").agg(F.count(F.lit(1)).alias("count"))
