"""The yearly crime statistics: incidents and arrests with all subtotals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_calendar, year_of
from blotter.sources.csv_text import CSV_OPTIONS, CSV_READ_OPTIONS
from blotter.sources.tables import DataLocation, read_reports
from blotter.sources.writers import fresh_output_path

# Status codes of an arrest: of an adult or of a juvenile.
ARREST_STATUSES = ["AA", "JA"]
YEARBOOK_SCHEMA = "year int, area string, part string, incidents bigint, arrests bigint, arrest_share double"


def newest_incidents(reports: DataFrame) -> DataFrame:
    """(incident_id, year, area, part, arrest): every incident once, as its newest report file has it.

    ``reports`` has a ``source`` column that says which file a row is from. Where rows of that file
    differ, the smallest known value counts, and an arrest in any of them. All versions of an incident
    are reduced in one grouped pass.
    """
    newer = F.col("source") == "current"

    def newest(reduce: Callable[[Column], Column], value: Column) -> Column:
        return F.when(F.max(newer), reduce(F.when(newer, value))).otherwise(reduce(F.when(~newer, value)))

    return reports.groupBy("incident_id").agg(
        newest(F.min, year_of(parse_report_calendar(F.col("reported_at")))).alias("year"),
        newest(F.min, F.col("area")).alias("area"),
        newest(F.min, F.col("part")).alias("part"),
        newest(F.max, F.coalesce(F.col("status").isin(ARREST_STATUSES), F.lit(False))).alias("arrest"),
    )


def with_subtotals(incidents: DataFrame) -> DataFrame:
    """Incidents and arrests per (year, area, part), and their sums over areas, over parts and over both.

    A sum has 'all' in the column it runs over; a value that is not known counts as 'unknown'.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c)
    cells = incidents.where("year IS NOT NULL").groupBy("year", name("area"), name("part")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("arrest").alias("arrests")
    )
    sets = [["year", "area", "part"], ["year", "area"], ["year", "part"], ["year"]]
    sums = cells.groupingSets(sets, "year", "area", "part").agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
    return sums.fillna("all", ["area", "part"]).withColumn("arrest_share", F.col("arrests") / F.col("incidents"))


def crime_yearbook(spark: SparkSession, data: DataLocation, target: str | None = None) -> DataFrame:
    """Write the yearly statistics as CSV with a header: incidents, arrests and their share per area and severity class.

    Each incident counts once, in its newest version, in the year in which it was reported; incidents
    without a readable report date are left out. Subtotals have 'all' as area or part. ``target``
    (default: a new folder under the shared work folder) must not exist yet. Returns the table read back.
    """
    target = target or fresh_output_path(spark, "crime_yearbook")
    table = with_subtotals(newest_incidents(read_reports(spark, data, with_source=True))).orderBy("year", "area", "part")
    table.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", True).csv(target)
    return spark.read.schema(YEARBOOK_SCHEMA).options(**CSV_READ_OPTIONS).option("header", True).csv(target)
