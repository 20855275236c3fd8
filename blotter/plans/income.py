"""Victims by descent and community income through reverse geocoding.

Reports are matched to ZIP codes by exact coordinate equality against the
reverse-geocoding table, and ZIP codes to incomes. The counting queries first
aggregate the reports per (lat, lon, descent): the coordinate join then sees one
row per place instead of one per report, so a place holding a third of all
reports is a single row, and the join's shuffle (when the geocode table is too
large to broadcast) carries only distinct places.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_calendar, year_of
from blotter.functions.descent import descent_label
from blotter.functions.geo import is_located
from blotter.operators.funnel import funnel, log_counts
from blotter.operators.geocode import clean_geocodes, geocode_income, join_on_coordinates
from blotter.operators.ranking import top_n_per_group
from blotter.plans.geocodes import geocode_key_audit
from blotter.sources.tables import DataLocation, read_reports, read_table
from blotter.sources.writers import shared_work_dir

log = logging.getLogger(__name__)

# Report year the income-by-descent questions look at.
DEFAULT_YEAR = 2015
# Incomes (or ZIP codes) kept at each end of the ranking.
EXTREME_COUNT = 3


def victims_of_year(reports: DataFrame, year: int) -> DataFrame:
    """Reports of report year ``year`` that name a victim descent."""
    ts = parse_report_calendar(F.col("reported_at"))
    return reports.where((year_of(ts) == year) & F.col("descent").isNotNull())


def victims_by_place_income(spark: SparkSession, data: DataLocation, year: int) -> DataFrame:
    """(descent, zip_code, income, victims) over every matching (report, geocode, income) triple.

    Reports are aggregated per (lat, lon, descent) before the join.
    """
    places = victims_of_year(read_reports(spark, data), year).groupBy("lat", "lon", "descent").agg(F.count(F.lit(1)).alias("n_descent"))
    return _with_income(spark, data, places)


def _with_income(spark: SparkSession, data: DataLocation, places: DataFrame) -> DataFrame:
    geo = geocode_income(read_table(spark, data, "geo_points"), read_table(spark, data, "zip_income"))
    return join_on_coordinates(places, geo).select("descent", "zip_code", "income", F.col("n_descent").alias("victims"))


def places_by_step(spark: SparkSession, data: DataLocation, year: int) -> DataFrame:
    """Reports per place and, for victims of ``year``, descent: (lat, lon, descent, n_all, n_year, n_descent)."""
    in_year = F.coalesce(year_of(parse_report_calendar(F.col("reported_at"))) == year, F.lit(False))
    counted = read_reports(spark, data).select("lat", "lon", in_year.alias("in_year"), F.when(in_year, F.col("descent")).alias("descent"))
    return counted.groupBy("lat", "lon", "descent").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if("in_year").alias("n_year"), F.count("descent").alias("n_descent")
    )


def _per_descent_extreme_incomes(joined: DataFrame, highest: bool) -> DataFrame:
    per_income = joined.groupBy("descent", "income").agg(F.sum("victims").alias("victims"))
    order = F.col("income").desc_nulls_last() if highest else F.col("income").asc_nulls_first()
    kept = top_n_per_group(per_income, ["descent"], [order], EXTREME_COUNT)
    totals = kept.groupBy("descent").agg(F.sum("victims").alias("Total_Victims"))
    return totals.select(
        descent_label(F.col("descent")).alias("Victim_Descent_Detailed"), "Total_Victims", "descent"
    ).orderBy(F.col("Total_Victims").desc(), "Victim_Descent_Detailed", "descent").drop("descent")


def descent_top_income(
    spark: SparkSession, data: DataLocation, year: int = DEFAULT_YEAR, report: bool = True
) -> DataFrame:
    """Victims of ``year`` per stored descent at that descent's three highest distinct incomes.

    Each descent ranks its own income values (NULL last) and sums its victims at
    the top three. Labels are applied after the sum, so two unlisted codes give
    two 'Missing Descent' rows. With ``report`` the geocode key audit and the row
    counts of the inputs and of each filter and join step are logged first; they
    and the result come from one read of the reports, kept as counts per place.
    """
    if not report:
        return _per_descent_extreme_incomes(victims_by_place_income(spark, data, year), highest=True)
    log_geocode_key_audit(spark, data)
    shared_work_dir(spark)
    places = places_by_step(spark, data, year).checkpoint()
    log_counts(log, "income job", _income_funnel(spark, data, places, year))
    return _per_descent_extreme_incomes(_with_income(spark, data, places.where("n_descent > 0")), highest=True)


def descent_bottom_income(spark: SparkSession, data: DataLocation, year: int = DEFAULT_YEAR) -> DataFrame:
    """Victims of ``year`` per stored descent at its three lowest incomes; a NULL income ranks first."""
    return _per_descent_extreme_incomes(victims_by_place_income(spark, data, year), highest=False)


def descent_in_extreme_zips(spark: SparkSession, data: DataLocation, year: int = DEFAULT_YEAR) -> DataFrame:
    """Victims of ``year`` per descent label in the three richest and three poorest ZIP codes.

    Candidate ZIPs have a known income and at least one joined report; ties go to
    the smaller ZIP. The joined rows are aggregated once to (ZIP, income,
    descent), a small table bounded by the ZIP income table times the descent
    codes; ``dense_rank`` over (income, ZIP) then ranks the ZIPs in both
    directions on that aggregate, and each row is counted in the bands its ZIP
    falls in. One scan of the reports, no self-join.
    """
    per_zip = (
        victims_by_place_income(spark, data, year)
        .where(F.col("income").isNotNull())
        .groupBy("zip_code", "income", "descent")
        .agg(F.sum("victims").alias("victims"))
    )
    richest = F.dense_rank().over(Window.orderBy(F.col("income").desc(), F.col("zip_code").asc()))
    poorest = F.dense_rank().over(Window.orderBy(F.col("income").asc(), F.col("zip_code").asc()))
    ranked = per_zip.select("descent", "victims", richest.alias("top_rank"), poorest.alias("bottom_rank"))
    bands = F.array(
        F.when(F.col("top_rank") <= EXTREME_COUNT, F.lit("top")),
        F.when(F.col("bottom_rank") <= EXTREME_COUNT, F.lit("bottom")),
    )
    in_band = ranked.select("descent", "victims", F.explode(bands).alias("income_band")).where(
        F.col("income_band").isNotNull()
    )
    return in_band.groupBy(
        "income_band", descent_label(F.col("descent")).alias("Victim_Descent_Detailed")
    ).agg(F.sum("victims").alias("total_victims"))


def victims_per_zip(spark: SparkSession, data: DataLocation, year: int = DEFAULT_YEAR) -> DataFrame:
    """Victims of ``year`` per ZIP code with the ZIP's income."""
    joined = victims_by_place_income(spark, data, year)
    return joined.groupBy("zip_code", "income").agg(F.sum("victims").alias("victims"))


def reverse_geocode_reports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every report row with ZIP and income for each matching geocode row (exact coordinates).

    A row-level join: a geocode table too large to broadcast makes both sides shuffle
    on (lat, lon), where adaptive skew handling splits hot places.
    """
    reports = read_reports(spark, data).select("incident_id", "lat", "lon")
    geo_points = read_table(spark, data, "geo_points")
    geo = geocode_income(geo_points, read_table(spark, data, "zip_income"))
    return join_on_coordinates(reports, geo).select("incident_id", "lat", "lon", "zip_code", "income")


def geocode_coverage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per area: located reports and those whose coordinates appear in the geocode table.

    Reports are aggregated per (area, lat, lon) first, then flagged against the
    distinct geocoded coordinates, so each report counts once however many
    geocode rows share its place.
    """
    places = (
        read_reports(spark, data)
        .where(is_located(F.col("lat"), F.col("lon")))
        .groupBy("area", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    geo_points = read_table(spark, data, "geo_points")
    known = (
        clean_geocodes(geo_points)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("lat", "lon")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    flagged = places.join(known, ["lat", "lon"], "left")
    return flagged.groupBy("area").agg(
        F.sum("n").alias("located"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
    )


def income_join_funnel(spark: SparkSession, data: DataLocation, year: int = DEFAULT_YEAR) -> DataFrame:
    """Row counts of the income-by-descent job: inputs, the year and descent filters, and the join.

    Steps: income, geocodes, reports, year_<year>, with_descent, joined. One scan
    of the reports counts every step per coordinate pair; a left join to the
    number of geocode-income matches per pair then gives the joined count as
    the sum of (reports there) x (matches there), without materializing joined rows.
    """
    return _income_funnel(spark, data, places_by_step(spark, data, year), year)


def _income_funnel(spark: SparkSession, data: DataLocation, places: DataFrame, year: int) -> DataFrame:
    year_step = f"year_{year}"
    geo_raw = read_table(spark, data, "geo_points")
    income_raw = read_table(spark, data, "zip_income")
    matches = geocode_income(geo_raw, income_raw).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("m"))
    joined = places.join(matches, ["lat", "lon"], "left")
    counts = joined.agg(
        F.coalesce(F.sum("n_all"), F.lit(0)).alias("reports"),
        F.coalesce(F.sum("n_year"), F.lit(0)).alias(year_step),
        F.coalesce(F.sum("n_descent"), F.lit(0)).alias("with_descent"),
        F.coalesce(F.sum(F.col("n_descent") * F.col("m")), F.lit(0)).alias("joined"),
    )
    return funnel(
        [
            (income_raw.agg(F.count(F.lit(1)).alias("income")), ["income"]),
            (geo_raw.agg(F.count(F.lit(1)).alias("geocodes")), ["geocodes"]),
            (counts, ["reports", year_step, "with_descent", "joined"]),
        ]
    )


def log_geocode_key_audit(spark: SparkSession, data: DataLocation) -> None:
    """Log whether any coordinate pair repeats in the reverse-geocoding table (one small job)."""
    audit = geocode_key_audit(spark, data).first()
    log.info(
        "geocode keys: %d rows, %d coordinate pairs, repeated pairs: %s",
        audit["row_count"],
        audit["key_count"],
        audit["has_duplicates"],
    )
