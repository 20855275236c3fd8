"""Distances from reports to police stations, per division.

A report is located when both coordinates are known (non-NULL, non-zero). Its own
station is the one whose ``prec`` equals the report's ``area``. Per-division
results are partial aggregates.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_calendar, year_of
from blotter.functions.geo import is_located, km_from_metres, mean_km_from_metres, whole_metres
from blotter.operators.funnel import funnel, log_counts
from blotter.operators.stations import join_own_station, own_station_km, with_nearest_station
from blotter.sources.tables import DataLocation, read_reports, read_table
from blotter.sources.writers import shared_work_dir

log = logging.getLogger(__name__)

# Weapon codes of firearms: the half-open range [100, 200).
FIREARM_FROM, FIREARM_UNTIL = 100, 200
# Quantile estimates use percentile_approx with relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def is_firearm(code: Column) -> Column:
    """True for weapon codes in the firearm range [100, 200); NULL codes are not firearms."""
    return (code >= FIREARM_FROM) & (code < FIREARM_UNTIL)


def located_with_station(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Located reports joined to their own station, with ``distance_km`` (unrounded)."""
    located = reports.where(is_located(F.col("lat"), F.col("lon")))
    return join_own_station(located, stations).withColumn("distance_km", own_station_km())


def firearm_distances(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Located firearm reports with their own station and the distance rounded to whole metres (``metres``)."""
    reports = read_reports(spark, data).where(is_firearm(F.col("weapon_code")))
    joined = located_with_station(reports, read_table(spark, data, "police_stations"))
    return joined.withColumn("metres", whole_metres(F.col("distance_km")))


def firearm_places(reports: DataFrame) -> DataFrame:
    """Reports per area and, for located firearm reports, place: (area, lat, lon, n_all, n_firearm, n_located)."""
    firearm = is_firearm(F.col("weapon_code"))
    located = F.coalesce(firearm & is_located(F.col("lat"), F.col("lon")), F.lit(False))
    place = [F.when(located, F.col(c)).alias(c) for c in ("lat", "lon")]
    return reports.groupBy("area", *place).agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(firearm).alias("n_firearm"), F.count_if(located).alias("n_located")
    )


def division_avg_distance(spark: SparkSession, data: DataLocation, report: bool = True) -> DataFrame:
    """Per division: located firearm reports and their mean distance (km, 3 decimals) to the own station.

    Each distance is rounded to 3 decimals before averaging; the mean comes from
    an exact sum of whole metres, so it is the same however the partial sums were
    combined. Ordered by count descending, then division. With ``report`` the
    row counts before and after each filter and the join are logged first; they
    and the result come from one read of the reports, kept as counts per place.
    """
    reports, stations = read_reports(spark, data), read_table(spark, data, "police_stations")
    if report:
        shared_work_dir(spark)
        places = firearm_places(reports).checkpoint()
        log_counts(log, "distance job", _distance_funnel(places, stations))
    else:
        places = firearm_places(reports.where(is_firearm(F.col("weapon_code"))))
    joined = located_with_station(places.where("n_located > 0"), stations)
    per_division = joined.groupBy("division").agg(
        F.sum("n_located").alias("incidents_total"),
        F.sum(whole_metres(F.col("distance_km")) * F.col("n_located")).alias("total_metres"),
    )
    return per_division.select(
        F.col("division").alias("DIVISION"),
        "incidents_total",
        mean_km_from_metres("total_metres", "incidents_total").alias("AVERAGE_DISTANCE"),
    ).orderBy(F.col("incidents_total").desc(), "DIVISION")


def division_total_distance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per division: summed rounded distance of located firearm reports (not rounded again) and their count.

    The sum is exact (whole metres as integers), then expressed in km.
    """
    per_division = firearm_distances(spark, data).groupBy("division").agg(
        km_from_metres(F.sum("metres")).alias("total_distance_km"),
        F.count(F.lit(1)).alias("incidents_total"),
    )
    return per_division.orderBy(F.col("incidents_total").desc(), "division")


def incident_station_distance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every located report row that has an own station, with the distance in km (3 decimals)."""
    joined = located_with_station(read_reports(spark, data), read_table(spark, data, "police_stations"))
    return joined.select("incident_id", "area", "division", F.round("distance_km", 3).alias("distance_km"))


def firearm_reports_by_division_year(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per division and report year: located firearm reports and their mean rounded distance."""
    rows = firearm_distances(spark, data).withColumn("year", year_of(parse_report_calendar(F.col("reported_at"))))
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("division", "year")
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("metres").alias("total_metres"))
        .select("division", "year", "incidents", mean_km_from_metres("total_metres", "incidents").alias("avg_distance_km"))
    )


def station_distance_bands(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per division, located reports (all weapons) per whole-kilometre distance band."""
    joined = located_with_station(read_reports(spark, data), read_table(spark, data, "police_stations"))
    return (
        joined.select("division", F.floor("distance_km").cast("int").alias("band_km"))
        .groupBy("division", "band_km")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def approx_station_distance_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per division, estimated median and 90th percentile of report-to-station distance.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group and task,
    so no division's distances are ever gathered in one place.
    """
    joined = located_with_station(read_reports(spark, data), read_table(spark, data, "police_stations"))
    q = F.percentile_approx("distance_km", [0.5, 0.9], QUANTILE_ACCURACY)
    return joined.groupBy("division").agg(q.alias("q")).select(
        "division", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km")
    )


def nearest_station_mismatch(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per own-station division: located reports, and those nearer to another station than their own.

    Reports are first reduced to distinct (area, lat, lon) places with counts, so
    the nearest-station search runs once per place. Ties go to the smaller ``prec``.
    """
    stations = read_table(spark, data, "police_stations")
    places = (
        read_reports(spark, data)
        .where(is_located(F.col("lat"), F.col("lon")))
        .groupBy("area", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with_nearest = join_own_station(with_nearest_station(places, stations), stations)
    flagged = with_nearest.withColumn("mismatch", ~F.equal_null(F.col("nearest_prec"), F.col("area")))
    return flagged.groupBy("division").agg(
        F.sum("n").alias("located"),
        F.coalesce(F.sum(F.when(F.col("mismatch"), F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched"),
    )


def area_station_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report areas against police stations: every area value (NULL too) and every station precinct.

    report_count is 0 for a station without reports; division is NULL for an area
    without a station. The reports are aggregated to one row per area before the
    full outer join.
    """
    per_area = read_reports(spark, data).groupBy("area").agg(F.count(F.lit(1)).alias("report_count"))
    stations = read_table(spark, data, "police_stations").select("prec", "division")
    joined = per_area.join(stations, per_area["area"] == stations["prec"], "full_outer")
    return joined.select(
        F.coalesce(per_area["area"], stations["prec"]).alias("area"),
        F.coalesce(F.col("report_count"), F.lit(0)).cast("bigint").alias("report_count"),
        "division",
    )


def distance_join_funnel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Row counts of the division distance job: reports, firearm, located, joined, stations.

    One scan of the reports counts each filter step per area; a left join of
    those per-area counts to the stations gives the join count.
    """
    return _distance_funnel(firearm_places(read_reports(spark, data)), read_table(spark, data, "police_stations"))


def _distance_funnel(places: DataFrame, stations: DataFrame) -> DataFrame:
    per_area = places.groupBy("area").agg(*[F.sum(c).alias(c) for c in ("n_all", "n_firearm", "n_located")])
    # Stations per precinct: the inner join gives one row per matching station.
    prec = stations.groupBy(F.col("prec").alias("area")).agg(F.count(F.lit(1)).alias("stations_here"))
    per_area = per_area.join(prec, "area", "left")
    counts = per_area.agg(
        F.coalesce(F.sum("n_all"), F.lit(0)).alias("reports"),
        F.coalesce(F.sum("n_firearm"), F.lit(0)).alias("firearm"),
        F.coalesce(F.sum("n_located"), F.lit(0)).alias("located"),
        F.coalesce(F.sum(F.col("n_located") * F.col("stations_here")), F.lit(0)).alias("joined"),
    )
    return funnel(
        [
            (counts, ["reports", "firearm", "located", "joined"]),
            (stations.agg(F.count(F.lit(1)).alias("stations")), ["stations"]),
        ]
    )


def weapon_share_by_division(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per own-station division and report year: reports with a firearm, another weapon or none recorded.

    ``firearm_share`` is firearm reports over all reports of the group (4
    decimals). Reports without a station or a parseable report date are left out.
    """
    reports = read_reports(spark, data).select(
        "area", "weapon_code", year_of(parse_report_calendar(F.col("reported_at"))).alias("year")
    )
    joined = join_own_station(reports.where(F.col("year").isNotNull()), read_table(spark, data, "police_stations"))
    code = F.col("weapon_code")
    counts = joined.groupBy("division", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(is_firearm(code)).alias("firearm"),
        F.count_if(code.isNotNull() & ~is_firearm(code)).alias("other_weapon"),
        F.count_if(code.isNull()).alias("no_weapon"),
    )
    return counts.withColumn("firearm_share", F.round(F.col("firearm") / F.col("reports"), 4))


def nearest_station_per_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every located report with an own station: its own and its nearest station and both distances.

    Columns incident_id, area, division (own station), nearest_prec,
    nearest_division, own_km and nearest_km (3 decimals); ties go to the smaller
    ``prec``. The nearest station is searched once per distinct place and joined
    back to the reports on the coordinates.
    """
    stations = read_table(spark, data, "police_stations")
    located = read_reports(spark, data).where(is_located(F.col("lat"), F.col("lon")))
    own = join_own_station(located.select("incident_id", "area", "lat", "lon"), stations)
    nearest = with_nearest_station(own.select("lat", "lon").distinct(), stations)
    with_nearest = own.join(nearest, ["lat", "lon"], "inner")
    names = stations.select(F.col("prec").alias("nearest_prec"), F.col("division").alias("nearest_division"))
    return with_nearest.join(names, "nearest_prec", "left").select(
        "incident_id",
        "area",
        "division",
        "nearest_prec",
        "nearest_division",
        F.round(own_station_km(), 3).alias("own_km"),
        F.round("nearest_km", 3).alias("nearest_km"),
    )
