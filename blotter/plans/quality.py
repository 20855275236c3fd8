"""Data-quality audits of the report files: repeats, republished reports, NULLs and bad values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_time
from blotter.functions.descent import is_listed_descent
from blotter.operators.funnel import steps_to_rows
from blotter.sources.tables import REPORT_COLUMN_NAMES, REPORT_SOURCES, DataLocation, hhmm, read_reports, read_table


def row_hash() -> Column:
    """64-bit hash of all 28 report columns; hashing skips NULLs, so each column's NULL flag is hashed too."""
    return F.xxhash64(*REPORT_COLUMN_NAMES, *[F.col(c).isNull() for c in REPORT_COLUMN_NAMES])


def repeated_report_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """(source, incident_id, copies) for rows repeated verbatim (all 28 columns, NULL equal NULL) in a file.

    Only the report number and a hash of the row are shuffled. ``time_occ`` is
    compared as stored: ``5`` and ``0005`` are different rows.
    """
    rows = None
    for name, label in REPORT_SOURCES.items():
        part = read_table(spark, data, name).select(F.lit(label).alias("source"), "incident_id", row_hash().alias("row"))
        rows = part if rows is None else rows.unionByName(part)
    copies = rows.groupBy("source", "incident_id", "row").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return copies.groupBy("source", "incident_id").agg(F.max("copies").alias("copies"))


def report_key_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """One row over both files: rows, distinct report numbers, repeated numbers, numbers with differing rows.

    Two aggregation levels: distinct rows per report number (keyed on the number and
    a hash of the row, so a hot number spreads over tasks), then one row per number.
    """
    rows = read_reports(spark, data).select("incident_id", row_hash().alias("row"))
    distinct_rows = rows.groupBy("incident_id", "row").agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy("incident_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("variants") > 1).alias("changed_keys"),
    ).withColumn("has_duplicates", F.col("row_count") != F.col("key_count"))


def republished_reports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report numbers in both files, their older status, and whether the newer file changed it.

    Both sides are reduced to one row per (number, status) before the join.
    """
    hist = (
        read_table(spark, data, "reports_hist")
        .groupBy("incident_id")
        .agg(F.any_value("status").alias("status_hist"))
    )
    current = read_table(spark, data, "reports_current").select("incident_id", "status").distinct()
    joined = current.join(hist, "incident_id", "inner")
    return joined.groupBy("incident_id", "status_hist").agg(
        F.max(~F.equal_null(F.col("status"), F.col("status_hist"))).alias("status_changed")
    )


def null_profile_reports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """(source, column_name, rows, nulls) for all 28 columns of each report file; one scan per file.

    Empty strings are values, not NULLs.
    """
    out = None
    for name, label in REPORT_SOURCES.items():
        wide = read_table(spark, data, name).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in REPORT_COLUMN_NAMES],
        )
        entries = [
            F.struct(
                F.lit(label).alias("source"),
                F.lit(c).alias("column_name"),
                F.col("__rows").alias("rows"),
                F.col(c).cast("bigint").alias("nulls"),
            )
            for c in REPORT_COLUMN_NAMES
        ]
        profile = wide.select(F.inline(F.array(*entries)))
        out = profile if out is None else out.unionByName(profile)
    return out


# Basic value checks of report rows, each a predicate that is true for a failing row.
def _value_checks() -> dict:
    t = hhmm(F.col("time_occ"))
    return {
        "bad_reported_at": parse_report_time(F.col("reported_at")).isNull(),
        "bad_time_occ": t.isNull() | (t < 0) | (t > 2359) | (t % 100 > 59),
        "unknown_descent": F.col("descent").isNotNull() & ~is_listed_descent(F.col("descent")),
        "zero_coordinate": F.coalesce((F.col("lat") == 0) | (F.col("lon") == 0), F.lit(False)),
        "negative_age": F.coalesce(F.col("victim_age") < 0, F.lit(False)),
    }


def invalid_value_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """(check, failing_rows) for each basic value check over all report rows, in one scan."""
    checks = _value_checks()
    wide = read_reports(spark, data).agg(*[F.count_if(pred).alias(name) for name, pred in checks.items()])
    return steps_to_rows(wide, list(checks)).select(
        F.col("step").alias("check"), F.col("row_count").alias("failing_rows")
    )


def area_name_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """(area, source, area_name, reports): every exact spelling of each area number per file."""
    rows = read_reports(spark, data, with_source=True)
    return rows.groupBy("area", "source", "area_name").agg(F.count(F.lit(1)).alias("reports"))


def status_changes_by_area(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Republished reports whose newer file changed the status, per older-file area and status change.

    One row per (area, status_from, status_to) with the number of report numbers
    changed that way; NULL statuses count as values. Both files are reduced to one
    row per (number, status) before the join.
    """
    hist = (
        read_table(spark, data, "reports_hist")
        .groupBy("incident_id")
        .agg(F.any_value("area").alias("area"), F.any_value("status").alias("status_from"))
    )
    current = (
        read_table(spark, data, "reports_current")
        .select("incident_id", F.col("status").alias("status_to"))
        .distinct()
    )
    changed = current.join(hist, "incident_id", "inner").where(~F.equal_null(F.col("status_from"), F.col("status_to")))
    return changed.groupBy("area", "status_from", "status_to").agg(F.count(F.lit(1)).alias("reports"))
