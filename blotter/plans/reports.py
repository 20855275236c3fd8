"""Row-level jobs over the report files: typed cleaning, descent labels, upsert and CSV merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import parse_report_time, year_of
from blotter.functions.descent import descent_label
from blotter.functions.geo import is_located
from blotter.sources.csv_text import CSV_OPTIONS, CSV_READ_OPTIONS
from blotter.sources.tables import (
    REPORT_COLUMN_NAMES,
    DataLocation,
    hhmm,
    is_csv_path,
    read_reports,
    read_table,
    table_path,
)
from blotter.sources.writers import fresh_output_path, publish_snapshot, read_latest_snapshot, write_parquet_new

CLEAN_REPORT_COLUMNS = [
    "incident_id",
    "source",
    "reported_at",
    "occurred_at",
    "time_occ",
    "area",
    "crime_code",
    "descent",
    "premise_code",
    "weapon_code",
    "lat",
    "lon",
]

# Rows of 64 marks each in the table that tells which report numbers may repeat. It never has more, so every task can hold it.
MARK_ROWS = 1 << 18


def clean_reports_of(reports_with_source: DataFrame) -> DataFrame:
    """Typed report rows: zone-free timestamps, int ``time_occ``, and unknown coordinates as NULL.

    ``lat`` and ``lon`` both become NULL when either stored value is 0 or NULL.
    Other columns keep their stored values unchanged.
    """
    located = is_located(F.col("lat"), F.col("lon"))
    return reports_with_source.select(
        "incident_id",
        "source",
        parse_report_time(F.col("reported_at")).alias("reported_at"),
        parse_report_time(F.col("occurred_at")).alias("occurred_at"),
        hhmm(F.col("time_occ")).alias("time_occ"),
        "area",
        "crime_code",
        "descent",
        "premise_code",
        "weapon_code",
        F.when(located, F.col("lat")).alias("lat"),
        F.when(located, F.col("lon")).alias("lon"),
    )


def clean_reports(spark: SparkSession, data: DataLocation, target: str | None = None) -> DataFrame:
    """Write both report files as one typed Parquet table partitioned by report year; return it.

    The table lands at ``target`` (default: a new folder under the shared work
    folder) and must not exist yet. Partitioning by ``report_year`` lets later
    date-bounded queries skip whole years; a rebalance by year before the write
    lets adaptive execution cut each year into evenly sized files instead of every
    task writing a small file per year. The returned frame reads the written table.
    """
    target = target or fresh_output_path(spark, "clean_reports")
    typed = clean_reports_of(read_reports(spark, data, with_source=True))
    by_year = typed.withColumn("report_year", year_of(F.col("reported_at"))).hint("rebalance", "report_year")
    write_parquet_new(by_year, target, ["report_year"])
    return spark.read.parquet(target).select(*CLEAN_REPORT_COLUMNS)


def read_clean_reports(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """The table written by :func:`clean_reports`, optionally only some report years.

    The year condition is on the partition column, so Spark prunes the other
    years' folders before reading any file; undated reports sit in the NULL
    partition and are left out when ``years`` is given.
    """
    table = spark.read.parquet(path)
    if years is not None:
        table = table.where(F.col("report_year").isin(years))
    return table


def decode_descent(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every report row with its stored descent code and the code's full label."""
    return read_reports(spark, data).select(
        "incident_id", "descent", descent_label(F.col("descent")).alias("descent_label")
    )


def upsert_of(hist: DataFrame, current: DataFrame) -> DataFrame:
    """One row per report number: the newer file's row if it has one, else the older file's.

    First only the report numbers are counted. Rows whose number comes once are
    final and stay where they are. Those of repeated numbers, and a few others, are
    reduced in a single aggregation per number, taking the greatest (priority, row)
    struct, where the newer file has the higher priority; a hot report number is
    merged before the shuffle. Verbatim repeats collapse; when the newer file holds
    differing rows for one number, the greatest row (compared column by column)
    wins, so reruns over the same inputs always give the same table.
    """
    cols = REPORT_COLUMN_NAMES[1:]
    tagged = hist.withColumn("_priority", F.lit(0)).unionByName(current.withColumn("_priority", F.lit(1)))
    best = F.max(F.struct(F.col("_priority"), *[F.col(c) for c in cols])).alias("row")
    repeated = tagged.groupBy("incident_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Repeated numbers set marks by their hash. With very many of them more rows move than need to.
    place = F.pmod(F.xxhash64("incident_id"), F.lit(64 * MARK_ROWS))
    mark_row, mark = F.shiftright(place, 6), (place % 64).cast("int")
    marks = repeated.select(mark_row.alias("mark_row"), mark.alias("mark")).groupBy("mark_row").agg(F.bit_or(F.expr("shiftleft(1L, mark)")).alias("marks"))
    may_repeat = (mark_row == F.col("mark_row")) & (F.getbit("marks", mark) == 1)
    final = tagged.join(F.broadcast(marks), may_repeat, "left_anti").select("incident_id", *cols)
    moved = tagged.join(F.broadcast(marks), may_repeat, "left_semi").groupBy("incident_id").agg(best)
    return final.unionByName(moved.select("incident_id", *[F.col(f"row.{c}").alias(c) for c in cols]))


def upsert_current_reports(spark: SparkSession, data: DataLocation, target: str | None = None) -> DataFrame:
    """Merge the newer report file into the older one by report number and publish the result.

    The merged table is written as a new snapshot of the table at ``target``
    (default: a new table under the shared work folder). :func:`read_merged_reports`
    switches to it atomically once all its files are committed. Returns the newest snapshot.
    """
    target = target or fresh_output_path(spark, "reports_merged")
    hist = read_reports_typed(spark, data, "reports_hist")
    current = read_reports_typed(spark, data, "reports_current")
    publish_snapshot(upsert_of(hist, current), _versions(target))
    return read_merged_reports(spark, target)


def _versions(target: str) -> str:
    """Folder of a merged table's snapshots; Spark skips names with a leading underscore, so it never adds them up."""
    return f"{target.rstrip('/')}/_versions"


def read_merged_reports(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete state of the table that :func:`upsert_current_reports` keeps at ``target``."""
    return read_latest_snapshot(spark, _versions(target))


def read_reports_typed(spark: SparkSession, data: DataLocation, name: str) -> DataFrame:
    """One report file with ``time_occ`` as an int."""
    return read_table(spark, data, name).withColumn("time_occ", hhmm(F.col("time_occ")))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: integers as digits, doubles as their shortest decimal text, text unchanged."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(decimal_text(F.col(f"`{c}`")) if kinds[c] == T.DoubleType() else F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])


def decimal_text(number: Column) -> Column:
    """A double's shortest decimal text: ``0.0005`` instead of ``5.0E-4``.

    Numbers that 20 digits before and 18 after the point cannot hold keep their exponent.
    """
    short = number.cast("string")
    plain = short.try_cast("decimal(38,18)")
    exact = short.contains("E") & (plain.cast("double") == number)
    return F.when(exact, F.regexp_replace(plain.cast("string"), r"(\.\d+?)0+$", "$1")).otherwise(short)


def merge_csv(first: DataFrame, second: DataFrame, target: str) -> DataFrame:
    """Write two text tables, matched by column position, as one CSV folder under the first one's header.

    Each part file carries the header line; fields holding commas or quotes are
    quoted with inner quotes doubled, and no blanks are trimmed. Fails, leaving
    the target unchanged, if it exists. Returns the written folder read back as text.
    """
    merged = first.union(second.toDF(*first.columns))
    merged.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", True).csv(target)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in first.columns])
    return first.sparkSession.read.schema(schema).options(**CSV_READ_OPTIONS).option("header", True).csv(target)


def merge_csv_files(spark: SparkSession, first: str, second: str, target: str) -> DataFrame:
    """Merge two raw CSV datasets of like columns under the first one's header; every cell keeps its text."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", True)
    return merge_csv(reader.csv(first), reader.csv(second), target)


def merge_report_files(spark: SparkSession, data: DataLocation, target: str | None = None) -> DataFrame:
    """Merge both report files into one CSV folder under the older file's header, keeping cell text.

    Rows are matched by column position and every cell becomes text, so zero
    padding such as ``0005`` survives, also in files that are CSV themselves.
    Fails, leaving the target unchanged, if it exists. Returns the written
    folder read back as text columns.
    """
    hist, current = (
        spark.read.options(**CSV_READ_OPTIONS).option("header", True).csv(table_path(data, name))
        if is_csv_path(table_path(data, name))
        else as_text(read_table(spark, data, name))
        for name in ("reports_hist", "reports_current")
    )
    return merge_csv(hist, current, target or fresh_output_path(spark, "merged_reports_csv"))
