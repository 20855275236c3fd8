"""Jobs over raw CSV export lines: conversion to Parquet, validation and schema inference.

The exports arrive as lines (file name, line number, text). Line 1 of each file
is its header. All parsing is done by Spark's CSV parser on each line, in
parallel; no file is ever read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.ranking import top_n_per_group
from blotter.sources.csv_inferred import csv_lines_inferred
from blotter.sources.csv_text import (
    CSV_READ_OPTIONS,
    EXPORT_COLUMNS,
    EXPORT_TYPES,
    FIELD_COUNT,
    OK,
    export_records,
    line_status,
    normalized_header_name,
    parse_fields,
    typed_export_columns,
)
from blotter.sources.tables import DataLocation, read_table
from blotter.sources.writers import fresh_output_path, write_parquet_new


def check_export_headers(lines: DataFrame) -> None:
    """Fail unless every file's header names the 28 export columns in the expected order.

    Reads only line 1 of each file; distinct header layouts are few.
    """
    names = F.concat_ws(",", *[normalized_header_name(F.col("fields")[f"f{i}"]) for i in range(FIELD_COUNT)])
    layouts = (
        lines.where(F.col("line_no") == 1)
        .select(names.alias("layout"))
        .distinct()
        .limit(10)
        .collect()
    )
    expected = ",".join(EXPORT_COLUMNS)
    bad = [r["layout"] for r in layouts if r["layout"] != expected]
    if bad:
        raise ValueError(f"unexpected export header layout: {bad[0]}")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", parse_fields(F.col("line")))


def typed_exports(lines: DataFrame) -> DataFrame:
    """One typed row per non-blank record line, columns named after the header."""
    return export_records(lines).select(*typed_export_columns(F.col("fields")))


def csv_to_parquet(spark: SparkSession, data: DataLocation, target: str | None = None) -> DataFrame:
    """Convert the CSV export lines into one unpartitioned, typed Parquet table at ``target``.

    Fails, leaving the target unchanged, if it exists. Returns the written table.
    """
    lines = read_table(spark, data, "report_csv_lines")
    check_export_headers(_with_fields(lines))
    target = target or fresh_output_path(spark, "exports_parquet")
    write_parquet_new(typed_exports(lines), target)
    return spark.read.parquet(target)


def csv_files_to_parquet(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Convert CSV export files (header line, 28 columns) into one typed Parquet table at ``target``.

    The same job as :func:`csv_to_parquet` for exports kept as files: Spark's CSV
    reader splits the files across tasks, binds the declared export schema by
    position (so ``AREA `` with a trailing blank needs no care), skips blank lines,
    fills missing trailing fields with NULL, drops extra ones and turns empty
    fields, quoted or not, and unparseable numbers into NULL. Fails, leaving the
    target unchanged, if it exists.
    """
    raw = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])
    text = spark.read.schema(raw).options(**CSV_READ_OPTIONS).option("header", True).csv(source)
    typed = text.select(
        *[
            (F.col(c).try_cast(EXPORT_TYPES[c]) if c in EXPORT_TYPES else F.nullif(F.col(c), F.lit(""))).alias(c)
            for c in EXPORT_COLUMNS
        ]
    )
    target = target or fresh_output_path(spark, "exports_parquet")
    write_parquet_new(typed, target)
    return spark.read.parquet(target)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its status: blank, too_few_fields, too_many_fields or ok."""
    return lines.where(F.col("line_no") > 1).withColumn("status", line_status(F.col("line")))


def validate_report_csv(
    spark: SparkSession, data: DataLocation, records_target: str | None = None, quarantine_target: str | None = None
) -> DataFrame:
    """Check every record line of the exports and split them into a typed table and a quarantine.

    'ok' lines are written as typed report rows (with file name and line number)
    to ``records_target``; all other lines, with their text and status, to
    ``quarantine_target``. Returns (file_name, line_no, status) for every
    non-header line, read back from the two written tables.
    """
    records_target = records_target or fresh_output_path(spark, "export_records")
    quarantine_target = quarantine_target or fresh_output_path(spark, "export_quarantine")
    classified = classify_lines(read_table(spark, data, "report_csv_lines"))
    ok = classified.where(F.col("status") == OK).withColumn("fields", parse_fields(F.col("line")))
    write_parquet_new(ok.select("file_name", "line_no", *typed_export_columns(F.col("fields"))), records_target)
    write_parquet_new(
        classified.where(F.col("status") != OK).select("file_name", "line_no", "line", "status"), quarantine_target
    )
    good = spark.read.parquet(records_target).select("file_name", "line_no", F.lit(OK).alias("status"))
    quarantined = spark.read.parquet(quarantine_target).select("file_name", "line_no", "status")
    return good.unionByName(quarantined)


# Text patterns deciding the inferred type of an export column.
_INT_TEXT = r"^[+-]?[0-9]+$"


def infer_report_csv_schema(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer each export column's name (from headers) and type (from all its values).

    One row per field position: ``column_name`` is the most common normalized
    header name there, ``data_type`` the narrowest of int, bigint, double and
    string that holds every non-empty value, with value and NULL counts. The
    values are exploded and counted per position with partial aggregation, so
    only 28 rows per task are shuffled.
    """
    lines = read_table(spark, data, "report_csv_lines")
    parsed = export_records(lines)
    cells = parsed.select(F.posexplode(F.array(*[F.col("fields")[f"f{i}"] for i in range(FIELD_COUNT)])))
    cells = cells.select(F.col("pos").alias("position"), F.col("col").alias("value"))
    stats = cells.groupBy("position").agg(
        F.count("value").alias("values"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").rlike(_INT_TEXT) & F.col("value").try_cast("int").isNotNull()).alias("ints"),
        F.count_if(F.col("value").rlike(_INT_TEXT) & F.col("value").try_cast("bigint").isNotNull()).alias("longs"),
        F.count_if(F.col("value").try_cast("double").isNotNull()).alias("doubles"),
    )
    data_type = (
        F.when(F.col("values") == 0, F.lit("string"))
        .when(F.col("ints") == F.col("values"), F.lit("int"))
        .when(F.col("longs") == F.col("values"), F.lit("bigint"))
        .when(F.col("doubles") == F.col("values"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    headers = _with_fields(lines.where(F.col("line_no") == 1)).select(
        F.posexplode(F.array(*[normalized_header_name(F.col("fields")[f"f{i}"]) for i in range(FIELD_COUNT)]))
    )
    names = headers.groupBy(F.col("pos").alias("position"), F.col("col").alias("column_name")).agg(
        F.count(F.lit(1)).alias("files")
    )
    best = top_n_per_group(names, ["position"], [F.col("files").desc(), F.col("column_name").asc()], 1)
    return (
        stats.join(best.select("position", "column_name"), "position", "left")
        .select(
            F.col("position").cast("int").alias("position"),
            "column_name",
            data_type.alias("data_type"),
            "values",
            "nulls",
        )
        .orderBy("position")
    )


def load_csv_inferred(spark: SparkSession, data: DataLocation) -> DataFrame:
    """All records of the CSV export lines as a table, named after the header and typed by the values.

    Nothing is declared: the same call loads exports of any other layout. For CSV kept as files, see
    :func:`blotter.sources.csv_inferred.read_csv_inferred`.
    """
    return csv_lines_inferred(read_table(spark, data, "report_csv_lines"))
