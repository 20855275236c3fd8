"""Declared schemas and readers for the crime-report tables.

Schemas are declared instead of inferred: inference costs a full extra pass over
the data, and a declared schema lets the Parquet reader prune columns and push
filters down without reading footers twice.

``data`` arguments are either a folder holding ``<table>.parquet`` files or a
mapping from table name to a path (a file, folder or glob), so every query can
be pointed at arbitrary input paths. A path ending in ``.csv`` (a file, a folder
or a ``*.csv`` glob) is read as CSV with a header line: the declared schema binds
columns by position, so raw header spellings such as ``AREA `` do not matter.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DataLocation = Union[str, Mapping[str, str]]

# Report columns in file order; time_occ is an int in the older file and text in the newer one.
REPORT_COLUMNS = [
    ("incident_id", T.LongType()),
    ("reported_at", T.StringType()),
    ("occurred_at", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("district", T.IntegerType()),
    ("part", T.IntegerType()),
    ("crime_code", T.IntegerType()),
    ("crime_desc", T.StringType()),
    ("mo_codes", T.StringType()),
    ("victim_age", T.IntegerType()),
    ("victim_sex", T.StringType()),
    ("descent", T.StringType()),
    ("premise_code", T.IntegerType()),
    ("premise_desc", T.StringType()),
    ("weapon_code", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crime_code_1", T.IntegerType()),
    ("crime_code_2", T.IntegerType()),
    ("crime_code_3", T.IntegerType()),
    ("crime_code_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]
REPORT_COLUMN_NAMES = [name for name, _ in REPORT_COLUMNS]


def _report_schema(time_occ_type: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField(n, time_occ_type if n == "time_occ" else t, True) for n, t in REPORT_COLUMNS]
    )


SCHEMAS: dict[str, T.StructType] = {
    "reports_hist": _report_schema(T.IntegerType()),
    "reports_current": _report_schema(T.StringType()),
    # Report files in order of arrival: rows with the same file_no arrived together.
    "report_arrivals": T.StructType([*_report_schema(T.IntegerType()).fields, T.StructField("file_no", T.LongType(), True)]),
    "report_csv_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType(), True),
            T.StructField("line_no", T.LongType(), True),
            T.StructField("line", T.StringType(), True),
        ]
    ),
    "zip_income": T.StructType(
        [
            T.StructField("zip_code", T.IntegerType(), True),
            T.StructField("community", T.StringType(), True),
            T.StructField("median_income", T.StringType(), True),
        ]
    ),
    "geo_points": T.StructType(
        [
            T.StructField("lat", T.StringType(), True),
            T.StructField("lon", T.StringType(), True),
            T.StructField("zip_code", T.StringType(), True),
        ]
    ),
    "police_stations": T.StructType(
        [
            T.StructField("x", T.DoubleType(), True),
            T.StructField("y", T.DoubleType(), True),
            T.StructField("fid", T.IntegerType(), True),
            T.StructField("division", T.StringType(), True),
            T.StructField("location", T.StringType(), True),
            T.StructField("prec", T.IntegerType(), True),
        ]
    ),
}

# Label of each report file in the ``source`` column of combined report tables.
REPORT_SOURCES = {"reports_hist": "hist", "reports_current": "current"}


def table_path(data: DataLocation, name: str) -> str:
    """Path of table ``name``: ``data[name]`` for a mapping, else ``<data>/<name>.parquet``."""
    if isinstance(data, Mapping):
        return data[name]
    return os.path.join(data, f"{name}.parquet")


def is_csv_path(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_table(spark: SparkSession, data: DataLocation, name: str) -> DataFrame:
    """Read one table with its declared schema, as Parquet or (for ``.csv`` paths) as CSV."""
    path = table_path(data, name)
    reader = spark.read.schema(SCHEMAS[name])
    if is_csv_path(path):
        from blotter.sources.csv_text import CSV_READ_OPTIONS

        return reader.options(**CSV_READ_OPTIONS).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def hhmm(col: Column) -> Column:
    """An ``HHMM`` time as an int: ints pass through, text is read as a whole number (``0005`` is 5)."""
    return col.try_cast(T.IntegerType())


def read_reports(spark: SparkSession, data: DataLocation, with_source: bool = False) -> DataFrame:
    """All rows of both report files, repeats kept, with ``time_occ`` as an int.

    The files are combined by column name after ``time_occ`` of the newer file is
    read as a whole number. With ``with_source`` a ``source`` column says which
    file ('hist' or 'current') each row came from.
    """
    parts = []
    for name, label in REPORT_SOURCES.items():
        df = read_table(spark, data, name).withColumn("time_occ", hhmm(F.col("time_occ")))
        if with_source:
            df = df.withColumn("source", F.lit(label))
        parts.append(df)
    return parts[0].unionByName(parts[1])
