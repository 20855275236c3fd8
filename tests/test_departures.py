"""Cases that are easy to get wrong: gaps between years, repeated codes, text that only looks like a number."""

from pyspark.sql import functions as F

from blotter.functions.text import parse_coordinate
from blotter.plans import months, victims
from blotter.sources.tables import SCHEMAS
from blotter.streaming.sources import stream_path


def _reports(spark, folder, rows):
    """Write made-up reports with the given columns, all others NULL, and an empty newer file."""
    schema = SCHEMAS["reports_hist"]
    full = [tuple(row.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/reports_hist.parquet")
    spark.createDataFrame([], SCHEMAS["reports_current"]).write.parquet(f"{folder}/reports_current.parquet")
    return folder


def test_previous_year_is_the_year_before(spark, tmp_path):
    rows = [{"area": 1, "reported_at": f"01/02/{year} 12:00:00 AM"} for year in (2012, 2013, 2013, 2016)]
    out = months.area_year_over_year(spark, _reports(spark, str(tmp_path), rows)).orderBy("year").collect()
    assert [(r.year, r.previous_reports, r.change) for r in out] == [(2012, None, None), (2013, 1, 1), (2016, None, None)]


def test_report_counts_once_per_code(spark, tmp_path):
    data = _reports(spark, str(tmp_path), [{"crime_code": 1, "mo_codes": "0100 0200 0100"}])
    assert {r.mo_code: r.reports for r in victims.mo_codes_per_crime(spark, data).collect()} == {"0100": 1, "0200": 1}


def test_coordinates_are_decimal_numbers(spark):
    texts = ["34.0500", " -118.2", ".5", "1e1", "NaN", "Infinity", "34.05d", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_coordinate(F.col("t"))).collect()] == [34.05, -118.2, 0.5, 10.0, None, None, None, None, None]


def test_stream_paths_keep_globs(spark):
    assert stream_path(spark, "/in/*") == "/in/*"
