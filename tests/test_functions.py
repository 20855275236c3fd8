"""Column functions on small hand-built values, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import day_part, descent_label, haversine_km, parse_income, parse_report_time, parse_zip
from blotter.functions.text import normalize_address, parse_coordinate
from blotter.sources.csv_text import column_name, field_count, line_status, parse_fields


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_report_time_parses_only_the_exact_layout(spark):
    values = [
        "01/08/2010 12:00:00 AM",
        "01/08/2010 12:00:00 PM",
        "1/8/2010 12:00:00 AM",
        "2010-11-19T00:00:00",
        "02/30/2010 12:00:00 AM",
        "",
        "junk",
        None,
    ]
    got = [r[0] for r in one_column(spark, values).select(parse_report_time(F.col("v"))).collect()]
    assert got == [dt.datetime(2010, 1, 8, 0, 0), dt.datetime(2010, 1, 8, 12, 0)] + [None] * 6


def test_report_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_column(spark, ["03/08/2015 02:30:00 AM"]).select(parse_report_time(F.col("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2015, 3, 8, 2, 30)


@pytest.mark.parametrize(
    "hhmm,label",
    [
        (500, "morning (05:00-11:59)"),
        (575, "morning (05:00-11:59)"),
        (1159, "morning (05:00-11:59)"),
        (1200, "afternoon (12:00-16:59)"),
        (1659, "afternoon (12:00-16:59)"),
        (1700, "night (17:00-20:59)"),
        (2059, "night (17:00-20:59)"),
        (-1, "midnight (21:00-04:59)"),
        (0, "midnight (21:00-04:59)"),
        (459, "midnight (21:00-04:59)"),
        (2100, "midnight (21:00-04:59)"),
        (2400, "midnight (21:00-04:59)"),
        (2460, "midnight (21:00-04:59)"),
        (460, "unknown"),
        (1160, "unknown"),
        (1699, "unknown"),
        (2099, "unknown"),
        (None, "unknown"),
    ],
)
def test_day_part_bands(spark, hhmm, label):
    assert one_column(spark, [hhmm], "int").select(day_part(F.col("v"))).first()[0] == label


def test_descent_labels_match_exact_text(spark):
    values = ["H", "X", "h", " H", "-", None, "W"]
    got = [r[0] for r in one_column(spark, values).select(descent_label(F.col("v"))).collect()]
    assert got == [
        "Hispanic/Latin/Mexican",
        "Unknown",
        "Missing Descent",
        "Missing Descent",
        "Missing Descent",
        "Missing Descent",
        "White",
    ]


def test_haversine_known_distances(spark):
    rows = [
        (34.0534, -118.3436, 34.046747682, -118.342829525),
        (34.0763, -118.2892, 34.050208529, -118.291175911),
        (34.0, -118.0, 34.0, -118.0),
        (0.0, 0.0, 0.0, 180.0),
        (None, -118.0, 34.0, -118.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(F.round(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")), 3)).collect()]
    assert got == [0.743, 2.907, 0.0, 20015.087, None]


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(34.1, -118.2, 33.9, -118.5)], "a double, b double, c double, d double")
    r = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
    ).first()
    assert r["x"] == pytest.approx(r["y"], abs=1e-9)


def test_income_text(spark):
    values = ["$33,887", "$1,234.56", "---", None, " $58,710  ", "$61,580.50", "", "$1e3"]
    got = [r[0] for r in one_column(spark, values).select(parse_income(F.col("v"))).collect()]
    assert got == [33887, 1234, None, None, 58710, 61580, None, None]


def test_zip_and_coordinate_text(spark):
    zips = [r[0] for r in one_column(spark, ["90001", "90017-1234", "00000", None, " 90001"]).select(parse_zip(F.col("v"))).collect()]
    assert zips == [90001, None, 0, None, None]
    coords = [r[0] for r in one_column(spark, ["34.0500", "34.05", "-118.1", "x", None]).select(parse_coordinate(F.col("v"))).collect()]
    assert coords == [34.05, 34.05, -118.1, None, None]


def test_address_blanks(spark):
    got = one_column(spark, ["  12500   S   23RD   WY  "]).select(normalize_address(F.col("v"))).first()[0]
    assert got == "12500 S 23RD WY"


def test_field_counts_respect_quotes(spark):
    lines = [
        'a,"b, c",d',
        'a,"x ""y"", z",d',
        "a,,",
        "",
        'a,"unclosed, b',
    ]
    got = [r[0] for r in one_column(spark, lines).select(field_count(F.col("v"))).collect()]
    assert got == [3, 3, 3, 1, 2]


def test_line_status(spark):
    full = ",".join(["1"] * 28)
    lines = [full, full + ",x", ",".join(["1"] * 27), "   ", '"a,b",' + ",".join(["1"] * 27)]
    got = [r[0] for r in one_column(spark, lines).select(line_status(F.col("v"))).collect()]
    assert got == ["ok", "too_many_fields", "too_few_fields", "blank", "ok"]


def test_parse_fields_unquotes_and_keeps_blanks(spark):
    line = '1,"a, ""b"", c",  x ,,0005'
    r = one_column(spark, [line]).select(parse_fields(F.col("v")).alias("f")).select("f.*").first()
    assert (r["f0"], r["f1"], r["f2"], r["f3"], r["f4"], r["f5"]) == ("1", 'a, "b", c', "  x ", None, "0005", None)


def test_header_names():
    assert column_name("Part 1-2") == "Part_1_2"
    assert column_name("AREA ") == "AREA"
    assert column_name("Date Rptd") == "Date_Rptd"


def test_coordinate_key(spark):
    from blotter.functions.text import coordinate_key

    df = spark.createDataFrame([(34.1, -118.25), (34.10, -118.2500), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(coordinate_key(F.col("a"), F.col("b"))).collect()]
    assert got == ["34.1000,-118.2500", "34.1000,-118.2500", None]
