"""CSV of unknown layout: made-up files and lines."""

from __future__ import annotations

import os
import uuid

import pytest

from blotter.__main__ import main
from blotter.plans.exports import load_csv_inferred
from blotter.sources.csv_inferred import csv_lines_inferred, read_csv_inferred, table_column_names

HEADER = "Item No,big,price , day,seen-at,open,note,note,"
FIRST = [HEADER, '1,1,1.5,2020-01-31,2020-01-31 10:00:00,true,"a, ""b""",,', ",,,,,,,,"]
SECOND = [HEADER.replace("price ", "price"), "-0002,3000000000,2,2021-02-28,2021-02-28,FALSE,12,,", "", "3"]
NAMES = ["Item_No", "big", "price", "day", "seen_at", "open", "note", "note_8", "column_9"]
TYPES = ["int", "bigint", "double", "date", "timestamp_ntz", "boolean", "string", "string", "string"]


def check(table, rows):
    assert [f.name.lower() for f in table.schema] == [n.lower() for n in NAMES]
    assert [f.dataType.simpleString() for f in table.schema] == TYPES
    got = {r[0]: tuple(r) for r in table.collect()}
    assert len(got) == rows and table.count() == rows
    assert got[1][1:3] == (1, 1.5) and got[1][5:7] == (True, 'a, "b"')
    assert got[-2][1:3] == (3000000000, 2.0) and str(got[-2][3]) == "2021-02-28" and got[-2][6] == "12"
    assert got[3][1:] == (None,) * 8


def test_lines_of_files_with_differing_headers(spark):
    lines = [(f, n, line) for f, text in (("a", FIRST), ("b", SECOND)) for n, line in enumerate(text, start=1)]
    check(csv_lines_inferred(spark.createDataFrame(lines, "file_name string, line_no long, line string")), 4)


def test_files_from_the_command_line(spark, scratch):
    folder, target = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    os.makedirs(folder)
    for name, text in (("a.csv", FIRST), ("b.csv", SECOND)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(text) + "\n")
    assert main(["load", folder, target]) == 0
    loaded = spark.read.parquet(target)
    assert [f.dataType.simpleString() for f in loaded.schema] == TYPES
    assert loaded.count() == read_csv_inferred(spark, folder).count() == 4


def test_one_odd_value_makes_text(spark):
    lines = [("a", 1, "x,y"), ("a", 2, "1,NaN"), ("a", 3, "2b,1")]
    table = csv_lines_inferred(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert table.dtypes == [("x", "string"), ("y", "string")]


def test_files_of_different_layouts_are_refused(spark):
    lines = [("a", 1, "x,y"), ("b", 1, "y,x")]
    with pytest.raises(ValueError, match="layout"):
        csv_lines_inferred(spark.createDataFrame(lines, "file_name string, line_no long, line string"))


def test_names_stay_apart():
    assert table_column_names(["a b", "A-B", "", None]) == ["a_b", "A_B_2", "column_3", "column_4"]


def test_exports_get_the_declared_types(spark, sf001):
    types = dict(load_csv_inferred(spark, sf001).dtypes)
    assert (types["DR_NO"], types["AREA"], types["TIME_OCC"], types["LAT"]) == ("bigint", "int", "int", "double")
