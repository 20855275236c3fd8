"""File jobs: CSV exports to Parquet, CSV merge, validation split and the partitioned clean table."""

from __future__ import annotations

import csv
import os
import random
import uuid

import pytest
from pyspark.errors import AnalysisException

from blotter.__main__ import main
from blotter.plans import exports, quality, reports
from blotter.sources.csv_text import EXPORT_COLUMNS, EXPORT_HEADER, EXPORT_TYPES
from blotter.sources.tables import read_table


def _expected_records(lines):
    """Parse the export lines with Python's csv module: the brute-force expectation."""
    out = []
    for r in lines:
        if r["line_no"] == 1 or not r["line"].strip():
            continue
        fields = next(csv.reader([r["line"]]))
        fields = (fields + [None] * 28)[:28]
        row = []
        for name, value in zip(EXPORT_COLUMNS, fields):
            value = None if value == "" else value
            kind = EXPORT_TYPES.get(name)
            if value is not None and kind is not None:
                try:
                    value = float(value) if kind.typeName() == "double" else int(value)
                except ValueError:
                    value = None
            row.append(value)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_csv_to_parquet_matches_python_csv(spark, sf001, scratch):
    target = os.path.join(scratch, uuid.uuid4().hex)
    got = exports.csv_to_parquet(spark, sf001, target)
    assert got.columns == EXPORT_COLUMNS
    lines = read_table(spark, sf001, "report_csv_lines").collect()
    want = sorted(_expected_records(lines), key=_key)
    assert sorted((tuple(r) for r in got.collect()), key=_key) == want
    with pytest.raises(AnalysisException):
        exports.csv_to_parquet(spark, sf001, target)
    assert spark.read.parquet(target).count() == len(want)


def test_csv_export_header_must_match(spark, make_tables):
    header = ",".join(EXPORT_HEADER).replace("LAT,LON", "LON,LAT")
    data = make_tables(report_csv_lines=[{"file_name": "f.csv", "line_no": 1, "line": header}])
    with pytest.raises(ValueError):
        exports.csv_to_parquet(spark, data)


def test_merge_report_files_round_trip(spark, make_tables, scratch):
    # Made-up report rows with awkward text: quotes, commas, blanks, zero padding.
    hist = [
        {"incident_id": 1, "reported_at": "01/08/2010 12:00:00 AM", "occurred_at": "x", "time_occ": 5, "area": 3,
         "area_name": "W Marigold", "district": 1, "part": 1, "crime_code": 1, "crime_desc": 'A, "B", C',
         "victim_age": 0, "location": "  12   MAIN  ", "lat": 34.017, "lon": 0.0},
    ]
    current = [
        {"incident_id": 2, "reported_at": "", "occurred_at": "y", "time_occ": "0005", "area": None,
         "area_name": "West Marigold", "district": 1, "part": 2, "crime_code": 2, "crime_desc": "plain",
         "victim_age": -1, "location": "1 ST", "lat": -118.25, "lon": 1e-5},
    ]
    data = make_tables(reports_hist=hist, reports_current=current)
    target = os.path.join(scratch, uuid.uuid4().hex)
    got = {r["incident_id"]: r for r in reports.merge_report_files(spark, data, target).collect()}
    assert got["1"]["time_occ"] == "5" and got["2"]["time_occ"] == "0005"
    assert got["1"]["crime_desc"] == 'A, "B", C'
    assert got["1"]["location"] == "  12   MAIN  "
    assert got["1"]["lat"] == "34.017" and got["1"]["lon"] == "0.0"
    assert got["2"]["lon"] == "0.00001"
    assert got["2"]["reported_at"] == "" and got["2"]["area"] is None
    for part in os.listdir(target):
        if part.endswith(".csv"):
            with open(os.path.join(target, part)) as fh:
                first = fh.readline().strip()
            assert first.startswith("incident_id,reported_at")
    with pytest.raises(AnalysisException):
        reports.merge_report_files(spark, data, target)


def _text_file(scratch, *lines):
    path = os.path.join(scratch, f"{uuid.uuid4().hex}.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_merge_of_raw_csv_keeps_header_and_cell_text(spark, scratch):
    # Made-up files whose headers differ.
    first = _text_file(scratch, "No,TIME OCC,AREA ,LAT", '1,0005,"a, b",34.0500')
    second = _text_file(scratch, "no,time,area,lat", "2,5,,0.10")
    target = os.path.join(scratch, uuid.uuid4().hex)
    assert main(["merge", first, second, target]) == 0
    got = spark.read.option("header", True).csv(target)
    assert got.columns == ["No", "TIME OCC", "AREA ", "LAT"]
    assert sorted(map(tuple, got.collect())) == [("1", "0005", "a, b", "34.0500"), ("2", "5", None, "0.10")]
    data = {"reports_hist": first, "reports_current": second}
    assert sorted(map(tuple, reports.merge_report_files(spark, data).collect())) == sorted(map(tuple, got.collect()))


def test_convert_reads_quoted_empty_fields_as_null(spark, scratch):
    # A made-up export line with one quoted and one unquoted empty text field.
    fields = ["7", '""', ""] + ["7"] * 25
    source = _text_file(scratch, ",".join(EXPORT_HEADER), ",".join(fields))
    target = os.path.join(scratch, uuid.uuid4().hex)
    assert main(["convert", source, target]) == 0
    row = spark.read.parquet(target).first()
    assert row["DR_NO"] == 7 and row["Date_Rptd"] is None and row["DATE_OCC"] is None


def test_validate_report_csv_splits_lines(spark, make_tables, scratch):
    # Made-up export lines: one good, one blank, one short, one long, one with a quoted comma.
    header = ",".join(EXPORT_HEADER)
    good = ",".join(["7"] * 27 + ["1.5"])
    lines = [
        {"file_name": "a.csv", "line_no": 1, "line": header},
        {"file_name": "a.csv", "line_no": 2, "line": good},
        {"file_name": "a.csv", "line_no": 3, "line": "  "},
        {"file_name": "a.csv", "line_no": 4, "line": ",".join(["7"] * 20)},
        {"file_name": "a.csv", "line_no": 5, "line": good + ",extra"},
        {"file_name": "a.csv", "line_no": 6, "line": '"x, y",' + ",".join(["7"] * 27)},
    ]
    data = make_tables(report_csv_lines=lines)
    ok_target = os.path.join(scratch, uuid.uuid4().hex)
    bad_target = os.path.join(scratch, uuid.uuid4().hex)
    got = {r["line_no"]: r["status"] for r in exports.validate_report_csv(spark, data, ok_target, bad_target).collect()}
    assert got == {2: "ok", 3: "blank", 4: "too_few_fields", 5: "too_many_fields", 6: "ok"}
    typed = spark.read.parquet(ok_target)
    assert typed.count() == 2
    assert sorted(r["LON"] for r in typed.collect()) == [1.5, 7.0]
    assert spark.read.parquet(bad_target).count() == 3


def test_clean_reports_is_partitioned_by_year(spark, make_tables, scratch):
    # Made-up rows with a malformed date and a zero coordinate.
    rows = [
        {"incident_id": 1, "reported_at": "01/08/2010 12:00:00 AM", "occurred_at": "bad", "time_occ": 5,
         "lat": 34.0, "lon": 0.0, "descent": " H"},
        {"incident_id": 2, "reported_at": "junk", "occurred_at": "01/07/2010 12:00:00 AM", "time_occ": 2400,
         "lat": 34.0, "lon": -118.0},
    ]
    data = make_tables(reports_hist=rows)
    target = os.path.join(scratch, uuid.uuid4().hex)
    got = {r["incident_id"]: r for r in reports.clean_reports(spark, data, target).collect()}
    assert got[1]["lat"] is None and got[1]["lon"] is None and got[1]["descent"] == " H"
    assert got[2]["lat"] == 34.0 and got[2]["reported_at"] is None
    assert sorted(p for p in os.listdir(target) if p.startswith("report_year=")) == [
        "report_year=2010",
        "report_year=__HIVE_DEFAULT_PARTITION__",
    ]


def _write_export_files(folder, lines):
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    os.makedirs(folder)
    for i, (_, text) in enumerate(sorted(by_file.items())):
        with open(os.path.join(folder, f"export{i}.csv"), "w") as fh:
            fh.write("\n".join(text) + "\n")


def test_csv_files_to_parquet_matches_line_conversion(spark, test_data_root, scratch):
    sf = os.path.join(test_data_root, "sf0.001")
    lines = read_table(spark, sf, "report_csv_lines").collect()
    source = os.path.join(scratch, uuid.uuid4().hex)
    _write_export_files(source, lines)
    got = exports.csv_files_to_parquet(spark, source, os.path.join(scratch, uuid.uuid4().hex))
    want = exports.csv_to_parquet(spark, sf, os.path.join(scratch, uuid.uuid4().hex))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(map(tuple, want.collect()), key=_key)


def test_tables_read_from_csv_equal_parquet(spark, test_data_root, scratch):
    from blotter.sources.csv_text import CSV_OPTIONS
    from blotter.sources.tables import SCHEMAS

    sf = os.path.join(test_data_root, "odd")
    paths = {}
    for name in SCHEMAS:
        path = os.path.join(scratch, uuid.uuid4().hex, f"{name}.csv")
        read_table(spark, sf, name).write.options(**CSV_OPTIONS).option("header", True).csv(path)
        paths[name] = path
    for name in SCHEMAS:
        assert sorted(map(tuple, read_table(spark, paths, name).collect()), key=_key) == sorted(
            map(tuple, read_table(spark, sf, name).collect()), key=_key
        ), name


def test_infer_report_csv_schema_matches_python(spark, test_data_root):
    sf = os.path.join(test_data_root, "sf0.001")
    lines = read_table(spark, sf, "report_csv_lines").collect()
    values = [[] for _ in range(28)]
    for r in lines:
        if r["line_no"] == 1 or not r["line"].strip():
            continue
        fields = (next(csv.reader([r["line"]])) + [""] * 28)[:28]
        for i, v in enumerate(fields):
            values[i].append(None if v == "" else v)

    def kind(vs):
        present = [v for v in vs if v is not None]
        if not present:
            return "string"

        def fits(v, lo, hi):
            try:
                return lo <= int(v.strip()) <= hi and v.strip().lstrip("+-").isdigit()
            except ValueError:
                return False

        if all(fits(v, -(2**31), 2**31 - 1) for v in present):
            return "int"
        if all(fits(v, -(2**63), 2**63 - 1) for v in present):
            return "bigint"
        try:
            [float(v) for v in present]
            return "double"
        except ValueError:
            return "string"

    got = {r["position"]: (r["column_name"], r["data_type"], r["values"], r["nulls"]) for r in exports.infer_report_csv_schema(spark, sf).collect()}
    for i, vs in enumerate(values):
        present = sum(v is not None for v in vs)
        assert got[i] == (EXPORT_COLUMNS[i], kind(vs), present, len(vs) - present), i


def test_merge_report_files_round_trip_on_tables(spark, sf001, scratch):
    target = os.path.join(scratch, uuid.uuid4().hex)
    got = reports.merge_report_files(spark, sf001, target)
    hist = reports.as_text(read_table(spark, sf001, "reports_hist"))
    current = reports.as_text(read_table(spark, sf001, "reports_current")).toDF(*hist.columns)
    want = sorted(map(tuple, hist.union(current).collect()), key=_key)
    assert got.columns == hist.columns
    assert sorted(map(tuple, got.collect()), key=_key) == want


def test_upsert_against_brute_force(spark, sf001, scratch):
    target = os.path.join(scratch, uuid.uuid4().hex)
    got = {r["incident_id"]: tuple(r) for r in reports.upsert_current_reports(spark, sf001, target).collect()}
    hist = [tuple(r) for r in reports.read_reports_typed(spark, sf001, "reports_hist").collect()]
    current = [tuple(r) for r in reports.read_reports_typed(spark, sf001, "reports_current").collect()]
    newer = {}
    for row in current:
        newer.setdefault(row[0], set()).add(row)
    older = {row[0]: row for row in hist}
    assert set(got) == set(newer) | set(older)
    for key, row in got.items():
        if key in newer:
            assert row in newer[key]
        else:
            assert row == older[key]


def test_upsert_moves_only_repeated_numbers(spark, make_tables):
    numbers = random.Random(2).sample(range(1000), 200)
    older = [{"incident_id": i, "part": 1} for i in [*numbers, numbers[0], None, None]]
    newer = [{"incident_id": numbers[1], "part": p} for p in (2, 3, None)] + [{"incident_id": 2000, "part": 2}]
    data = make_tables(reports_hist=older, reports_current=newer)
    got = reports.upsert_of(*(reports.read_reports_typed(spark, data, name) for name in ("reports_hist", "reports_current"))).collect()
    want = {i: 1 for i in numbers} | {None: 1, numbers[1]: 3, 2000: 2}
    assert {r["incident_id"]: r["part"] for r in got} == want and len(got) == len(want)
    # Rows that stay where they are keep their order.
    assert [r["incident_id"] for r in got if r["incident_id"] in numbers[2:]] == numbers[2:]


def test_upsert_twice_leaves_one_table(spark, make_tables, scratch):
    data = make_tables(reports_hist=[{"incident_id": 1}, {"incident_id": 2}], reports_current=[{"incident_id": 2}])
    target = os.path.join(scratch, uuid.uuid4().hex)
    before = reports.upsert_current_reports(spark, data, target)
    reports.upsert_current_reports(spark, data, target)
    assert before.count() == 2  # a reader of the replaced table can finish
    assert reports.read_merged_reports(spark, target).count() == 2
    with pytest.raises(AnalysisException):  # a plain read never adds up the versions
        spark.read.parquet(target)


def test_repeated_rows_compare_stored_text(spark, make_tables):
    same = {"incident_id": 1, "area": None, "part": 1}
    data = make_tables(
        reports_hist=[same, same, {"incident_id": 1, "area": 1, "part": None}],
        reports_current=[{"incident_id": 3, "time_occ": "5"}, {"incident_id": 3, "time_occ": "0005"}],
    )
    assert [tuple(r) for r in quality.repeated_report_rows(spark, data).collect()] == [("hist", 1, 2)]
    audit = quality.report_key_audit(spark, data).first()
    assert (audit["row_count"], audit["repeated_keys"], audit["changed_keys"]) == (5, 2, 1)


def test_clean_table_years_are_pruned(spark, sf001, scratch):
    import contextlib
    import io

    target = os.path.join(scratch, uuid.uuid4().hex)
    reports.clean_reports(spark, sf001, target)
    picked = reports.read_clean_reports(spark, target, years=[2015])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        picked.explain()
    assert "PartitionFilters: [isnotnull(report_year" in out.getvalue()
    want = reports.read_clean_reports(spark, target).where("report_year = 2015").count()
    assert picked.count() == want > 0
