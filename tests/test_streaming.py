"""Streaming jobs: restart without loss or double counting, quarantine, and late-data cutoff."""

from __future__ import annotations

import csv
import os
import uuid

import pytest
from pyspark.sql import functions as F

from blotter.plans import day_part, distance, months
from blotter.sources.tables import read_table
from blotter.streaming import ingest, summaries
from blotter.streaming import late_data
from blotter.streaming.csv_exports import csv_export_records, start_csv_exports


def _land(df, folder, name):
    """Write ``df`` as one Parquet file elsewhere, then move it into the watched ``folder``."""
    staging = os.path.join(os.path.dirname(folder), "staging", uuid.uuid4().hex)
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _split_into_waves(spark, sf001, root, waves=2, files_per_wave=2):
    """Copy both report files into landing folders as several files arriving in waves."""
    landing = {name: os.path.join(root, name) for name in ("reports_hist", "reports_current")}
    landing["police_stations"] = os.path.join(sf001, "police_stations.parquet")
    parts = waves * files_per_wave
    staged = []
    for name in ("reports_hist", "reports_current"):
        table = read_table(spark, sf001, name).withColumn("part", F.abs(F.xxhash64("incident_id", "location")) % parts)
        staged.append((name, table))

    def release(wave):
        for name, table in staged:
            for p in range(wave * files_per_wave, (wave + 1) * files_per_wave):
                _land(table.where(F.col("part") == p).drop("part"), landing[name], f"part{p:03d}")

    return landing, release


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    landing, release = _split_into_waves(spark, sf001, root)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    release(0)
    ingest.start_ingest(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(out).count()
    release(1)
    ingest.start_ingest(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    total = read_table(spark, sf001, "reports_hist").count() + read_table(spark, sf001, "reports_current").count()
    assert 0 < first < total
    assert got.count() == total
    assert got.groupBy("source").count().count() == 2


def test_running_summaries_resume_and_equal_batch(spark, sf001, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    landing, release = _split_into_waves(spark, sf001, root)
    paths = {k: (os.path.join(root, f"{k}_out"), os.path.join(root, f"{k}_ck")) for k in ("m", "d", "v")}
    for wave in (0, 1):
        release(wave)
        busiest = summaries.stream_busiest_months(spark, landing, *paths["m"], max_files_per_trigger=1)
        parts = summaries.stream_day_part_counts(spark, landing, *paths["d"], max_files_per_trigger=1)
        division = summaries.stream_division_distance(spark, landing, *paths["v"], max_files_per_trigger=1)
    assert _rows(busiest) == _rows(months.busiest_months(spark, sf001))
    assert _rows(parts) == _rows(day_part.street_incidents_by_day_part(spark, sf001))
    want = {r[0]: (r[1], r[2]) for r in distance.division_total_distance(spark, sf001).collect()}
    got = {r[0]: (r[1], r[2]) for r in division.collect()}
    assert got.keys() == want.keys()
    for k, (km, n) in got.items():
        assert n == want[k][1] and km == pytest.approx(want[k][0], abs=1e-6)


def _write_csv_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_export_stream_quarantines_and_resumes(spark, scratch):
    from blotter.sources.csv_text import EXPORT_HEADER

    # Made-up export records for the test.
    def record(n, time_occ="0005", lat="34.0500", desc="PLAIN"):
        fields = [str(n), "01/01/2020 12:00:00 AM", "01/01/2020 12:00:00 AM", time_occ, "1", "Central", "100", "1",
                  "510", desc] + ["x"] * 16 + [lat, "-118.25"]
        return ",".join(fields)

    root = os.path.join(scratch, uuid.uuid4().hex)
    landing = os.path.join(root, "landing")
    header = ",".join(EXPORT_HEADER).replace("AREA,", "AREA ,")
    _write_csv_file(landing, "a.csv", [header, record(1), "", record(2, desc='"A, ""B"""'), record(3) + ",extra"])
    out, bad, ck = (os.path.join(root, x) for x in ("out", "bad", "ck"))
    for query in start_csv_exports(spark, landing, out, bad, ck, max_files_per_trigger=1):
        query.awaitTermination()
    _write_csv_file(landing, "b.csv", [header, record(4, time_occ="2400", lat="abc"), record(5, lat="NaN"), record(6, lat="34.05d"), "1,2,3"])
    for query in start_csv_exports(spark, landing, out, bad, ck, max_files_per_trigger=1):
        query.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("incident_id", "time_occ", "lat", "lon").collect())
    assert got == [(1, 5, 34.05, -118.25), (2, 5, 34.05, -118.25), (4, 2400, None, -118.25), (5, 5, None, -118.25), (6, 5, None, -118.25)]
    bad_rows = sorted(r["status"] for r in spark.read.parquet(bad).collect())
    assert bad_rows == ["blank", "too_few_fields", "too_many_fields"]


def test_csv_export_stream_matches_python_csv(spark, test_data_root, scratch):
    lines = read_table(spark, os.path.join(test_data_root, "sf0.001"), "report_csv_lines").collect()
    landing = os.path.join(scratch, uuid.uuid4().hex)
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    want = []
    for i, (name, text) in enumerate(sorted(by_file.items())):
        _write_csv_file(landing, f"f{i}.csv", text)
        for line in text[1:]:
            if not line.strip():
                continue
            fields = next(csv.reader([line]))
            if len(fields) != 28:
                continue

            def num(v, kind):
                try:
                    return kind(v) if v != "" else None
                except ValueError:
                    return None

            want.append((num(fields[0], int), num(fields[3], int), num(fields[26], float), num(fields[27], float)))
    got = csv_export_records(spark, landing)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


WAVES = [["01/10/2015", "01/20/2015"], ["06/10/2015"], ["07/02/2015"], ["01/25/2015", "05/01/2015", None]]
# June moved the watermark to early April; from the batch after next, January reports are dropped.
ON_TIME = {(2015, 1): 2, (2015, 6): 1, (2015, 7): 1, (2015, 5): 1}


def test_late_reports_are_dropped_after_newer_months(spark, make_tables):
    rows = [{"incident_id": i, "occurred_at": day and f"{day} 12:00:00 AM", "file_no": k} for k, wave in enumerate(WAVES) for i, day in enumerate(wave)]
    got = late_data.stream_monthly_counts_late_cutoff(spark, make_tables(report_arrivals=rows[::-1]), "60 days")
    assert {(r["year"], r["month"]): r["reports"] for r in got.collect()} == ON_TIME


def test_late_cutoff_of_no_arrivals_is_empty(spark, make_tables):
    assert late_data.stream_monthly_counts_late_cutoff(spark, make_tables()).collect() == []


def test_late_cutoff_goes_on_after_a_stop(spark, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    landing, out, ck = (os.path.join(root, name) for name in ("landing", "out", "ck"))
    for k, wave in enumerate(WAVES):
        _land(spark.createDataFrame([(day and f"{day} 12:00:00 AM",) for day in wave], "occurred_at string"), landing, f"w{k}")
        arriving = late_data.month_starts(spark.readStream.schema("occurred_at string").parquet(landing))
        late_data.start_monthly_counts_with_cutoff(arriving, out, ck, "60 days").awaitTermination()
    got = {(r["year"], r["month"]): r["reports"] for r in late_data.read_monthly_counts(spark, out).collect()}
    # Each run closes the months it can before it ends, so that May is over when its report arrives.
    assert got == {month: n for month, n in ON_TIME.items() if month != (2015, 5)}


def test_late_cutoff_counts_every_report_that_arrives_on_time(spark, sf001):
    import datetime as dt
    from collections import Counter

    month = F.date_trunc("month", F.try_to_timestamp("occurred_at", F.lit("MM/dd/yyyy hh:mm:ss a")))
    files = {}
    for r in read_table(spark, sf001, "report_arrivals").select("file_no", month.alias("m")).where("m IS NOT NULL").collect():
        files.setdefault(r["file_no"], []).append(r["m"])
    expected, closed, newest = Counter(), dt.datetime.min, dt.datetime.min
    for _, arrived in sorted(files.items()):
        expected.update((m.year, m.month) for m in arrived if m > closed)
        newest = max([newest, *arrived])
        closed = newest - dt.timedelta(days=93)
    got = late_data.stream_monthly_counts_late_cutoff(spark, sf001).collect()
    assert {(r["year"], r["month"]): r["reports"] for r in got} == expected
    assert 0 < sum(expected.values()) < sum(map(len, files.values()))


def test_continuous_trigger_ingests_then_stops(spark, sf001, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    landing, release = _split_into_waves(spark, sf001, root, waves=1, files_per_wave=2)
    release(0)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    query = ingest.start_ingest(spark, landing, out, ck, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    total = read_table(spark, sf001, "reports_hist").count() + read_table(spark, sf001, "reports_current").count()
    assert spark.read.parquet(out).count() == total


def test_running_summary_keeps_only_recent_snapshots_of_its_run(spark, sf001, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    landing, release = _split_into_waves(spark, sf001, root, waves=1, files_per_wave=4)
    release(0)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    # A folder already under the table from elsewhere stays untouched.
    os.makedirs(os.path.join(out, "snapshot=a-earlier"))
    got = summaries.stream_day_part_counts(spark, landing, out, ck, max_files_per_trigger=1)
    assert _rows(got) == _rows(day_part.street_incidents_by_day_part(spark, sf001))
    snapshots = sorted(p for p in os.listdir(out) if p.startswith("snapshot=b"))
    assert 1 <= len(snapshots) <= 3
    assert os.path.isdir(os.path.join(out, "snapshot=a-earlier"))


def test_summary_state_partitions_leave_the_session_setting(spark, sf001, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "57")
    try:
        root = os.path.join(scratch, uuid.uuid4().hex)
        got = summaries.stream_day_part_counts(spark, sf001, os.path.join(root, "out"), os.path.join(root, "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "57"
        assert _rows(got) == _rows(day_part.street_incidents_by_day_part(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
