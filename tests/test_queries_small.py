"""Queries on small hand-built tables that plant the awkward cases."""

from __future__ import annotations

import logging

import pytest

from blotter.plans import distance, geocodes, income, months, quality, reports


def report(i, **kw):
    """A made-up report row for these tests; keyword arguments override its fields."""
    base = {
        "incident_id": i,
        "reported_at": "06/15/2015 12:00:00 AM",
        "occurred_at": "06/14/2015 12:00:00 AM",
        "time_occ": 1200,
        "area": 1,
        "area_name": "Central",
        "district": 100,
        "part": 1,
        "crime_code": 510,
        "crime_desc": "VEHICLE - STOLEN",
        "victim_age": 30,
        "premise_code": 101,
        "lat": 34.0,
        "lon": -118.0,
        "location": "100 MAIN ST",
    }
    base.update(kw)
    return base


def test_busiest_months_ties_go_to_earlier_month(spark, make_tables):
    rows = []
    i = 0
    for month in (1, 2, 3, 4):
        for _ in range(2):
            i += 1
            rows.append(report(i, reported_at=f"{month:02d}/10/2012 12:00:00 AM"))
    rows.append(report(99, reported_at="4/10/2012 12:00:00 AM"))  # malformed: forms the NULL group
    data = make_tables(reports_hist=rows)
    got = [tuple(r) for r in months.busiest_months(spark, data).collect()]
    assert got == [(None, None, 1, 1), (2012, 1, 2, 1), (2012, 2, 2, 2), (2012, 3, 2, 3)]
    sql = [tuple(r) for r in months.busiest_months_sql(spark, data).collect()]
    assert sql == got


def test_current_file_time_text_is_read_as_number(spark, make_tables):
    current = [
        report(1, time_occ="0005", premise_code=101),
        report(2, time_occ="abc", premise_code=101),
        report(3, time_occ="1300", premise_code=None),
    ]
    data = make_tables(reports_current=current, reports_hist=[report(4, time_occ=2100)])
    from blotter.plans.day_part import street_incidents_by_day_part

    got = {r["time_of_day"]: r["count"] for r in street_incidents_by_day_part(spark, data).collect()}
    assert got == {"midnight (21:00-04:59)": 2, "unknown": 1}


def _income_fixture(make_tables):
    zips = [(90001, "$10"), (90002, "$20"), (90003, "$30"), (90004, "$40")]
    zip_income = [{"zip_code": z, "community": f"C{z}", "median_income": m} for z, m in zips]
    geo_points = [{"lat": f"34.{k}", "lon": "-118.10", "zip_code": str(z)} for k, (z, _) in enumerate(zips, start=1)]
    rows = []
    for k in range(1, 5):
        rows.append(report(k, descent="W", lat=float(f"34.{k}"), lon=-118.1))
    rows.append(report(9, descent="B", lat=34.1, lon=-118.1))
    rows.append(report(10, descent="B", lat=34.1, lon=-118.1, reported_at="06/15/2014 12:00:00 AM"))
    return make_tables(reports_hist=rows, zip_income=zip_income, geo_points=geo_points)


def test_income_ranking_is_per_descent_but_extreme_zips_are_overall(spark, make_tables):
    data = _income_fixture(make_tables)
    top = {r[0]: r[1] for r in income.descent_top_income(spark, data, report=False).collect()}
    assert top == {"White": 3, "Black": 1}
    bands = {(r[0], r[1]): r[2] for r in income.descent_in_extreme_zips(spark, data).collect()}
    assert bands[("top", "White")] == 3
    assert ("top", "Black") not in bands
    assert bands[("bottom", "Black")] == 1


def test_bottom_income_counts_null_income_first(spark, make_tables):
    zip_income = [
        {"zip_code": 90001, "community": "a", "median_income": "---"},
        {"zip_code": 90002, "community": "b", "median_income": "$10"},
        {"zip_code": 90003, "community": "c", "median_income": "$20"},
        {"zip_code": 90004, "community": "d", "median_income": "$30"},
    ]
    geo = [{"lat": f"34.{k}", "lon": "-118.1", "zip_code": str(90000 + k)} for k in range(1, 5)]
    rows = []
    i = 0
    for k, n in zip(range(1, 5), (1, 2, 4, 8)):
        for _ in range(n):
            i += 1
            rows.append(report(i, descent="H", lat=float(f"34.{k}"), lon=-118.1))
    data = make_tables(reports_hist=rows, zip_income=zip_income, geo_points=geo)
    assert [tuple(r) for r in income.descent_bottom_income(spark, data).collect()] == [
        ("Hispanic/Latin/Mexican", 7)
    ]


def test_duplicate_geocode_doubles_rows_and_is_audited(spark, make_tables):
    geo = [{"lat": "34", "lon": "-118.10", "zip_code": "90001"}, {"lat": "34.0", "lon": "-118.1", "zip_code": "90001"}]
    data = make_tables(
        reports_hist=[report(1, lat=34.0, lon=-118.1)],
        geo_points=geo,
        zip_income=[{"zip_code": 90001, "community": "a", "median_income": "$1,000"}],
    )
    assert income.reverse_geocode_reports(spark, data).count() == 2
    assert tuple(geocodes.geocode_key_audit(spark, data).first()) == (2, 1, True)
    assert [tuple(r) for r in geocodes.dedupe_geocodes(spark, data).collect()] == [(34.0, -118.1, 90001)]


def test_distance_mean_and_total(spark, make_tables):
    stations = [{"x": -118.0, "y": 34.0, "fid": 1, "division": "CENTRAL", "location": "1 A ST", "prec": 1}]
    rows = [
        report(1, weapon_code=100, lat=34.009, lon=-118.0),
        report(2, weapon_code=199, lat=34.027, lon=-118.0),
        report(3, weapon_code=200, lat=34.02, lon=-118.0),
        report(4, weapon_code=None, lat=34.02, lon=-118.0),
        report(5, weapon_code=150, lat=0.0, lon=-118.0),
        report(6, weapon_code=150, lat=None, lon=-118.0),
        report(7, weapon_code=150, area=22, lat=34.02, lon=-118.0),
    ]
    data = make_tables(reports_hist=rows, police_stations=stations)
    avg = distance.division_avg_distance(spark, data, report=False).first()
    total = distance.division_total_distance(spark, data).first()
    assert avg["incidents_total"] == 2 and total["incidents_total"] == 2
    assert total["total_distance_km"] == pytest.approx(1.001 + 3.002, abs=1e-9)
    assert avg["AVERAGE_DISTANCE"] == pytest.approx(2.002, abs=0.001)
    funnel = {r["step"]: r["row_count"] for r in distance.distance_join_funnel(spark, data).collect()}
    assert funnel == {"reports": 7, "firearm": 5, "located": 3, "joined": 2, "stations": 1}


def test_nearest_station_matches_brute_force(spark, make_tables):
    import math

    stations = [
        {"x": -118.0, "y": 34.0, "fid": 1, "division": "A", "location": "x", "prec": 1},
        {"x": -118.2, "y": 34.0, "fid": 2, "division": "B", "location": "x", "prec": 2},
        {"x": -118.1, "y": 34.1, "fid": 3, "division": "C", "location": "x", "prec": 3},
    ]
    points = [(34.0, -118.19), (34.05, -118.05), (34.09, -118.11), (34.0, -118.1), (34.0, -118.01)]
    rows = [report(i, area=1 + i % 3, lat=p[0], lon=p[1]) for i, p in enumerate(points)]
    data = make_tables(reports_hist=rows, police_stations=stations)

    def km(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    expected = {}
    for row in rows:
        near = min(stations, key=lambda s: (km(row["lat"], row["lon"], s["y"], s["x"]), s["prec"]))
        own = next(s for s in stations if s["prec"] == row["area"])
        located, mismatched = expected.get(own["division"], (0, 0))
        expected[own["division"]] = (located + 1, mismatched + (near["prec"] != own["prec"]))
    got = {r[0]: (r[1], r[2]) for r in distance.nearest_station_mismatch(spark, data).collect()}
    assert got == expected


def test_area_station_audit_lists_both_sides(spark, make_tables):
    stations = [
        {"x": -118.0, "y": 34.0, "fid": 1, "division": "A", "location": "x", "prec": 1},
        {"x": -118.2, "y": 34.0, "fid": 2, "division": "B", "location": "x", "prec": 2},
    ]
    rows = [report(1, area=1), report(2, area=3), report(3, area=None)]
    data = make_tables(reports_hist=rows, police_stations=stations)
    got = sorted((tuple(r) for r in distance.area_station_audit(spark, data).collect()), key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(1, 1, "A"), (2, 0, "B"), (3, 1, None), (None, 1, None)]


def test_repeats_republished_and_key_audit(spark, make_tables):
    hist = [report(1, status="IC"), report(1, status="IC"), report(2, status="IC"), report(3, status=None)]
    current = [report(2, time_occ="1200", status="AA"), report(2, time_occ="1200", status="IC"), report(3, time_occ="1200"), report(5, time_occ="0800")]
    data = make_tables(reports_hist=hist, reports_current=current)
    assert [tuple(r) for r in quality.repeated_report_rows(spark, data).collect()] == [("hist", 1, 2)]
    repub = {r[0]: (r[1], r[2]) for r in quality.republished_reports(spark, data).collect()}
    assert repub == {2: ("IC", True), 3: (None, False)}
    audit = quality.report_key_audit(spark, data).first()
    assert tuple(audit) == (8, 4, 3, 1, True)


def test_upsert_prefers_newer_file_and_is_repeatable(spark, make_tables, scratch):
    import os
    import uuid

    hist = [report(1, status="IC"), report(1, status="IC"), report(2, status="IC")]
    current = [report(2, time_occ="0930", status="AA"), report(3, time_occ="0005", status="IC")]
    data = make_tables(reports_hist=hist, reports_current=current)
    target = os.path.join(scratch, uuid.uuid4().hex)
    first = {r["incident_id"]: (r["time_occ"], r["status"]) for r in reports.upsert_current_reports(spark, data, target).collect()}
    assert first == {1: (1200, "IC"), 2: (930, "AA"), 3: (5, "IC")}
    again = {r["incident_id"]: (r["time_occ"], r["status"]) for r in reports.upsert_current_reports(spark, data, target).collect()}
    assert again == first
    versions = [p for p in os.listdir(os.path.join(target, "_versions")) if p.startswith("snapshot=")]
    assert len(versions) == 2
    merged = [r["incident_id"] for r in reports.read_merged_reports(spark, target).collect()]
    assert sorted(merged) == [1, 2, 3]


def test_zip_income_ranks_mirror_each_other(spark, make_tables):
    rows = [
        {"zip_code": 90001, "community": "a", "median_income": "$10"},
        {"zip_code": 90002, "community": "b", "median_income": "$10"},
        {"zip_code": 90003, "community": "c", "median_income": "$30"},
        {"zip_code": 90004, "community": "d", "median_income": None},
    ]
    data = make_tables(zip_income=rows)
    got = {r[0]: (r[2], r[3]) for r in geocodes.zip_income_rank(spark, data).collect()}
    assert got == {90003: (1, 3), 90001: (2, 2), 90002: (3, 1)}


def test_nearest_station_search_matches_brute_force(spark, sf001):
    from math import asin, cos, radians, sin, sqrt

    from blotter.operators.stations import with_nearest_station
    from blotter.sources.tables import read_table

    def km(a, b, c, d):
        a, b, c, d = map(radians, (a, b, c, d))
        return 2 * 6371 * asin(sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))

    known = [(r["prec"], r["y"], r["x"]) for r in read_table(spark, sf001, "police_stations").collect()]
    # Made-up stations: on both sides of longitude 180, without a precinct, and without a place.
    made_up = [(901, 10.0, 179.99), (902, 10.0, -179.97), (None, 10.0, 179.999), (903, None, 0.0)]
    stations = spark.createDataFrame([(p, y, x) for p, y, x in known + made_up], "prec int, y double, x double")
    places = [(10.0, -179.999), (10.0, 179.98), (0.001, 0.001), (-60.0, 120.0), (34.05, -118.25), (89.9, 5.0)]
    places += [(33.7 + i / 50, -118.7 + j / 50) for i in range(30) for j in range(30)]
    usable = [s for s in known + made_up if None not in s]
    got = with_nearest_station(spark.createDataFrame([*places, (None, -118.0)], "lat double, lon double"), stations).collect()
    assert len(got) == len(places) + 1
    for r in got:
        if r["lat"] is None:
            assert (r["nearest_prec"], r["nearest_km"]) == (None, None)
            continue
        distances = {p: km(r["lat"], r["lon"], y, x) for p, y, x in usable}
        assert r["nearest_km"] == pytest.approx(min(distances.values()), abs=1e-6)
        assert distances[r["nearest_prec"]] == pytest.approx(r["nearest_km"], abs=1e-6)


@pytest.mark.parametrize("name", ["reverse_geocode_reports", "descent_bottom_income", "geocode_coverage", "division_total_distance"])
def test_shuffle_join_path_gives_the_same_rows(spark, sf001, name):
    from blotter.catalog import QUERIES

    broadcast_rows = sorted(map(tuple, QUERIES[name](spark, sf001).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        import contextlib
        import io

        df = QUERIES[name](spark, sf001)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
        shuffled = sorted(map(tuple, df.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert shuffled == broadcast_rows


def test_distance_funnel_with_a_repeated_precinct(spark, make_tables):
    stations = [
        {"x": -118.0, "y": 34.0, "fid": 1, "division": "A", "location": "x", "prec": 1},
        {"x": -118.1, "y": 34.1, "fid": 2, "division": "A2", "location": "y", "prec": 1},
    ]
    rows = [report(1, weapon_code=120), report(2, weapon_code=120, area=5), report(3, weapon_code=None)]
    data = make_tables(reports_hist=rows, police_stations=stations)
    funnel = {r["step"]: r["row_count"] for r in distance.distance_join_funnel(spark, data).collect()}
    assert funnel == {"reports": 3, "firearm": 2, "located": 2, "joined": 2, "stations": 2}


def _logged_steps(caplog, title, expected_steps, timeout=30.0):
    import re
    import time

    deadline = time.time() + timeout
    pattern = re.compile(rf"{title} step (\S+): (\d+) rows")
    while time.time() < deadline:
        steps = {m.group(1): int(m.group(2)) for r in caplog.records if (m := pattern.search(r.getMessage()))}
        if set(expected_steps) <= set(steps):
            return steps
        time.sleep(0.2)
    raise AssertionError(f"{title} steps not logged")


def test_jobs_report_their_funnels(spark, sf001, caplog):

    caplog.set_level(logging.INFO, logger="blotter")
    income.descent_top_income(spark, sf001).collect()
    want = {r["step"]: r["row_count"] for r in income.income_join_funnel(spark, sf001).collect()}
    assert _logged_steps(caplog, "income job", want) == want
    assert any("geocode keys:" in r.getMessage() for r in caplog.records)
    distance.division_avg_distance(spark, sf001).collect()
    want = {r["step"]: r["row_count"] for r in distance.distance_join_funnel(spark, sf001).collect()}
    assert _logged_steps(caplog, "distance job", want) == want


def test_nearest_station_ignores_stations_without_coordinates(spark, make_tables):
    stations = [
        {"x": -118.0, "y": 34.0, "fid": 1, "division": "A", "location": "x", "prec": 1},
        {"x": None, "y": None, "fid": 2, "division": "B", "location": "x", "prec": 2},
    ]
    data = make_tables(reports_hist=[report(1, area=2, lat=34.0, lon=-118.0)], police_stations=stations)
    assert [tuple(r) for r in distance.nearest_station_mismatch(spark, data).collect()] == [("B", 1, 1)]


def test_jobs_report_counts_when_nothing_matches(spark, make_tables, caplog):
    report = {"incident_id": 1, "reported_at": "01/02/2015 12:00:00 AM", "descent": "W", "area": 1, "weapon_code": 101, "lat": 34.0, "lon": -118.0}
    data = make_tables(reports_hist=[report])
    caplog.set_level(logging.INFO, logger="blotter")
    assert distance.division_avg_distance(spark, data).collect() == []
    assert income.descent_top_income(spark, data).collect() == []
    said = [r.getMessage() for r in caplog.records]
    for line in ("distance job step located: 1 rows", "distance job step joined: 0 rows", "income job step with_descent: 1 rows", "income job step joined: 0 rows"):
        assert line in said
