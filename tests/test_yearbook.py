"""The yearbook and the nearest ZIP on small made-up reports."""

from __future__ import annotations

from blotter.plans.geocodes import nearest_zip_per_report
from blotter.plans.yearbook import crime_yearbook


def report(i, year=2015, area=1, part=1, status="IC", **more):
    return {"incident_id": i, "reported_at": f"01/15/{year} 12:00:00 AM", "area": area, "part": part, "status": status, **more}


def test_yearbook_counts_newest_versions_and_subtotals(spark, make_tables):
    hist = [
        report(1, status="AA"),  # replaced by a version without arrest
        report(2, status="JA"), report(2, area=3), report(2, area=3),  # rows differ: smallest area, any arrest
        report(3, status="aa", part=None), report(4, reported_at="1/15/2015 12:00:00 AM"),
    ]
    current = [report(1, part=2), report(5, 2016, area=None, status="AA")]
    data = make_tables(reports_hist=hist, reports_current=current)
    rows = crime_yearbook(spark, data).collect()
    got = {(r["year"], r["area"], r["part"]): (r["incidents"], r["arrests"], r["arrest_share"]) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        (2015, "1", "1"): (1, 1, 1.0), (2015, "1", "2"): (1, 0, 0.0), (2015, "1", "unknown"): (1, 0, 0.0),
        (2015, "1", "all"): (3, 1, 1 / 3), (2015, "all", "all"): (3, 1, 1 / 3),
        (2015, "all", "1"): (1, 1, 1.0), (2015, "all", "2"): (1, 0, 0.0), (2015, "all", "unknown"): (1, 0, 0.0),
        (2016, "unknown", "1"): (1, 1, 1.0), (2016, "unknown", "all"): (1, 1, 1.0), (2016, "all", "1"): (1, 1, 1.0), (2016, "all", "all"): (1, 1, 1.0),
    }


def test_yearbook_is_a_csv_table_with_a_header(spark, make_tables, scratch):
    target = f"{scratch}/yearbook"
    crime_yearbook(spark, make_tables(reports_hist=[report(1)]), target)
    raw = spark.read.option("header", True).csv(target)
    assert raw.columns == ["year", "area", "part", "incidents", "arrests", "arrest_share"]
    assert raw.where("area = 'all' AND part = 'all'").collect() == [("2015", "all", "all", "1", "0", "0.0")]
    assert crime_yearbook(spark, make_tables()).collect() == []


def test_nearest_zip_ties_bad_points_and_far_reports(spark, make_tables):
    points = [
        {"lat": "34.0500", "lon": "-118.25", "zip_code": "90012"}, {"lat": "34.05", "lon": "-118.25", "zip_code": "90013"},
        {"lat": "34.2", "lon": "-118.4", "zip_code": "91331"}, {"lat": "40", "lon": "-100", "zip_code": "00000"},
        {"lat": "40", "lon": "-100", "zip_code": "90017-1234"}, {"lat": "x", "lon": "-100", "zip_code": "90001"}, {"lat": "40", "lon": "-100"},
    ]
    reports = [report(1, lat=34.05, lon=-118.25), report(2, lat=34.19, lon=-118.4), report(2, lat=34.19, lon=-118.4)]
    reports += [report(3, lat=-33.9, lon=151.2), report(4, lat=0.0, lon=-118.0), report(5)]
    got = nearest_zip_per_report(spark, make_tables(reports_hist=reports, geo_points=points)).collect()
    near = sorted((r["incident_id"], r["zip_code"], r["distance_km"]) for r in got if r["incident_id"] != 3)
    assert near == [(1, 90013, 0.0), (2, 91331, 1.112), (2, 91331, 1.112)]
    assert [r["distance_km"] > 12_000 for r in got if r["incident_id"] == 3] == [True]
    alone = nearest_zip_per_report(spark, make_tables(reports_hist=reports[:1])).collect()
    assert alone == [(1, None, None)]
