"""Recovered coordinates and the wide report table on made-up reports."""

from __future__ import annotations

import os
import uuid

from blotter.plans.enrich import enrich_reports, recover_coordinates


def at(i, location, lat, lon):
    return {"incident_id": i, "location": location, "lat": lat, "lon": lon}


def test_recovered_coordinates(spark, make_tables):
    data = make_tables(
        reports_hist=[
            at(1, "100  MAIN   ST", 34.2, -118.2), at(2, "100 MAIN ST", 34.1, -118.1), at(3, " 100 MAIN ST ", 34.1, -118.3),  # a tie of three
            at(4, "5 OAK AV", 34.5, -118.5), at(5, "5 OAK AV", 34.6, -118.6), at(6, "5 OAK AV", 34.6, -118.6),
            at(7, "5 oak av", 34.7, -118.7),
            at(8, None, 34.8, -118.8),
        ],
        reports_current=[
            at(10, "100 MAIN  ST", 0.0, 0.0), at(11, "5 OAK AV", 34.5, 0.0), at(11, "5 OAK AV", 34.5, 0.0),
            at(12, None, 0.0, 0.0), at(13, "9 ELM ST", None, -118.0),
        ],
    )
    got = sorted(map(tuple, recover_coordinates(spark, data).collect()), key=str)
    assert got == [
        (10, 34.1, -118.3, 1), (11, 34.6, -118.6, 2), (11, 34.6, -118.6, 2), (12, None, None, 0), (13, None, None, 0),
    ]


def test_every_report_is_enriched_once_whatever_repeats(spark, make_tables, scratch):
    here = {"lat": 34.1, "lon": -118.1}
    report = {"reported_at": "01/02/2015 12:00:00 AM", "time_occ": 1300, "descent": "B", "area": 1}
    data = make_tables(
        reports_hist=[{"incident_id": 1, **report, **here}, {"incident_id": 1, **report, **here}, {"incident_id": 2}],
        reports_current=[{"incident_id": 3, **report, "time_occ": "0005", "lat": 0.0, "lon": -118.1}],
        geo_points=[{"lat": "34.1", "lon": "-118.10", "zip_code": z} for z in ("90001", "90002", None, "90002")],
        zip_income=[{"zip_code": 90002, "median_income": "$50,000"}, {"zip_code": 90002, "median_income": "---"}],
        police_stations=[{"prec": 1, "division": "CENTRAL", "y": 34.1, "x": -118.1}] * 2,
    )
    target = os.path.join(scratch, uuid.uuid4().hex)
    columns = ["incident_id", "day_part", "descent_label", "zip_code", "income", "division", "distance_km"]
    got = sorted(map(tuple, enrich_reports(spark, data, target).select(*columns).collect()), key=str)
    found = (1, "afternoon (12:00-16:59)", "Black", 90002, 50000, "CENTRAL", 0.0)
    assert got == [
        found, found,
        (2, "unknown", "Missing Descent", None, None, None, None),
        (3, "midnight (21:00-04:59)", "Black", None, None, "CENTRAL", None),
    ]
    assert spark.read.parquet(target).count() == 4
