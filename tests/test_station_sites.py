"""Proposed station sites on made-up reports."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.plans.station_sites import propose_station_sites
from blotter.sources.tables import read_reports, read_table


def km(a, b):
    a, b = np.radians(np.asarray(a, float))[:, None], np.radians(np.asarray(b, float))[None]
    h = np.sin((a[..., 0] - b[..., 0]) / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((a[..., 1] - b[..., 1]) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(h))


def check(places, stations, sites):
    """The sites are as many as the stations, in the middle of their reports, and no worse."""
    assert len(sites) == min(len(stations), len({tuple(p) for p in places}))
    away = km(places, [s[:2] for s in sites])
    nearest = away.argmin(axis=1)
    assert sum(s[2] for s in sites) == len(places)
    for i, site in enumerate(sites):
        own = places[nearest == i]
        assert len(own) == pytest.approx(site[2], rel=0.01)
        assert km([own.mean(axis=0)], [site[:2]])[0, 0] < 0.1
    assert (away.min(axis=1) ** 2).sum() <= (km(places, stations).min(axis=1) ** 2).sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sites_serve_reports_better_than_todays_stations(spark, test_data_root, folder):
    data = os.path.join(test_data_root, folder)
    located = read_reports(spark, data).where(is_located(F.col("lat"), F.col("lon"))).select("lat", "lon")
    stations = read_table(spark, data, "police_stations").select("y", "x")
    check(np.array(located.collect()), np.array(stations.collect()), [tuple(r) for r in propose_station_sites(spark, data).collect()])


def tables(make_tables, places, stations):
    return make_tables(
        reports_hist=[{"incident_id": i, "lat": lat, "lon": lon} for i, (lat, lon) in enumerate(places)],
        police_stations=[{"fid": i, "prec": i, "y": lat, "x": lon} for i, (lat, lon) in enumerate(stations)],
    )


def test_idle_and_coinciding_stations_move_to_the_reports(spark, make_tables):
    places = [(34.0, -118.0)] * 5 + [(34.1, -118.0)] * 3 + [(34.2, -118.3), (34.3, -118.1)]
    stations = [(34.0, -118.0), (34.0, -118.0), (50.0, 10.0)]  # two on one spot, one far away
    check(np.array(places), np.array(stations), [tuple(r) for r in propose_station_sites(spark, tables(make_tables, places, stations)).collect()])


def test_fewer_places_than_stations(spark, make_tables):
    places = [(34.0, -118.0), (34.0, -118.0), (34.1, -118.0)]
    sites = propose_station_sites(spark, tables(make_tables, places, [(34.5, -118.0 - i / 10) for i in range(5)])).collect()
    assert sorted(map(tuple, sites)) == [(34.0, -118.0, 2), (34.1, -118.0, 1)]
    assert propose_station_sites(spark, make_tables()).collect() == []
    assert propose_station_sites(spark, tables(make_tables, [], [(34.0, -118.0)])).collect() == []
