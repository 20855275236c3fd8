"""Near repeats and hot cells on made-up crimes, against plain loops."""

from __future__ import annotations

import random
from collections import Counter
from math import asin, cos, radians, sin, sqrt

from pyspark.sql import functions as F

from blotter.plans.hot_spots import crime_hot_cells, flag_near_repeats, near_repeat_crimes


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(radians, p) for p in (a, b))
    return 2 * 6371.0 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2))


def crime(i, day, lat=34.0, lon=-118.0, code=510):
    return {"incident_id": i, "occurred_at": f"01/{day:02d}/2015 12:00:00 AM", "crime_code": code, "lat": lat, "lon": lon}


def counts(spark, data):
    return {r["crime_code"]: (r["reports"], r["near_repeats"]) for r in near_repeat_crimes(spark, data).collect()}


def test_same_day_copies_and_gaps(spark, make_tables):
    rows = [
        crime(1, 1), crime(1, 1), crime(2, 1),  # one day: no repeats of each other
        crime(3, 15), crime(4, 15),  # 14 days later: both
        crime(5, 30),  # 15 days later: none
        crime(6, 31, code=440),  # another crime
        crime(7, 31, lat=0.0), {**crime(8, 31), "occurred_at": "1/31/2015 12:00:00 AM"},  # no place, no readable date
        crime(9, 31, code=None), crime(10, 30, code=None),
    ]
    assert counts(spark, make_tables(reports_hist=rows)) == {510: (6, 2), 440: (1, 0), None: (2, 0)}


def test_equals_all_pairs_for_places_around_the_limit(spark, make_tables):
    draw = random.Random(3)
    places = [(round(34 + draw.uniform(0, 0.012), 4), round(-118 - draw.uniform(0, 0.012), 4)) for _ in range(60)]
    rows = [crime(i, draw.randint(1, 31), *draw.choice(places), draw.choice([510, 440, 330])) for i in range(400)]
    day = lambda r: int(r["occurred_at"][3:5])
    want = {}
    for code in (510, 440, 330):
        same = [r for r in rows if r["crime_code"] == code]
        near = [
            r for r in same
            if any(1 <= day(r) - day(e) <= 14 and round(km((r["lat"], r["lon"]), (e["lat"], e["lon"])), 3) <= 0.2 for e in same)
        ]
        want[code] = (len(same), len(near))
    assert counts(spark, make_tables(reports_hist=rows)) == want
    assert any(0 < near < n for n, near in want.values())


def test_near_the_poles_and_across_the_date_line(spark, make_tables):
    rows = [crime(1, 1, 10.0, 179.9999), crime(2, 2, 10.0, -179.9999), crime(3, 1, 89.9999, 10.0, 440), crime(4, 2, 89.9999, -170.0, 440)]
    assert counts(spark, make_tables(reports_hist=rows)) == {510: (2, 1), 440: (2, 1)}


def test_busy_place_needs_no_pairs(spark):
    # One cell with 20,000 crimes on 200 days: all but the first day's repeat, and only those are looked up.
    busy = spark.range(20_000).select(
        F.lit(510).alias("crime_code"), (F.col("id") % 200).cast("int").alias("day"),
        (34 + F.col("id") * 1e-8).alias("lat"), F.lit(-118.0).alias("lon"),
    )
    assert flag_near_repeats(busy).groupBy("repeat").count().orderBy("repeat").collect() == [(False, 100), (True, 19_900)]


def test_long_times_equal_all_pairs_and_crimes_are_computed_once(spark):
    draw = random.Random(5)
    rows = {(draw.choice([510, None]), draw.randint(-70, 70), round(34 + draw.uniform(0, 0.02), 4), round(-118 - draw.uniform(0, 0.02), 4)) for _ in range(700)}
    crimes = spark.createDataFrame(sorted(rows, key=str), "crime_code int, day int, lat double, lon double").repartition(3)
    flagged = flag_near_repeats(crimes)
    near = lambda r, e: e[0] == r[0] == 510 and 1 <= r[1] - e[1] <= 14 and round(km(r[2:], e[2:]), 3) <= 0.2
    want = {r: any(near(r, e) for e in rows) for r in rows}
    assert {tuple(r)[:4]: r["repeat"] for r in flagged.collect()} == want
    assert 20 < sum(want.values()) < 300
    assert "Repartition" not in flagged._jdf.queryExecution().optimizedPlan().toString()


def test_hot_cells_equal_a_plain_version(spark, make_tables):
    draw = random.Random(4)
    rows = [crime(i, 1, round(34.27 + draw.randint(0, 6) / 100, 4), round(-118.345 + draw.randint(0, 4) / 100, 4)) for i in range(300)]
    cells = Counter((round(r["lat"] * 10_000) // 100, round(r["lon"] * 10_000) // 100) for r in rows)
    n, mean = len(cells), sum(cells.values()) / len(cells)
    s = sqrt(sum(c * c for c in cells.values()) / n - mean * mean)
    got = {(r["cell_lat"], r["cell_lon"]): (r["reports"], r["z_score"]) for r in crime_hot_cells(spark, make_tables(reports_hist=rows)).collect()}
    assert got.keys() == cells.keys() and (3429, -11835) in cells
    for (lat, lon), (reports, z) in got.items():
        around = [c for (a, b), c in cells.items() if abs(a - lat) <= 1 and abs(b - lon) <= 1]
        w = len(around)
        assert reports == cells[lat, lon]
        assert abs(z - (sum(around) - mean * w) / (s * sqrt((n * w - w * w) / (n - 1)))) < 1e-9


def test_hot_cells_without_a_score(spark, make_tables):
    one = crime_hot_cells(spark, make_tables(reports_hist=[crime(1, 1, 34.29, -118.345)])).collect()
    assert one == [(3429, -11835, 1, None)]
    even = make_tables(reports_hist=[crime(i, 1, 34 + i / 10) for i in range(5)])
    assert {(r["reports"], r["z_score"]) for r in crime_hot_cells(spark, even).collect()} == {(1, None)}
    neighbours = make_tables(reports_hist=[crime(1, 1, 34.0), crime(2, 1, 34.01), crime(3, 1, 34.01)])
    assert {r["z_score"] for r in crime_hot_cells(spark, neighbours).collect()} == {None}
    assert crime_hot_cells(spark, make_tables()).collect() == []
