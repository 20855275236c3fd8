"""Forecasts and projections on made-up reports, against their definitions written as plain loops."""

from __future__ import annotations

import random
from collections import Counter
from math import isclose

from blotter.plans.forecasts import forecast_area_reports, project_late_reports


def date(month: int) -> str:
    return f"{month % 12 + 1:02d}/15/{month // 12} 12:00:00 AM"


def report(i, reported, occurred=None, area=1):
    return {"incident_id": i, "reported_at": date(reported), "occurred_at": date(reported if occurred is None else occurred), "area": area}


def forecasts(spark, data):
    return {(r["area"], r["year"] * 12 + r["month"] - 1): (r["reports"], r["expected"]) for r in forecast_area_reports(spark, data).collect()}


FIRST = 2010 * 12


def seasonal_reports(months: int) -> list[dict]:
    """Made-up reports of two areas: four times as many in summer, with some noise."""
    draw = random.Random(7)
    rows = []
    for month in range(months):
        for area in (1, 2):
            number = (40 if month % 12 in (5, 6, 7) else 10) + draw.randint(0, 3)
            rows += [report(len(rows) + i, FIRST + month, area=area) for i in range(number)]
    return rows


def test_forecast_covers_every_month_and_area(spark, make_tables):
    rows = [report(1, FIRST), report(2, FIRST + 13), report(3, FIRST + 13), report(4, FIRST + 14, area=2)]
    rows += [report(5, FIRST + 90, area=None), {**report(6, FIRST + 90), "reported_at": "1/15/2015 12:00:00 AM"}]
    got = forecasts(spark, make_tables(reports_hist=rows[:2], reports_current=rows[2:]))
    reports = {key: n for key, (n, _) in got.items()}
    assert reports == {
        (1, FIRST + 12): 0, (1, FIRST + 13): 2, (1, FIRST + 14): 0, (1, FIRST + 15): None,
        (2, FIRST + 12): 0, (2, FIRST + 13): 0, (2, FIRST + 14): 1, (2, FIRST + 15): None,
    }
    assert all(expected is not None and expected >= 0 for _, expected in got.values())
    assert isclose(got[1, FIRST + 12][1], 1 / 12)


def test_forecast_learns_seasons_and_ignores_later_months(spark, make_tables):
    rows = seasonal_reports(60)
    got = forecasts(spark, make_tables(reports_hist=rows))
    late = [(n, e) for (_, at), (n, e) in got.items() if n is not None and at >= FIRST + 36]
    assert sum((n - e) ** 2 for n, e in late) / len(late) < 20  # a plain yearly mean is off by over 150
    earlier = forecasts(spark, make_tables(reports_hist=[r for r in rows if r["incident_id"] < len(seasonal_reports(40))]))
    assert max(at for _, at in earlier) == FIRST + 40
    assert all(isclose(expected, got[key][1]) for key, (_, expected) in earlier.items())


def test_forecast_needs_a_year(spark, make_tables):
    assert forecasts(spark, make_tables()) == {}
    assert forecasts(spark, make_tables(reports_hist=[report(1, FIRST), report(2, FIRST + 10)])) == {}
    assert forecasts(spark, make_tables(reports_hist=[report(1, FIRST), report(2, FIRST + 11)])) == {(1, FIRST + 12): (None, 2 / 12)}


def projected(pairs: list[tuple[int, int]]) -> dict[int, tuple[int, float]]:
    """The definition: growth per lag from full tables of reports by month and lag."""
    pairs = [(o, r) for o, r in pairs if r >= o]
    first, last = min(r for _, r in pairs), max(r for _, r in pairs)
    number = Counter((o, r - o) for o, r in pairs if o >= first)
    upto = lambda o, lag: sum(number[o, k] for k in range(lag + 1))
    growth = {}
    for lag in range(1, last - first + 1):
        months = range(first, last - lag + 1)
        before = sum(upto(o, lag - 1) for o in months)
        growth[lag] = sum(upto(o, lag) for o in months) / before if before else 1.0
    out = {}
    for o in {o for o, _ in number}:
        reports = expected = upto(o, last - first)
        for lag in range(last - o + 1, last - first + 1):
            expected *= growth[lag]
        out[o] = (reports, expected)
    return out


def test_projection_equals_its_definition(spark, make_tables):
    draw = random.Random(5)
    for months, number in ((20, 400), (30, 40), (1, 3)):
        pairs = []
        for _ in range(number):
            occurred = FIRST + draw.randrange(-3, months)
            pairs.append((occurred, occurred + draw.choice([-1, 0, 0, 0, 0, 1, 1, 2, 5, 11])))
        pairs = [(o, r) for o, r in pairs if FIRST <= r < FIRST + months] + [(FIRST, FIRST)]
        rows = [report(i, r, o) for i, (o, r) in enumerate(pairs)]
        got = project_late_reports(spark, make_tables(reports_hist=rows[::2], reports_current=rows[1::2])).collect()
        want = projected(pairs)
        assert {r["year"] * 12 + r["month"] - 1 for r in got} == want.keys() and len(got) == len(want)
        for r in got:
            reports, expected = want[r["year"] * 12 + r["month"] - 1]
            assert r["reports"] == reports and isclose(r["expected"], expected) and r["expected"] >= reports
    assert project_late_reports(spark, make_tables()).collect() == []
