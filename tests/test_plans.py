"""Physical plans keep their scale properties: pruned scans, pushed filters, no Python or cartesian nodes."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from blotter.catalog import QUERIES


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def build(spark, name, data):
    return QUERIES[name](spark, data)


NATIVE_ONLY = [
    "busiest_months",
    "busiest_months_sql",
    "street_incidents_by_day_part",
    "descent_top_income",
    "descent_bottom_income",
    "descent_in_extreme_zips",
    "division_avg_distance",
    "division_total_distance",
    "nearest_station_mismatch",
    "reverse_geocode_reports",
    "geocode_coverage",
    "top_locations",
    "approx_top_locations",
    "report_key_audit",
    "repeated_report_rows",
]


@pytest.mark.parametrize("name", NATIVE_ONLY)
def test_no_python_or_cartesian_nodes(spark, sf001, name):
    plan = plan_text(build(spark, name, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_street_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = plan_text(build(spark, "street_incidents_by_day_part", sf001))
    assert plan.count("EqualTo(premise_code,101)") == 2
    for schema in _read_schemas(plan):
        assert schema in ("struct<time_occ:int,premise_code:int>", "struct<time_occ:string,premise_code:int>")


def test_distance_job_broadcasts_stations_and_prunes(spark, sf001):
    plan = plan_text(QUERIES["division_avg_distance"](spark, sf001, report=False))
    assert "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(weapon_code,100)" in plan
    for schema in _read_schemas(plan):
        assert "crime_desc" not in schema and "location" not in schema


@pytest.mark.parametrize("name", ["division_avg_distance", "descent_top_income"])
def test_reported_row_counts_cost_no_second_read(spark, sf001, name):
    plan = plan_text(build(spark, name, sf001))
    assert "Scan ExistingRDD" in plan
    assert "reports_hist" not in plan and "reports_current" not in plan


def test_income_job_aggregates_places_before_the_join(spark, sf001):
    plan = plan_text(build(spark, "descent_bottom_income", sf001))
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join_at:], "reports should be counted per place below the join"
    for schema in _read_schemas(plan):
        assert "crime_desc" not in schema


def test_rankings_limit_each_group_before_the_shuffle(spark, sf001):
    for name in ("busiest_months", "top_crimes_per_area", "quietest_months"):
        plan = plan_text(build(spark, name, sf001))
        assert "WindowGroupLimit" in plan, name
