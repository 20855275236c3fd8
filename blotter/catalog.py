"""Named catalog of the batch queries, used by the command line and by checks.

Each query is ``query(spark, data) -> DataFrame``; ``data`` is a folder of
``<table>.parquet`` files or a mapping from table name to path. Queries whose
result can be stated exactly also have a DuckDB SQL statement over views named
after the tables, kept in ``blotter/plans/sql/<query>.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import approx, day_part, distance, enrich, exports, forecasts, geocodes, hot_spots, income, months, quality, reports, station_sites, victims, yearbook
from blotter.streaming import ingest, late_data, summaries

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "busiest_months": months.busiest_months,
    "busiest_months_sql": months.busiest_months_sql,
    "busiest_months_by_occurrence": months.busiest_months_by_occurrence,
    "busiest_months_per_area": months.busiest_months_per_area,
    "quietest_months": months.quietest_months,
    "monthly_report_counts": months.monthly_report_counts,
    "yearly_area_counts": months.yearly_area_counts,
    "daily_report_counts": months.daily_report_counts,
    "premise_share_by_year": months.premise_share_by_year,
    "descent_by_year": months.descent_by_year,
    "top_crimes_per_area": months.top_crimes_per_area,
    "top_locations": months.top_locations,
    "report_delay_stats": months.report_delay_stats,
    "area_year_over_year": months.area_year_over_year,
    "street_incidents_by_day_part": day_part.street_incidents_by_day_part,
    "report_day_part": day_part.report_day_part,
    "street_day_part_by_year": day_part.street_day_part_by_year,
    "street_day_part_by_area": day_part.street_day_part_by_area,
    "crime_share_by_part_of_day": day_part.crime_share_by_part_of_day,
    "descent_top_income": income.descent_top_income,
    "descent_bottom_income": income.descent_bottom_income,
    "descent_in_extreme_zips": income.descent_in_extreme_zips,
    "victims_per_zip": income.victims_per_zip,
    "reverse_geocode_reports": income.reverse_geocode_reports,
    "geocode_coverage": income.geocode_coverage,
    "income_join_funnel": income.income_join_funnel,
    "clean_income": geocodes.clean_income,
    "clean_geocodes": geocodes.clean_geocodes,
    "dedupe_geocodes": geocodes.dedupe_geocodes,
    "geocode_key_audit": geocodes.geocode_key_audit,
    "geocode_conflicts": geocodes.geocode_conflicts,
    "zip_income_rank": geocodes.zip_income_rank,
    "division_avg_distance": distance.division_avg_distance,
    "division_total_distance": distance.division_total_distance,
    "incident_station_distance": distance.incident_station_distance,
    "firearm_reports_by_division_year": distance.firearm_reports_by_division_year,
    "station_distance_bands": distance.station_distance_bands,
    "approx_station_distance_quantiles": distance.approx_station_distance_quantiles,
    "nearest_station_mismatch": distance.nearest_station_mismatch,
    "nearest_station_per_report": distance.nearest_station_per_report,
    "area_station_audit": distance.area_station_audit,
    "distance_join_funnel": distance.distance_join_funnel,
    "repeated_report_rows": quality.repeated_report_rows,
    "report_key_audit": quality.report_key_audit,
    "republished_reports": quality.republished_reports,
    "null_profile_reports": quality.null_profile_reports,
    "invalid_value_counts": quality.invalid_value_counts,
    "area_name_drift": quality.area_name_drift,
    "clean_reports": reports.clean_reports,
    "decode_descent": reports.decode_descent,
    "upsert_current_reports": reports.upsert_current_reports,
    "merge_report_files": reports.merge_report_files,
    "csv_to_parquet": exports.csv_to_parquet,
    "validate_report_csv": exports.validate_report_csv,
    "infer_report_csv_schema": exports.infer_report_csv_schema,
    "approx_distinct_locations_per_area": approx.approx_distinct_locations_per_area,
    "approx_top_locations": approx.approx_top_locations,
    "near_repeat_crimes": hot_spots.near_repeat_crimes,
    "crime_hot_cells": hot_spots.crime_hot_cells,
    "propose_station_sites": station_sites.propose_station_sites,
    "recover_coordinates": enrich.recover_coordinates,
    "enrich_reports": enrich.enrich_reports,
    "load_csv_inferred": exports.load_csv_inferred,
    "crime_yearbook": yearbook.crime_yearbook,
    "forecast_area_reports": forecasts.forecast_area_reports,
    "project_late_reports": forecasts.project_late_reports,
    "nearest_zip_per_report": geocodes.nearest_zip_per_report,
    "weapon_share_by_division": distance.weapon_share_by_division,
    "status_changes_by_area": quality.status_changes_by_area,
    "victim_age_bands": victims.victim_age_bands,
    "mo_codes_per_crime": victims.mo_codes_per_crime,
    "stream_ingest_reports": ingest.stream_ingest_reports,
    "stream_busiest_months": summaries.stream_busiest_months,
    "stream_day_part_counts": summaries.stream_day_part_counts,
    "stream_division_distance": summaries.stream_division_distance,
    "stream_monthly_counts_late_cutoff": late_data.stream_monthly_counts_late_cutoff,
}


def check_sql(name: str) -> str | None:
    """DuckDB SQL stating the exact result of query ``name``, or None if it has none."""
    path = resources.files("blotter.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def checked_queries() -> list[str]:
    """Names of the queries that have DuckDB SQL."""
    return [name for name in QUERIES if check_sql(name) is not None]
