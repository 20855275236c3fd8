"""Column expressions used by the queries; all are native Spark expressions."""

from blotter.functions.dates import REPORT_TIME_FORMAT, month_of, parse_report_time, year_of
from blotter.functions.day_part import day_part
from blotter.functions.descent import DESCENT_LABELS, MISSING_DESCENT, descent_label
from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, is_located
from blotter.functions.text import normalize_address, parse_coordinate, parse_income, parse_zip

__all__ = [
    "DESCENT_LABELS",
    "EARTH_RADIUS_KM",
    "MISSING_DESCENT",
    "REPORT_TIME_FORMAT",
    "day_part",
    "descent_label",
    "haversine_km",
    "is_located",
    "month_of",
    "normalize_address",
    "parse_coordinate",
    "parse_income",
    "parse_report_time",
    "parse_zip",
    "year_of",
]
