"""Report date parsing.

Report dates are text such as ``01/08/2010 12:00:00 AM``. Only the exact pattern
with two-digit month and day parses; anything else (``4/2/2015 ...``, ISO text,
empty strings, NULL) becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of report and occurrence dates in the report files.
REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_report_time(col: Column) -> Column:
    """Report text as a ``timestamp_ntz``, NULL when it does not match the layout.

    ``try_to_timestamp`` validates without raising; the zone-free parse then gives
    the wall-clock value independent of the session time zone.
    """
    fmt = F.lit(REPORT_TIME_FORMAT)
    return F.when(F.try_to_timestamp(col, fmt).isNotNull(), F.to_timestamp_ntz(col, fmt))


def parse_report_calendar(col: Column) -> Column:
    """Report text as a timestamp for calendar fields (year, month, day); NULL when malformed.

    One parse in the session time zone. Its year, month and day equal those of
    the written wall-clock time in any zone, because a zone gap only moves a
    clock time forward within the same day; use :func:`parse_report_time` when
    the time of day itself is kept.
    """
    return F.try_to_timestamp(col, F.lit(REPORT_TIME_FORMAT))


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")
