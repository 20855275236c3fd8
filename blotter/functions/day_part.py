"""Parts of the day from an ``HHMM`` occurrence time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-part bands: label with inclusive HHMM bounds. Times of 2100 or more or 459 or
# less (negatives and values above 2359 included) are midnight; NULL and the gaps
# 460-499, 1160-1199, 1660-1699, 2060-2099 are unknown.
MORNING = "morning (05:00-11:59)"
AFTERNOON = "afternoon (12:00-16:59)"
NIGHT = "night (17:00-20:59)"
MIDNIGHT = "midnight (21:00-04:59)"
UNKNOWN = "unknown"
DAY_PART_BANDS = [(MORNING, 500, 1159), (AFTERNOON, 1200, 1659), (NIGHT, 1700, 2059)]
MIDNIGHT_FROM, MIDNIGHT_UNTIL = 2100, 459


def day_part(hhmm: Column) -> Column:
    """Label of the band holding ``hhmm``; a native CASE expression, codegen-friendly."""
    label, lo, hi = DAY_PART_BANDS[0]
    expr = F.when(hhmm.between(lo, hi), label)
    for label, lo, hi in DAY_PART_BANDS[1:]:
        expr = expr.when(hhmm.between(lo, hi), label)
    expr = expr.when((hhmm >= MIDNIGHT_FROM) | (hhmm <= MIDNIGHT_UNTIL), MIDNIGHT)
    return expr.otherwise(UNKNOWN)
