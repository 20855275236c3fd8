"""Great-circle distance and coordinate predicates as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the haversine distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` and ``km = 2 R atan2(√a, √(1−a))``.
    ``a`` is capped at 1 so rounding error at antipodes cannot give NaN; a NULL
    coordinate gives NULL.
    """
    phi1, lam1, phi2, lam2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    a = F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def on_globe(lat: str, lon: str) -> list[Column]:
    """The three coordinates of a place on a globe of radius 1, where no edge or pole needs care."""
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def is_located(lat: Column, lon: Column) -> Column:
    """True when both coordinates are known: non-NULL and non-zero (0 marks an unknown place)."""
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def whole_metres(km: Column) -> Column:
    """A distance rounded to 3 decimals of a km, as whole metres (bigint) for exact sums."""
    return F.round(F.round(km, 3) * 1000).cast("bigint")


def km_from_metres(total_metres: Column) -> Column:
    """A sum of whole metres in km: the double nearest the exact 3-decimal total."""
    return total_metres / F.lit(1000.0)


def mean_km_from_metres(total_metres: str, count: str) -> Column:
    """Mean of ``count`` distances summing to ``total_metres`` (column names), in km rounded half up to 3 decimals.

    Computed in integer arithmetic, ``(2 sum + n) div 2n`` metres, so the result
    does not depend on the order in which partial sums were added.
    """
    return F.expr(f"(2 * {total_metres} + {count}) div (2 * {count})") / F.lit(1000.0)
