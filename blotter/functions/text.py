"""Parsing of money, ZIP, coordinate and address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_income(text: Column) -> Column:
    """Money text such as ``$65,780`` as whole dollars.

    Every ``$`` and comma is removed and outer blanks trimmed; a decimal number
    keeps its integer part (``61580.50`` gives 61580); anything else is NULL.
    """
    rest = F.trim(F.translate(text, "$,", ""))
    whole = F.regexp_extract(rest, r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    return whole.try_cast(T.IntegerType())


def parse_zip(text: Column) -> Column:
    """ZIP text as an int when it is only digits (``00000`` gives 0); ZIP+4 and NULL give NULL."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast(T.IntegerType()))


def parse_coordinate(text: Column) -> Column:
    """Coordinate text read as a number (``34.0500`` equals 34.05); anything but a decimal number gives NULL."""
    number = text.rlike(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
    return F.when(number, text.try_cast(T.DoubleType()))


def normalize_address(text: Column) -> Column:
    """Street address with outer blanks removed and every run of blanks made one."""
    return F.regexp_replace(F.trim(text), " {2,}", " ")


def coordinate_key(lat: Column, lon: Column) -> Column:
    """Text key ``lat,lon`` with both parts at 4 fixed decimals; NULL when either part is NULL.

    Fixed decimals make ``34.1`` and ``34.10`` the same key in every engine.
    """
    return F.concat(
        lat.cast("decimal(9,4)").cast("string"), F.lit(","), lon.cast("decimal(9,4)").cast("string")
    )
