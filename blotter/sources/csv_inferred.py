"""CSV of unknown layout: names from the header, types from all values.

Export files of one dataset may spell their headers differently (``AREA`` and
``AREA ``). A header that differs from the first file's would count as a value
and turn every column into text, so headers are set aside before types are inferred.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.csv_text import CSV_OPTIONS, column_name

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Types a column can get, narrowest first, each with the layout its values have; text is what remains.
INFERRED_TYPES = {
    "boolean": r"^(?i:true|false)$",
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": _NUMBER,
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$",
}


def table_column_names(header: Sequence[str]) -> list[str]:
    """Column names of a header: blanks and hyphens become underscores; missing and repeated names get their position."""
    names: list[str] = []
    for position, cell in enumerate(header, start=1):
        name = column_name(cell or "") or f"column_{position}"
        while name.lower() in {n.lower() for n in names}:
            name = f"{name}_{position}"
        names.append(name)
    return names


def _fitting_types(value: Column) -> Column:
    """A bit for every type that holds the value; NULL for an empty one."""
    fits = [
        F.when(value.rlike(layout) & value.try_cast(kind).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
        for i, (kind, layout) in enumerate(INFERRED_TYPES.items())
    ]
    return F.when(value != "", reduce(Column.bitwiseOR, fits))


def with_inferred_types(text: DataFrame) -> DataFrame:
    """A table of text columns with each column in the narrowest type that holds all its values.

    One pass over all rows keeps one number per column. A column without values stays text, and
    empty cells of the other types are NULL.
    """
    fitting = text.agg(*[F.bit_and(_fitting_types(F.col(f"`{c}`"))).alias(f"c{i}") for i, c in enumerate(text.columns)]).first()
    typed = []
    for c, bits in zip(text.columns, fitting):
        kind = next((kind for i, kind in enumerate(INFERRED_TYPES) if bits and bits >> i & 1), None)
        typed.append((F.col(f"`{c}`").try_cast(kind) if kind else F.col(f"`{c}`")).alias(c))
    return text.select(*typed)


def read_csv_inferred(spark: SparkSession, source: str) -> DataFrame:
    """CSV files with a header line (one file, a folder or a glob; columns in one order) as a typed table."""
    text = spark.read.options(**CSV_OPTIONS).option("header", True).csv(source)
    return with_inferred_types(text.toDF(*table_column_names(text.columns)))


def csv_lines_inferred(lines: DataFrame) -> DataFrame:
    """Lines of CSV files (file_name, line_no, line; line 1 is the header) as one typed table.

    Blank lines are no records; missing cells at the end are NULL and extra ones are dropped. Files whose
    headers name other columns are an error, since their cells would land in the wrong columns.
    """
    headers = [r["line"] for r in lines.where("line_no = 1").select("line").distinct().limit(1000).collect()]
    layouts = {tuple(table_column_names(next(csv.reader([header]), []))) for header in headers}
    if len(layouts) != 1:
        raise ValueError(f"expected one CSV layout, found {len(layouts)}: {sorted(layouts)[:2]}")
    names = layouts.pop()
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    records = lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
    cells = records.select(F.from_csv("line", schema, {**CSV_OPTIONS, "mode": "PERMISSIVE"}).alias("cells")).select("cells.*")
    return with_inferred_types(cells.toDF(*names))
