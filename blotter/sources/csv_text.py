"""CSV text of report exports: field counting, field parsing and typing.

Export lines are parsed with Spark's own CSV parser (``from_csv``), so quoting
follows the usual rules: fields holding commas or quotes are quoted and inner
quotes are doubled. Counting the fields of a line uses the same rule: a comma
separates fields only outside double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for reading and writing report CSV: '"' quotes fields and is doubled
# inside them, and no blanks are trimmed from cells.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for reading report CSV back: an unquoted empty field is NULL and a quoted
# empty field ("") is the empty string. The NUL character never occurs in report text.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}

# Header names of the report export files, in file order.
EXPORT_HEADER = [
    "DR_NO",
    "Date Rptd",
    "DATE OCC",
    "TIME OCC",
    "AREA",
    "AREA NAME",
    "Rpt Dist No",
    "Part 1-2",
    "Crm Cd",
    "Crm Cd Desc",
    "Mocodes",
    "Vict Age",
    "Vict Sex",
    "Vict Descent",
    "Premis Cd",
    "Premis Desc",
    "Weapon Used Cd",
    "Weapon Desc",
    "Status",
    "Status Desc",
    "Crm Cd 1",
    "Crm Cd 2",
    "Crm Cd 3",
    "Crm Cd 4",
    "LOCATION",
    "Cross Street",
    "LAT",
    "LON",
]
FIELD_COUNT = len(EXPORT_HEADER)


def column_name(header_name: str) -> str:
    """Table column name of a header name: trimmed, inner blanks and hyphens made underscores."""
    return header_name.strip().replace(" ", "_").replace("-", "_")


EXPORT_COLUMNS = [column_name(h) for h in EXPORT_HEADER]

# Declared types of the typed export table; every other column is text.
EXPORT_TYPES: dict[str, T.DataType] = {
    "DR_NO": T.LongType(),
    "TIME_OCC": T.IntegerType(),
    "AREA": T.IntegerType(),
    "Rpt_Dist_No": T.IntegerType(),
    "Part_1_2": T.IntegerType(),
    "Crm_Cd": T.IntegerType(),
    "Vict_Age": T.IntegerType(),
    "Premis_Cd": T.IntegerType(),
    "Weapon_Used_Cd": T.IntegerType(),
    "Crm_Cd_1": T.IntegerType(),
    "Crm_Cd_2": T.IntegerType(),
    "Crm_Cd_3": T.IntegerType(),
    "Crm_Cd_4": T.IntegerType(),
    "LAT": T.DoubleType(),
    "LON": T.DoubleType(),
}

# Line status values of the export validation.
BLANK, TOO_FEW, TOO_MANY, OK = "blank", "too_few_fields", "too_many_fields", "ok"

_RAW_SCHEMA = T.StructType([T.StructField(f"f{i}", T.StringType(), True) for i in range(FIELD_COUNT)])


def normalized_header_name(name: Column) -> Column:
    """Column expression version of :func:`column_name`."""
    return F.translate(F.trim(name), " -", "__")


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: one more than its commas outside double quotes.

    Removing every quoted stretch (``"..."``, and an unclosed one up to the end)
    leaves exactly the commas that separate fields; doubled quotes inside a quoted
    field close and reopen a stretch, so they change nothing.
    """
    unquoted = F.regexp_replace(line, r'"[^"]*("|$)', "")
    return F.length(unquoted) - F.length(F.translate(unquoted, ",", "")) + 1


def line_status(line: Column) -> Column:
    """'blank', 'too_few_fields', 'too_many_fields' or 'ok' for one record line."""
    n = field_count(line)
    return (
        F.when(F.trim(line) == "", F.lit(BLANK))
        .when(n < FIELD_COUNT, F.lit(TOO_FEW))
        .when(n > FIELD_COUNT, F.lit(TOO_MANY))
        .otherwise(F.lit(OK))
    )


def parse_fields(line: Column) -> Column:
    """The first 28 fields of a CSV line as a struct of text fields ``f0``..``f27``.

    Missing trailing fields and empty fields are NULL, fields beyond 28 are
    ignored, quoted fields lose their outer quotes and doubled quotes become one.
    """
    return F.from_csv(line, _RAW_SCHEMA.simpleString(), {**CSV_OPTIONS, "mode": "PERMISSIVE"})


def typed_export_columns(fields: Column) -> list[Column]:
    """Typed, named columns of a parsed export record; bad numbers become NULL (``0005`` is 5)."""
    out = []
    for i, name in enumerate(EXPORT_COLUMNS):
        raw = fields[f"f{i}"]
        dtype = EXPORT_TYPES.get(name)
        out.append((raw.try_cast(dtype) if dtype is not None else raw).alias(name))
    return out


def export_records(lines: DataFrame) -> DataFrame:
    """Non-header, non-blank lines of export files with their parsed fields in ``fields``."""
    records = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    return records.withColumn("fields", parse_fields(F.col("line")))
