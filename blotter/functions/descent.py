"""Victim descent codes and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent code -> label, matched on the exact stored text (case and blanks matter).
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
# Label of every other code, NULL included.
MISSING_DESCENT = "Missing Descent"


def descent_label(code: Column) -> Column:
    """Full label of a descent code via a literal map lookup; unlisted codes give 'Missing Descent'."""
    lookup = F.create_map(*[F.lit(x) for kv in DESCENT_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), F.lit(MISSING_DESCENT))


def is_listed_descent(code: Column) -> Column:
    return code.isin(list(DESCENT_LABELS))
