"""Strict parsing of raw strings into typed values.

Spark's casts are lenient (``2025`` is a valid date and ``y`` a valid boolean), so a string must
match its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import find_in_set, lit, when

from loanlens.schema import Field

# Missing-value markers that spreadsheet and DataFrame tools write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def padded_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to the whole string, allowing leading and trailing spaces."""
    return rf"\A *+(?:{pattern}) *+\z"


TYPE_PATTERNS = {
    "uuid": r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z",
    "int": padded_pattern(r"[+-]?[0-9]++"),
    "decimal": padded_pattern(r"[+-]?[0-9]++(?:\.[0-9]++)?"),
    "double": padded_pattern(
        r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    ),
    "date": padded_pattern(r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "boolean": padded_pattern(r"(?i:true|false)"),
}


def null_if_missing(value: Column) -> Column:
    """Replace a CSV value with null if it is one of ``MISSING_TOKENS``."""
    return when(find_in_set(value, lit(",".join(MISSING_TOKENS))) == 0, value)


def matches_type_pattern(text: Column, type_name: str) -> Column:
    """Check whether a string matches the type's format, without checking its range."""
    return text.rlike(TYPE_PATTERNS[type_name])


def cast_as(value: Column, field: Field) -> Column:
    """Cast to the field's type using Spark's rules; null on failure. Ties round away from zero."""
    return value.try_cast(field.data_type.simpleString())


def parse_as(text: Column, field: Field) -> Column:
    """Parse a string as the field's type, returning null if it is malformed or out of range."""
    if field.kind in ("int", "decimal", "date", "boolean"):
        return when(matches_type_pattern(text, field.kind), cast_as(text, field))
    return cast_as(text, field)
