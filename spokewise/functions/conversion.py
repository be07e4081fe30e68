"""Strict parsing of strings into typed columns. Invalid values become null.

Spark's casts alone are too permissive for ingestion: they accept 'NaN' and '1f' as numbers and a
bare year as a timestamp. Each parser therefore validates the format first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.clock import from_posix
from spokewise.functions.columns import ColumnOrName, as_column

# Accepted formats, ignoring leading and trailing spaces.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_POSIX_SECONDS_PATTERN = r"[0-9]{1,10}"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, kind: str) -> Column:
    text = as_column(text)
    return F.when(_matches_pattern(text, pattern), text.try_cast(kind))


def to_number(text: ColumnOrName, kind: str = "double") -> Column:
    """Parse a decimal string as a finite value of type `kind` ('float' or 'double')."""
    text = as_column(text)
    value = text.try_cast(kind)
    return F.when(
        _matches_pattern(text, _NUMBER_PATTERN) & (F.abs(value) < math.inf), value
    )


def to_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse common boolean strings, ignoring case."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*_FALSE_VALUES), False).when(
        normalized.isin(*_TRUE_VALUES), True
    )


def parse_posix_timestamp(text: ColumnOrName) -> Column:
    """Parse POSIX seconds as a timestamp. The 10-digit limit rejects millisecond values."""
    return from_posix(_cast_if_matches(text, _POSIX_SECONDS_PATTERN, "bigint"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in `yyyy-MM-dd HH:mm:ss` format."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_as_type(
    text: ColumnOrName, kind: str, *, posix_times: bool = False
) -> Column:
    """Parse a string as any data type used in the staging schema."""
    match kind:
        case "string":
            return as_column(text)
        case "float" | "double":
            return to_number(text, kind)
        case "int":
            return to_int(text)
        case "boolean":
            return parse_boolean(text)
        case "timestamp_ntz":
            return parse_posix_timestamp(text) if posix_times else parse_timestamp(text)
    raise ValueError(f"no conversion from text to {kind}")
