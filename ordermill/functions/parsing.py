"""Strict parsers for numbers and dates in the source feed. All return null for invalid input.

Spark's casts alone are too lenient: they accept ``1d`` and ``0x1p3`` as numbers and ``2024`` as a
date. Input is therefore validated with a regex, and the cast only does the conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType

from ordermill.functions.text import is_missing

_INTEGER = r"^ *[+-]?\d+ *\z"
_NUMBER = r"(?i)^ *[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?) *\z"

_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"\d\d?"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"

# Date formats used by the source feed, in priority order.
_DATE_FORMATS = {
    "month_first": rf"{_MONTH}/{_DAY}/{_YEAR}",
    "iso": rf"{_YEAR}-\d\d-\d\d",
    "day_first": rf"{_DAY}/{_MONTH}/{_YEAR}",
    "short_year": rf"{_MONTH}/{_DAY}/\d\d",
    "with_time": rf"{_MONTH}/{_DAY}/{_YEAR} {_TIME}",
}
MONTH_FIRST_FORMATS = ("month_first", "short_year", "with_time")


def parse_integer(text: Column, dtype: DataType) -> Column:
    """Parse optionally signed ASCII digits as ``dtype``; null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def parse_number(text: Column) -> Column:
    """Parse decimal notation, scientific notation or infinity as the nearest double."""
    return F.when(text.rlike(_NUMBER), text.try_cast(DoubleType()))


def _matches_date_format(text: Column, *format_names: str) -> Column:
    return text.rlike(
        rf"^(?:{'|'.join(_DATE_FORMATS[name] for name in format_names)})\z"
    )


def parse_date(text: Column) -> Column:
    """Parse a date. Slash-separated dates are month-first unless the first number exceeds 12."""
    first = F.substring_index(text, "/", 1)
    second = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    # lpad to four characters expands a two-digit year to 20xx and truncates any time suffix.
    year = F.lpad(F.substring_index(text, "/", -1), 4, "20")
    return (
        F.when(
            _matches_date_format(text, *MONTH_FIRST_FORMATS),
            F.concat_ws("-", year, first, second),
        )
        .when(_matches_date_format(text, "iso"), text)
        .when(
            _matches_date_format(text, "day_first"),
            F.concat_ws("-", year, second, first),
        )
        .try_cast(DateType())
    )


def is_bad_date(text: Column) -> Column:
    """Return true if a non-missing string is not a valid date."""
    return ~is_missing(text) & parse_date(text).isNull()


def detect_date_format(text: Column) -> Column:
    """Return the name of the first matching date format, otherwise ``missing`` or ``bad``."""
    format_matches = (
        F.when(_matches_date_format(text, name), name) for name in _DATE_FORMATS
    )
    return (
        F.when(is_missing(text), "missing")
        .when(parse_date(text).isNull(), "bad")
        .otherwise(F.coalesce(*format_matches))
    )
