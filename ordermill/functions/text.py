"""String helpers for missing-value tokens and Unicode whitespace."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that export tools write for missing values. Each must match the entire untrimmed field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property, which excludes the zero-width space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


@cache
def _missing_literals() -> tuple[Column, ...]:
    return tuple(F.lit(token) for token in MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*_missing_literals()), text)


def is_missing(text: Column) -> Column:
    """Return true if the string is null or a missing-value token."""
    return text.isNull() | text.isin(*_missing_literals())


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_padded(text: Column) -> Column:
    """Return true if the string starts or ends with Unicode whitespace."""
    return strip(text) != text


def normalized_name(name: Column) -> Column:
    """Normalize a name for comparison: strip it, collapse whitespace and convert to lowercase."""
    return F.lower(F.regexp_replace(strip(name), f"[{WHITESPACE}]+", " "))
