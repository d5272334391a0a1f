"""The two rounding modes: half-even on doubles when cleaning, half away from zero in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Wide enough for any exact sum of order line amounts.
EXACT_SUM_TYPE = DecimalType(22, 4)


def round_half_even(number: Column, places: int) -> Column:
    """Scale a double, round it half to even and scale it back, so 0.125 rounds to 0.12."""
    scale = 10.0**places
    return F.rint(number * scale) / scale


def round_half_up(amount: Column, places: int) -> Column:
    """Round a decimal for display, half away from zero."""
    return amount.cast(DecimalType(22, places))


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Return ``dividend / divisor`` rounded once, half away from zero; null if the divisor is 0.

    Decimal division and ``avg`` round their own result, so double rounding can push up a value just
    below the midpoint. Truncating the quotient to one extra decimal place keeps the rounding exact.
    """
    scale = 10 ** (places + 1)
    scaled = (dividend.cast(DecimalType(26, 4)) * scale).cast(DecimalType(30, 4))
    divisor = F.nullif(divisor.cast(EXACT_SUM_TYPE), F.lit(0))
    return round_half_up((scaled - scaled % divisor) / divisor / scale, places)


def rounded_ratio_sql(dividend: str, divisor: str, places: int) -> str:
    """Return the SQL equivalent of :func:`rounded_ratio` for use in view definitions."""
    scale = 10 ** (places + 1)
    scaled = f"CAST(CAST({dividend} AS decimal(26,4)) * {scale} AS decimal(30,4))"
    divisor = f"nullif(CAST({divisor} AS {EXACT_SUM_TYPE.simpleString()}), 0)"
    return f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} / {scale} AS decimal(22,{places}))"


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` as an unrounded double; null if the divisor is 0."""
    return F.try_divide(dividend.cast(DoubleType()), divisor.cast(DoubleType()))
