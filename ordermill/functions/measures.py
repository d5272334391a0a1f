"""Business measures over order lines, defined once to keep all reports consistent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.rounding import EXACT_SUM_TYPE, rounded_ratio_sql

# Discount band labels, with inclusive upper bounds for the low and middle bands.
MISSING_BAND = "Missing"
NO_DISCOUNT_BAND = "No Discount"
LOW_BAND = "1-20%"
LOW_BAND_LIMIT = Decimal("0.20")
MIDDLE_BAND = "21-40%"
MIDDLE_BAND_LIMIT = Decimal("0.40")
HIGH_BAND = "41%+"

# These expressions are SQL strings because persistent views can only be defined in SQL.
DISCOUNT_BAND = f"""CASE
    WHEN discount IS NULL THEN '{MISSING_BAND}'
    WHEN discount = 0 THEN '{NO_DISCOUNT_BAND}'
    WHEN discount <= {LOW_BAND_LIMIT} THEN '{LOW_BAND}'
    WHEN discount <= {MIDDLE_BAND_LIMIT} THEN '{MIDDLE_BAND}'
    ELSE '{HIGH_BAND}' END"""
ORDER_MONTH = "trunc(order_date, 'month')"
SHIP_DAYS = "datediff(ship_date, order_date)"
LINE_COUNT = "count(*)"
# The no-op filter makes Spark shuffle the order IDs separately, rather than with per-order partial
# aggregates of all other measures. This is faster unless groups have few orders.
ORDER_COUNT = "count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL)"
SMALL_GROUP_ORDER_COUNT = "count(DISTINCT order_id)"
CUSTOMER_COUNT = "count(DISTINCT customer_id)"
UNITS = "sum(quantity)"
REVENUE = "CAST(sum(sales) AS decimal(22,2))"
PROFIT = "CAST(sum(profit) AS decimal(22,2))"
MARGIN_PCT = rounded_ratio_sql("sum(profit) * 100", "sum(sales)", 1)
MEAN_SALE = rounded_ratio_sql("sum(sales)", "count(sales)", 2)
MEAN_DISCOUNT = rounded_ratio_sql("sum(discount)", "count(discount)", 3)
MEAN_SHIP_DAYS = rounded_ratio_sql(f"sum({SHIP_DAYS})", f"count({SHIP_DAYS})", 1)


def discount_band() -> Column:
    """Return the discount band, using decimal bounds. Negative discounts fall in the low band."""
    return F.expr(DISCOUNT_BAND)


def order_month() -> Column:
    """Truncate the order date to the first day of its month."""
    return F.expr(ORDER_MONTH)


def month_number(date_col: Column | str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def ship_days() -> Column:
    """Return the days from order to shipment; negative if the ship date precedes the order date."""
    return F.expr(SHIP_DAYS)


def exact_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the unrounded sum over rows matching ``condition``; 0 if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    total = F.sum(amount if condition is None else F.when(condition, amount))
    return F.coalesce(total, F.lit(0)).cast(EXACT_SUM_TYPE)


def lines() -> Column:
    """Return the number of order lines."""
    return F.expr(LINE_COUNT)


def orders() -> Column:
    """Return the exact number of distinct orders."""
    return F.expr(ORDER_COUNT)


def customers() -> Column:
    """Return the exact number of distinct customer accounts."""
    return F.expr(CUSTOMER_COUNT)


def units() -> Column:
    """Return total units sold, net of returns."""
    return F.expr(UNITS)


def revenue() -> Column:
    """Return total sales, rounded to two decimal places."""
    return F.expr(REVENUE)


def profit() -> Column:
    """Return total profit, rounded to two decimal places."""
    return F.expr(PROFIT)


def margin_pct() -> Column:
    """Return total profit as a percentage of sales, to one decimal place; null if sales total 0."""
    return F.expr(MARGIN_PCT)
