"""SQL fragments for the ``duckdb_sql`` modules, which define DuckDB reference queries for the jobs.

The tests compare each job with its reference query. To provide an independent check, the queries
use a different approach from the Spark code wherever possible, and are not designed to scale.
"""

from __future__ import annotations

from ordermill.functions.text import MISSING_TOKENS
from ordermill.schema import FIELD_NAMES, FIELDS

ALL_FIELDS = ", ".join(FIELD_NAMES)
SPACE = r"[\t-\r\x{85}\p{Z}]"
MONTH = "date_trunc('month', order_date)::DATE"
ZERO_RECORD = "coalesce(sales = 0 AND profit = 0, false)"
DISCOUNT_BAND = """CASE WHEN discount > 0.4 THEN '41%+' WHEN discount > 0.2 THEN '21-40%'
    WHEN discount <> 0 THEN '1-20%' WHEN discount = 0 THEN 'No Discount' ELSE 'Missing' END"""
SATISFIES_CONSTRAINTS = " AND ".join(
    [
        *(f"{field.name} IS NOT NULL" for field in FIELDS if not field.optional),
        *(
            f"coalesce(length({f.name}), 0) <= {f.max_length}"
            for f in FIELDS
            if f.max_length
        ),
        "abs(sales) < 1e8 AND abs(profit) < 1e8 AND coalesce(abs(discount), 0) < 100",
    ]
)


def missing(text: str) -> str:
    """Return a SQL predicate that is true if a string is null or a missing-value token."""
    return f"coalesce({text} IN {MISSING_TOKENS}, true)"


def present(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN NOT {missing(text)} THEN {text} END"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def parse_integer(text: str, sql_type: str) -> str:
    """Return SQL that parses a string as an integer; null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({text}, ' ') AS {sql_type}) END"
    )


def number(text: str) -> str:
    """Return SQL that parses a string as a double; null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *')
        THEN try_cast(trim({text}, ' +') AS DOUBLE) END"""


def date_parse_exprs(text: str) -> dict[str, str]:
    """Map each date format, in priority order, to SQL that parses it; null if invalid."""
    prefix_pattern = r"\d\d?/\d\d?/"
    full_year_text = rf"regexp_replace({text}, '/(\d\d)$', '/20\1')"
    format_specs = {
        "month_first": (prefix_pattern + r"\d{4}", text, "'%m/%d/%Y'"),
        "iso": (r"\d{4}-\d\d-\d\d", text, "'%Y-%m-%d'"),
        "day_first": (prefix_pattern + r"\d{4}", text, "'%d/%m/%Y'"),
        "short_year": (prefix_pattern + r"\d\d", full_year_text, "'%m/%d/%Y'"),
        "with_time": (
            prefix_pattern + r"\d{4} \d\d?:\d\d(:\d\d)?",
            text,
            "['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']",
        ),
    }
    return {
        name: f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({value}, {formats})::DATE END"
        for name, (pattern, value, formats) in format_specs.items()
    }


def date(text: str) -> str:
    """Return SQL that parses a string as a date in any supported format; null if invalid."""
    return f"coalesce({', '.join(date_parse_exprs(text).values())})"


def bad_date(text: str) -> str:
    """Return a SQL predicate that is true if a non-missing string is not a valid date."""
    return f"(NOT {missing(text)} AND {date(text)} IS NULL)"


def round_half_even(value: str, places: int) -> str:
    """Return SQL that scales a double, rounds it half to even and scales it back."""
    return f"round_even({value} * 1e{places}, 0) / 1e{places}"


def rounded_ratio(dividend: str, divisor: str, places: int) -> str:
    """Return SQL for a decimal ratio rounded once, half away from zero, in integer arithmetic."""
    numerator = f"(({dividend}) * 10000)::HUGEINT"
    denominator = f"nullif((({divisor}) * 10000)::HUGEINT, 0)"
    magnitude = f"(2 * {10**places} * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(30, 0) * {10**-places:.{places}f}"


BAD_DATE = f"({bad_date('order_date')} OR {bad_date('ship_date')})"
REVENUE = rounded_ratio("sum(sales)", "1", 2)
PROFIT = rounded_ratio("sum(profit)", "1", 2)
MARGIN = rounded_ratio("100 * sum(profit)", "sum(sales)", 1)
MEAN_SALE = rounded_ratio("sum(sales)", "count(*)", 2)
MEAN_DISCOUNT = rounded_ratio("sum(discount)", "count(discount)", 3)
ORDER_COUNT = "count(DISTINCT order_id)"
CUSTOMER_COUNT = "count(DISTINCT customer_id)"
UNITS = "sum(quantity)::BIGINT"
