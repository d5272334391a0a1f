"""Tests for column functions, using synthetic and often deliberately invalid values."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ordermill.functions.constraints import violated_constraints, fits
from ordermill.functions.measures import discount_band
from ordermill.functions.parsing import (
    detect_date_format,
    parse_date,
    parse_integer,
    parse_number,
)
from ordermill.functions.rounding import round_half_even, rounded_ratio
from ordermill.functions.text import (
    MISSING_TOKENS,
    normalized_name,
    null_if_missing,
    strip,
)
from ordermill.sources.literals import create_small_dataframe
from tests.support import order, create_orders_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, sql_type="string", name="value"):
        df = create_small_dataframe(
            spark, ({name: value} for value in cases), f"{name} {sql_type}"
        )
        assert dict(df.select(name, column_fn(F.col(name))).collect()) == cases

    return assert_cases


def test_null_if_missing_requires_exact_token_match(check):
    unchanged_cases = {text: text for text in ("na", " NA", " ", "UNKNOWN", "Null")}
    check(null_if_missing, dict.fromkeys(MISSING_TOKENS) | unchanged_cases)


def test_strip_removes_unicode_whitespace_but_not_zero_width_space(check):
    check(
        strip,
        {"\t a b\N{NO-BREAK SPACE}\n": "a b", "\N{IDEOGRAPHIC SPACE}": "", None: None},
    )
    check(strip, {text: text for text in ("\N{ZERO WIDTH SPACE}a", "\x1fa")})


def test_normalizes_name_case_and_whitespace_but_preserves_accents(check):
    check(normalized_name, {" ÜNAL,\t\N{EM SPACE}Bo ": "ünal, bo"})


def test_parse_integer_accepts_only_signed_ascii_digits_within_range(check):
    invalid_cases = dict.fromkeys(
        ["", "1.0", "1e3", "x", "\t1", "1\n", "٣", "2147483648", "--1"]
    )
    valid_cases = {" +07 ": 7, "-2147483648": -(2**31)}
    check(lambda text: parse_integer(text, IntegerType()), valid_cases | invalid_cases)


def test_parse_number_rejects_java_specific_literals(check):
    invalid_cases = dict.fromkeys(
        ["", ".", "20%", "1d", "1f", "0x1p3", "NaN", "1e", "1,5", "1.2.3"]
    )
    valid_cases = {
        ".2": 0.2,
        "5.": 5.0,
        " 2E-1 ": 0.2,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    }
    check(parse_number, valid_cases | invalid_cases | {"1e999": math.inf})


def test_parse_date_uses_first_format_yielding_valid_date(check):
    cases = {
        "1/2/2024": ("month_first", date(2024, 1, 2)),
        "02/29/2024": ("month_first", date(2024, 2, 29)),
        "2024-12-31": ("iso", date(2024, 12, 31)),
        "13/1/2024": ("day_first", date(2024, 1, 13)),
        "1/2/99": ("short_year", date(2099, 1, 2)),
        "1/2/2024 7:05": ("with_time", date(2024, 1, 2)),
        "1/2/2024 23:59:59": ("with_time", date(2024, 1, 2)),
        "N/A": ("missing", None),
    }
    invalid_dates = [
        "2/29/2023",
        "2023-02-30",
        "13/1/24",
        "13/1/2024 7:05",
        "1/2/2024 24:00",
        "2024-1-2",
    ]
    invalid_dates += ["2024", "0/1/2024", "1/2/024", "1/2/2024 ", "1/2/2024\n"]
    check(
        lambda text: F.struct(detect_date_format(text), parse_date(text)),
        cases | dict.fromkeys(invalid_dates, ("bad", None)),
    )


@pytest.mark.parametrize("places", [2, 4])
def test_round_half_even_matches_numpy(check, places):
    rng = Random(places)
    midpoints = [(rng.randint(-(10**7), 10**7) + 0.5) / 10**places for _ in range(500)]
    cases = {
        number: float(np.round(number, places)) for number in [0.125, 2.675, *midpoints]
    }
    check(lambda number: round_half_even(number, places), cases, "double")


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(check):
    cases = {
        Decimal("1235000000000"): Decimal("0.124"),
        Decimal("-1235000000000"): Decimal("-0.124"),
        Decimal("1234999999999.9999"): Decimal("0.123"),
    }
    check(lambda total: rounded_ratio(total, F.lit(10**13), 3), cases, "decimal(22,4)")
    check(
        lambda total: rounded_ratio(total, F.lit(0), 3),
        {Decimal(1): None},
        "decimal(22,4)",
    )


def test_discount_band_upper_bounds_are_inclusive(check):
    bands = {"0": "No Discount", "-0.1": "1-20%", "0.2": "1-20%", "0.21": "21-40%"}
    bands |= {"0.4": "21-40%", "0.41": "41%+"}
    cases = {Decimal(discount): band for discount, band in bands.items()} | {
        None: "Missing"
    }
    check(lambda _: discount_band(), cases, "decimal(4,2)", name="discount")


def test_constraints_count_code_points_and_allow_only_two_nullable_fields(spark):
    orders = create_orders_df(
        spark,
        order(1, postal_code=None, discount=None, region="📦" * 10, city=""),
        order(2, region="x" * 11, postal_code="1" * 11),
        order(3, ship_date=None, city=None, profit=None),
    )
    assert orders.select(fits(), violated_constraints()).collect() == [
        (True, []),
        (False, [("postal_code", "max_length"), ("region", "max_length")]),
        (
            False,
            [("ship_date", "not_null"), ("city", "not_null"), ("profit", "not_null")],
        ),
    ]
