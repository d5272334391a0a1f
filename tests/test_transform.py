"""Tests for the cleaning steps and the order in which they are applied."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ordermill.plans.transform import (
    clean_drops,
    get_latest_valid_records,
    read_cleaned,
    transform_drops,
)
from tests.support import july_date, landed, create_landed_df, values


def test_cleaning_steps_are_applied_in_order(spark):
    landed_df = create_landed_df(
        spark,
        landed(1, 2, 1, customer_name="\t Ann Lee ", sales=100.00005, discount="0.2"),
        landed(2, 2, 2, postal_code="N/A", discount="20%"),
        landed(3, 2, 3, sales=0.0, profit=0.0),
        landed(4, 2, 4, sales=0.0, profit=-4.25),
        landed(6, 2, 5, sales=400.0, discount=" 0.125 "),
        landed(5, 2, 5, sales=500.0),
        landed(7, 2, 7, sales=80.0),
        landed(8, 2, 7, sales=0.0, profit=0.0),
        landed(9, 2, 8, sales=0.00004, profit=0.0),
        landed(10, 2, 9, sales=math.nan, profit=0.0),
    )
    columns = ["row_id", "customer_name", "postal_code", "sales", "discount"]
    assert values(clean_drops(landed_df, ["record_no"]), *columns) == [
        (1, "Ann Lee", "01234", 100.0, 0.2),
        (2, "Ann Lee", "UNKNOWN", 100.0, 0.0),
        (4, "Ann Lee", "01234", 0.0, 0.0),
        (5, "Ann Lee", "01234", 400.0, 0.12),
        (7, "Ann Lee", "01234", 80.0, 0.0),
        (8, "Ann Lee", "01234", 0.0, 0.0),
        (9, "Ann Lee", "01234", None, 0.0),
    ]


def test_invalid_record_does_not_supersede_earlier_valid_record(spark):
    landed_df = create_landed_df(
        spark,
        landed(9, 2, 1, quantity=1),
        landed(1, 3, 1, quantity=2),
        landed(2, 3, 1, quantity=3, region="x" * 11),
        landed(3, 3, 2, ship_date="soon"),
        landed(4, 3, None),
    )
    assert values(
        get_latest_valid_records(landed_df, ["record_no"]), "row_id", "quantity"
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "fault, reason",
    [
        ({"row_id": None}, "null_row_id"),
        ({"quantity": None}, "null_quantity"),
        ({"ship_date": "2/30/2024", "sales": 0.0, "profit": 0.0}, "bad_date"),
    ],
)
def test_failed_drop_is_reported_and_blocks_later_drops(spark, tmp_path, fault, reason):
    landed_df = create_landed_df(
        spark,
        landed(1, 2, 1),
        landed(2, 2, 1),
        landed(3, 3, 2) | fault,
        landed(4, 4, 3),
    )
    cleaned_df, _ = transform_drops(landed_df, str(tmp_path))

    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert values(report_df, *report_df.columns) == [
        (july_date(2), "cleaned", None, 2, 1, 1),
        (july_date(3), "failed", reason, 1, None, None),
        (july_date(4), "blocked", None, 1, None, None),
    ]
    stored_df = read_cleaned(spark, f"{tmp_path}/cleaned")
    assert stored_df.dtypes == cleaned_df.dtypes
    assert values(stored_df, "drop_date", "order_date") == [
        (july_date(2), dt.date(2024, 3, 1))
    ]
