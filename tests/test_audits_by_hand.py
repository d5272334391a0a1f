"""Test each audit query against hand-computed results on small synthetic inputs."""

from __future__ import annotations

import pytest

from ordermill.audits import queries
from tests.support import (
    assert_result,
    landed,
    nightly_run_timestamp,
    order,
    staged,
    write_data,
)

JULY_2 = "2025-07-02"


@pytest.fixture
def data(tmp_path):
    return lambda **tables: write_data(tmp_path, **tables)


@pytest.fixture
def feed(data):
    return data(
        raw_orders=[order(1), order(2, region="East")],
        landing_rows=[
            landed(1, 2, 1, customer_name="\tAnn Lee"),
            landed(2, 2, 1, sales=30.00004, postal_code="N/A", order_date="13/3/2024"),
            landed(3, 2, 1, sales=0.0, profit=0.0, discount="20%", region="N/A"),
            landed(4, 2, None, region="Wild West"),
            landed(5, 2, 2, order_date="soon", region=None),
        ],
    )


@pytest.fixture
def loads(data):
    return data(
        raw_orders=[order(1), order(2)],
        staged_orders=[
            staged(1, 2, sales=70),
            staged(1, 3, sales=70),
            staged(2, 2, order_date="2024-04-01"),
            staged(3, 3, order_date="2025-07-01", sales=5),
            staged(4, 3, order_date=None, region="x" * 11),
        ],
    )


def test_cleaning_stats(spark, feed):
    schema = """drop_date date, raw_rows bigint, names_stripped bigint, postal_codes_filled bigint,
        discounts_filled bigint, zero_rows bigint, keyless_rows bigint, duplicate_rows bigint,
        clean_rows bigint, removed_pct double"""
    expected = [(JULY_2, 5, 1, 1, 1, 1, 1, 1, 2, 60)]
    assert_result(queries.cleaning_stats(spark, feed), schema, expected)


def test_landing_monthly_summary(spark, feed):
    schema = """month date, line_count bigint, order_count bigint, unique_customers bigint,
        total_sales decimal(22,4), total_profit decimal(22,4)"""
    expected = [("2024-03-01", 1, 1, 1, 30, 10)]
    assert_result(queries.landing_monthly_summary(spark, feed), schema, expected)


def test_dedupe_keep_last(spark, feed):
    deduped_df = queries.dedupe_keep_last(spark, feed).select(
        "record_no", "sales", "copies"
    )
    schema = "record_no bigint, sales double, copies bigint"
    assert_result(deduped_df, schema, [(2, 30.00004, 2), (5, 100, 1)])


def test_duplicate_key_report(spark, feed):
    schema = """drop_date date, row_id bigint, copies bigint, versions bigint,
        first_record_no bigint, last_record_no bigint"""
    assert_result(
        queries.duplicate_key_report(spark, feed), schema, [(JULY_2, 1, 3, 3, 1, 3)]
    )


def test_rejected_records(spark, feed):
    schema = (
        "record_no bigint, field string, drop_date date, row_id bigint, reason string"
    )
    expected = [
        (4, "row_id", JULY_2, None, "missing"),
        (5, "order_date", JULY_2, 2, "bad_date"),
        (5, "region", JULY_2, 2, "missing"),
    ]
    assert_result(queries.rejected_records(spark, feed), schema, expected)


def test_landing_column_profile(spark, feed):
    profile_df = queries.landing_column_profile(spark, feed).filter(
        "field IN ('customer_name', 'region')"
    )
    schema = """drop_date date, field string, null_count bigint, token_count bigint,
        present_count bigint, padded_count bigint, distinct_count bigint, max_length int"""
    expected = [
        (JULY_2, "customer_name", 0, 0, 5, 1, 2, 8),
        (JULY_2, "region", 1, 1, 3, 0, 2, 9),
    ]
    assert_result(profile_df, schema, expected)


def test_date_form_profile(spark, feed):
    schema = """field string, form string, value_count bigint, ambiguous_count bigint,
        earliest date, latest date"""
    expected = [
        ("order_date", "month_first", 3, 3, "2024-03-01", "2024-03-01"),
        ("order_date", "day_first", 1, 0, "2024-03-13", "2024-03-13"),
        ("order_date", "bad", 1, 0, None, None),
        ("ship_date", "month_first", 5, 5, "2024-03-04", "2024-03-04"),
    ]
    assert_result(queries.date_form_profile(spark, feed), schema, expected)


def test_label_drift_does_not_count_missing_values_as_new_labels(spark, feed):
    drift_df = queries.landing_label_drift(spark, feed).filter(
        "field IN ('region', 'state')"
    )
    schema = """drop_date date, field string, new_labels bigint, records_with_new_labels bigint,
        records_without_label bigint, drift double"""
    assert_result(
        drift_df,
        schema,
        [(JULY_2, "region", 1, 1, 2, 0.5), (JULY_2, "state", 0, 0, 0, 0)],
    )


def test_batch_constraint_audit(spark, loads):
    schema = """batch_at timestamp_ntz, field string, rule string, violations bigint,
        first_row_id bigint"""
    expected = [
        (nightly_run_timestamp(3), "order_date", "not_null", 1, 4),
        (nightly_run_timestamp(3), "region", "max_length", 1, 4),
    ]
    assert_result(queries.batch_constraint_audit(spark, loads), schema, expected)


def test_upsert_change_feed(spark, loads):
    schema = """row_id bigint, batch_at timestamp_ntz, change_type string, changed_fields string,
        sales_delta decimal(22,4)"""
    expected = [
        (1, nightly_run_timestamp(2), "update", "sales", -30),
        (1, nightly_run_timestamp(3), "unchanged", "", 0),
        (2, nightly_run_timestamp(2), "update", "order_date", 0),
        (3, nightly_run_timestamp(3), "insert", "", 5),
    ]
    assert_result(queries.upsert_change_feed(spark, loads), schema, expected)


def test_order_line_history(spark, loads):
    schema = """row_id bigint, version int, quantity int, discount decimal(4,2),
        sales decimal(12,4), profit decimal(12,4), valid_from timestamp_ntz,
        valid_to timestamp_ntz"""
    expected = [
        (1, 1, 1, 0, 100, 10, nightly_run_timestamp(1), nightly_run_timestamp(2)),
        (1, 2, 1, 0, 70, 10, nightly_run_timestamp(2), None),
        (2, 1, 1, 0, 100, 10, nightly_run_timestamp(1), None),
        (3, 1, 1, 0, 5, 10, nightly_run_timestamp(3), None),
    ]
    assert_result(queries.order_line_history(spark, loads), schema, expected)


def test_revenue_restatement(spark, loads):
    amount_columns = (
        "sales_before",
        "added",
        "corrected",
        "moved_in",
        "moved_out",
        "sales_after",
    )
    schema = ", ".join(
        ["month date", *(f"{name} decimal(22,4)" for name in amount_columns)]
    )
    expected = [
        ("2024-03-01", 200, 0, -30, 0, 100, 70),
        ("2024-04-01", 0, 0, 0, 100, 0, 100),
        ("2025-07-01", 0, 5, 0, 0, 0, 5),
    ]
    assert_result(queries.revenue_restatement(spark, loads), schema, expected)


def test_late_arrivals(spark, loads):
    schema = """batch_at timestamp_ntz, delay_band string, line_count bigint,
        total_sales decimal(22,4), days_touched bigint"""
    expected = [
        (nightly_run_timestamp(3), "2-7", 1, 5, 1),
        (nightly_run_timestamp(3), "unknown", 1, 100, 0),
    ]
    assert_result(queries.late_arrivals(spark, loads), schema, expected)


def test_table_constraint_audit(spark, data):
    data_dir = data(
        raw_orders=[order(1), order(1, city=None), order(2, region="x" * 11)]
    )
    violations_df = queries.table_constraint_audit(spark, data_dir).filter(
        "violations > 0"
    )
    expected = [
        ("city", "not_null", 1),
        ("region", "max_length", 1),
        ("row_id", "unique", 1),
    ]
    assert_result(
        violations_df, "field string, rule string, violations bigint", expected
    )


def test_views_reconciliation(spark, data):
    data_dir = data(
        raw_orders=[
            order(1, sales="0.005"),
            order(2, sales="0.005", order_date="2024-03-02"),
        ]
    )
    totals_df = queries.views_reconciliation(spark, data_dir).filter(
        "view_name LIKE '%ly_summary'"
    )
    schema = """view_name string, group_count bigint, view_revenue decimal(22,2),
        table_revenue decimal(22,4), difference decimal(22,4), reconciled boolean"""
    expected = [
        ("daily_summary", 2, 0.02, 0.01, 0.01, True),
        ("monthly_summary", 1, 0.01, 0.01, 0, True),
    ]
    assert_result(totals_df, schema, expected)


def test_order_consistency(spark, data):
    order_lines = [
        order(1),
        order(2, city="Elm", ship_date="2024-02-29"),
        order(3, order_id="O-2"),
    ]
    schema = """order_id string, line_count bigint, customer_ids bigint, order_dates bigint,
        ship_modes bigint, places bigint, early_lines bigint"""
    expected = [("O-1", 2, 1, 1, 1, 2, 1)]
    assert_result(
        queries.order_consistency(spark, data(raw_orders=order_lines)), schema, expected
    )


def test_double_entered_lines(spark, data):
    data_dir = data(raw_orders=[order(4), order(2, city="Elm"), order(3, quantity=2)])
    schema = """row_id bigint, original_row_id bigint, order_id string, product_id string,
        sales decimal(12,4), copies bigint"""
    assert_result(
        queries.double_entered_lines(spark, data_dir),
        schema,
        [(4, 2, "O-1", "P-1", 100, 2)],
    )


def test_customer_name_variants(spark, data):
    names = ["Ann Lee", " Ann Lee", "ANN LEE"]
    order_lines = [
        *(order(i, customer_name=name) for i, name in enumerate(names)),
        order(9, customer_id="C-2"),
    ]
    schema = """customer_id string, spellings bigint, stripped_spellings bigint,
        preferred_name string, line_count bigint, lines_to_fix bigint"""
    expected = [("C-1", 3, 2, "Ann Lee", 3, 2)]
    assert_result(
        queries.customer_name_variants(spark, data(raw_orders=order_lines)),
        schema,
        expected,
    )
