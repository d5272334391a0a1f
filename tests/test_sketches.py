"""Tests that approximate aggregates and samples are within error bounds of the exact results."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from ordermill.analytics import queries
from ordermill.analytics.sketches import sample_orders
from ordermill.sources.datasets import RAW_ORDERS
from tests.support import values


@pytest.fixture(scope="module", params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(data_dir):
    lines = pd.read_parquet(RAW_ORDERS.path(data_dir))
    order_dates = pd.to_datetime(lines.order_date)
    for grain in ("month", "quarter", "year"):
        lines[grain] = order_dates.dt.to_period(grain[0].upper()).dt.start_time.dt.date
    return lines.assign(all=lines.order_date.min())


def assert_approx_distinct_count(estimate, ids):
    assert estimate >= 1
    assert abs(estimate - ids.nunique()) <= max(0.05 * ids.nunique(), 3)


def test_monthly_distincts(spark, data_dir, lines):
    rows = queries.approx_monthly_distincts(spark, data_dir).collect()
    groups = lines.groupby(["month", "region"])
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group((row.month, row.region))
        assert row.line_count == len(group)
        for entity in ("order", "customer", "product"):
            assert_approx_distinct_count(
                row[f"approx_{entity}s"], group[f"{entity}_id"]
            )


def test_distinct_rollup(spark, data_dir, lines):
    rows = queries.approx_distinct_rollup(spark, data_dir).collect()
    assert len(rows) == lines[["month", "quarter", "year", "all"]].nunique().sum()
    for row in rows:
        group = lines[lines[row.grain] == row.period_start]
        assert (row.line_count, row.total_sales) == (len(group), group.sales.sum())
        assert_approx_distinct_count(row.approx_orders, group.order_id)
        assert_approx_distinct_count(row.approx_customers, group.customer_id)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir, lines):
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    groups = lines.groupby("sub_category")
    assert len(rows) == groups.ngroups * 10
    for row in rows:
        amounts = groups.get_group(row.sub_category)[row.measure]
        quantile = row.percent / 100
        assert row.line_count == len(amounts)
        assert (amounts == row.approx_value).any()
        assert (amounts < row.approx_value).sum() <= (quantile + 0.002) * len(
            amounts
        ) + 1
        assert (amounts <= row.approx_value).sum() >= (quantile - 0.002) * len(
            amounts
        ) - 1


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir, lines):
    result_df = queries.approx_heavy_hitters(spark, data_dir)
    assert values(result_df, *result_df.columns) == sorted(
        (column, value, count)
        for column in ("customer_id", "product_id", "city")
        for value, count in lines[column].value_counts().items()
        if count * 100 >= len(lines)
    )


def test_samples_ten_percent_of_orders_with_all_their_lines(spark, data_dir, lines):
    is_sampled = lines.row_id.isin(
        values(queries.order_sample(spark, data_dir), "row_id")
    )
    assert is_sampled.equals(lines.order_id.isin(lines.order_id[is_sampled]))
    for column in ("all", "region", "year"):
        for _, group in lines.groupby(column):
            num_orders = group.order_id.nunique()
            num_sampled = group.order_id[is_sampled].nunique()
            assert abs(num_sampled - num_orders / 10) <= 1.5 * math.sqrt(num_orders) + 3


def test_sampling_is_independent_of_other_orders(spark, sample_data):
    orders_df = RAW_ORDERS.read(spark, sample_data)
    date_filter = "order_date < '2024-06-01'"
    sample_df = sample_orders(orders_df.where(date_filter).repartition(3).checkpoint())
    assert values(sample_df, "row_id") == values(
        sample_orders(orders_df).where(date_filter), "row_id"
    )
