"""Compare every query that has reference SQL with DuckDB on sample, edge-case and empty data."""

from __future__ import annotations

import re
from importlib import import_module

import pytest

from ordermill.catalog import discover_queries
from ordermill.plans.duckdb_sql import RELOADED_ORDERS
from tests.support import assert_same_rows, expected_rows, get_physical_plan

QUERIES = discover_queries()
# These are tested against error bounds or held-out data instead. The full reload's load timestamp
# is the current time, and the star schema's surrogate key values are arbitrary.
QUERIES_WITHOUT_SQL = {
    "approx_amount_quantiles",
    "approx_distinct_rollup",
    "approx_heavy_hitters",
    "approx_monthly_distincts",
    "customer_clusters",
    "discount_uplift_model",
    "full_reload",
    "loss_line_classifier",
    "missing_discount_estimate",
    "order_sample",
    "product_recommendations",
    "repeat_purchase_model",
    "revenue_forecast",
    "star_schema_build",
}


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def get_reference_sql(query_name: str) -> str:
    """Return the query's reference SQL from the ``duckdb_sql`` module in the same package."""
    package, _, _ = QUERIES[query_name].__module__.rpartition(".")
    return getattr(import_module(f"{package}.duckdb_sql"), query_name.upper())


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql_without_cross_join_or_udf(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_same_rows(
        result_df.toArrow(), expected_rows(get_reference_sql(name), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_data_erasure",
        "daily_sales_load",
        "incremental_daily_summary",
        "load_restart",
        "load_rollback",
        "stream_customer_value",
        "stream_landing_upsert",
        "stream_monthly_revenue",
        "validate_load",
    ],
)
def test_query_matches_reference_sql_with_forced_compaction(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr("ordermill.sources.table.SMALL_UPSERTS_BYTES", 0)
    actual = QUERIES[name](spark, awkward_data).toArrow()
    assert_same_rows(actual, expected_rows(get_reference_sql(name), awkward_data))


def test_full_reload_matches_reference_sql_and_has_single_load_timestamp(
    spark, data_dir
):
    actual = QUERIES["full_reload"](spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("loaded_at"), expected_rows(RELOADED_ORDERS, data_dir)
    )
    assert actual["loaded_at"].null_count == 0
    assert len(actual["loaded_at"].unique()) == min(1, actual.num_rows)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
