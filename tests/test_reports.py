"""Tests for named views, their sort order and query plans, pagination and lookups."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ordermill.reports import dashboard, queries
from ordermill.reports.browser import browse_orders
from ordermill.reports.views import VIEWS, discount_impact
from ordermill.session import session_settings
from ordermill.sources.lookup import LookupIndex
from ordermill.warehouse import Warehouse, get_or_create_orders_table
from tests.support import order, create_orders_df, get_physical_plan, values


def test_discount_impact_matches_hand_calculated_values(spark):
    orders = create_orders_df(
        spark,
        order(1, discount="0.2", sales="100.002", profit="20.5"),
        order(2, discount="0.12", sales="400.003", profit="100"),
        order(3, discount="0.8", sales="0", profit="-4.245"),
        order(4, discount=None, sales="80", profit="-0.04"),
    )
    assert discount_impact(orders).collect() == [
        ("1-20%", 2, Decimal("500.01"), Decimal("120.50"), Decimal("24.1")),
        ("41%+", 1, Decimal("0.00"), Decimal("-4.25"), None),
        ("Missing", 1, Decimal("80.00"), Decimal("-0.04"), Decimal("-0.1")),
    ]


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("daily_summary", "order_date", False),
        ("monthly_summary", "month", False),
        ("category_performance", "total_revenue", True),
        ("regional_performance", "total_revenue", True),
        ("customer_segments", "total_revenue", True),
        ("shipping_analysis", "order_count", True),
        ("top_customers", "total_revenue", True),
        ("latest6_months", "month", True),
        ("category_revenue_ranking", "total_revenue", True),
    ],
)
def test_views_are_sorted(spark, sample_data, name, column, descending):
    actual = [
        row[column] for row in getattr(queries, name)(spark, sample_data).collect()
    ]
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize("name", VIEWS)
def test_view_uses_single_scan_with_column_pruning_and_partial_aggregation(
    spark, sample_data, name
):
    plan = get_physical_plan(getattr(queries, name)(spark, sample_data))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schema.count(":") <= 8
    assert "partial_" in plan and "SortAggregate" not in plan


def test_sql_on_view_pushes_down_filters_and_prunes_columns(spark, sample_data):
    statement = (
        "SELECT state, total_revenue FROM regional_performance WHERE region = 'West'"
    )
    plan = get_physical_plan(queries.adhoc_sql_session(spark, sample_data, statement))
    assert "EqualTo(region,West)" in plan
    assert "order_id" not in plan


def test_views_reflect_writes_from_current_and_other_jobs(spark, table):
    warehouse = Warehouse(table)
    table.upsert(create_orders_df(spark, order(1)))
    assert spark.sql("SELECT total_rows FROM sales.data_quality").first() == (1,)
    get_or_create_orders_table(spark, table.path).upsert(
        create_orders_df(spark, order(2, region="East"))
    )
    statement = "SELECT row_id FROM raw_orders WHERE region = :region"
    assert values(warehouse.sql(statement, {"region": "East"}), "row_id") == [2]


def test_warehouses_in_same_session_are_isolated(spark, table, tmp_path):
    table.upsert(create_orders_df(spark, order(1)))
    populated = Warehouse(table)
    empty = Warehouse.set_up(spark, f"{tmp_path}/other")
    assert [
        warehouse.sql("SELECT * FROM raw_orders").count()
        for warehouse in (populated, empty)
    ] == [1, 0]


def test_sql_cannot_write_to_the_table(spark, table):
    table.upsert(create_orders_df(spark, order(1)))
    with pytest.raises(AnalysisException):
        Warehouse(table).sql("INSERT INTO raw_orders SELECT * FROM raw_orders")
    assert table.read().count() == 1


def test_pagination_returns_each_match_once(spark):
    rows = [
        order(row_id, order_date=f"2024-03-0{row_id % 3 + 1}") for row_id in range(7)
    ]
    orders = create_orders_df(spark, *rows, order(7, region="East"))
    seen_ids, cursor = [], None
    while page := browse_orders(orders, {"region": "West"}, 3, cursor).collect():
        assert {row.total_matches for row in page} == {7}
        seen_ids += [row.row_id for row in page]
        cursor = (page[-1].order_date, page[-1].row_id)
    assert seen_ids == [5, 2, 4, 1, 6, 3, 0]


def test_lookup_prunes_month_partitions(spark, tmp_path):
    orders = create_orders_df(
        spark,
        order(1),
        order(2, order_date="2024-04-01", order_id="O-2", customer_id="C-2"),
    )
    index = LookupIndex.build(orders, str(tmp_path))
    # Truncate April's files so that any read of that partition raises.
    for file in tmp_path.glob("lines/month=2024-04-01/*.parquet"):
        file.write_bytes(b"")

    lookup_keys = {
        "order_id": "O-1",
        "customer_id": "C-1",
        "order_date": dt.date(2024, 3, 1),
    }
    for column, value in lookup_keys.items():
        assert values(index.find(column, value), "row_id") == [1]
    assert index.find("order_id", "O-9").isEmpty()


def test_dashboard_scans_table_three_times(spark, sample_data):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tiles = dashboard.dashboard_tiles(
            spark.read.parquet(f"{sample_data}/raw_orders.parquet")
        )
        assert get_physical_plan(tiles).count("ReadSchema") == 3
