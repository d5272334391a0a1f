"""Test each exact analytics query against hand-computed results on small synthetic inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermill.analytics import queries
from ordermill.models.queries import discount_margin_fit
from tests.support import assert_result, order, write_data

SUM_TYPE = "decimal(22,4)"
CUSTOMER_BO = {"customer_id": "C-2", "customer_name": "Bo Ek"}
SAMPLE_ORDERS = [
    order(
        1,
        order_date="2023-03-01",
        ship_date="2023-03-02",
        sales=40,
        profit=-30,
        discount="0.5",
    ),
    order(
        2,
        order_id="O-2",
        order_date="2024-02-10",
        ship_date="2024-02-09",
        sales=50,
        profit=5,
    ),
    order(3, order_id="O-3", sales=100, profit=10),
    order(4, order_id="O-3", product_id="P-2", sales=20, profit=5, discount="0.2"),
    order(
        5,
        order_id="O-4",
        product_id="P-2",
        ship_date="2024-03-09",
        sales=30,
        profit=3,
        **CUSTOMER_BO,
    ),
]


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, order_lines=SAMPLE_ORDERS: query(
        spark, write_data(tmp_path, raw_orders=order_lines)
    )


def test_sales_cube(ask):
    cube_df = ask(queries.sales_cube).filter(
        "region IS NULL AND category IS NULL AND segment IS NULL"
    )
    schema = f"""order_year int, region string, category string, segment string, line_count bigint,
        order_count bigint, unique_customers bigint, total_sales {SUM_TYPE}, total_profit {SUM_TYPE}"""
    totals_by_year = {
        2023: (1, 1, 1, 40, -30),
        2024: (4, 3, 2, 200, 23),
        None: (5, 4, 2, 240, -7),
    }
    assert_result(
        cube_df,
        schema,
        [(year, None, None, None, *row) for year, row in totals_by_year.items()],
    )


def test_monthly_growth(ask):
    schema = f"""sub_category string, month date, total_sales {SUM_TYPE}, ytd_sales {SUM_TYPE},
        mom_growth double, yoy_growth double"""
    expected = [
        ("Phones", "2023-03-01", 40, 40, None, None),
        ("Phones", "2024-02-01", 50, 50, None, None),
        ("Phones", "2024-03-01", 150, 200, 2.0, 2.75),
    ]
    assert_result(ask(queries.monthly_growth), schema, expected)


def test_rolling_30_days(ask):
    rolling_df = ask(queries.rolling_30_days).filter(
        "end_date IN ('2023-03-30', '2023-03-31', '2024-03-01')"
    )
    schema = f"end_date date, total_sales {SUM_TYPE}, order_count bigint, active_customers bigint"
    expected = [
        ("2023-03-30", 40, 1, 1),
        ("2023-03-31", 0, 0, 0),
        ("2024-03-01", 200, 3, 2),
    ]
    assert_result(rolling_df, schema, expected)


def test_daily_revenue_anomalies(ask):
    mondays = (dt.date(2024, 1, 1) + dt.timedelta(weeks=week) for week in range(10))
    amounts = [10, 10, 10, 10, 90, 90, 5, 21, 4, 20]
    order_lines = [
        order(i, order_date=day, sales=amounts[i]) for i, day in enumerate(mondays)
    ]
    schema = f"""region string, order_date date, total_sales {SUM_TYPE}, usual_sales {SUM_TYPE},
        direction string"""
    expected = [
        ("West", "2024-02-19", 21, 10, "high"),
        ("West", "2024-02-26", 4, 10, "low"),
    ]
    assert_result(ask(queries.daily_revenue_anomalies, order_lines), schema, expected)


def test_order_value_by_segment(ask):
    schema = f"""segment string, order_count bigint, mean_lines double, mean_value double,
        median_value {SUM_TYPE}, p90_value {SUM_TYPE}, p99_value {SUM_TYPE}, max_value {SUM_TYPE}"""
    expected = [("Consumer", 4, 1.25, 60, 40, 120, 120, 120)]
    assert_result(ask(queries.order_value_by_segment), schema, expected)


def test_ship_days_percentiles(ask):
    schema = """ship_mode string, region string, line_count bigint, negative_lines bigint,
        median_days int, p90_days int, p99_days int, max_days int"""
    assert_result(
        ask(queries.ship_days_percentiles),
        schema,
        [("Same Day", "West", 4, 1, 3, 8, 8, 8)],
    )


def test_shipping_backlog_fills_date_gaps_and_counts_early_lines(ask):
    order_lines = [order(1), order(2, order_date="2024-03-03", ship_date="2024-02-01")]
    schema = f"""ship_mode string, day date, ordered_lines bigint, shipped_lines bigint,
        early_lines bigint, open_lines bigint, open_sales {SUM_TYPE}"""
    daily_metrics = [
        (1, 0, 0, 1, 100),
        (0, 0, 0, 1, 100),
        (0, 0, 1, 1, 100),
        (0, 1, 0, 0, 0),
    ]
    expected = [
        ("Same Day", f"2024-03-0{day}", *row)
        for day, row in enumerate(daily_metrics, start=1)
    ]
    assert_result(ask(queries.shipping_backlog, order_lines), schema, expected)


def test_revenue_bridge_includes_discontinued_and_new_sub_categories(ask):
    order_lines = [
        order(1, order_date="2023-02-01", quantity=2, sales=20),
        order(2, quantity=3, sales=36),
        order(3, order_date="2023-03-31", sub_category="Faxes", sales=900),
        order(4, sub_category="Drones", sales=70),
        order(5, order_date="2023-04-01"),
    ]
    schema = f"""sub_category string, quarter date, sales_year_before {SUM_TYPE},
        volume_effect decimal(38,4), price_effect decimal(38,4), range_effect decimal(38,4),
        total_sales {SUM_TYPE}"""
    expected = [
        ("Phones", "2024-01-01", 20, 10, 6, 0, 36),
        ("Faxes", "2024-01-01", 900, 0, 0, -900, 0),
        ("Drones", "2024-01-01", 0, 0, 0, 70, 70),
    ]
    assert_result(ask(queries.revenue_bridge, order_lines), schema, expected)


def test_match_returns_to_sales(ask):
    transactions = [("01", -1), ("01", 9), ("02", 3), ("03", 0), ("05", -2), ("05", -2)]
    order_lines = [
        order(i, order_date=f"2024-03-{day}", quantity=qty)
        for i, (day, qty) in enumerate(transactions)
    ]
    schema = """row_id bigint, customer_id string, product_id string, order_date date,
        quantity int, sales decimal(12,4), sale_row_id bigint, days_since_sale int,
        units_left bigint"""
    expected = [
        (0, "C-1", "P-1", "2024-03-01", -1, 100, None, None, None),
        (4, "C-1", "P-1", "2024-03-05", -2, 100, 2, 3, 1),
        (5, "C-1", "P-1", "2024-03-05", -2, 100, 2, 3, -1),
    ]
    assert_result(ask(queries.match_returns_to_sales, order_lines), schema, expected)


def test_top_products(ask):
    schema = f"""category string, sub_category string, place int, product_id string,
        product_name string, total_sales {SUM_TYPE}, total_units bigint, order_count bigint"""
    rankings = [(1, "P-1", "Phone", 190, 3, 3), (2, "P-2", "Phone", 50, 2, 2)]
    assert_result(
        ask(queries.top_products),
        schema,
        [("Technology", "Phones", *row) for row in rankings],
    )


def test_loss_making_products(ask):
    schema = f"""product_id string, line_count bigint, loss_lines bigint, total_sales {SUM_TYPE},
        total_profit {SUM_TYPE}, discounted_profit {SUM_TYPE}, other_profit {SUM_TYPE}"""
    assert_result(
        ask(queries.loss_making_products), schema, [("P-1", 3, 1, 190, -15, -30, 15)]
    )


def test_discount_margin_matrix(ask):
    bands = ("all", "missing", "none", "1_20", "21_40", "41_plus")
    margin_fields = ", ".join(f"margin_{band} decimal(22,1)" for band in bands)
    schema = f"category string, sub_category string, {margin_fields}"
    expected = [("Technology", "Phones", -2.9, None, 10, 25, None, -75)]
    assert_result(ask(queries.discount_margin_matrix), schema, expected)


def baskets(*basket_items):
    items = [
        (f"O-{order_no}", item)
        for order_no, basket in enumerate(basket_items)
        for item in basket
    ]
    return [
        order(i, order_id=o, product_id=p, sub_category=p)
        for i, (o, p) in enumerate(items)
    ]


def test_product_pairs(ask):
    schema = """product_a string, product_b string, pair_orders bigint, orders_a bigint,
        orders_b bigint, lift double"""
    pairs_df = ask(queries.product_pairs, baskets("abb", "abc", "abc", "a", "d"))
    assert_result(pairs_df, schema, [("a", "b", 3, 4, 3, 1.25)])


def test_frequent_baskets(ask):
    itemsets_df = ask(
        queries.frequent_baskets, baskets(*["ab"] * 4, "abc", "a", "c", "c")
    )
    expected = [("a", 1, 6, 0.75), ("b", 1, 5, 0.625), ("a|b", 2, 5, 0.625)]
    assert_result(
        itemsets_df,
        "items string, item_count int, order_count bigint, support double",
        expected,
    )


def test_customer_order_history(ask):
    schema = f"""customer_id string, order_id string, order_date date, line_count bigint,
        order_sales {SUM_TYPE}, order_seq bigint, days_since_previous int, running_sales {SUM_TYPE}"""
    expected = [
        ("C-1", "O-1", "2023-03-01", 1, 40, 1, None, 40),
        ("C-1", "O-2", "2024-02-10", 1, 50, 2, 346, 90),
        ("C-1", "O-3", "2024-03-01", 2, 120, 3, 20, 210),
        ("C-2", "O-4", "2024-03-01", 1, 30, 1, None, 30),
    ]
    assert_result(ask(queries.customer_order_history), schema, expected)


def test_customer_pareto(ask):
    schema = f"""customer_id string, place bigint, total_sales {SUM_TYPE}, cumulative_sales {SUM_TYPE},
        cumulative_share double"""
    expected = [("C-1", 1, 210, 210, 0.875), ("C-2", 2, 30, 240, 1)]
    assert_result(ask(queries.customer_pareto), schema, expected)


def test_customer_rfm(ask):
    schema = f"""customer_id string, recency_days int, order_count bigint, total_sales {SUM_TYPE},
        r_score int, f_score int, m_score int"""
    expected = [("C-1", 0, 3, 210, 1, 3, 3), ("C-2", 0, 1, 30, 1, 1, 1)]
    assert_result(ask(queries.customer_rfm), schema, expected)


def test_cohort_retention(ask):
    schema = f"""cohort_month date, months_since int, cohort_size bigint, active_customers bigint,
        total_sales {SUM_TYPE}, retention double"""
    order_lines = [
        order(1),
        order(2, **CUSTOMER_BO),
        order(3, order_date="2024-05-31", sales=7),
    ]
    expected = [("2024-03-01", 0, 2, 2, 200, 1), ("2024-03-01", 2, 2, 1, 7, 0.5)]
    assert_result(ask(queries.cohort_retention, order_lines), schema, expected)


def test_customer_identity_groups(ask):
    order_lines = [
        order(1),
        order(2, customer_id="C-2", customer_name=" ANN  lee"),
        order(3, postal_code="9", **CUSTOMER_BO),
        order(4, postal_code="9", customer_id="C-3", customer_name="Bo Ek"),
        order(5, postal_code=None, customer_id="C-4"),
    ]
    schema = f"customer_id string, group_id string, group_size bigint, group_sales {SUM_TYPE}"
    expected = [*((f"C-{n}", "C-1", 3, 400) for n in (1, 2, 3)), ("C-4", "C-4", 1, 100)]
    assert_result(ask(queries.customer_identity_groups, order_lines), schema, expected)


def test_discount_margin_fit(ask):
    order_lines = [
        order(1, profit=20),
        order(2, profit=-30, discount="0.5"),
        order(3, discount=None),
    ]
    schema = """sub_category string, line_count bigint, intercept double, slope double,
        r_squared double, break_even_discount double"""
    assert_result(
        ask(discount_margin_fit, order_lines),
        schema,
        [("Phones", 2, 0.2, -1.0, 1.0, 0.2)],
    )
