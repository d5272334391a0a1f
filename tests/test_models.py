"""Tests that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill.models import behaviour, forecast, pricing, queries, recommend
from ordermill.models.queries import SPLIT
from ordermill.sources.datasets import RAW_ORDERS
from tests.support import assert_same_rows, order, create_orders_df, values


@pytest.fixture(scope="module")
def lines(large_data):
    return pd.read_parquet(RAW_ORDERS.path(large_data))


@pytest.fixture(scope="module")
def odd_lines(awkward_data):
    return pd.read_parquet(RAW_ORDERS.path(awkward_data))


@pytest.fixture
def assert_blind(spark, sample_data):
    """Assert that modifying holdout rows does not change a model's predictions."""
    orders = RAW_ORDERS.read(spark, sample_data)

    def assert_no_leakage(predict, is_holdout, **overrides):
        modified_orders = orders.withColumns(
            {
                name: F.when(is_holdout, F.expr(expression)).otherwise(F.col(name))
                for name, expression in overrides.items()
            }
        )
        assert_same_rows(predict(modified_orders).toArrow(), predict(orders).toArrow())

    return assert_no_leakage


@pytest.fixture(scope="module")
def last_day(sample_data):
    return pd.read_parquet(RAW_ORDERS.path(sample_data)).order_date.max()


def mean_squared_error(actual, predicted):
    return ((actual.astype(float) - predicted) ** 2).mean()


def test_loss_classifier_beats_base_rate(spark, large_data, lines):
    predictions = queries.loss_line_classifier(spark, large_data).toPandas()
    train_mask = lines.order_date < SPLIT
    assert sorted(zip(predictions.row_id, predictions.is_loss)) == sorted(
        zip(lines.row_id[~train_mask], lines.profit[~train_mask] < 0)
    )
    baseline_mse = mean_squared_error(
        predictions.is_loss, (lines.profit[train_mask] < 0).mean()
    )
    assert (
        mean_squared_error(predictions.is_loss, predictions.loss_probability)
        <= 0.7 * baseline_mse
    )


def test_loss_probabilities_ignore_holdout_profit(assert_blind):
    assert_blind(
        lambda orders: pricing.predict_loss_probabilities(orders, SPLIT).drop(
            "is_loss"
        ),
        F.col("order_date") >= SPLIT,
        profit="-profit",
    )


def test_discount_estimates_beat_median_baseline(spark, large_data, lines):
    estimates = queries.missing_discount_estimate(spark, large_data).toPandas()
    train_mask = lines.discount.notna() & (lines.order_date < SPLIT)
    assert sorted(estimates.row_id) == sorted(lines.row_id[~train_mask])
    actual = estimates.discount.astype(float)
    baseline_mae = (
        (actual - lines.discount[train_mask].astype(float).median()).abs().mean()
    )
    assert (actual - estimates.estimated_discount).abs().mean() <= 0.75 * baseline_mae


def test_discount_estimates_ignore_holdout_discounts(assert_blind):
    assert_blind(
        lambda orders: pricing.estimate_discounts(orders, SPLIT).drop("discount"),
        F.col("order_date") >= SPLIT,
        discount="0.77",
    )


def test_forecast_beats_daily_mean_baseline(spark, large_data, lines):
    predictions = queries.revenue_forecast(spark, large_data).toPandas()
    assert len(predictions) == 91 * lines.category.nunique()
    train_df = lines[lines.order_date < predictions.order_date.min()]
    assert predictions.actual_sales.sum() == lines.sales.sum() - train_df.sales.sum()
    train_days = (predictions.order_date.min() - lines.order_date.min()).days
    daily_means = train_df.groupby("category").sales.sum().astype(float) / train_days
    actual = predictions.actual_sales.astype(float)
    baseline_error = (actual - predictions.category.map(daily_means)).abs().sum()
    assert (actual - predictions.forecast_sales).abs().sum() < baseline_error


def test_forecast_ignores_holdout_sales(assert_blind, last_day):
    assert_blind(
        lambda orders: forecast.backtest_forecast(orders).drop("actual_sales"),
        F.col("order_date") > last_day - dt.timedelta(91),
        sales="-sales",
    )


def test_repeat_purchase_model_beats_base_rate(spark, large_data, lines):
    customers = (
        queries.repeat_purchase_model(spark, large_data)
        .toPandas()
        .set_index("customer_id")
    )
    history_mask = lines.order_date <= lines.order_date.max() - dt.timedelta(90)
    past_orders = lines[history_mask].groupby("customer_id").order_id.nunique()
    assert dict(customers.past_orders) == dict(past_orders)
    labels = customers.ordered_again
    assert (labels == customers.index.isin(lines.customer_id[~history_mask])).all()
    baseline_mse = mean_squared_error(labels, labels.mean())
    assert (
        mean_squared_error(labels, customers.repeat_probability) <= 0.9 * baseline_mse
    )


def test_repeat_probabilities_ignore_orders_after_cutoff(assert_blind, last_day):
    assert_blind(
        lambda orders: behaviour.predict_repeat_purchases(orders).drop("ordered_again"),
        F.col("order_date") > last_day - dt.timedelta(90),
        customer_id="'other'",
    )


def test_clusters_have_lower_inertia_than_revenue_quintiles(spark, large_data, lines):
    customers = queries.customer_clusters(spark, large_data).toPandas()
    assert sorted(customers.customer_id) == sorted(lines.customer_id.unique())
    customers = customers.sort_values(["total_sales", "customer_id"], ignore_index=True)
    log_features = np.log1p(
        customers[["recency_days", "order_count", "total_sales"]].astype(float).clip(0)
    )
    features = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(customers.cluster) < compute_inertia(
        customers.index * 5 // len(customers)
    )
    centroids = features.groupby(customers.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.9


def test_recommendations_beat_popularity_baseline(spark, large_data, lines):
    recommendations = queries.product_recommendations(spark, large_data).toPandas()
    train_df = lines[lines.order_date < SPLIT]
    holdout_df = lines[lines.order_date >= SPLIT]
    holdout_pairs = set(zip(holdout_df.customer_id, holdout_df.product_id))
    recommended_pairs = list(
        zip(recommendations.customer_id, recommendations.product_id)
    )
    assert list(recommendations.bought_later) == [
        pair in holdout_pairs for pair in recommended_pairs
    ]

    buyer_counts = train_df.groupby("product_id").customer_id.nunique()
    top_products = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline_hits = sum(
        (customer, product) in holdout_pairs
        for customer, purchased in train_df.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [
            item for item in top_products[: len(purchased) + 5] if item not in purchased
        ][:5]
    )
    assert recommendations.bought_later.sum() > baseline_hits


def test_recommendations_ignore_holdout_purchases(assert_blind):
    assert_blind(
        lambda orders: recommend.backtest_recommendations(orders, SPLIT).drop(
            "bought_later"
        ),
        F.col("order_date") >= SPLIT,
        product_id="'other'",
    )


def test_recommends_up_to_five_unpurchased_products_per_customer(
    spark, awkward_data, odd_lines
):
    recommendations = queries.product_recommendations(spark, awkward_data).toPandas()
    train_df = odd_lines[odd_lines.order_date < SPLIT]
    assert set(recommendations.customer_id) <= set(train_df.customer_id)
    for customer, purchased in train_df.groupby("customer_id").product_id:
        candidates = set(train_df.product_id) - set(purchased)
        customer_recs = recommendations[recommendations.customer_id == customer]
        assert sorted(customer_recs.place) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= candidates
        )


def test_recommends_niche_products_from_similar_customers(spark):
    """A small customer group buys six niche products, each outsold by 400 popular products."""
    popular_purchases = [
        (f"C-{c}", f"common-{(c * 7 + p) % 400}") for c in range(400) for p in range(40)
    ]
    niche_purchases = [
        (f"R-{c}", f"rare-{p}") for c in range(30) for p in range(6) if p != c % 6
    ]
    purchases = spark.createDataFrame(
        pd.DataFrame(
            popular_purchases + niche_purchases, columns=["customer_id", "product_id"]
        )
    )
    recommendations = recommend.recommend_products(purchases).where(
        "place = 1 AND customer_id LIKE 'R-%'"
    )
    assert dict(values(recommendations, "customer_id", "product_id")) == {
        f"R-{c}": f"rare-{c % 6}" for c in range(30)
    }


def test_uplift_is_net_of_returns_and_counts_unusable_lines(spark):
    orders = create_orders_df(
        spark,
        order(1, quantity=4, sales=40, profit=32),
        order(2, quantity=6, sales=30, profit=18, discount="0.5"),
        order(3, quantity=-2, sales=-10, profit=-6, discount="0.5"),
        order(4, discount=None),
        order(5, discount=None, product_id="P-2"),
    )
    columns = [
        "product_id",
        "line_count",
        "unusable_lines",
        "expected_units",
        "extra_profit",
    ]
    full_price, half_price, missing_discount = values(
        pricing.estimate_discount_uplift(orders), *columns
    )
    assert full_price == pytest.approx(("P-1", 1, 1, 4, 0), abs=0.001)
    assert half_price == pytest.approx(("P-1", 2, 1, 2, -26), abs=0.001)
    assert missing_discount == ("P-2", 0, 1, 0, 0)


def test_uplift_controls_for_seasonality(spark):
    """A 20% discount adds five units for one product and none for the other, in any month."""
    cases = [
        (product, day, discount, base_units + (extra_units if discount else 0))
        for product, extra_units in (("responsive", 5), ("inert", 0))
        for day, base_units, num_discounted in (
            ("2024-03-01", 2, 2),
            ("2024-12-01", 10, 18),
        )
        for discount in [Decimal("0.2")] * num_discounted
        + [Decimal(0)] * (20 - num_discounted)
    ]
    rows = (
        order(
            row_id,
            product_id=product,
            sub_category=product,
            order_date=day,
            discount=discount,
        )
        | {"quantity": units, "sales": units * 10 * (1 - discount)}
        | {"profit": units * (10 * (1 - discount) - 2)}
        for row_id, (product, day, discount, units) in enumerate(cases)
    )
    uplift = pricing.estimate_discount_uplift(create_orders_df(spark, *rows)).where(
        "discount > 0"
    )
    unresponsive, responsive = values(
        uplift, "product_id", "extra_units", "extra_profit", "recommended"
    )
    assert unresponsive == pytest.approx(("inert", 0, -12, False), abs=0.01)
    assert responsive == pytest.approx(("responsive", 5, 18, True), abs=0.01)


@pytest.mark.parametrize(
    "name, column, low, high",
    [
        ("loss_line_classifier", "loss_probability", 0, 1),
        ("missing_discount_estimate", "estimated_discount", 0, 1),
        ("repeat_purchase_model", "repeat_probability", 0, 1),
        ("customer_clusters", "cluster", 0, 4),
        ("revenue_forecast", "forecast_sales", -1e30, 1e30),
        ("discount_uplift_model", "extra_profit", -1e30, 1e30),
    ],
)
def test_edge_case_predictions_are_within_range(
    spark, awkward_data, name, column, low, high
):
    predictions = values(getattr(queries, name)(spark, awkward_data), column)
    assert predictions and all(low <= prediction <= high for prediction in predictions)
