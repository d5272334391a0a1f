"""Train models on a data directory's ``raw_orders`` and return predictions with holdout actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import behaviour, forecast, pricing, recommend
from ordermill.sources.datasets import RAW_ORDERS

# Lines ordered before this date are used for training; the rest are held out for evaluation.
SPLIT = dt.date(2025, 1, 1)


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount and find the break-even discount for each sub-category."""
    return pricing.fit_margin_regression(RAW_ORDERS.read(spark, data_dir))


def loss_line_classifier(
    spark: SparkSession, data_dir: str, split: dt.date = SPLIT
) -> DataFrame:
    """Return the predicted loss probability and actual outcome for each holdout line."""
    return pricing.predict_loss_probabilities(RAW_ORDERS.read(spark, data_dir), split)


def missing_discount_estimate(
    spark: SparkSession, data_dir: str, split: dt.date = SPLIT
) -> DataFrame:
    """Impute missing discounts, and estimate discounts on holdout lines for evaluation."""
    return pricing.estimate_discounts(RAW_ORDERS.read(spark, data_dir), split)


def discount_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit and profit uplift for each product and discount level."""
    return pricing.estimate_discount_uplift(RAW_ORDERS.read(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last 91 days."""
    return forecast.backtest_forecast(RAW_ORDERS.read(spark, data_dir), horizon=91)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five behavioural clusters."""
    return behaviour.cluster_customers(RAW_ORDERS.read(spark, data_dir), clusters=5)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability and actual outcome."""
    return behaviour.predict_repeat_purchases(
        RAW_ORDERS.read(spark, data_dir), horizon=90
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, split: dt.date = SPLIT
) -> DataFrame:
    """Recommend five new products per customer and flag those they later purchased."""
    return recommend.backtest_recommendations(
        RAW_ORDERS.read(spark, data_dir), split, count=5
    )
