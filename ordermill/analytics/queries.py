"""Entry points that run the analytics queries on a data directory's ``raw_orders`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, products, returns, sketches, spread, trends
from ordermill.sources.datasets import RAW_ORDERS
from ordermill.sources.scratch import materialize


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales metrics for every combination of year, region, category and segment."""
    return trends.build_sales_cube(RAW_ORDERS.read(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per sub-category, with growth rates and year-to-date totals."""
    return trends.compute_monthly_growth(RAW_ORDERS.read(spark, data_dir))


def rolling_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day sales, orders and active customers for each day."""
    return trends.compute_rolling_metrics(RAW_ORDERS.read(spark, data_dir), days=30)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a region's revenue deviates sharply from its baseline."""
    return trends.detect_revenue_anomalies(RAW_ORDERS.read(spark, data_dir))


def order_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value statistics per segment, including exact percentiles."""
    return spread.compute_order_value_stats(RAW_ORDERS.read(spark, data_dir))


def ship_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days-to-ship percentiles per ship mode and region."""
    return spread.compute_ship_days_percentiles(RAW_ORDERS.read(spark, data_dir))


def shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unshipped order lines per ship mode and day."""
    return trends.compute_shipping_backlog(RAW_ORDERS.read(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sub-category's YoY quarterly sales change into volume, price and range effects."""
    return products.compute_revenue_bridge(RAW_ORDERS.read(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original sale and compute the remaining units."""
    return returns.match_returns(RAW_ORDERS.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each sub-category."""
    return products.get_top_products(RAW_ORDERS.read(spark, data_dir), count=5)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with negative total profit."""
    return products.find_loss_making_products(RAW_ORDERS.read(spark, data_dir))


def discount_margin_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit margin by sub-category and discount band."""
    return products.compute_margin_by_discount(RAW_ORDERS.read(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders and compute their lift."""
    return products.find_product_pairs(RAW_ORDERS.read(spark, data_dir), min_orders=3)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of sub-categories purchased in the same order."""
    return products.find_frequent_itemsets(RAW_ORDERS.read(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's chronological order history."""
    return customers.build_order_history(RAW_ORDERS.read(spark, data_dir))


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute their cumulative revenue share."""
    return customers.compute_customer_pareto(RAW_ORDERS.read(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(RAW_ORDERS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(RAW_ORDERS.read(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate customer accounts into identity groups."""
    return customers.resolve_customer_identities(RAW_ORDERS.read(spark, data_dir))


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per month and region."""
    return sketches.estimate_monthly_distinct_counts(RAW_ORDERS.read(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and roll them up to estimate each period's distinct counts."""
    daily_sketches = materialize(
        sketches.build_daily_sketches(RAW_ORDERS.read(spark, data_dir)), "sketches"
    )
    return sketches.roll_up_sketches(daily_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line-level sales and profit per sub-category."""
    return sketches.estimate_amount_quantiles(RAW_ORDERS.read(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and cities that appear on at least 1% of order lines."""
    return sketches.find_heavy_hitters(RAW_ORDERS.read(spark, data_dir), share=0.01)


def order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines for a deterministic 10% sample of orders."""
    return sketches.sample_orders(RAW_ORDERS.read(spark, data_dir), fraction=0.1)
