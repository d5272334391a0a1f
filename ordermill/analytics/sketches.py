"""Approximate aggregations that use bounded-size sketches to avoid shuffling every ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import exact_sum, order_month

# 2^14 registers give a standard error of 0.8% in at most 8 KB, so 5% is six standard errors.
_HLL_BITS = 14
_QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_HEAVY_HITTER_FIELDS = ["customer_id", "product_id", "city"]


def _id_sketch(column: str) -> Column:
    # Hash first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS)


def estimate_monthly_distinct_counts(orders: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders, customers and products per month and region."""
    return orders.groupBy(order_month().alias("month"), "region").agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_estimate(_id_sketch(f"{entity}_id")).alias(f"approx_{entity}s")
            for entity in ("order", "customer", "product")
        ),
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build daily totals and mergeable HLL sketches to estimate any period's distinct counts."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("lines"),
        exact_sum("sales").alias("sales"),
        _id_sketch("order_id").alias("orders"),
        _id_sketch("customer_id").alias("customers"),
    )


def roll_up_sketches(daily_df: DataFrame) -> DataFrame:
    """Roll up :func:`build_daily_sketches` output by month, quarter, year and all time."""
    periods = daily_df.withColumn(
        "grain", F.explode(F.lit(["month", "quarter", "year", "all"]))
    )
    # trunc() returns null for the unsupported unit "all", which groups all days into one period.
    return (
        periods.groupBy("grain", F.expr("trunc(order_date, grain) AS period"))
        .agg(
            F.coalesce("period", F.min("order_date")).alias("period_start"),
            F.sum("lines").alias("line_count"),
            exact_sum("sales").alias("total_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .drop("period")
    )


def estimate_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate quantiles of line-level sales and profit per sub-category."""
    measures = ["sales", "profit"]
    probs = [percent / 100 for percent in _QUANTILE_PERCENTS]
    quantiles = orders.groupBy("sub_category").agg(
        F.count("*").alias("line_count"),
        *(
            F.percentile_approx(name, probs, _QUANTILE_ACCURACY).alias(name)
            for name in measures
        ),
    )
    quantile_map = F.map_from_arrays(F.lit(list(_QUANTILE_PERCENTS)), "quantiles")
    return (
        quantiles.unpivot(
            ["sub_category", "line_count"], measures, "measure", "quantiles"
        )
        .select("*", F.explode(quantile_map).alias("percent", "approx_value"))
        .select("sub_category", "measure", "percent", "line_count", "approx_value")
    )


def find_heavy_hitters(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Find customers, products and cities that appear on at least ``share`` of all order lines.

    A frequent-items sketch yields at most ``2 / share`` candidates per field with no false
    negatives. A second pass counts only those, so neither pass shuffles all distinct values.
    """
    candidates = orders.stat.freqItems(_HEAVY_HITTER_FIELDS, share / 2).first()
    candidate_columns = (
        F.when(F.col(field).isin(values), F.col(field)).alias(field)
        for field, values in zip(_HEAVY_HITTER_FIELDS, candidates)
    )
    return (
        orders.select(*candidate_columns)
        .unpivot([], _HEAVY_HITTER_FIELDS, "field", "value")
        .groupBy("field", "value")
        .agg(F.count("value").alias("approx_lines"))
        .filter(F.col("approx_lines") / max(orders.count(), 1) >= share)
    )


def sample_orders(orders: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample orders deterministically by hashing ``order_id``, keeping all their lines."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("order_id"), 11) / float(2**53)
    return orders.filter(uniform_hash < fraction)
