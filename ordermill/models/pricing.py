"""Models of discount effects on margin, losses and demand, and imputation of missing discounts.

These models are tables of per-product statistics. They are materialized before the join to order
lines, so Spark knows their size and broadcasts them only when they are small. Best-selling products
are salted to limit skew if Spark falls back to a shuffle join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import order_month
from ordermill.functions.rounding import ratio
from ordermill.models.logistic import fit_logistic_regression
from ordermill.operators.skew import salted_join_groups
from ordermill.sources.scratch import materialize

# Weight of the sub-category prior in each product's discount response, in units of summed squared
# discount deviations. Equivalent to about 200 order lines.
_RESPONSE_PRIOR = 8.0
_PRODUCT_KEY = ["sub_category", "product_id"]


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _unit_price() -> Column:
    """Return sales per unit if positive, otherwise null (e.g. for free or zero-quantity lines)."""
    price = ratio(F.col("sales"), F.col("quantity"))
    return F.when(price > 0, price)


def fit_margin_regression(orders: DataFrame) -> DataFrame:
    """Return each sub-category's least-squares fit of margin on discount and break-even point."""
    # Integers are exact as doubles, so scaling first makes equal margins produce identical doubles.
    margin = ratio(F.col("profit") * 10_000, F.col("sales") * 10_000)
    points = orders.filter("sales > 0 AND discount IS NOT NULL").select(
        "sub_category", F.col("discount").cast("double").alias("x"), margin.alias("y")
    )
    discounts_vary, margins_vary = (F.min(axis) < F.max(axis) for axis in "xy")
    slope = F.when(
        discounts_vary, F.when(margins_vary, F.regr_slope("y", "x")).otherwise(0.0)
    )
    intercept = F.avg("y") - slope * F.avg("x")
    return points.groupBy("sub_category").agg(
        F.count("*").alias("line_count"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.when(discounts_vary & margins_vary, F.regr_r2("y", "x")).alias("r_squared"),
        F.when(slope < 0, -intercept / slope).alias("break_even_discount"),
    )


def predict_loss_probabilities(orders: DataFrame, split: dt.date) -> DataFrame:
    """Predict the loss probability of each line on or after ``split``, training on earlier lines.

    A line makes a loss if it sells below cost. Cost is estimated from the product's unit cost,
    falling back to the sub-category's ratio of cost to list price for new products. Logistic
    regression then maps the predicted margin to a probability.
    """
    is_training = F.col("order_date") < split
    paid_fraction = 1 - _clamp(F.zeroifnull("discount"), -1, 0.99)
    list_value = (F.col("sales") / paid_fraction).cast("decimal(18,4)")
    costs = _estimate_product_costs(
        orders, is_training & F.expr("quantity > 0 AND sales > 0"), list_value
    )
    lines = salted_join_groups(
        orders, costs, _PRODUCT_KEY, size="lines", spread_by="row_id"
    )

    expected_cost = F.coalesce(
        F.expr("unit_cost * quantity"), F.col("cost_ratio") * list_value
    )
    scaled_margin = F.zeroifnull(
        ratio(F.col("sales") - expected_cost, F.abs("sales") + F.abs(expected_cost))
    )
    is_sale = F.col("sales") > 0
    features = {
        "sale_headroom": F.when(is_sale, scaled_margin).otherwise(0.0),
        "return_headroom": F.when(F.col("sales") < 0, scaled_margin).otherwise(0.0),
        "is_free": (F.col("sales") == 0).cast("double"),
    }
    is_loss = F.col("profit") < 0
    probability = fit_logistic_regression(
        lines.filter(is_training), is_loss, features, grid=0.005
    )
    return lines.filter(~is_training).select(
        "row_id", is_loss.alias("is_loss"), probability.alias("loss_probability")
    )


def _estimate_product_costs(
    orders: DataFrame, is_training: Column, list_value: Column
) -> DataFrame:
    """Return each product's ``lines`` count, ``unit_cost`` and sub-category ``cost_ratio``."""
    amounts = {
        "cost": F.expr("sales - profit"),
        "units": F.col("quantity"),
        "list": list_value,
    }
    products = materialize(
        orders.groupBy(*_PRODUCT_KEY).agg(
            F.count("*").alias("lines"),
            *(
                F.sum(F.when(is_training, amount)).alias(name)
                for name, amount in amounts.items()
            ),
        ),
        "products",
    )
    cost_ratios = products.groupBy("sub_category").agg(
        ratio(F.sum("cost"), F.sum("list")).alias("cost_ratio")
    )
    costs = products.withColumn("unit_cost", ratio(F.col("cost"), F.col("units")))
    return materialize(costs.join(cost_ratios, "sub_category").drop(*amounts), "costs")


def estimate_discounts(orders: DataFrame, split: dt.date) -> DataFrame:
    """Estimate discounts for lines with a null discount or an order date on or after ``split``.

    Each product's list price and an overall annual inflation rate are fitted on the training lines.
    The estimate is the fraction by which a line's unit price is below list price, falling back to
    the median discount if either price is missing.
    """
    is_training = F.isnotnull("discount") & (F.col("order_date") < split)
    years = (F.year("order_date") - split.year).alias("years")
    log_list_price = F.when(
        is_training, F.ln(F.try_divide(_unit_price(), 1 - F.col("discount")))
    )
    yearly_prices = orders.groupBy("product_id", years).agg(
        F.avg(log_list_price).alias("log_price"),
        F.count(log_list_price).alias("priced"),
        F.count("*").alias("lines"),
    )
    by_product = materialize(yearly_prices, "prices").groupBy("product_id")
    moments = by_product.agg(
        F.regr_sxy("log_price", "years").alias("xy"),
        F.regr_sxx("log_price", "years").alias("xx"),
    )
    (inflation,) = moments.agg(
        F.round(F.zeroifnull(ratio(F.sum("xy"), F.sum("xx"))), 9)
    ).first()
    log_price_at_split = F.col("log_price") - F.col("years") * inflation
    prices = by_product.agg(
        ratio(F.sum(log_price_at_split * F.col("priced")), F.sum("priced")).alias(
            "log_price"
        ),
        F.sum("lines").alias("lines"),
    )

    implied_discount = 1 - _unit_price() * F.exp(
        -F.col("log_price") - years * inflation
    )
    median = _median_discount(orders.filter(is_training))
    estimate = _clamp(
        F.coalesce(F.nanvl(implied_discount, F.lit(None)), F.lit(median)), 0.0, 1.0
    )
    return salted_join_groups(
        orders.filter(~is_training),
        materialize(prices, "prices"),
        ["product_id"],
        "lines",
        "row_id",
    ).select("row_id", "discount", F.round(estimate, 2).alias("estimated_discount"))


def _median_discount(lines: DataFrame) -> float:
    """Compute the exact median from value counts; the column type allows at most 20,000 values."""
    counts = sorted(lines.groupBy("discount").count().collect())
    remaining = sum(count for _, count in counts) / 2
    for discount, count in counts:
        remaining -= count
        if remaining <= 0:
            return float(discount)
    return 0.0


def estimate_discount_uplift(orders: DataFrame) -> DataFrame:
    """Estimate unit and profit uplift per order line for each product and observed discount level.

    The response of units to discount is estimated within each product and month to control for
    product popularity and seasonality. Estimates for products with few lines are shrunk towards
    their sub-category. ``recommended`` marks the most profitable level for each product.

    The estimate is causal provided that discounts within a month are not assigned by order size. It
    measures additional units per line, not whether a discount generates additional orders.

    Returns are netted into units and profit, and free lines lower the realised price. Only lines
    with a null discount or a discount of 100% or more are excluded; their count is reported as
    ``unusable_lines`` on every row for the product.
    """
    discount_stats = materialize(
        orders.groupBy(*_PRODUCT_KEY, order_month().alias("month"), "discount")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.expr("sum(abs(bigint(quantity))) AS moved"),
            F.expr("sum(sign(quantity) * sales) AS sales"),
            F.expr("sum(sign(quantity) * (sales - profit)) AS cost"),
        )
        .withColumn(
            "level", F.when(F.col("discount") < 1, F.col("discount").cast("double"))
        ),
        "cells",
    )
    usable_stats = discount_stats.filter("level IS NOT NULL")
    monthly_stats = usable_stats.groupBy(*_PRODUCT_KEY, "month").agg(
        *(F.sum(name).alias(name) for name in ("lines", "units", "moved", "cost")),
        F.expr("sum(sales / (1 - level)) AS list_value"),
        F.expr("sum(lines * level) AS levels"),
        F.expr(
            "sum(units * level) - sum(lines * level) * sum(units) / sum(lines) AS covariation"
        ),
        F.expr(
            "sum(lines * level * level) - pow(sum(lines * level), 2) / sum(lines) AS variation"
        ),
    )
    product_stats = monthly_stats.groupBy(*_PRODUCT_KEY).agg(
        F.expr("sum(units) / sum(lines) AS mean_units"),
        F.expr("sum(moved) / sum(lines) AS mean_moved"),
        F.expr("sum(levels) / sum(lines) AS mean_level"),
        F.expr("sum(list_value) / greatest(sum(moved), 1) AS list_price"),
        F.expr("sum(cost) / greatest(sum(moved), 1) AS unit_cost"),
        F.expr(
            "sum(covariation) * sum(lines) / greatest(sum(moved), 1) AS covariation"
        ),
        F.expr("sum(variation) AS variation"),
    )
    sub_category_priors = product_stats.groupBy("sub_category").agg(
        F.expr(
            f"sum(covariation) / (sum(variation) + 1e-6) * {_RESPONSE_PRIOR} AS prior"
        )
    )
    responses = product_stats.join(sub_category_priors, "sub_category").withColumn(
        "response", F.expr(f"(covariation + prior) / (variation + {_RESPONSE_PRIOR})")
    )

    zero_discount = discount_stats.select(
        *_PRODUCT_KEY, F.lit(0).cast("decimal(4,2)"), F.lit(0)
    )
    levels = (
        usable_stats.select(*_PRODUCT_KEY, "discount", "lines")
        .union(zero_discount)
        .groupBy(*_PRODUCT_KEY, "discount")
        .agg(F.sum("lines").alias("line_count"))
    )
    unusable_counts = discount_stats.groupBy(*_PRODUCT_KEY).agg(
        F.expr("sum(if(level IS NULL, lines, 0)) AS unusable_lines")
    )

    def predict_units(level: Column) -> Column:
        change = F.expr("mean_moved * response") * (level - F.col("mean_level"))
        return F.greatest(F.col("mean_units") + change, F.expr("least(mean_units, 0)"))

    def predict_profit(level: Column) -> Column:
        return predict_units(level) * F.zeroifnull(
            F.col("list_price") * (1 - level) - F.col("unit_cost")
        )

    level = F.col("discount").cast("double")
    baseline = F.lit(0.0)
    profit_window = Window.partitionBy(*_PRODUCT_KEY).orderBy(
        F.desc("extra_profit"), "discount"
    )
    return (
        levels.join(unusable_counts, _PRODUCT_KEY)
        .join(responses, _PRODUCT_KEY, "left")
        .select(
            *levels.columns,
            "unusable_lines",
            F.round(predict_units(level), 6).alias("expected_units"),
            F.round(predict_units(level) - predict_units(baseline), 6).alias(
                "extra_units"
            ),
            F.round(predict_profit(level) - predict_profit(baseline), 6).alias(
                "extra_profit"
            ),
        )
        .withColumn("recommended", F.row_number().over(profit_window) == 1)
    )
