"""Product analytics: top sellers, loss makers, discount impact and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import measures as m
from ordermill.functions.measures import exact_sum
from ordermill.functions.rounding import ratio, rounded_ratio
from ordermill.operators.pairs import frequent_pairs
from ordermill.sources.scratch import materialize

_BAND_COLUMNS = {
    m.MISSING_BAND: "margin_missing",
    m.NO_DISCOUNT_BAND: "margin_none",
    m.LOW_BAND: "margin_1_20",
    m.MIDDLE_BAND: "margin_21_40",
    m.HIGH_BAND: "margin_41_plus",
}


def get_top_products(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by sales in each sub-category, with their latest names."""
    group_keys = ["category", "sub_category"]
    # Pack the date and row_id into one number; max() on a struct would require sorting the rows.
    recency = F.unix_date("order_date").cast("decimal(10,0)") * F.expr(
        str(2**64)
    ) + F.col("row_id")
    totals_by_name = orders.groupBy(*group_keys, "product_id", "product_name").agg(
        F.sum("sales").alias("sales"),
        m.units().alias("units"),
        F.max(recency).alias("recency"),
    )
    order_counts = orders.groupBy(*group_keys, "product_id").agg(
        m.orders().alias("orders")
    )
    products = (
        totals_by_name.unionByName(order_counts, allowMissingColumns=True)
        .groupBy(*group_keys, "product_id")
        .agg(
            F.max_by("product_name", "recency").alias("product_name"),
            exact_sum("sales").alias("total_sales"),
            F.sum("units").alias("total_units"),
            F.sum("orders").alias("order_count"),
        )
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total_sales"), "product_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked = products.select(*group_keys, rank, *products.columns[len(group_keys) :])
    return ranked.filter(F.col("place") <= count)


def find_loss_making_products(orders: DataFrame) -> DataFrame:
    """Find products with negative total profit, splitting it between discounted and other lines."""
    is_discounted = F.zeroifnull("discount") > 0
    return (
        orders.groupBy("product_id")
        .agg(
            m.lines().alias("line_count"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            exact_sum("sales").alias("total_sales"),
            exact_sum("profit").alias("total_profit"),
            exact_sum("profit", is_discounted).alias("discounted_profit"),
            exact_sum("profit", ~is_discounted).alias("other_profit"),
        )
        .filter("total_profit < 0")
    )


def compute_margin_by_discount(orders: DataFrame) -> DataFrame:
    """Compute each sub-category's profit margin, overall and pivoted by discount band."""
    bands = orders.groupBy(
        "category", "sub_category", m.discount_band().alias("band")
    ).agg(
        m.margin_pct().alias("margin"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    return bands.groupBy("category", "sub_category").agg(
        m.margin_pct().alias("margin_all"),
        *(
            F.max(F.when(F.col("band") == band, F.col("margin"))).alias(column)
            for band, column in _BAND_COLUMNS.items()
        ),
    )


def compute_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each sub-category's quarterly sales.

    For products with positive net units in both quarters, ``volume_effect`` is the change in units
    at the prior-year average price and ``price_effect`` is the remainder, including discounts.
    ``range_effect`` is the change for all other products. The three sum to the total change.
    Quarters are compared when both fall within the table's date range. A sub-category with no
    order lines in one of the two quarters is treated as having zero sales in that quarter.
    """
    product_keys = ["sub_category", "product_id"]
    quarterly = orders.groupBy(
        *product_keys, F.trunc("order_date", "quarter").alias("sold_in")
    ).agg(m.units().alias("units"), F.sum("sales").alias("sales"))
    first_quarter, last_quarter = (
        quarterly.agg(fn("sold_in")).scalar() for fn in (F.min, F.max)
    )
    year_over_year = (
        quarterly.withColumn("ago", F.explode(F.lit([0, 12])))
        .groupBy(*product_keys, F.add_months("sold_in", F.col("ago")).alias("quarter"))
        .agg(
            *(
                F.sum(F.when(F.col("ago") == months, F.col(metric))).alias(
                    f"{metric}_{period}"
                )
                for period, months in (("now", 0), ("then", 12))
                for metric in ("units", "sales")
            )
        )
    )
    is_comparable = F.expr("(units_now > 0 AND units_then > 0) IS TRUE")
    sales_change = F.zeroifnull("sales_now") - F.zeroifnull("sales_then")
    prior_year_price = rounded_ratio(F.col("sales_then"), F.col("units_then"), 4)
    volume_effect = F.expr("units_now - units_then") * prior_year_price
    effects = {
        "volume_effect": F.when(is_comparable, volume_effect),
        "price_effect": F.when(is_comparable, sales_change - volume_effect),
        "range_effect": F.when(~is_comparable, sales_change),
    }
    return (
        year_over_year.groupBy("sub_category", "quarter")
        .agg(
            exact_sum("sales_then").alias("sales_year_before"),
            *(
                F.zeroifnull(F.sum(effect)).cast("decimal(38,4)").alias(name)
                for name, effect in effects.items()
            ),
            exact_sum("sales_now").alias("total_sales"),
        )
        .filter(F.col("quarter").between(F.add_months(first_quarter, 12), last_quarter))
    )


def find_product_pairs(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders and compute their lift."""
    basket_items = orders.selectExpr("order_id AS basket", "product_id AS item")
    return frequent_pairs(basket_items, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "both AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "double(both) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(
    orders: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find all sub-category itemsets that meet both ``min_orders`` and ``min_support``.

    Basket size is bounded by the number of sub-categories, regardless of the order's line count.
    """
    per_order = orders.groupBy("order_id").agg(
        F.collect_set("sub_category").alias("items")
    )
    baskets = materialize(per_order.select("items"), "baskets")
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count * min_support))
    # FP-growth rounds support up to a count; subtract 0.5 so float error cannot raise that count.
    support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("items"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("order_count"),
        ratio(F.col("freq"), F.lit(basket_count)).alias("support"),
    )
