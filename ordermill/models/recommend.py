"""Product recommendations based on the purchases of customers with similar preferences.

Implicit ALS learns latent factors for each customer from all purchases, and K-means clusters them.
Each customer is recommended the most popular products in their cluster that they have not bought.
There is no customer-product cross join and no self-join of a customer's products, so the cost is
linear in the number of purchases.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.running import with_running_totals
from ordermill.sources.scratch import materialize

_ALS_RANK = 16
_NUM_CLUSTERS = 24
# Smooth each cluster's ranking towards global popularity with a prior of this many customers.
_PRIOR_CUSTOMERS = 20
_CUSTOMERS_PER_TASK = 20_000
_SEED = 7


def recommend_products(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` top-ranked products per customer, excluding past purchases."""
    purchases = materialize(
        orders.select("customer_id", "product_id").distinct(), "purchases"
    )
    if purchases.isEmpty():
        return purchases.selectExpr("customer_id", "0 AS place", "product_id")
    products = _index_keys(purchases, "product_id", "buyers")
    customers = materialize(_assign_preference_clusters(purchases, products), "tastes")
    rankings = materialize(_rank_products(purchases, products, customers), "rankings")

    # For a customer with n purchased products, the top n + count contain enough new candidates.
    ranks = F.sequence(F.lit(1), F.col("bought") + count)
    candidates = customers.select(
        "customer_id", "taste", F.explode(ranks).alias("rank")
    )
    final_rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return (
        candidates.join(rankings, ["taste", "rank"])
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select("customer_id", final_rank.alias("place"), "product_id")
        .filter(F.col("place") <= count)
    )


def backtest_recommendations(
    orders: DataFrame, split_date: dt.date, count: int = 5
) -> DataFrame:
    """Recommend from order lines before ``split_date`` and flag hits as ``bought_later``."""
    join_keys = ["customer_id", "product_id"]
    holdout = (
        orders.filter(F.col("order_date") >= split_date).select(*join_keys).distinct()
    )
    return (
        recommend_products(orders.filter(F.col("order_date") < split_date), count)
        .join(holdout.withColumn("hit", F.lit(True)), join_keys, "left")
        .select(
            "customer_id",
            "place",
            "product_id",
            F.isnotnull("hit").alias("bought_later"),
        )
    )


def _index_keys(purchases: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count purchases per key and add ``<key>_no``, the integer index that ALS requires."""
    counts = materialize(
        purchases.groupBy(key).agg(F.count("*").cast("int").alias(count_col)), key
    )
    ranked = with_running_totals(counts, [], [key], {"rows": F.lit(1)})
    return materialize(
        ranked.selectExpr(key, count_col, f"int(rows_before) AS {key}_no"), key
    )


def _assign_preference_clusters(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's cluster (``taste``) and distinct product count (``bought``)."""
    customers = _index_keys(purchases, "customer_id", "bought")
    num_tasks = math.ceil(customers.count() / _CUSTOMERS_PER_TASK)
    ratings = (
        purchases.join(products, "product_id")
        .join(customers, "customer_id")
        .selectExpr("customer_id_no AS user", "product_id_no AS item", "1 AS rating")
    )
    als = ALS(rank=_ALS_RANK, implicitPrefs=True, maxIter=6, seed=_SEED).setNumBlocks(
        num_tasks
    )
    factors = materialize(als.fit(ratings).userFactors, "factors")
    vectors = factors.select("id", array_to_vector("features").alias("position"))
    normalized = Normalizer(inputCol="position", outputCol="features").transform(
        vectors
    )
    # K-means initialization depends on partitioning and row order, so fix both for reproducibility.
    training_df = normalized.repartition(num_tasks, "id").sortWithinPartitions("id")
    model = KMeans(k=_NUM_CLUSTERS, seed=_SEED, maxIter=8, predictionCol="taste").fit(
        training_df
    )
    clustered = model.transform(normalized).join(
        customers, F.expr("id = customer_id_no")
    )
    return clustered.select("customer_id", "bought", "taste")


def _rank_products(
    purchases: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank all products by smoothed popularity within each preference cluster."""
    buyers = purchases.join(customers, "customer_id").selectExpr(
        "taste", "product_id", "1 AS fans"
    )
    candidates = products.select(
        F.explode(F.lit(list(range(_NUM_CLUSTERS)))).alias("taste"), "*"
    )
    prior = F.max("buyers") * _PRIOR_CUSTOMERS / max(customers.count(), 1)
    # Each window partition has one row per product, so it does not grow with the number of orders.
    rank_window = Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
    return (
        buyers.unionByName(candidates, allowMissingColumns=True)
        .groupBy("taste", "product_id")
        .agg((F.count("fans") + prior).alias("score"))
        .select("taste", "product_id", F.row_number().over(rank_window).alias("rank"))
    )
