"""Customer behaviour models: segmentation and repeat purchase prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.customers import compute_rfm_metrics
from ordermill.models.logistic import fit_logistic_regression
from ordermill.sources.scratch import materialize

_SEED = 7


def cluster_customers(orders: DataFrame, clusters: int = 5) -> DataFrame:
    """Cluster customers with k-means on log-scaled, standardised recency, order count and sales."""
    customers = compute_rfm_metrics(orders)
    log_features = [
        F.log1p(F.greatest(name, F.lit(0))) for name in customers.columns[1:]
    ]
    stats = customers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_features, stats)
        if varies
    ]
    if not scaled_features:
        return customers.withColumn("cluster", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=clusters, seed=_SEED, tol=0.01, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def predict_repeat_purchases(orders: DataFrame, horizon: int = 90) -> DataFrame:
    """Return each customer's repeat purchase probability and outcome for the last ``horizon`` days.

    To avoid leakage, predictions use no data after the cutoff. The model is trained on two earlier
    snapshots whose labels were known by then: one horizon earlier, and one year earlier to match
    the season.
    """
    (max_date,) = orders.agg(F.max("order_date")).first()
    cutoff = F.date_sub(F.lit(max_date or dt.date.today()), horizon)
    snapshot_offsets = {"now": 0, "recent": horizon, "last_year": max(364, horizon)}

    # ``age`` is the number of days before the cutoff, so it is negative for later dates.
    purchases = orders.select(
        "customer_id", "order_id", F.datediff(cutoff, "order_date").alias("age")
    )
    per_order = purchases.groupBy("customer_id", "order_id").agg(
        F.max("age").alias("first_age"),
        *(
            F.expr(f"min(if(age >= {offset}, age, NULL)) AS last_{name}")
            for name, offset in snapshot_offsets.items()
        ),
        *(
            F.expr(
                f"bool_or(age < {offset} AND age >= {offset - horizon}) AS again_{name}"
            )
            for name, offset in snapshot_offsets.items()
        ),
    )
    snapshots = (
        F.expr(
            f"struct('{name}' AS snapshot, count(last_{name}) AS past_orders, "
            f"min(last_{name}) - {offset} AS idle_days, max(first_age) - {offset} AS known_days, "
            f"bool_or(again_{name}) AS ordered_again)"
        )
        for name, offset in snapshot_offsets.items()
    )
    customers = materialize(
        per_order.groupBy("customer_id")
        .agg(F.array(*snapshots).alias("snapshots"))
        .select("customer_id", F.inline("snapshots"))
        .filter("past_orders > 0"),
        "snapshots",
    )

    orders_per_day = F.col("past_orders") / (F.col("known_days") + horizon)
    features = {
        "pace": F.ln(orders_per_day),
        "experience": F.ln("past_orders"),
        "orders_missed": F.log1p(orders_per_day * F.col("idle_days")),
    }
    probability = fit_logistic_regression(
        customers.filter("snapshot != 'now'"),
        F.col("ordered_again"),
        features,
        grid=0.1,
    )
    return customers.filter("snapshot = 'now'").select(
        "customer_id",
        "past_orders",
        "ordered_again",
        probability.alias("repeat_probability"),
    )
