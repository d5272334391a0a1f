"""Logistic regression on binned features, so optimisation cost does not grow with row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize


def fit_logistic_regression(
    training_df: DataFrame, label: Column, features: Mapping[str, Column], grid: float
) -> Column:
    """Fit a model of a boolean ``label`` and return a probability expression over ``features``.

    Features must be non-null. They are rounded to multiples of ``grid``, and identical rows are
    aggregated into counts. The optimiser iterates over this small weighted table, so the training
    data is scanned only once.
    """
    binned_features = (
        (F.rint(value / grid) * grid).alias(name) for name, value in features.items()
    )
    grouped = training_df.groupBy(*binned_features, label.cast("int").alias("label"))
    bin_counts = materialize(grouped.count(), "cells")
    label_counts = dict(bin_counts.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))

    examples = bin_counts.withColumn("features", array_to_vector(F.array(*features)))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(examples)
    # Round away the noise caused by floating-point summation order.
    weights = (round(float(weight), 4) for weight in model.coefficients)
    terms = (value * weight for value, weight in zip(features.values(), weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))
