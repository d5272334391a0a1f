"""Exact percentiles for metrics that the standard views report only as means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import exact_sum, ship_days
from ordermill.functions.rounding import ratio
from ordermill.operators.running import percentile, value_ranks

_PERCENTILES = {"median": 50, "p90": 90, "p99": 99}


def compute_order_value_stats(orders: DataFrame) -> DataFrame:
    """Compute mean lines per order and the mean, percentiles and max of order value by segment."""
    order_totals = orders.groupBy("segment", "order_id").agg(
        F.count("*").alias("lines"), exact_sum("sales").alias("value")
    )
    agg_exprs = (F.sum("lines").alias("lines"), F.sum("value").alias("sales"))
    ranks = value_ranks(order_totals, ["segment"], "value", *agg_exprs)
    order_count = F.sum("copies")
    return ranks.groupBy("segment").agg(
        order_count.alias("order_count"),
        ratio(F.sum("lines"), order_count).alias("mean_lines"),
        ratio(F.sum("sales"), order_count).alias("mean_value"),
        *(
            percentile("value", pct).alias(f"{name}_value")
            for name, pct in _PERCENTILES.items()
        ),
        F.max("value").alias("max_value"),
    )


def compute_ship_days_percentiles(orders: DataFrame) -> DataFrame:
    """Compute days-to-ship percentiles per ship mode and region.

    Negative durations are excluded from the percentiles and counted separately.
    """
    group_keys = ["ship_mode", "region"]
    durations = orders.select(
        *group_keys, F.when(ship_days() >= 0, ship_days()).alias("days")
    )
    ranks = value_ranks(
        durations, group_keys, "days", F.count_if(F.isnull("days")).alias("negative")
    )
    return ranks.groupBy(*group_keys).agg(
        F.sum("copies").alias("line_count"),
        F.sum("negative").alias("negative_lines"),
        *(
            percentile("days", pct).alias(f"{name}_days")
            for name, pct in _PERCENTILES.items()
        ),
        F.max("days").alias("max_days"),
    )
