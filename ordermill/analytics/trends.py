"""Sales trends over time and aggregates across the dashboard's filter dimensions.

Order lines are always aggregated before window functions are applied, so each window partition
has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import exact_sum, month_number, order_month
from ordermill.functions.rounding import EXACT_SUM_TYPE, ratio
from ordermill.operators.cube import count_distinct_cube
from ordermill.sources.scratch import materialize

_CUBE_DIMENSIONS = ["order_year", "region", "category", "segment"]


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of line, order and customer counts, sales and profit over four dimensions."""
    lines = orders.withColumn("order_year", F.year("order_date"))
    amount_aggs = [F.sum(name).alias(name) for name in ("sales", "profit")]
    metrics = (
        lines.groupBy(*_CUBE_DIMENSIONS)
        .agg(F.count("*").alias("lines"), *amount_aggs)
        .cube(*_CUBE_DIMENSIONS)
        .agg(F.sum("lines").alias("lines"), *amount_aggs)
    )
    for id_col, count_col in (("order_id", "orders"), ("customer_id", "customers")):
        distinct_counts = count_distinct_cube(
            lines, _CUBE_DIMENSIONS, id_col, count_col
        )
        metrics = metrics.unionByName(distinct_counts, allowMissingColumns=True)
    return metrics.groupBy(*_CUBE_DIMENSIONS).agg(
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        F.sum("customers").alias("unique_customers"),
        exact_sum("sales").alias("total_sales"),
        exact_sum("profit").alias("total_profit"),
    )


def compute_monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly sales, year-to-date sales, and MoM and YoY growth per sub-category."""
    monthly = orders.groupBy("sub_category", order_month().alias("month")).agg(
        exact_sum("sales").alias("total_sales")
    )
    month_window = Window.partitionBy("sub_category").orderBy(month_number("month"))
    growth = {}
    for name, lag_months in (("mom_growth", 1), ("yoy_growth", 12)):
        baseline = F.max("total_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        growth[name] = F.when(
            baseline > 0, ratio(F.col("total_sales") - baseline, baseline)
        )
    ytd_window = Window.partitionBy("sub_category", F.year("month")).orderBy("month")
    ytd = F.sum("total_sales").over(ytd_window).cast(EXACT_SUM_TYPE)
    return monthly.withColumns(growth).select(
        *monthly.columns, ytd.alias("ytd_sales"), *growth
    )


def compute_rolling_metrics(orders: DataFrame, days: int = 30) -> DataFrame:
    """Compute sales and distinct order and customer counts over the trailing ``days`` per date.

    To avoid exploding each line into every window that contains it, daily sales and daily ID
    occurrences are represented as intervals of window end dates. Identical ID intervals are
    aggregated before they are exploded.
    """
    daily = materialize(
        orders.groupBy("order_date").agg(F.sum("sales").alias("sales")), "days"
    )
    intervals = daily.select("order_date", F.lit(days).alias("length"), "sales")
    full_date_range = daily.agg(
        F.min("order_date").alias("order_date"),
        (F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("length"),
    )
    for extra_intervals in (
        full_date_range,
        _count_active_intervals(orders, "order_id", days).withColumnRenamed(
            "count", "orders"
        ),
        _count_active_intervals(orders, "customer_id", days).withColumnRenamed(
            "count", "customers"
        ),
    ):
        intervals = intervals.unionByName(extra_intervals, allowMissingColumns=True)
    return (
        intervals.withColumn("last_day", F.expr("order_date + length - 1"))
        .withColumn("end_date", F.expr("explode(sequence(order_date, last_day))"))
        .filter(F.col("end_date") <= daily.agg(F.max("order_date")).scalar())
        .groupBy("end_date")
        .agg(
            exact_sum("sales").alias("total_sales"),
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            F.zeroifnull(F.sum("customers")).alias("active_customers"),
        )
    )


def _count_active_intervals(orders: DataFrame, id_col: str, days: int) -> DataFrame:
    """Count IDs per active interval, which runs until the ID recurs or ``days`` have elapsed."""
    next_order_date = F.lead("order_date").over(
        Window.partitionBy(id_col).orderBy("order_date")
    )
    return (
        orders.select(id_col, "order_date")
        .distinct()
        .withColumn(
            "length", F.least(F.datediff(next_order_date, "order_date"), F.lit(days))
        )
        .groupBy("order_date", "length")
        .count()
    )


def build_daily_series(orders: DataFrame, group_col: str) -> DataFrame:
    """Return daily line counts and sales per group, zero-filled over the table's date range."""
    daily = materialize(
        orders.groupBy(group_col, "order_date").agg(
            F.count("*").alias("lines"), F.sum("sales").alias("sales")
        ),
        "days",
    )
    date_range = daily.agg(
        F.sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    groups = daily.select(group_col).distinct().withColumn("days", date_range)
    date_spine = groups.select(group_col, F.explode("days").alias("order_date"))
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(group_col, "order_date")
        .agg(
            F.zeroifnull(F.sum("lines")).alias("lines"),
            exact_sum("sales").alias("total_sales"),
        )
    )


def detect_revenue_anomalies(orders: DataFrame) -> DataFrame:
    """Find days when a region's sales are more than double or less than half of its baseline.

    The baseline is the median for the same weekday over the previous seven weeks.
    """
    weekday_window = Window.partitionBy("region", F.weekday("order_date")).orderBy(
        "order_date"
    )
    lookback_window = weekday_window.rowsBetween(-7, -1)
    return (
        build_daily_series(orders, "region")
        .withColumn(
            "earlier", F.sort_array(F.collect_list("total_sales").over(lookback_window))
        )
        .filter("size(earlier) = 7")
        .selectExpr(
            "region",
            "order_date",
            "total_sales",
            "element_at(earlier, 4) AS usual_sales",
        )
        .withColumn(
            "direction",
            F.when(F.expr("total_sales > 2 * usual_sales"), "high").when(
                F.expr("2 * total_sales < usual_sales"), "low"
            ),
        )
        .filter("usual_sales > 0 AND direction IS NOT NULL")
    )


def compute_shipping_backlog(orders: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of unshipped lines over each ship mode's date range.

    Uses a running total of order and ship events to avoid exploding a line into every day it is
    open. Lines shipped before their order date never enter the backlog; ``early_lines`` counts
    them by order date.
    """
    intervals = orders.groupBy("ship_mode", "order_date", "ship_date").agg(
        F.expr("count_if(ship_date >= order_date) AS lines"),
        F.expr("count_if(ship_date < order_date) AS early"),
        exact_sum("sales", F.expr("ship_date >= order_date")).alias("sales"),
    )
    order_event = "order_date AS day, lines AS ordered, 0L AS shipped, early, sales"
    ship_event = """greatest(order_date, ship_date) AS day, 0L AS ordered, lines AS shipped,
                    0L AS early, -sales AS sales"""
    events = intervals.selectExpr(
        "ship_mode", f"inline(array(struct({order_event}), struct({ship_event})))"
    )
    date_ranges = events.groupBy("ship_mode").agg(
        F.expr("sequence(min(day), max(day)) AS days")
    )
    daily = (
        date_ranges.selectExpr("ship_mode", "explode(days) AS day")
        .unionByName(events, allowMissingColumns=True)
        .groupBy("ship_mode", "day")
        .agg(
            *(
                F.zeroifnull(F.sum(c)).alias(f"{c}_lines")
                for c in ("ordered", "shipped", "early")
            ),
            exact_sum("sales").alias("sales"),
        )
    )
    cumulative_window = Window.partitionBy("ship_mode").orderBy("day")
    return daily.withColumns(
        {
            "open_lines": F.expr("sum(ordered_lines - shipped_lines)").over(
                cumulative_window
            ),
            "open_sales": F.sum("sales").over(cumulative_window).cast(EXACT_SUM_TYPE),
        }
    ).drop("sales")
