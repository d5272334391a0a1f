"""Warehouse table audits: constraint violations and data quality issues that constraints miss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.constraints import CONSTRAINTS, violated_constraints, fits
from ordermill.functions.measures import exact_sum
from ordermill.functions.rounding import EXACT_SUM_TYPE, round_half_up
from ordermill.functions.text import strip
from ordermill.operators.skew import salted_join_groups
from ordermill.reports.views import VIEWS
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.scratch import materialize


def build_constraint_report(orders: DataFrame) -> DataFrame:
    """Count the violating rows for every table constraint, including key uniqueness."""
    zero_counts = create_small_dataframe(
        orders.sparkSession,
        (
            {"field": field, "rule": rule, "violations": 0}
            for field, rule in CONSTRAINTS
        ),
        "field string, rule string, violations bigint",
    )
    violations = orders.filter(~fits()).select(
        F.inline(violated_constraints()), F.lit(1)
    )
    duplicates = orders.selectExpr(
        "'row_id'", "'unique'", "count(row_id) - count(DISTINCT row_id)"
    )
    all_counts = zero_counts.union(violations).union(duplicates)
    return all_counts.groupBy("field", "rule").agg(
        F.sum("violations").alias("violations")
    )


def reconcile_views(orders: DataFrame) -> DataFrame:
    """Compare each revenue view's total with the table's, within half a cent per view row."""
    view_dfs = {name: build_view(orders) for name, build_view in VIEWS.items()}
    totals = (
        view_df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("group_count"),
            round_half_up(F.zeroifnull(F.sum("total_revenue")), 2).alias(
                "view_revenue"
            ),
        )
        for name, view_df in view_dfs.items()
        if "total_revenue" in view_df.columns
    )
    return (
        reduce(DataFrame.union, totals)
        .withColumn("table_revenue", orders.agg(exact_sum("sales")).scalar())
        .withColumn(
            "difference", F.expr("view_revenue - table_revenue").cast(EXACT_SUM_TYPE)
        )
        .withColumn("reconciled", F.expr("abs(difference) <= 0.005 * group_count"))
    )


def find_inconsistent_orders(orders: DataFrame) -> DataFrame:
    """Find orders with conflicting order-level fields or a ship date before the order date.

    The order-level fields are customer, order date, ship mode and location.
    """
    # Prefilter with one distinct count so only the few inconsistent orders are expanded for all four.
    location_cols = ["country", "state", "city"]
    inconsistent = (
        orders.groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(
                "customer_id", "order_date", "ship_mode", *location_cols
            ).alias("variants"),
            F.count_if(F.col("ship_date") < F.col("order_date")).alias("early_lines"),
        )
        .filter("variants > 1 OR early_lines > 0")
    )
    return (
        salted_join_groups(
            orders,
            materialize(inconsistent, "orders"),
            ["order_id"],
            "line_count",
            "row_id",
        )
        .groupBy("order_id", "line_count")
        .agg(
            F.count_distinct("customer_id").alias("customer_ids"),
            F.count_distinct("order_date").alias("order_dates"),
            F.count_distinct("ship_mode").alias("ship_modes"),
            F.count_distinct(*location_cols).alias("places"),
            F.max("early_lines").alias("early_lines"),
        )
    )


def find_duplicate_lines(orders: DataFrame) -> DataFrame:
    """Find lines that duplicate a lower ``row_id`` on order, product, quantity and sales."""
    dedup_keys = ["order_id", "product_id", "quantity", "sales"]
    duplicates = (
        orders.groupBy(*dedup_keys)
        .agg(F.min("row_id").alias("original_row_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        salted_join_groups(
            orders,
            materialize(duplicates, "twins"),
            dedup_keys,
            size="copies",
            spread_by="row_id",
        )
        .filter("row_id != original_row_id")
        .select(
            "row_id", "original_row_id", "order_id", "product_id", "sales", "copies"
        )
    )


def find_name_variants(orders: DataFrame) -> DataFrame:
    """Find customers with multiple name variants and pick the most frequent trimmed name."""
    name_counts = (
        orders.groupBy("customer_id", "customer_name")
        .agg(F.count("*").alias("lines"))
        .withColumn("name", strip(F.col("customer_name")))
        .groupBy("customer_id", "name")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("lines").alias("lines"),
            F.expr("sum(if(customer_name = name, lines, 0)) AS unpadded_lines"),
        )
    )
    return (
        name_counts.groupBy("customer_id")
        .agg(
            F.sum("spellings").alias("spellings"),
            F.count("*").alias("stripped_spellings"),
            F.sum("lines").alias("line_count"),
            F.expr("min(struct(-lines, name, unpadded_lines)) AS best"),
        )
        .filter("spellings > 1")
        .selectExpr(
            "customer_id",
            "spellings",
            "stripped_spellings",
            "best.name AS preferred_name",
            "line_count",
            "line_count - best.unpadded_lines AS lines_to_fix",
        )
    )
