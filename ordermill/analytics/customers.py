"""Customer analytics: order history, rankings, RFM scores, cohorts and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import measures as m
from ordermill.functions.measures import exact_sum, month_number
from ordermill.functions.rounding import EXACT_SUM_TYPE, ratio
from ordermill.functions.text import normalized_name
from ordermill.operators.components import connected_components
from ordermill.operators.running import percentile, value_ranks, with_running_totals
from ordermill.operators.skew import salted_join_groups, with_group_minimum
from ordermill.sources.scratch import materialize

# The metric behind each RFM score, signed so that higher is always better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "total_sales",
}


def build_order_history(orders: DataFrame) -> DataFrame:
    """Sequence each customer's orders, adding days since the previous order and running sales."""
    order_totals = orders.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        m.lines().alias("line_count"),
        exact_sum("sales").alias("order_sales"),
    )
    return with_running_totals(
        order_totals,
        group=["customer_id"],
        order=["order_date", "order_id"],
        sums={"orders": F.lit(1), "sales": F.col("order_sales")},
        maxima={"date": F.col("order_date")},
    ).select(
        *order_totals.columns,
        (F.col("orders_before") + 1).alias("order_seq"),
        F.datediff("order_date", "date_before").alias("days_since_previous"),
        F.expr("sales_before + order_sales")
        .cast(EXACT_SUM_TYPE)
        .alias("running_sales"),
    )


def compute_customer_pareto(orders: DataFrame) -> DataFrame:
    """Rank customers by sales and compute the cumulative share of total sales at each rank."""
    customers = orders.groupBy("customer_id").agg(
        exact_sum("sales").alias("total_sales")
    )
    cumulative_sales = F.expr("sales_before + total_sales").cast(EXACT_SUM_TYPE)
    return with_running_totals(
        customers,
        group=[],
        order=[F.desc("total_sales"), "customer_id"],
        sums={"customers": F.lit(1), "sales": F.col("total_sales")},
    ).select(
        "customer_id",
        (F.col("customers_before") + 1).alias("place"),
        "total_sales",
        cumulative_sales.alias("cumulative_sales"),
        ratio(cumulative_sales, F.col("sales_total")).alias("cumulative_share"),
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and sales as of the table's last order date."""
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.expr(m.SMALL_GROUP_ORDER_COUNT).alias("order_count"),
            exact_sum("sales").alias("total_sales"),
        ),
        "customers",
    )
    as_of_date = customers.agg(F.max("last_order")).scalar()
    recency = F.datediff(as_of_date, "last_order").alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "total_sales")


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Assign quintile scores from 1 (worst) to 5 (best) for recency, frequency and monetary value.

    A customer outranks at least 20% of customers if and only if their value exceeds the 20th
    percentile, and so on. Twelve exact percentiles thus determine all scores without a rank join.
    """
    customers = compute_rfm_metrics(orders)
    metrics = {
        score: F.expr(expr).cast(EXACT_SUM_TYPE)
        for score, expr in _RFM_SCORE_EXPRS.items()
    }
    values = customers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = F.array(*(percentile("merit", percent) for percent in (20, 40, 60, 80)))
    bounds = dict(
        value_ranks(values, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )
    return customers.withColumns(
        {
            score: sum(
                ((metric > bound).cast("int") for bound in bounds.get(score, ())),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # Aggregate to one row per customer and month to keep the window partitions small.
    activity = orders.groupBy("customer_id", m.order_month().alias("month")).agg(
        F.sum("sales").alias("sales")
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            exact_sum("sales").alias("total_sales"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "total_sales",
            ratio(F.col("active_customers"), cohort_size).alias("retention"),
        )
    )


def resolve_customer_identities(orders: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by normalized name and postal code.

    Each account is linked only to the lowest customer ID with the same name and postal code, so
    the number of edges grows linearly rather than quadratically with the number of matches.
    """
    addresses = (
        orders.select("customer_id", "customer_name", "postal_code")
        .filter("trim(postal_code) != ''")
        .distinct()
        .select(
            "customer_id",
            normalized_name(F.col("customer_name")).alias("name"),
            "postal_code",
        )
    )
    addresses = materialize(addresses, "addresses").filter("name != ''")
    edges = with_group_minimum(
        addresses, ["name", "postal_code"], "customer_id", "lowest"
    )
    roots = connected_components(edges.select("customer_id", "lowest")).toDF(
        "customer_id", "root"
    )

    accounts = materialize(
        orders.groupBy("customer_id")
        .agg(F.sum("sales").alias("sales"))
        .join(roots, "customer_id", "left")
        .withColumn("group_id", F.coalesce("root", "customer_id")),
        "accounts",
    )
    groups = accounts.groupBy("group_id").agg(
        F.count("*").alias("group_size"), exact_sum("sales").alias("group_sales")
    )
    members = salted_join_groups(
        accounts,
        materialize(groups, "groups"),
        ["group_id"],
        "group_size",
        "customer_id",
    )
    return members.select("customer_id", "group_id", "group_size", "group_sales")
