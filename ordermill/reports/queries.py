"""Entry points for the views and dashboard queries over ``raw_orders`` in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.load import InvalidRowPolicy, load_batches
from ordermill.reports import dashboard, views
from ordermill.reports.browser import browse_orders
from ordermill.sources.datasets import RAW_ORDERS, STAGED_ORDERS
from ordermill.sources.lookup import LOOKUP_COLUMNS, LookupIndex, TableLookups
from ordermill.sources.scratch import new_scratch_dir
from ordermill.warehouse import Warehouse, branch_orders_table

# Example ad hoc query over the table and two views: the top revenue day and returns per month.
MONTH_REVIEW = """
    SELECT month, total_revenue, profit_margin_pct, best_day, best_day_revenue,
           coalesce(returned_lines, 0) AS returned_lines
    FROM monthly_summary
    JOIN (SELECT trunc(order_date, 'month') AS month,
                 max_by(order_date, struct(total_revenue, order_date)) AS best_day,
                 max(total_revenue) AS best_day_revenue
          FROM daily_summary GROUP BY 1) USING (month)
    LEFT JOIN (SELECT trunc(order_date, 'month') AS month, count(*) AS returned_lines
               FROM raw_orders WHERE quantity < 0 GROUP BY 1) USING (month)
    ORDER BY month
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, lines, units, revenue, profit and mean discount per day."""
    return views.daily_summary(RAW_ORDERS.read(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, units, revenue, profit, mean discount and margin per month."""
    return views.monthly_summary(RAW_ORDERS.read(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics per category and sub-category."""
    return views.category_performance(RAW_ORDERS.read(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics per region, state and segment."""
    return views.regional_performance(RAW_ORDERS.read(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics per customer segment."""
    return views.customer_segments(RAW_ORDERS.read(spark, data_dir))


def shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, mean days to ship, revenue and profit per ship mode."""
    return views.shipping_analysis(RAW_ORDERS.read(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime value of every customer, highest first."""
    return views.top_customers(RAW_ORDERS.read(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, revenue, profit and margin per discount band."""
    return views.discount_impact(RAW_ORDERS.read(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row count, missing values, padded names, zero sales, date range and distinct IDs."""
    return views.data_quality(RAW_ORDERS.read(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs: revenue, orders, customers and margin."""
    return dashboard.kpi_summary(RAW_ORDERS.read(spark, data_dir))


def monthly_revenue_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per month for the dashboard's line chart."""
    return dashboard.monthly_revenue_and_profit(RAW_ORDERS.read(spark, data_dir))


def orders_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per ship mode for the dashboard."""
    return dashboard.orders_by_ship_mode(RAW_ORDERS.read(spark, data_dir))


def margin_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit margin per sub-category for the dashboard."""
    return dashboard.margin_by_sub_category(RAW_ORDERS.read(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's revenue total per category alongside the exact total."""
    return dashboard.revenue_by_category(RAW_ORDERS.read(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's revenue total per region alongside the exact total."""
    return dashboard.revenue_by_region(RAW_ORDERS.read(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's revenue and share of total revenue."""
    return dashboard.revenue_by_segment(RAW_ORDERS.read(spark, data_dir))


def top_ten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return dashboard.top_customers_by_revenue(RAW_ORDERS.read(spark, data_dir), 10)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders per quarter, with a linear trend line."""
    return dashboard.quarterly_trend(RAW_ORDERS.read(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven dashboard tiles from a single table snapshot."""
    return dashboard.dashboard_tiles(RAW_ORDERS.read(spark, data_dir))


def adhoc_sql_session(
    spark: SparkSession, data_dir: str, statement: str = MONTH_REVIEW
) -> DataFrame:
    """Run a SQL statement against ``raw_orders`` or any of the nine views."""
    return Warehouse(branch_orders_table(spark, data_dir)).sql(statement)


def latest6_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the monthly view with SQL for the latest six months."""
    return adhoc_sql_session(
        spark, data_dir, "SELECT * FROM monthly_summary ORDER BY month DESC LIMIT 6"
    )


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the category view with SQL for each row's category and revenue, highest first."""
    return adhoc_sql_session(
        spark,
        data_dir,
        "SELECT category, total_revenue FROM category_performance ORDER BY total_revenue DESC",
    )


def raw_orders_browser(
    spark: SparkSession,
    data_dir: str,
    region: str = "West",
    category: str = "Technology",
) -> DataFrame:
    """Return the latest 100 order lines for a region and category, with the total match count."""
    return browse_orders(
        RAW_ORDERS.read(spark, data_dir), {"region": region, "category": category}
    )


def indexed_order_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup index, then find the rows that share a lookup key with the largest sale."""
    orders = RAW_ORDERS.read(spark, data_dir)
    output_cols = ["row_id", "order_id", "order_date", "customer_id", "sales"]
    largest_sale = (
        orders.orderBy(F.desc("sales"), "row_id").select(*LOOKUP_COLUMNS).first()
    )
    if largest_sale is None:
        return orders.select(F.lit("").alias("lookup"), *output_cols)
    index = LookupIndex.build(orders, new_scratch_dir(spark, "lookup"))
    matches = (
        index.find(column, largest_sale[column]).select(
            F.lit(column).alias("lookup"), *output_cols
        )
        for column in LOOKUP_COLUMNS
    )
    return reduce(DataFrame.union, matches)


def lookups_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up lookups, load all batches, then look up an overwritten value in each lookup column."""
    table = branch_orders_table(spark, data_dir)
    lookups = TableLookups(table)
    before = table.read()
    lookups.set_up()
    load_batches(table, STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.SKIP)

    # Per column, use the old value of the first updated row, falling back to the last row's value.
    key_exprs = (
        f"""coalesce(min_by(old.{name}, row_id) FILTER (WHERE old.{name} != new.{name}),
                     max_by(new.{name}, row_id)) AS {name}""" for name in LOOKUP_COLUMNS
    )
    joined = table.read().alias("new").join(before.alias("old"), "row_id", "left")
    output_cols = [
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "sales",
        "loaded_at",
    ]
    matches = (
        lookups.find(column, value).select(F.lit(column).alias("lookup"), *output_cols)
        for column, value in joined.selectExpr(*key_exprs).first().asDict().items()
        if value is not None
    )
    return reduce(
        DataFrame.union,
        matches,
        before.limit(0).select(F.lit("").alias("lookup"), *output_cols),
    )
