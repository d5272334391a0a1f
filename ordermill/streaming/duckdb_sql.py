"""DuckDB reference queries that give the expected final output of each stream, used in tests."""

from __future__ import annotations

from ordermill.functions import duckdb_sql as sql
from ordermill.plans.duckdb_sql import (
    AFTER_VALID_BATCHES,
    DAILY_LOAD_QUARANTINE,
    PARSED_FILES,
)

STREAM_FILE_INGEST = f"""
WITH {PARSED_FILES}
SELECT drop_date, file_name, count(*) AS record_count, count(DISTINCT row_id) AS distinct_row_ids,
       {sql.UNITS} AS total_units, count(*) - count(postal_code) AS missing_postal_codes
FROM records GROUP BY ALL
"""

# The stream must produce the same result as the batch job, regardless of arrival order.
STREAM_LANDING_UPSERT = DAILY_LOAD_QUARANTINE

STREAM_MONTHLY_REVENUE = f"""
SELECT {sql.MONTH} AS month, count(*) AS line_count, {sql.UNITS} AS total_units,
       {sql.REVENUE} AS total_revenue, {sql.PROFIT} AS total_profit
{AFTER_VALID_BATCHES} GROUP BY ALL
"""

STREAM_CUSTOMER_VALUE = f"""
SELECT customer_id, last(customer_name ORDER BY order_date, row_id) AS customer_name,
       last(segment ORDER BY order_date, row_id) AS segment, {sql.ORDER_COUNT} AS order_count,
       {sql.UNITS} AS total_items, sum(sales) AS total_sales, sum(profit) AS total_profit,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM raw_orders GROUP BY customer_id
"""

STREAM_WEEKLY_REGION_SALES = """
SELECT week_start, region, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(sales) FILTER (NOT late), 0) AS total_sales, count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales) FILTER (late), 0) AS late_sales
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start,
             coalesce(loaded_at >= week_start + INTERVAL 21 DAY, false) AS late FROM raw_orders)
GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
SELECT drop_date, count(*) AS total_rows, count(*) FILTER ({sql.missing("postal_code")}) AS missing_postal_codes,
       count(*) FILTER ({sql.missing("discount")}) AS missing_discounts,
       count(*) FILTER (customer_name <> {sql.strip_whitespace("customer_name")}) AS whitespace_names,
       count(*) FILTER (sales = 0) AS zero_sales,
       count(*) FILTER (row_id IS NULL OR quantity IS NULL OR {sql.BAD_DATE}) AS unreadable_rows,
       unreadable_rows > 0 AS alert, min({sql.date("order_date")}) AS earliest_order,
       max({sql.date("order_date")}) AS latest_order
FROM landing_rows GROUP BY drop_date
"""
