"""DuckDB reference queries for the views and dashboard, used for expected results in tests."""

from __future__ import annotations

from ordermill.functions.duckdb_sql import (
    DISCOUNT_BAND,
    CUSTOMER_COUNT,
    SATISFIES_CONSTRAINTS,
    MARGIN,
    MEAN_DISCOUNT,
    MEAN_SALE,
    MONTH,
    ORDER_COUNT,
    PROFIT,
    REVENUE,
    UNITS,
    rounded_ratio,
)

DAILY_SUMMARY = f"""
SELECT order_date, {ORDER_COUNT} AS order_count, count(*) AS line_item_count, {UNITS} AS total_units,
       {REVENUE} AS total_revenue, {PROFIT} AS total_profit, {MEAN_DISCOUNT} AS avg_discount
FROM raw_orders GROUP BY ALL
"""

MONTHLY_SUMMARY = f"""
SELECT {MONTH} AS month, {ORDER_COUNT} AS order_count, {CUSTOMER_COUNT} AS unique_customers,
       {UNITS} AS total_units, {REVENUE} AS total_revenue, {PROFIT} AS total_profit,
       {MEAN_DISCOUNT} AS avg_discount, {MARGIN} AS profit_margin_pct
FROM raw_orders GROUP BY ALL
"""

CATEGORY_PERFORMANCE = f"""
SELECT category, sub_category, {ORDER_COUNT} AS total_orders, {UNITS} AS total_units_sold,
       {REVENUE} AS total_revenue, {PROFIT} AS total_profit, {MARGIN} AS profit_margin_pct,
       {MEAN_SALE} AS avg_sale_amount, {MEAN_DISCOUNT} AS avg_discount
FROM raw_orders GROUP BY ALL
"""

REGIONAL_PERFORMANCE = f"""
SELECT region, state, segment, {ORDER_COUNT} AS order_count, {CUSTOMER_COUNT} AS unique_customers,
       {REVENUE} AS total_revenue, {PROFIT} AS total_profit, {MARGIN} AS profit_margin_pct
FROM raw_orders GROUP BY ALL
"""

CUSTOMER_SEGMENTS = f"""
SELECT segment, {CUSTOMER_COUNT} AS customer_count, {ORDER_COUNT} AS order_count, {REVENUE} AS total_revenue,
       {PROFIT} AS total_profit, {MEAN_SALE} AS avg_order_value, {MEAN_DISCOUNT} AS avg_discount
FROM raw_orders GROUP BY ALL
"""

SHIPPING_ANALYSIS = f"""
SELECT ship_mode, {ORDER_COUNT} AS order_count,
       {rounded_ratio("sum(ship_date - order_date)", "count(*)", 1)} AS avg_ship_days,
       {REVENUE} AS total_revenue, {PROFIT} AS total_profit
FROM raw_orders GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
SELECT customer_id, customer_name, segment, {ORDER_COUNT} AS order_count, {UNITS} AS total_items,
       {REVENUE} AS total_revenue, {PROFIT} AS total_profit,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM raw_orders GROUP BY ALL
"""

DISCOUNT_IMPACT = f"""
SELECT {DISCOUNT_BAND} AS discount_band, count(*) AS row_count, {REVENUE} AS total_revenue,
       {PROFIT} AS total_profit, {MARGIN} AS profit_margin_pct
FROM raw_orders GROUP BY ALL
"""

DATA_QUALITY = f"""
SELECT count(*) AS total_rows, count(*) - count(nullif(postal_code, '')) AS missing_postal_codes,
       count(*) - count(discount) AS missing_discounts,
       count(*) FILTER (regexp_matches(customer_name, '^ | $')) AS whitespace_names,
       count(*) - count(nullif(sales, 0)) AS zero_sales,
       min(order_date) AS earliest_order, max(order_date) AS latest_order, {ORDER_COUNT} AS unique_orders,
       {CUSTOMER_COUNT} AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM raw_orders
"""

KPI_SUMMARY = f"""
SELECT {REVENUE} AS total_revenue, {ORDER_COUNT} AS total_orders, {CUSTOMER_COUNT} AS unique_customers,
       {MARGIN} AS profit_margin_pct
FROM raw_orders
"""

MONTHLY_REVENUE_AND_PROFIT = (
    f"SELECT month, total_revenue, total_profit FROM ({MONTHLY_SUMMARY})"
)

ORDERS_BY_SHIP_MODE = (
    f"SELECT ship_mode, order_count, total_revenue FROM ({SHIPPING_ANALYSIS})"
)

MARGIN_BY_SUB_CATEGORY = f"""
SELECT category, sub_category, profit_margin_pct FROM ({CATEGORY_PERFORMANCE})
"""

REVENUE_BY_CATEGORY = f"""
FROM (SELECT category, sum(total_revenue) AS total_revenue FROM ({CATEGORY_PERFORMANCE}) GROUP BY ALL)
JOIN (SELECT category, {REVENUE} AS exact_revenue FROM raw_orders GROUP BY ALL) USING (category)
"""

REVENUE_BY_REGION = f"""
FROM (SELECT region, sum(total_revenue) AS total_revenue FROM ({REGIONAL_PERFORMANCE}) GROUP BY ALL)
JOIN (SELECT region, {REVENUE} AS exact_revenue FROM raw_orders GROUP BY ALL) USING (region)
"""

REVENUE_BY_SEGMENT = f"""
SELECT segment, total_revenue,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM ({CUSTOMER_SEGMENTS})
"""

TOP_TEN_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id, customer_name, segment)::INT AS place, *
FROM ({TOP_CUSTOMERS}) QUALIFY place <= 10
"""

QUARTERLY_TREND = f"""
SELECT quarter, order_count, total_revenue,
       CASE WHEN count(*) OVER () > 1 THEN
           regr_intercept(total_revenue, x) OVER () + x * regr_slope(total_revenue, x) OVER ()
       END AS trend_revenue
FROM (SELECT date_trunc('quarter', order_date)::DATE AS quarter,
             4 * (year(order_date) - 2020) + quarter(order_date) AS x,
             {ORDER_COUNT} AS order_count, {REVENUE} AS total_revenue
      FROM raw_orders GROUP BY ALL)
"""

LATEST6_MONTHS = (
    f"FROM ({MONTHLY_SUMMARY}) QUALIFY rank() OVER (ORDER BY month DESC) <= 6"
)

CATEGORY_REVENUE_RANKING = f"""
SELECT category, {REVENUE} AS total_revenue FROM raw_orders GROUP BY category, sub_category
"""

ADHOC_SQL_SESSION = f"""
SELECT month, months.total_revenue, profit_margin_pct, days.order_date AS best_day,
       days.total_revenue AS best_day_revenue,
       (SELECT count(*) FROM raw_orders WHERE quantity < 0 AND {MONTH} = month) AS returned_lines
FROM ({MONTHLY_SUMMARY}) months JOIN ({DAILY_SUMMARY}) days ON {MONTH} = month
QUALIFY row_number() OVER (PARTITION BY month ORDER BY best_day_revenue DESC, best_day DESC) = 1
"""

DASHBOARD_REFRESH = f"""
WITH cards AS ({KPI_SUMMARY}), months AS ({MONTHLY_SUMMARY}), modes AS ({SHIPPING_ANALYSIS})
SELECT 'total_revenue' AS tile, '' AS label1, '' AS label2, '' AS label3, 'revenue' AS measure,
       total_revenue AS value FROM cards
UNION ALL SELECT 'total_orders', '', '', '', 'orders', total_orders FROM cards
UNION ALL SELECT 'unique_customers', '', '', '', 'customers', unique_customers FROM cards
UNION ALL SELECT 'profit_margin', '', '', '', 'margin', profit_margin_pct FROM cards
UNION ALL SELECT 'monthly', strftime(month, '%Y-%m'), '', '', 'revenue', total_revenue FROM months
UNION ALL SELECT 'monthly', strftime(month, '%Y-%m'), '', '', 'profit', total_profit FROM months
UNION ALL SELECT 'category', category, '', '', 'revenue', total_revenue FROM ({REVENUE_BY_CATEGORY})
UNION ALL SELECT 'region', region, '', '', 'revenue', total_revenue FROM ({REVENUE_BY_REGION})
UNION ALL SELECT 'segment', segment, '', '', 'revenue', total_revenue FROM ({CUSTOMER_SEGMENTS})
UNION ALL SELECT 'top_customers', customer_id, customer_name, segment, 'revenue', total_revenue
          FROM ({TOP_TEN_CUSTOMERS})
UNION ALL SELECT 'ship_mode', ship_mode, '', '', 'orders', order_count FROM modes
UNION ALL SELECT 'ship_mode', ship_mode, '', '', 'revenue', total_revenue FROM modes
UNION ALL SELECT 'sub_category', category, sub_category, '', 'margin', profit_margin_pct
          FROM ({CATEGORY_PERFORMANCE})
"""

RAW_ORDERS_BROWSER = """
SELECT row_number() OVER (ORDER BY order_date DESC, row_id DESC)::INT AS place,
       count(*) OVER () AS total_matches, *
FROM raw_orders WHERE region = 'West' AND category = 'Technology' QUALIFY place <= 100
"""

INDEXED_ORDER_LOOKUPS = (
    "WITH probe AS (FROM raw_orders ORDER BY sales DESC, row_id LIMIT 1)"
    + "UNION ALL".join(f"""
    SELECT '{column}' AS lookup, row_id, order_id, order_date, customer_id, sales
    FROM raw_orders WHERE {column} = (SELECT {column} FROM probe)
    """ for column in ("order_date", "region", "category", "customer_id", "order_id"))
)

LOOKUPS_FOLLOW_LOADS = f"""
WITH changes AS (
    FROM staged_orders WHERE {SATISFIES_CONSTRAINTS} QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_at DESC) = 1
), final AS MATERIALIZED (FROM raw_orders ANTI JOIN changes USING (row_id) UNION ALL FROM changes)
""" + "UNION ALL".join(
    f"""
    SELECT '{column}' AS lookup, row_id, order_id, order_date, customer_id, sales, loaded_at
    FROM final WHERE {column} = coalesce(
        (SELECT was.{column} FROM raw_orders was JOIN final USING (row_id)
         WHERE was.{column} <> final.{column} ORDER BY row_id LIMIT 1),
        (SELECT {column} FROM final ORDER BY row_id DESC LIMIT 1))
    """ for column in ("order_date", "region", "category", "customer_id", "order_id")
)
