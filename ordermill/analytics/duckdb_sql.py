"""DuckDB reference queries that tests use to verify the exact analytics results."""

from __future__ import annotations

from ordermill.functions import duckdb_sql as sql
from ordermill.functions.duckdb_sql import CUSTOMER_COUNT, MONTH, ORDER_COUNT, UNITS

_CALENDAR = """
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM raw_orders"""

SALES_CUBE = f"""
SELECT year(order_date)::INT AS order_year, region, category, segment, count(*) AS line_count,
       {ORDER_COUNT} AS order_count, {CUSTOMER_COUNT} AS unique_customers, sum(sales) AS total_sales,
       sum(profit) AS total_profit
FROM raw_orders GROUP BY CUBE (order_year, region, category, segment) HAVING count(*) > 0
"""

MONTHLY_GROWTH = f"""
WITH months AS (SELECT sub_category, {MONTH} AS month, sum(sales) AS total_sales FROM raw_orders GROUP BY ALL)
SELECT this.*, sum(base.total_sales) FILTER (year(base.month) = year(this.month)) AS ytd_sales,
       max((this.total_sales - base.total_sales)::DOUBLE / base.total_sales::DOUBLE)
           FILTER (base.total_sales > 0 AND base.month + INTERVAL 1 MONTH = this.month) AS mom_growth,
       max((this.total_sales - base.total_sales)::DOUBLE / base.total_sales::DOUBLE)
           FILTER (base.total_sales > 0 AND base.month + INTERVAL 1 YEAR = this.month) AS yoy_growth
FROM months this JOIN months base ON base.sub_category = this.sub_category AND base.month <= this.month
GROUP BY ALL
"""

ROLLING_30_DAYS = f"""
SELECT today AS end_date, coalesce(sum(sales), 0) AS total_sales, {ORDER_COUNT} AS order_count,
       {CUSTOMER_COUNT} AS active_customers
FROM ({_CALENDAR}) LEFT JOIN raw_orders ON order_date BETWEEN today - 29 AND today GROUP BY ALL
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH days AS (
    SELECT region, order_date, coalesce(sum(sales), 0) AS total_sales
    FROM (SELECT today AS order_date, unnest((SELECT list(DISTINCT region) FROM raw_orders)) AS region
          FROM ({_CALENDAR}))
    LEFT JOIN raw_orders USING (region, order_date) GROUP BY ALL
)
SELECT this.region, this.order_date, this.total_sales, quantile_disc(earlier.total_sales, 0.5) AS usual_sales,
       if(this.total_sales > usual_sales, 'high', 'low') AS direction
FROM days this JOIN days earlier
  ON earlier.region = this.region AND this.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49)
GROUP BY 1, 2, 3
HAVING count(*) = 7 AND usual_sales > 0 AND 2 * this.total_sales NOT BETWEEN usual_sales AND 4 * usual_sales
"""

ORDER_VALUE_BY_SEGMENT = """
SELECT segment, order_count, mean_lines, mean_value, sorted[ceil(0.5 * order_count)::BIGINT] AS median_value,
       sorted[ceil(0.9 * order_count)::BIGINT] AS p90_value, sorted[ceil(0.99 * order_count)::BIGINT] AS p99_value,
       sorted[-1] AS max_value
FROM (SELECT segment, count(*) AS order_count, avg(lines) AS mean_lines, avg(worth)::DOUBLE AS mean_value,
             list(worth ORDER BY worth) AS sorted
      FROM (SELECT segment, count(*) AS lines, sum(sales) AS worth FROM raw_orders GROUP BY segment, order_id)
      GROUP BY ALL)
"""

SHIP_DAYS_PERCENTILES = """
SELECT * EXCLUDE (sorted), sorted[ceil(0.5 * line_count)::BIGINT] AS median_days,
       sorted[ceil(0.9 * line_count)::BIGINT] AS p90_days, sorted[ceil(0.99 * line_count)::BIGINT] AS p99_days,
       sorted[-1] AS max_days
FROM (SELECT ship_mode, region, count(*) FILTER (span >= 0) AS line_count,
             count(*) FILTER (span < 0) AS negative_lines, list(span ORDER BY span) FILTER (span >= 0) AS sorted
      FROM (SELECT *, (ship_date - order_date)::INT AS span FROM raw_orders) GROUP BY ALL)
"""

SHIPPING_BACKLOG = """
SELECT days.ship_mode, day, count(*) FILTER (order_date = day AND ship_date >= day) AS ordered_lines,
       count(*) FILTER (ship_date = day) AS shipped_lines, count(*) FILTER (ship_date < day) AS early_lines,
       count(*) FILTER (ship_date > day) AS open_lines,
       coalesce(sum(sales) FILTER (ship_date > day), 0) AS open_sales
FROM (SELECT ship_mode, unnest(generate_series(
          min(order_date), max(greatest(order_date, ship_date)), INTERVAL 1 DAY))::DATE AS day
      FROM raw_orders GROUP BY ship_mode) days
LEFT JOIN raw_orders ON raw_orders.ship_mode = days.ship_mode
                    AND day BETWEEN order_date AND greatest(order_date, ship_date)
GROUP BY days.ship_mode, day
"""

MATCH_RETURNS_TO_SALES = """
WITH matched AS (
    SELECT back.*, sale.row_id AS sale_row_id, sale.order_date AS sold_on, sale.quantity AS sold
    FROM raw_orders back LEFT JOIN raw_orders sale
      ON sale.customer_id = back.customer_id AND sale.product_id = back.product_id AND sale.quantity > 0
     AND (sale.order_date, sale.row_id) < (back.order_date, back.row_id)
    WHERE back.quantity < 0
    QUALIFY row_number() OVER (PARTITION BY back.row_id ORDER BY sale.order_date DESC, sale.row_id DESC) = 1
)
SELECT row_id, customer_id, product_id, order_date, quantity, sales, sale_row_id,
       (order_date - sold_on)::INT AS days_since_sale,
       (sold + sum(quantity) OVER (PARTITION BY sale_row_id ORDER BY order_date, row_id))::BIGINT AS units_left
FROM matched
"""

REVENUE_BRIDGE = f"""
WITH sold AS (
    SELECT sub_category, product_id, date_trunc('quarter', order_date)::DATE AS quarter,
           {UNITS} AS units, sum(sales) AS sales
    FROM raw_orders GROUP BY ALL
), compared AS (
    SELECT sub_category, quarter, was.sales AS before, sold.sales AS after,
           coalesce(after, 0) - coalesce(before, 0) AS change,
           CASE WHEN was.units > 0 AND sold.units > 0 THEN
               (sold.units - was.units) * ({sql.rounded_ratio("before", "was.units", 4)})
           END AS volume
    FROM sold
    FULL JOIN (SELECT * REPLACE ((quarter + INTERVAL 1 YEAR)::DATE AS quarter) FROM sold) was
    USING (sub_category, product_id, quarter)
)
SELECT sub_category, quarter, coalesce(sum(before), 0) AS sales_year_before,
       coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(change - volume), 0) AS price_effect,
       sum(change) - volume_effect - price_effect AS range_effect, coalesce(sum(after), 0) AS total_sales
FROM compared
WHERE quarter BETWEEN (SELECT min(quarter) + INTERVAL 1 YEAR FROM sold) AND (SELECT max(quarter) FROM sold)
GROUP BY sub_category, quarter
"""

TOP_PRODUCTS = f"""
SELECT category, sub_category,
       row_number() OVER (PARTITION BY category, sub_category ORDER BY sum(sales) DESC, product_id)::INT AS place,
       product_id, last(product_name ORDER BY order_date, row_id) AS product_name, sum(sales) AS total_sales,
       {UNITS} AS total_units, {ORDER_COUNT} AS order_count
FROM raw_orders GROUP BY category, sub_category, product_id QUALIFY place <= 5
"""

LOSS_MAKING_PRODUCTS = """
SELECT product_id, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines, sum(sales) AS total_sales,
       sum(profit) AS total_profit, coalesce(sum(profit) FILTER (discount > 0), 0) AS discounted_profit,
       total_profit - discounted_profit AS other_profit
FROM raw_orders GROUP BY product_id HAVING total_profit < 0
"""

_BAND_MARGINS = ", ".join(
    sql.rounded_ratio(
        f"100 * sum(profit) FILTER ({predicate})", f"sum(sales) FILTER ({predicate})", 1
    )
    + f" AS margin_{band}"
    for band, predicate in (
        ("all", "true"),
        ("missing", "discount IS NULL"),
        ("none", "discount = 0"),
        ("1_20", "discount <> 0 AND discount <= 0.2"),
        ("21_40", "discount > 0.2 AND discount <= 0.4"),
        ("41_plus", "discount > 0.4"),
    )
)

DISCOUNT_MARGIN_MATRIX = (
    f"SELECT category, sub_category, {_BAND_MARGINS} FROM raw_orders GROUP BY ALL"
)

PRODUCT_PAIRS = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, pair_orders * (SELECT {ORDER_COUNT} FROM raw_orders) / (orders_a * orders_b) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b HAVING pair_orders >= 3
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE baskets AS (
    SELECT contents, count(*) AS orders
    FROM (SELECT list_sort(list(DISTINCT sub_category)) AS contents FROM raw_orders GROUP BY order_id) GROUP BY ALL
), total AS (SELECT {ORDER_COUNT} FROM raw_orders),
frequent AS (
    SELECT []::VARCHAR[] AS members, 0::BIGINT AS order_count
    UNION ALL
    SELECT list_append(members, item), sum(orders)::BIGINT
    FROM (SELECT members, orders, unnest(contents) AS item
          FROM frequent JOIN baskets ON list_has_all(contents, members))
    WHERE coalesce(item > members[-1], true)
    GROUP BY members, item HAVING sum(orders) >= 5 AND 200 * sum(orders) >= (FROM total)
)
SELECT array_to_string(members, '|') AS items, len(members)::INT AS item_count, order_count,
       order_count / (FROM total) AS support
FROM frequent WHERE len(members) > 0
"""

CUSTOMER_ORDER_HISTORY = """
SELECT *, row_number() OVER so_far AS order_seq,
       (order_date - lag(order_date) OVER so_far)::INT AS days_since_previous,
       sum(order_sales) OVER so_far AS running_sales
FROM (SELECT customer_id, order_id, min(order_date) AS order_date, count(*) AS line_count,
             sum(sales) AS order_sales FROM raw_orders GROUP BY ALL)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_PARETO = """
SELECT customer_id, row_number() OVER so_far AS place, total_sales, sum(total_sales) OVER so_far AS cumulative_sales,
       cumulative_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT customer_id, sum(sales) AS total_sales FROM raw_orders GROUP BY ALL)
WINDOW so_far AS (ORDER BY total_sales DESC, customer_id)
"""

CUSTOMER_RFM = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
          (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
          (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
             {ORDER_COUNT} AS order_count, sum(sales) AS total_sales FROM raw_orders GROUP BY customer_id)
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT customer_id, min({MONTH}) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM raw_orders GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, {MONTH})::INT AS months_since, cohort_size,
       {CUSTOMER_COUNT} AS active_customers, sum(sales) AS total_sales, active_customers / cohort_size AS retention
FROM raw_orders JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, postal_code,
           lower(regexp_replace({sql.strip_whitespace("customer_name")}, '{sql.SPACE}+', ' ', 'g')) AS person
    FROM raw_orders WHERE trim(postal_code, ' ') <> '' AND person <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM addresses a JOIN addresses b USING (person, postal_code)
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS one FROM raw_orders
    UNION SELECT customer_id, other FROM reach JOIN links USING (one)
)
SELECT customer_id, group_id, count(*) OVER members AS group_size, sum(own_sales) OVER members AS group_sales
FROM (SELECT customer_id, min(one) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT customer_id, sum(sales) AS own_sales FROM raw_orders GROUP BY ALL) USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
"""
