"""DuckDB reference SQL for testing the only model with a closed-form solution."""

DISCOUNT_MARGIN_FIT = """
SELECT sub_category, count(*) AS line_count, avg(y) - max(slope) * avg(x) AS intercept, max(slope) AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared,
       CASE WHEN max(slope) < 0 THEN -intercept / max(slope) END AS break_even_discount
FROM (SELECT *, CASE WHEN count(DISTINCT x) OVER shelf > 1
                     THEN covar_pop(y, x) OVER shelf / var_pop(x) OVER shelf END AS slope
      FROM (SELECT sub_category, discount::DOUBLE AS x, (profit * 10000)::BIGINT / (sales * 10000)::BIGINT AS y
            FROM raw_orders WHERE sales > 0 AND discount IS NOT NULL)
      WINDOW shelf AS (PARTITION BY sub_category))
GROUP BY sub_category
"""
