"""DuckDB reference queries that provide the expected results for the audit tests."""

from __future__ import annotations

from ordermill.audits.feed import LABEL_FIELDS
from ordermill.functions import duckdb_sql as sql
from ordermill.functions.duckdb_sql import ALL_FIELDS, MONTH, ZERO_RECORD
from ordermill.plans.duckdb_sql import (
    AFTER_VALID_BATCHES,
    VALID_BATCHES,
    LATEST_VALID_RECORDS,
    latest,
    repair_sql,
)
from ordermill.schema import (
    AMOUNT_FIELDS,
    DATE_FIELDS,
    FIELD_NAMES,
    FIELDS,
    LANDED_TEXT_FIELDS,
    Field,
)

CLEANING_STATS = f"""
SELECT drop_date, count(*) AS raw_rows,
       count(*) FILTER (customer_name <> {sql.strip_whitespace("customer_name")}) AS names_stripped,
       count(*) FILTER ({sql.missing("postal_code")}) AS postal_codes_filled,
       count(*) - count({sql.number("discount")}) AS discounts_filled,
       count(*) FILTER (fate = 'zero') AS zero_rows, count(*) FILTER (fate = 'keyless') AS keyless_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) - count(fate) AS clean_rows,
       100 * count(fate) / count(*) AS removed_pct
FROM (SELECT *, CASE WHEN {ZERO_RECORD} THEN 'zero' WHEN row_id IS NULL THEN 'keyless'
                     WHEN row_number() OVER (PARTITION BY drop_date, row_id, {ZERO_RECORD}) > 1
                     THEN 'duplicate' END AS fate
      FROM landing_rows)
GROUP BY ALL
"""

LANDING_MONTHLY_SUMMARY = f"""
SELECT {MONTH} AS month, count(*) AS line_count, {sql.ORDER_COUNT} AS order_count,
       {sql.CUSTOMER_COUNT} AS unique_customers, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM ({LATEST_VALID_RECORDS}) GROUP BY ALL
"""

DEDUPE_KEEP_LAST = latest(
    f"""SELECT *, count(*) OVER (PARTITION BY row_id) AS copies
        FROM landing_rows WHERE row_id IS NOT NULL AND NOT {ZERO_RECORD}""",
    "drop_date DESC, record_no DESC",
)

DUPLICATE_KEY_REPORT = f"""
SELECT drop_date, row_id, count(*) AS copies, count(DISTINCT ({ALL_FIELDS})) AS versions,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM landing_rows WHERE row_id IS NOT NULL GROUP BY ALL HAVING copies > 1
"""


def _rejection_reason_sql(field: Field) -> str:
    cases = (
        [f"WHEN bad_{field.name} THEN 'bad_date'"] if field.name in DATE_FIELDS else []
    )
    if not field.optional:
        cases.append(f"WHEN {field.name} IS NULL THEN 'missing'")
    if field.max_length:
        cases.append(f"WHEN length({field.name}) > {field.max_length} THEN 'too_long'")
    if field in AMOUNT_FIELDS:
        cast_sql = f"try_cast({field.name} AS {field.dtype.simpleString()})"
        cases.append(f"WHEN {cast_sql} IS NULL THEN 'out_of_range'")
    return f"CASE {' '.join(cases)} END"


REJECTED_RECORDS = f"""
WITH flagged AS (
    SELECT *, {sql.bad_date("order_date")} AS bad_order_date, {sql.bad_date("ship_date")} AS bad_ship_date
    FROM landing_rows
)
FROM (SELECT record_no, unnest({FIELD_NAMES}) AS field, drop_date, row_id,
             unnest([{", ".join(map(_rejection_reason_sql, FIELDS))}]) AS reason
      FROM ({repair_sql("flagged")}))
WHERE reason IS NOT NULL
"""

LANDING_COLUMN_PROFILE = f"""
SELECT drop_date, field, count(*) - count(landed) AS null_count, count(landed) - count(text) AS token_count,
       count(text) AS present_count, count(*) FILTER (text <> {sql.strip_whitespace("text")}) AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM (SELECT *, {sql.present("landed")} AS text
      FROM (SELECT drop_date, unnest({LANDED_TEXT_FIELDS}) AS field,
                   unnest([{", ".join(LANDED_TEXT_FIELDS)}]) AS landed FROM landing_rows))
GROUP BY ALL
"""

_DATE_FORMAT_CASES = " ".join(
    f"WHEN {expr} IS NOT NULL THEN '{fmt}'"
    for fmt, expr in sql.date_parse_exprs("text").items()
)

DATE_FORM_PROFILE = f"""
SELECT field, form, count(*) AS value_count,
       count(*) FILTER (form NOT IN ('iso', 'day_first') AND day(d) <= 12 AND day(d) <> month(d)) AS ambiguous_count,
       min(d) AS earliest, max(d) AS latest
FROM (SELECT field, {sql.date("text")} AS d,
             CASE WHEN {sql.missing("text")} THEN 'missing' {_DATE_FORMAT_CASES} ELSE 'bad' END AS form
      FROM (SELECT unnest({DATE_FIELDS}) AS field, unnest([order_date, ship_date]) AS text FROM landing_rows))
GROUP BY ALL
"""

_VIOLATION_CHECKS = [
    (f.name, "not_null", f"{f.name} IS NULL") for f in FIELDS if not f.optional
] + [
    (f.name, "max_length", f"length({f.name}) > {f.max_length}")
    for f in FIELDS
    if f.max_length
]

BATCH_CONSTRAINT_AUDIT = "UNION ALL".join(f"""
    SELECT batch_at, '{field}' AS field, '{rule}' AS rule, count(*) AS violations, min(row_id) AS first_row_id
    FROM staged_orders WHERE {predicate} GROUP BY batch_at
    """ for field, rule, predicate in _VIOLATION_CHECKS)

_AMOUNT_VIOLATION_CHECKS = [
    ("sales", "range", "abs(sales) >= 1e8"),
    ("discount", "range", "abs(discount) >= 100"),
    ("profit", "range", "abs(profit) >= 1e8"),
]

TABLE_CONSTRAINT_AUDIT = """
SELECT 'row_id' AS field, 'unique' AS rule, count(*) AS violations
FROM (FROM raw_orders QUALIFY row_number() OVER (PARTITION BY row_id) > 1)
""" + "".join(
    f"UNION ALL SELECT '{field}', '{rule}', count(*) FROM raw_orders WHERE {predicate}\n"
    for field, rule, predicate in _VIOLATION_CHECKS + _AMOUNT_VIOLATION_CHECKS
)

LANDING_LABEL_DRIFT = "UNION ALL".join(f"""
    SELECT drop_date, '{field}' AS field, count(label) FILTER (known = 0) AS new_labels,
           coalesce(sum(copies) FILTER (known = 0 AND label IS NOT NULL), 0)::BIGINT AS records_with_new_labels,
           coalesce(sum(copies) FILTER (label IS NULL), 0)::BIGINT AS records_without_label,
           coalesce(1 - sum(least(share, known / (SELECT greatest(count(*), 1) FROM raw_orders)))
                        FILTER (label IS NOT NULL), 0) AS drift
    FROM (SELECT *, copies / sum(copies) OVER (PARTITION BY drop_date, label IS NULL) AS share,
                 (SELECT count(*) FROM raw_orders WHERE {field} = label) AS known
          FROM (SELECT drop_date, {sql.present(field)} AS label, count(*) AS copies
                FROM landing_rows GROUP BY ALL))
    GROUP BY drop_date
    """ for field in LABEL_FIELDS)

_LINE_VERSIONS = f"""
    SELECT *, '-infinity'::TIMESTAMP AS turn FROM raw_orders
    UNION ALL SELECT *, loaded_at FROM ({VALID_BATCHES})"""
_CHANGED_FIELD_CASES = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER line THEN '{name}' END"
    for name in FIELD_NAMES[1:]
)

UPSERT_CHANGE_FEED = f"""
SELECT row_id, turn AS batch_at,
       CASE WHEN is_first THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_type,
       if(is_first, '', differing) AS changed_fields, sales_delta
FROM (SELECT row_id, turn, row_number() OVER line = 1 AS is_first, concat_ws(',', {_CHANGED_FIELD_CASES}) AS differing,
             sales - coalesce(lag(sales) OVER line, 0) AS sales_delta
      FROM ({_LINE_VERSIONS}) WINDOW line AS (PARTITION BY row_id ORDER BY turn))
WHERE isfinite(turn)
"""

ORDER_LINE_HISTORY = f"""
SELECT row_id, row_number() OVER line::INT AS version, quantity, discount, sales, profit,
       loaded_at AS valid_from, lead(loaded_at) OVER line AS valid_to
FROM (SELECT *, concat(quantity, '|', discount, '|', sales, '|', profit) AS amounts FROM ({_LINE_VERSIONS})
      QUALIFY amounts IS DISTINCT FROM lag(amounts) OVER (PARTITION BY row_id ORDER BY turn))
WINDOW line AS (PARTITION BY row_id ORDER BY turn)
"""

REVENUE_RESTATEMENT = f"""
WITH lines AS (
    FROM (SELECT row_id, {MONTH} AS was_in, sales AS was FROM raw_orders)
    FULL JOIN (SELECT row_id, {MONTH} AS is_in, sales AS now {AFTER_VALID_BATCHES}) USING (row_id)
)
SELECT month, coalesce(sum(was) FILTER (was_in = month), 0) AS sales_before,
       coalesce(sum(now) FILTER (was_in IS NULL), 0) AS added,
       coalesce(sum(now - was) FILTER (was_in = is_in), 0) AS corrected,
       coalesce(sum(now) FILTER (was_in <> month), 0) AS moved_in,
       coalesce(sum(was) FILTER (is_in <> month), 0) AS moved_out,
       coalesce(sum(now) FILTER (is_in = month), 0) AS sales_after
FROM (SELECT *, unnest(list_distinct([was_in, is_in])) AS month FROM lines) GROUP BY month
"""

LATE_ARRIVALS = f"""
SELECT batch_at,
       CASE WHEN delay > 365 THEN '366+' WHEN delay > 30 THEN '31-365' WHEN delay > 7 THEN '8-30'
            WHEN delay > 1 THEN '2-7' WHEN delay >= 0 THEN '0-1' WHEN delay < 0 THEN 'future'
            ELSE 'unknown' END AS delay_band,
       count(*) AS line_count, coalesce(sum(sales), 0) AS total_sales, count(DISTINCT order_date) AS days_touched
FROM (SELECT *, batch_at::DATE - order_date AS delay {latest("FROM staged_orders", "batch_at")})
WHERE row_id NOT IN (SELECT row_id FROM raw_orders) GROUP BY ALL
"""

_VIEW_TOTALS = "UNION ALL".join(
    f"""
    SELECT '{name}' AS view_name, count(*) AS group_count, coalesce(sum(revenue), 0) AS view_revenue
    FROM (SELECT {sql.REVENUE} AS revenue FROM raw_orders GROUP BY {group_keys})
    """
    for name, group_keys in (
        ("daily_summary", "order_date"),
        ("monthly_summary", MONTH),
        ("category_performance", "category, sub_category"),
        ("regional_performance", "region, state, segment"),
        ("customer_segments", "segment"),
        ("shipping_analysis", "ship_mode"),
        ("top_customers", "customer_id, customer_name, segment"),
        ("discount_impact", sql.DISCOUNT_BAND),
    )
)

VIEWS_RECONCILIATION = f"""
SELECT *, view_revenue - table_revenue AS difference, 200 * abs(difference) <= group_count AS reconciled
FROM (SELECT *, (SELECT coalesce(sum(sales), 0) FROM raw_orders) AS table_revenue FROM ({_VIEW_TOTALS}))
"""

ORDER_CONSISTENCY = """
SELECT order_id, count(*) AS line_count, count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT order_date) AS order_dates, count(DISTINCT ship_mode) AS ship_modes,
       count(DISTINCT (country, state, city)) AS places, count(*) FILTER (ship_date < order_date) AS early_lines
FROM raw_orders GROUP BY ALL HAVING customer_ids + order_dates + ship_modes + places + early_lines > 4
"""

DOUBLE_ENTERED_LINES = """
SELECT row_id, min(row_id) OVER twins AS original_row_id, order_id, product_id, sales,
       count(*) OVER twins AS copies
FROM raw_orders WINDOW twins AS (PARTITION BY order_id, product_id, quantity, sales)
QUALIFY row_id > original_row_id
"""

CUSTOMER_NAME_VARIANTS = f"""
WITH lines AS (SELECT customer_id, customer_name, {sql.strip_whitespace("customer_name")} AS bare FROM raw_orders),
preferred AS ({latest(
    "SELECT customer_id, bare AS preferred_name, count(*) AS uses FROM lines GROUP BY ALL",
    "uses DESC, preferred_name",
    "customer_id",
)})
SELECT customer_id, count(DISTINCT customer_name) AS spellings, count(DISTINCT bare) AS stripped_spellings,
       preferred_name, count(*) AS line_count, count(*) FILTER (customer_name <> preferred_name) AS lines_to_fix
FROM lines JOIN preferred USING (customer_id) GROUP BY ALL HAVING spellings > 1
"""
