"""DuckDB reference queries that compute the expected output of the batch jobs for tests."""

from __future__ import annotations

from ordermill.functions import duckdb_sql as sql
from ordermill.functions.duckdb_sql import (
    ALL_FIELDS,
    BAD_DATE,
    SATISFIES_CONSTRAINTS,
    ZERO_RECORD,
)
from ordermill.reports import duckdb_sql as reports
from ordermill.reports.views import VIEWS
from ordermill.schema import FIELDS, LANDED_TEXT_FIELDS

_CSV_FIELD = r'"(?:[^"]|"")*"|[^",\n][^,\n]*|'
_HEADERS = [field.header for field in FIELDS]
_BOUND_FIELDS = ", ".join(
    sql.present(f"fields[list_position(names, '{field.header}')]") + f" AS {field.name}"
    for field in FIELDS
)

# Defines the ``files`` and ``records`` CTEs by matching a record regex against each file's text.
PARSED_FILES = rf"""
texts AS (
    SELECT drop_date, file_name, sum(strlen(line) + 1)::BIGINT AS byte_count, count(*) - 1 AS raw_line_count,
           regexp_replace(string_agg(line || chr(10), '' ORDER BY line_no), '^\x{{FEFF}}', '') AS text
    FROM landing_lines GROUP BY ALL
), matched AS (
    SELECT *, regexp_extract_all(text, '(?:(?:{_CSV_FIELD}),)*(?:{_CSV_FIELD})\r?\n') AS found FROM texts
), numbered AS (
    SELECT drop_date, file_name, unnest(kept) AS record, generate_subscripts(kept, 1) - 1 AS record_pos
    FROM (SELECT *, [r FOR r IN found IF NOT regexp_full_match(r, '\r?\n')] AS kept
          FROM matched WHERE array_to_string(found, '') = text)
), cut AS MATERIALIZED (
    SELECT drop_date, file_name, record_pos,
           [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(regexp_replace(record, '\r?\n$', ','), '({_CSV_FIELD}),', 1)] AS fields
    FROM numbered
), headers AS (
    SELECT drop_date, file_name, fields AS names FROM cut
    WHERE record_pos = 0 AND list_sort([n FOR n IN fields IF n IN {_HEADERS}]) = list_sort({_HEADERS})
), bound AS MATERIALIZED (
    SELECT drop_date, file_name, record_pos, len(fields) = len(names) AS full_width, {_BOUND_FIELDS}
    FROM cut JOIN headers USING (drop_date, file_name) WHERE record_pos > 0
), readable AS (
    SELECT drop_date, file_name, count(record_pos) AS record_count
    FROM headers LEFT JOIN bound USING (drop_date, file_name) GROUP BY ALL
    HAVING bool_and(record_pos IS NULL OR full_width
        AND {sql.parse_integer("row_id", "BIGINT")} IS NOT NULL AND {sql.parse_integer("quantity", "INT")} IS NOT NULL
        AND (sales IS NULL OR {sql.number("sales")} IS NOT NULL)
        AND (profit IS NULL OR {sql.number("profit")} IS NOT NULL))
), files AS (
    SELECT drop_date, file_name, byte_count, raw_line_count,
           CASE WHEN record_count IS NULL THEN 'malformed' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS status,
           record_count
    FROM texts LEFT JOIN readable USING (drop_date, file_name)
), records AS MATERIALIZED (
    SELECT * EXCLUDE (full_width) REPLACE (
        {sql.parse_integer("row_id", "BIGINT")} AS row_id, {sql.parse_integer("quantity", "INT")} AS quantity,
        {sql.number("sales")} AS sales, {sql.number("profit")} AS profit)
    FROM bound SEMI JOIN readable USING (drop_date, file_name)
)"""


def repair_sql(source: str) -> str:
    """Build a query that filters out zero records from ``source`` and cleans each field."""
    fields = {name: sql.present(name) for name in LANDED_TEXT_FIELDS} | {
        "customer_name": sql.strip_whitespace(sql.present("customer_name")),
        "postal_code": f"nullif({sql.present('postal_code')}, 'UNKNOWN')",
        "order_date": sql.date("order_date"),
        "ship_date": sql.date("ship_date"),
        "discount": sql.round_half_even(f"coalesce({sql.number('discount')}, 0)", 2),
        "sales": sql.round_half_even("nullif(sales, 'NaN'::DOUBLE)", 4),
        "profit": sql.round_half_even("nullif(profit, 'NaN'::DOUBLE)", 4),
    }
    replacements = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return f"SELECT * REPLACE ({replacements}) FROM {source} WHERE NOT {ZERO_RECORD}"


def latest(source: str, order_by: str, key: str = "row_id") -> str:
    """Build a query that deduplicates on ``key``, keeping the first row in ``order_by`` order."""
    return f"FROM ({source}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _to_warehouse_sql(source: str, loaded_at: str) -> str:
    return f"""
    SELECT * REPLACE (sales::DECIMAL(12, 4) AS sales, profit::DECIMAL(12, 4) AS profit,
                      discount::DECIMAL(4, 2) AS discount, nullif(postal_code, 'UNKNOWN') AS postal_code)
    FROM (SELECT {ALL_FIELDS}, ({loaded_at})::TIMESTAMP AS loaded_at FROM ({source}))"""


def _upsert_sql(source: str) -> str:
    return f"""FROM (WITH incoming AS MATERIALIZED ({latest(source, "loaded_at DESC")})
                     FROM raw_orders ANTI JOIN incoming USING (row_id) UNION ALL FROM incoming)"""


def _before_first_failure_sql(failure_condition: str, column: str, source: str) -> str:
    return f"{column} < coalesce((SELECT min({column}) FROM {source} WHERE {failure_condition}), 'infinity')"


VALID_BATCHES = _to_warehouse_sql(
    f"FROM staged_orders WHERE {SATISFIES_CONSTRAINTS}", "batch_at"
)
AFTER_VALID_BATCHES = _upsert_sql(VALID_BATCHES)
LATEST_VALID_RECORDS = _to_warehouse_sql(
    latest(
        f"FROM ({repair_sql('landing_rows')}) WHERE {SATISFIES_CONSTRAINTS}",
        "drop_date DESC, record_no DESC",
    ),
    "drop_date",
)

# Defines ``drops`` (failure reason per drop) and ``loaded`` (rows before the first failed drop).
_DAILY_RUNS = f"""{PARSED_FILES},
kept AS MATERIALIZED ({latest(repair_sql("records"), "file_name DESC, record_pos DESC", "drop_date, row_id")}),
drops AS MATERIALIZED (
    SELECT drop_date, sum(record_count)::BIGINT AS raw_rows,
           CASE WHEN bool_or(status = 'malformed') THEN 'malformed_file'
                WHEN sum(record_count) = 0 THEN 'no_records'
                WHEN drop_date IN (SELECT drop_date FROM records WHERE {BAD_DATE}) THEN 'bad_date'
                WHEN drop_date IN (SELECT drop_date FROM kept WHERE NOT ({SATISFIES_CONSTRAINTS})) THEN 'unfit_row' END AS fault
    FROM files GROUP BY drop_date
), loaded AS MATERIALIZED (FROM kept WHERE {_before_first_failure_sql("fault IS NOT NULL", "drop_date", "drops")})"""

EXTRACT_LANDING_FILES = f"WITH {PARSED_FILES} FROM files"

READ_LANDING_CSV = f"WITH {PARSED_FILES} FROM records"

LOADED_DROPS = f"WITH {_DAILY_RUNS} {_to_warehouse_sql('FROM loaded', 'drop_date')}"

DAILY_SALES_LOAD = _upsert_sql(LOADED_DROPS)

DAILY_LOAD_REPORT = f"""
WITH {_DAILY_RUNS},
counts AS (
    SELECT drop_date, count(*) AS clean_rows, count(*) FILTER (is_new) AS inserted_rows
    FROM (SELECT drop_date, row_id NOT IN (SELECT row_id FROM raw_orders)
                 AND drop_date = min(drop_date) OVER (PARTITION BY row_id) AS is_new FROM loaded)
    GROUP BY ALL
), runs AS (
    SELECT *, CASE count(fault) OVER (ORDER BY drop_date) WHEN 0 THEN 'loaded'
              WHEN (fault IS NOT NULL)::INT THEN 'failed' ELSE 'blocked' END AS status
    FROM drops LEFT JOIN counts USING (drop_date)
)
SELECT drop_date, status, if(status = 'failed', fault, NULL) AS reason,
       if(status = 'loaded', raw_rows, NULL) AS raw_rows,
       if(status = 'loaded', coalesce(clean_rows, 0), NULL) AS clean_rows,
       if(status = 'loaded', coalesce(inserted_rows, 0), NULL) AS inserted_rows,
       if(status = 'loaded', coalesce(clean_rows - inserted_rows, 0), NULL) AS updated_rows,
       ((SELECT count(*) FROM raw_orders)
        + sum(coalesce(inserted_rows, 0)) OVER (ORDER BY drop_date))::BIGINT AS table_rows
FROM runs
"""

DATA_FLOW_CHECK = f"""
WITH {_DAILY_RUNS}, orders AS ({latest(_to_warehouse_sql("FROM loaded", "drop_date"), "loaded_at DESC")})
SELECT 'files_present' AS check_name, count(*)::DECIMAL(22, 4) AS observed, count(*) > 0 AS passed FROM files
UNION ALL SELECT 'drops_not_loaded', count(*), count(*) = 0 FROM drops
          WHERE NOT {_before_first_failure_sql("fault IS NOT NULL", "drop_date", "drops")}
UNION ALL SELECT 'row_count', count(*), count(*) >= 200000 FROM orders
UNION ALL SELECT 'revenue', coalesce(sum(sales), 0), coalesce(sum(sales), 0) > 0 FROM orders
UNION ALL SELECT 'view_count', 9, true
"""

# Excludes loaded_at because it depends on when the job runs.
RELOADED_ORDERS = f"""
WITH {PARSED_FILES},
winners AS ({latest(f"FROM ({repair_sql('records')}) WHERE {SATISFIES_CONSTRAINTS}", "drop_date DESC, file_name DESC, record_pos DESC")})
SELECT {ALL_FIELDS} FROM ({_to_warehouse_sql("FROM winners", "NULL")})
"""

TRANSFORM_LANDING = f"""
SELECT * EXCLUDE (record_no) REPLACE (coalesce(postal_code, 'UNKNOWN') AS postal_code)
FROM ({latest(repair_sql("landing_rows"), "record_no DESC", "drop_date, row_id")})
WHERE {_before_first_failure_sql(f"row_id IS NULL OR quantity IS NULL OR {BAD_DATE}", "drop_date", "landing_rows")}
"""

DAILY_LOAD_QUARANTINE = _upsert_sql(LATEST_VALID_RECORDS)

LOAD_STAGED_BATCHES = _upsert_sql(
    _to_warehouse_sql(
        f"FROM staged_orders WHERE {_before_first_failure_sql(f'NOT ({SATISFIES_CONSTRAINTS})', 'batch_at', 'staged_orders')}",
        "batch_at",
    )
)

UPSERT_RERUN = _upsert_sql(
    _to_warehouse_sql(
        f"FROM staged_orders WHERE {SATISFIES_CONSTRAINTS}",
        "batch_at + to_hours((batch_at = (SELECT max(batch_at) FROM staged_orders))::INT)",
    )
)

LOAD_ROLLBACK = _upsert_sql(
    f"FROM ({VALID_BATCHES}) WHERE loaded_at <= '2025-07-04 12:00:00'"
)

_TABLE_TOTALS = f"""count(*) AS row_count, count(DISTINCT row_id) AS distinct_row_ids, {sql.UNITS} AS total_units,
    sum(sales) AS total_sales, sum(profit) AS total_profit, max(loaded_at) AS last_loaded_at"""

LOAD_RESTART = f"""
SELECT 'stopped' AS phase, {_TABLE_TOTALS}
{_upsert_sql(f"FROM ({VALID_BATCHES}) WHERE loaded_at < (SELECT max(batch_at) FROM staged_orders)")}
UNION ALL SELECT 'restarted', {_TABLE_TOTALS} {AFTER_VALID_BATCHES}
"""

VALIDATE_LOAD = f"""
WITH batches AS (SELECT batch_at, count(*) AS expected_rows FROM staged_orders GROUP BY ALL),
versions AS (
    SELECT {ALL_FIELDS}, '-infinity'::TIMESTAMP AS since FROM raw_orders UNION ALL FROM staged_orders
), states AS ({latest("FROM batches JOIN versions ON since <= batch_at", "since DESC", "batch_at, row_id")})
SELECT batch_at, expected_rows, count(*) AS table_rows, count(*) - count(order_date) AS null_order_dates,
       sum(sales) AS total_revenue, min(order_date) AS earliest_order, max(order_date) AS latest_order,
       {sql.ORDER_COUNT} AS unique_orders,
       CASE WHEN table_rows < expected_rows THEN 'row_count' WHEN null_order_dates > 0 THEN 'null_dates'
            WHEN coalesce(total_revenue, 0) <= 0 THEN 'revenue' END AS failed_check,
       failed_check IS NULL AS passed
FROM states GROUP BY batch_at, expected_rows
"""

INCREMENTAL_DAILY_SUMMARY = reports.DAILY_SUMMARY.replace(
    "FROM raw_orders", AFTER_VALID_BATCHES
)

WAREHOUSE_COMPACTION = AFTER_VALID_BATCHES

EXPORT_ORDERS_CSV = f"""
SELECT {sql.MONTH} AS month, count(*) AS line_count, {sql.UNITS} AS total_units,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM raw_orders GROUP BY ALL
"""

WAREHOUSE_BOOTSTRAP = """
SELECT 'raw_orders' AS object_name, 'table' AS object_type, 22 AS column_count, count(*) AS row_count
FROM raw_orders
""" + "".join(
    f"UNION ALL SELECT '{name}', 'view', {column_count}, count(*) FROM ({statement})\n"
    for name, column_count, statement in (
        ("daily_summary", 7, reports.DAILY_SUMMARY),
        ("monthly_summary", 8, reports.MONTHLY_SUMMARY),
        ("category_performance", 9, reports.CATEGORY_PERFORMANCE),
        ("regional_performance", 8, reports.REGIONAL_PERFORMANCE),
        ("customer_segments", 7, reports.CUSTOMER_SEGMENTS),
        ("shipping_analysis", 5, reports.SHIPPING_ANALYSIS),
        ("top_customers", 9, reports.TOP_CUSTOMERS),
        ("discount_impact", 5, reports.DISCOUNT_IMPACT),
        ("data_quality", 10, reports.DATA_QUALITY),
    )
)

_CATALOG_TOTALS = {
    "raw_orders": "SELECT sales AS amount FROM raw_orders",
    **{
        name: f"SELECT total_revenue AS amount FROM ({getattr(reports, name.upper())})"
        for name in VIEWS
    },
    "data_quality": f"SELECT total_rows AS amount FROM ({reports.DATA_QUALITY})",
}

LASTING_SALES_CATALOG = f"""
WITH filled AS (FROM raw_orders), loaded AS MATERIALIZED ({AFTER_VALID_BATCHES}),
rolled_back AS MATERIALIZED ({LOAD_ROLLBACK})""" + " UNION ALL ".join(
    f"""SELECT '{phase}' AS phase, 'sales.{name}' AS object_name, count(*) AS row_count,
               coalesce(sum(amount), 0)::DECIMAL(22, 4) AS total
        FROM ({amounts_sql.replace("raw_orders", phase)})"""
    for phase in ("filled", "loaded", "rolled_back")
    for name, amounts_sql in _CATALOG_TOTALS.items()
)

CUSTOMER_DATA_ERASURE = f"""
WITH states AS (
    SELECT 'before_loads' AS table_state, * FROM raw_orders UNION ALL SELECT 'current', * {AFTER_VALID_BATCHES})
SELECT * EXCLUDE (active)
         REPLACE (if(active, customer_name, 'ERASED') AS customer_name, if(active, postal_code, NULL) AS postal_code)
FROM (SELECT *, bool_or(table_state = 'current' AND order_date >= '2024-07-01')
                OVER (PARTITION BY customer_id) AS active FROM states)
"""
