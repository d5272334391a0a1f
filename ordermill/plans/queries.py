"""Entry points that run the batch jobs on the datasets in a data directory.

Each job uses its own tables and landing directory in scratch space and returns the data it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions import measures as m
from ordermill.plans.daily import latest_runs, run_daily_load
from ordermill.plans.erasure import erase_inactive_customers
from ordermill.plans.load import (
    InvalidRowPolicy,
    batch_log,
    load_batches,
    rerun_batch,
    validate_batches,
)
from ordermill.plans.quarantine import load_with_quarantine
from ordermill.plans.recovery import simulate_crash_recovery, roll_back
from ordermill.plans.release import check_release
from ordermill.plans.reload import reload_table
from ordermill.plans.star import build_star_schema
from ordermill.plans.summary import StoredDailySummary
from ordermill.plans.transform import transform_drops
from ordermill.reports.views import summarize
from ordermill.schema import FIELD_NAMES
from ordermill.sources.csv_files import LandedFiles, read_csv_files
from ordermill.sources.datasets import (
    LANDING_ROWS,
    RAW_ORDERS,
    STAGED_ORDERS,
    land_files,
)
from ordermill.sources.export import export_csv, read_export
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.scratch import new_scratch_dir
from ordermill.warehouse import (
    Warehouse,
    branch_orders_table,
    compute_control_totals,
    get_or_create_orders_table,
)

_ROLLBACK_MOMENT = dt.datetime(2025, 7, 4, 12)


def _extract(spark: SparkSession, data_dir: str, fields: Sequence[str]) -> LandedFiles:
    work_dir = new_scratch_dir(spark, "extract")
    return read_csv_files(spark, [land_files(spark, data_dir)], work_dir, fields)


def extract_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract task and return each file's size, line and record counts and parse status."""
    return _extract(spark, data_dir, fields=[]).files.drop(
        "bad_lines", "first_bad_line"
    )


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all parseable landing files and log the names of malformed ones."""
    landed = _extract(spark, data_dir, FIELD_NAMES)
    landed.log_malformed()
    return landed.records


def transform_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform task and return cleaned records from drops before the first failure."""
    records = LANDING_ROWS.read(spark, data_dir)
    cleaned_df, _ = transform_drops(records, new_scratch_dir(spark, "transform"))
    return cleaned_df


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches, stopping at the first invalid one, and return the table."""
    table = branch_orders_table(spark, data_dir)
    load_batches(table, STAGED_ORDERS.read(spark, data_dir))
    return table.read()


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, keeping invalid rows, and return the table validation result for each."""
    table = branch_orders_table(spark, data_dir)
    batches = load_batches(
        table, STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.KEEP
    )
    validate_batches(table, batches)
    results_df = batch_log(table).read()
    return results_df.selectExpr(
        "batch_at",
        "batch_rows AS expected_rows",
        "* EXCEPT (batch_at, batch_rows, status, reason)",
        "reason AS failed_check",
        "status = 'loaded' AS passed",
    )


def daily_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end, stopping at the first failed drop, and return the table."""
    table = branch_orders_table(spark, data_dir)
    run_daily_load(spark, land_files(spark, data_dir), table.path, run_date=dt.date.max)
    return table.read()


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return each drop's status and per-stage row counts from the run log."""
    table = branch_orders_table(spark, data_dir)
    run_daily_load(spark, land_files(spark, data_dir), table.path, run_date=dt.date.max)
    count_columns = [
        "raw_rows",
        "clean_rows",
        "inserted_rows",
        "updated_rows",
        "table_rows",
    ]
    return latest_runs(spark, table.path).select(
        "drop_date", "status", "reason", *count_columns
    )


def daily_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing records, quarantining invalid ones, and return the table."""
    table = branch_orders_table(spark, data_dir)
    load_with_quarantine(table, LANDING_ROWS.read(spark, data_dir))
    return table.read()


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table from the landing files alone, skipping invalid input, and return it."""
    table = get_or_create_orders_table(spark, new_scratch_dir(spark, "warehouse"))
    reload_table(table, land_files(spark, data_dir))
    return table.read()


def upsert_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, rerun the latest with a timestamp one hour later, and return the table."""
    table = branch_orders_table(spark, data_dir)
    staged_df = STAGED_ORDERS.read(spark, data_dir)
    if batches := load_batches(table, staged_df, InvalidRowPolicy.SKIP):
        latest_batch_at = batches[-1].batch_at
        rerun_batch(
            table,
            staged_df,
            latest_batch_at,
            latest_batch_at + dt.timedelta(hours=1),
            InvalidRowPolicy.SKIP,
        )
    return table.read()


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table totals after a simulated crash of the latest load and after its restart."""
    return simulate_crash_recovery(
        branch_orders_table(spark, data_dir), STAGED_ORDERS.read(spark, data_dir)
    )


def load_rollback(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = _ROLLBACK_MOMENT
) -> DataFrame:
    """Load all batches, roll back those after ``as_of``, and return the table."""
    table = branch_orders_table(spark, data_dir)
    load_batches(table, STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.SKIP)
    roll_back(table, as_of)
    return table.read()


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the incrementally maintained daily summary."""
    summary = StoredDailySummary(branch_orders_table(spark, data_dir))
    summary.load(STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.SKIP)
    return summary.read()


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, compact the table into one segment bucketed by key, and return it."""
    table = branch_orders_table(spark, data_dir)
    load_batches(table, STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.SKIP)
    table.compact()
    return table.read()


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as CSV and return monthly control totals from the exported files."""
    export_dir = f"{new_scratch_dir(spark, 'export')}/csv"
    export_csv(RAW_ORDERS.read(spark, data_dir), export_dir)
    return summarize(
        read_export(spark, export_dir),
        [m.order_month().alias("month")],
        line_count=m.lines(),
        total_units=m.units(),
        total_sales=m.exact_sum("sales"),
        total_profit=m.exact_sum("profit"),
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and populate a warehouse, rerun the setup, and describe its table and views."""
    table_dir = new_scratch_dir(spark, "warehouse")
    Warehouse.set_up(spark, table_dir).table.replace(RAW_ORDERS.read(spark, data_dir))
    return Warehouse.set_up(spark, table_dir).describe()


def lasting_sales_catalog(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = _ROLLBACK_MOMENT
) -> DataFrame:
    """Read ``sales`` control totals from another session after seeding, loading and rollback."""
    reader_session, totals = spark.newSession(), []
    table = Warehouse.set_up(spark, new_scratch_dir(spark, "warehouse")).table
    phases = {
        "filled": lambda: table.adopt(RAW_ORDERS.path(data_dir)),
        "loaded": lambda: load_batches(
            table, STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.SKIP
        ),
        "rolled_back": lambda: roll_back(table, as_of),
    }
    for phase, run_phase in phases.items():
        run_phase()
        totals += (
            {"phase": phase, **row.asDict()}
            for row in compute_control_totals(reader_session).collect()
        )
    schema = "phase string, object_name string, row_count bigint, total decimal(22,4)"
    return create_small_dataframe(spark, totals, schema)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema with customer, product and place dimensions and return its fact table."""
    orders = RAW_ORDERS.read(spark, data_dir)
    return build_star_schema(orders, new_scratch_dir(spark, "star"))["facts"]


def customer_data_erasure(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Load all batches, erase inactive customers' PII, and return pre- and post-load snapshots."""
    table = branch_orders_table(spark, data_dir)
    base_version = table.current()
    load_batches(table, STAGED_ORDERS.read(spark, data_dir), InvalidRowPolicy.SKIP)
    erase_inactive_customers(table, cutoff)
    before_df = table.read(base_version).selectExpr(
        "'before_loads' AS table_state", "*"
    )
    return before_df.union(table.read().selectExpr("'current'", "*"))


def data_flow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release check on a fresh warehouse: each check's figure and verdict."""
    release = check_release(
        spark, land_files(spark, data_dir), new_scratch_dir(spark, "warehouse")
    )
    schema = "check_name string, observed decimal(22,4), passed boolean"
    return create_small_dataframe(spark, map(asdict, release.checks), schema)
