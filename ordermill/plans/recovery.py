"""Load recovery: rollback, and a crash simulation that verifies restarts are safe."""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.plans.daily import DropRun, record_runs
from ordermill.plans.ledger import (
    get_load_timestamps,
    get_load_watermark,
    timestamp_ntz_literal,
)
from ordermill.plans.load import (
    BatchLoad,
    InvalidRowPolicy,
    load_batches,
    loadable_rows,
    record_batches,
    precheck_batches,
    stage_batches,
)
from ordermill.session import session_settings
from ordermill.sources.table import StoredTable, Version
from ordermill.streaming.runner import has_streaming_writes
from ordermill.warehouse import get_or_create_orders_table

# Makes the Parquet writer raise on dates before the 1582 Gregorian cutover.
_REJECT_ANCIENT_DATES_CONF = {
    "spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"
}
_ANCIENT_DATE = dt.date(1500, 1, 1)
_CRASH_AT_FRACTION = 0.6


def roll_back(table: StoredTable, as_of: dt.datetime) -> Version:
    """Restore the latest version with no load timestamp after ``as_of``; data files are untouched.

    Reverted loads are logged as ``rolled_back`` and become pending again, so the next run reloads
    the same data unless it has been corrected or removed. Tables with streaming writes are rejected
    because the stream would not replay its rows.
    """
    with table.writing():
        version = latest_version = table.current()
        if has_streaming_writes(latest_version):
            raise ValueError(
                f"{table.path} has rows from a stream, which cannot be rolled back."
            )
        while (get_load_watermark(version) or as_of) > as_of:
            version = table.version(version.number - 1)
        if version == latest_version:
            return latest_version
        restored_version = table.restore(version)

    drops, batches = [], []
    for load_ts in sorted(
        get_load_timestamps(latest_version) - get_load_timestamps(version)
    ):
        if "T" in load_ts:
            batches.append(
                BatchLoad(dt.datetime.fromisoformat(load_ts), None, "rolled_back")
            )
        else:
            drops.append(DropRun(dt.date.fromisoformat(load_ts), "rolled_back"))
    record_runs(table, drops)
    record_batches(table, batches)
    return restored_version


def simulate_crash_recovery(table: StoredTable, staged_df: DataFrame) -> DataFrame:
    """Simulate a crash while writing the latest batch, then restart the job.

    Returns the row counts and totals visible to readers in the ``stopped`` and ``restarted``
    phases. The restarted job receives all batches again and resumes from the table's ledger alone.
    """
    (latest_batch_at,) = staged_df.agg(F.max("batch_at")).first()
    if latest_batch_at is not None:
        load_batches(
            table,
            staged_df.filter(
                F.col("batch_at") < timestamp_ntz_literal(latest_batch_at)
            ),
            InvalidRowPolicy.SKIP,
        )
        _stage_with_injected_failure(
            table,
            staged_df.filter(
                F.col("batch_at") == timestamp_ntz_literal(latest_batch_at)
            ),
        )
    after_crash_df = get_or_create_orders_table(table.spark, table.path).read()

    reopened_table = get_or_create_orders_table(table.spark, table.path)
    load_batches(reopened_table, staged_df, InvalidRowPolicy.SKIP)
    return _compute_totals(after_crash_df, "stopped").union(
        _compute_totals(reopened_table.read(), "restarted")
    )


def _stage_with_injected_failure(table: StoredTable, batch_df: DataFrame) -> None:
    """Stage a batch through the normal write path, injecting a row that fails its task mid-file."""
    (failing_row_id,) = (
        loadable_rows(batch_df)
        .agg(F.percentile_approx("row_id", _CRASH_AT_FRACTION))
        .first()
    )
    ship_date = F.when(F.col("row_id") == failing_row_id, _ANCIENT_DATE).otherwise(
        F.col("ship_date")
    )
    checked_batches = precheck_batches(table, batch_df, InvalidRowPolicy.SKIP)
    try:
        with session_settings(table.spark, _REJECT_ANCIENT_DATES_CONF):
            stage_batches(
                table,
                batch_df.withColumn("ship_date", ship_date),
                checked_batches,
                InvalidRowPolicy.SKIP,
            )
    except (PySparkException, Py4JJavaError) as error:
        if "WRITE_ANCIENT_DATETIME" not in str(error):
            raise


def _compute_totals(orders: DataFrame, phase: str) -> DataFrame:
    return orders.agg(
        F.lit(phase).alias("phase"),
        F.count("*").alias("row_count"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.sum("quantity").alias("total_units"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
