"""Streaming queries that run until they have processed the datasets in a data directory.

Each runs several micro-batches against its own scratch tables and returns the stored result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import files
from ordermill.sources.datasets import (
    LANDING_ROWS,
    RAW_ORDERS,
    STAGED_ORDERS,
    land_files,
)
from ordermill.sources.scratch import new_scratch_dir
from ordermill.sources.table import StoredTable
from ordermill.streaming import figures
from ordermill.streaming.customers import CUSTOMER_VALUE_INPUT, StreamingCustomerValue
from ordermill.streaming.ingest import FileIngest
from ordermill.streaming.runner import start_aggregate_upsert, replay
from ordermill.streaming.upserts import StreamingMonthlyRevenue, start_landing_upsert
from ordermill.warehouse import branch_orders_table

_MAX_FILES_PER_BATCH = 10_000


def _await_and_read_table(
    aggregated_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    spark = aggregated_df.sparkSession
    table = StoredTable(
        spark, new_scratch_dir(spark, "figures"), aggregated_df.schema, key_columns
    )
    start_aggregate_upsert(aggregated_df, table).awaitTermination()
    return table.read()


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files a third at a time and summarize the stored records per file."""
    landing_dir = land_files(spark, data_dir)
    files_per_batch = math.ceil(
        files.count_matches(spark, landing_dir, "*/file_name=*") / 3
    )
    ingest = FileIngest(spark, new_scratch_dir(spark, "ingest"))
    ingest.start(
        landing_dir, min(max(files_per_batch, 1), _MAX_FILES_PER_BATCH)
    ).awaitTermination()
    return ingest.describe()


def stream_landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed records into the warehouse table and return its contents."""
    table = branch_orders_table(spark, data_dir)
    start_landing_upsert(
        replay(spark, LANDING_ROWS, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return the updated monthly totals."""
    revenue = StreamingMonthlyRevenue(
        RAW_ORDERS.read(spark, data_dir), new_scratch_dir(spark, "revenue")
    )
    revenue.start(replay(spark, STAGED_ORDERS, data_dir)).awaitTermination()
    return revenue.read()


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines and return each customer's lifetime value."""
    customer_value = StreamingCustomerValue(spark, new_scratch_dir(spark, "value"))
    customer_value.start(
        replay(spark, RAW_ORDERS, data_dir, CUSTOMER_VALUE_INPUT)
    ).awaitTermination()
    return customer_value.read()


def stream_weekly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by week and region; also write late lines to a side output table."""
    lines_df = replay(spark, RAW_ORDERS, data_dir)
    late_lines_table = StoredTable(
        spark, new_scratch_dir(spark, "late-lines"), RAW_ORDERS.schema
    )
    late_lines_query = figures.start_late_line_sink(lines_df, late_lines_table)
    try:
        return _await_and_read_table(
            figures.aggregate_weekly_region_sales(lines_df), ["week_start", "region"]
        )
    finally:
        late_lines_query.awaitTermination()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed records and return data quality metrics and alerts for each drop."""
    records_df = replay(
        spark, LANDING_ROWS, data_dir, figures.DROP_QUALITY_INPUT_COLUMNS
    )
    return _await_and_read_table(
        figures.compute_drop_quality_metrics(records_df), ["drop_date"]
    )
