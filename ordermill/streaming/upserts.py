"""Streaming upserts for order lines whose updates may arrive out of order.

The current version of each line is tracked in stored tables instead of the state store: the initial
warehouse can be any size, and no watermark could ever evict that state. These tables are narrow and
bucketed by key, so a micro-batch joins to them while shuffling only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.constraints import fits
from ordermill.functions.measures import exact_sum, order_month
from ordermill.functions.rounding import round_half_up
from ordermill.operators.keyed import keep_last
from ordermill.plans.load import to_warehouse_schema
from ordermill.plans.quarantine import quarantine_rows, quarantine_table
from ordermill.plans.transform import get_latest_valid_records
from ordermill.sources.buckets import bucket_count_for_scan
from ordermill.sources.scratch import store, temporary_dir
from ordermill.sources.table import StoredTable
from ordermill.streaming.runner import MicroBatch, start_stream

_APPLIED_SCHEMA = "row_id bigint, drop_date date, record_no bigint"
_LINE_SCHEMA = """
    row_id bigint, month date, quantity int, sales decimal(12,4), profit decimal(12,4),
    batch_at timestamp_ntz
"""
_TOTALS_SCHEMA = """
    month date, lines bigint, quantity bigint, sales decimal(22,4), profit decimal(22,4)
"""


def start_landing_upsert(
    records_df: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Clean and upsert a stream of landed records, quarantining invalid ones.

    A narrow auxiliary table tracks the drop date and record number last applied for each
    streamed row, so a late-arriving older record cannot overwrite newer data.
    """
    spark = table.spark
    quarantine = quarantine_table(table)
    schema = StructType.fromDDL(_APPLIED_SCHEMA)
    applied_table = StoredTable(
        spark, f"{table.path}/applied_records", schema, ["row_id"], bucketed=True
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        updates_df = applied_table.beside(
            get_latest_valid_records(batch_df, ["record_no"]), "old"
        ).filter(
            "old IS NULL OR (drop_date, record_no) > (old.drop_date, old.record_no)"
        )
        with temporary_dir(spark, "upsert") as work_dir:
            updates_df = store(
                to_warehouse_schema(updates_df, F.col("drop_date")), f"{work_dir}/rows"
            )
            batch.upsert(quarantine, quarantine_rows(batch_df))
            batch.upsert(table, updates_df)
            batch.upsert(applied_table, updates_df)

    return start_stream(records_df, upsert_batch, f"{table.path}/checkpoint", every)


class StreamingMonthlyRevenue:
    """Maintains monthly totals from a snapshot of ``orders`` and a stream of staged rows.

    Each micro-batch adds its lines and retracts the versions they replace, which may be in other
    months. The required columns of the snapshot are copied to ``path`` once.
    """

    def __init__(self, orders: DataFrame, path: str) -> None:
        self.spark = orders.sparkSession
        self.path = path
        self.totals = StoredTable(
            self.spark, f"{path}/totals", StructType.fromDDL(_TOTALS_SCHEMA), ["month"]
        )
        self.lines = StoredTable(
            self.spark, f"{path}/lines", StructType.fromDDL(_LINE_SCHEMA), ["row_id"]
        )
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        self._initial = self._as_lines(orders.withColumn("batch_at", null_timestamp))

    def start(self, staged_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream of staged rows, skipping those that violate constraints."""
        if not self.lines.current().segments:
            self.lines.replace(
                self._initial, buckets=bucket_count_for_scan(self._initial)
            )
        if not self.totals.current().segments:
            self.totals.replace(
                _add_up(self.lines.read().withColumn("lines", F.lit(1)))
            )
        lines_df = self._as_lines(staged_df.filter(fits()))
        return start_stream(lines_df, self._update, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the current totals for each month that has order lines."""
        return (
            self.totals.read()
            .filter("lines > 0")
            .select(
                "month",
                F.col("lines").alias("line_count"),
                F.col("quantity").alias("total_units"),
                round_half_up(F.col("sales"), 2).alias("total_revenue"),
                round_half_up(F.col("profit"), 2).alias("total_profit"),
            )
        )

    def _as_lines(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", order_month()).select(*self.lines.schema.names)

    def _update(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Snapshot lines have a null batch_at and count as older than any streamed line.
        latest_df = keep_last(batch_df, ["row_id"], ["batch_at"]).selectExpr(
            "row_id", "struct(*) AS new"
        )
        changes_df = self.lines.beside(latest_df, "old").filter(
            "(old.batch_at >= new.batch_at) IS NOT TRUE"
        )
        with temporary_dir(self.spark, "revenue") as work_dir:
            changes_df = store(changes_df, f"{work_dir}/swaps")
            additions_df = changes_df.selectExpr(
                "new.month", "1", "new.quantity", "new.sales", "new.profit"
            )
            retractions_df = changes_df.filter("old IS NOT NULL").selectExpr(
                "old.month", "-1", "-bigint(old.quantity)", "-old.sales", "-old.profit"
            )
            batch.replace(
                self.totals,
                _add_up(self.totals.read().union(additions_df).union(retractions_df)),
            )
            batch.upsert(self.lines, changes_df.select("new.*"))


def _add_up(lines: DataFrame) -> DataFrame:
    return lines.groupBy("month").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
    )
