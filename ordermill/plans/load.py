"""Load task: upsert each cleaned batch into the warehouse table atomically."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.constraints import fits
from ordermill.plans import ledger
from ordermill.plans.ledger import timestamp_ntz_literal
from ordermill.plans.validate import FIGURES_SCHEMA, TableMetrics, compute_load_metrics
from ordermill.schema import AMOUNT_FIELDS, UNKNOWN_POSTAL_CODE
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.table import Segment, StoredTable, Version

logger = logging.getLogger(__name__)

_BATCH_LOG_SCHEMA = f"""
    batch_at timestamp_ntz, status string, reason string, batch_rows bigint, {FIGURES_SCHEMA}
"""


class InvalidRowPolicy(Enum):
    """How a load handles rows that violate a table constraint."""

    FAIL = "fail"
    SKIP = "skip"
    KEEP = "keep"


@dataclass
class BatchLoad:
    """State of a batch: ``staged``, ``loaded``, ``failed``, or ``blocked`` by a prior failure."""

    batch_at: dt.datetime
    rows: int | None
    status: str = "blocked"
    reason: str | None = None
    fingerprint: int = 0
    segment: Segment | None = None
    version: Version | None = None
    figures: TableMetrics | None = None


def batch_log(orders: StoredTable) -> StoredTable:
    """Return the log table of batch outcomes, which includes table metrics after validation."""
    schema = StructType.fromDDL(_BATCH_LOG_SCHEMA)
    return StoredTable(
        orders.spark, f"{orders.path}/batch_log", schema, key=["batch_at"]
    )


def record_batches(orders: StoredTable, batches: Sequence[BatchLoad]) -> None:
    """Upsert batch outcomes into the :func:`batch_log`."""
    entries = [
        {
            **vars(batch),
            "batch_rows": batch.rows,
            **(vars(batch.figures) if batch.figures else {}),
        }
        for batch in batches
    ]
    if entries:
        log = batch_log(orders)
        log.upsert(create_small_dataframe(log.spark, entries, log.schema).coalesce(1))
        log.compact_if_due()


def to_warehouse_schema(cleaned_df: DataFrame, loaded_at: Column) -> DataFrame:
    """Cast cleaned rows to the table's types, add ``loaded_at`` and null unknown postal codes."""
    return cleaned_df.withColumns(
        {
            **{
                field.name: F.col(field.name).cast(field.dtype)
                for field in AMOUNT_FIELDS
            },
            "postal_code": F.nullif("postal_code", F.lit(UNKNOWN_POSTAL_CODE)),
            "loaded_at": loaded_at.cast("timestamp_ntz"),
        }
    )


def loadable_rows(staged_df: DataFrame) -> DataFrame:
    """Return the valid staged rows, converted to the warehouse schema."""
    return to_warehouse_schema(staged_df.filter(fits()), F.col("batch_at"))


def load_batches(
    table: StoredTable,
    staged_df: DataFrame,
    on_invalid: InvalidRowPolicy = InvalidRowPolicy.FAIL,
) -> list[BatchLoad]:
    """Upsert new or changed batches, oldest first.

    Each batch creates one table version and never overwrites rows from a later batch. A batch fails
    if it contains a duplicate ``row_id`` or, by default, an invalid row. A failed batch blocks all
    later ones. Compaction, if due, runs first so that validation or rollback of these batches
    starts from the compacted version.
    """
    with table.writing():
        table.compact_if_due()
        batches = precheck_batches(table, staged_df, on_invalid)
        for batch in stage_batches(table, staged_df, batches, on_invalid):
            publish_batch(table, batch)
        record_batches(table, batches)
    return batches


def stage_batches(
    table: StoredTable,
    staged_df: DataFrame,
    batches: Sequence[BatchLoad],
    on_invalid: InvalidRowPolicy,
) -> list[BatchLoad]:
    """Write the batches accepted by the precheck in one pass and return them, uncommitted."""
    accepted = [batch for batch in batches if batch.status == "staged"]
    if accepted:
        timestamps = [timestamp_ntz_literal(batch.batch_at) for batch in accepted]
        df = staged_df.filter(F.col("batch_at").isin(timestamps))
        df = df.filter(fits()) if on_invalid is InvalidRowPolicy.SKIP else df
        df = to_warehouse_schema(df, F.col("batch_at"))
        segments = table.stage_each(
            ledger.drop_superseded_rows(
                table, df, [batch.batch_at for batch in accepted]
            ),
            label=F.array_position(F.array(*timestamps), F.col("batch_at")),
            labels=range(1, len(accepted) + 1),
        )
        for batch, segment in zip(accepted, segments):
            batch.segment = segment
    return accepted


def publish_batch(table: StoredTable, batch: BatchLoad) -> None:
    """Commit a staged batch with its ledger entry and mark it as loaded."""
    batch.version = ledger.publish_load(
        table, batch.segment, batch.batch_at, batch.fingerprint
    )
    batch.status = "loaded"
    logger.info("Batch %s loaded: %d rows", batch.batch_at, batch.rows)


def precheck_batches(
    table: StoredTable, staged_df: DataFrame, on_invalid: InvalidRowPolicy
) -> list[BatchLoad]:
    """Check pending batches in order, marking each staged, failed or blocked by a prior failure."""
    fingerprint_col = ledger.content_fingerprint(staged_df).alias("content")
    stats_df = (
        staged_df.groupBy("batch_at", "row_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(fits()).alias("fitting"),
            fingerprint_col,
        )
        .groupBy("batch_at")
        .agg(F.sum("rows"), F.sum("fitting"), F.max("rows"), F.bit_xor("content"))
    )
    batch_stats = {batch_at: stats for batch_at, *stats in stats_df.collect()}
    batches, blocked = [], False
    for batch_at in ledger.find_pending_loads(
        table, {ts: stats[-1] for ts, stats in batch_stats.items()}
    ):
        row_count, valid_count, max_rows_per_key, fingerprint = batch_stats[batch_at]
        batch_size = valid_count if on_invalid is InvalidRowPolicy.SKIP else row_count
        batch = BatchLoad(batch_at, batch_size, fingerprint=fingerprint)
        batches.append(batch)
        if blocked:
            continue
        if on_invalid is InvalidRowPolicy.FAIL and valid_count < row_count:
            batch.reason = "unfit_row"
        elif max_rows_per_key > 1:
            batch.reason = "duplicate_key"
        blocked = batch.reason is not None
        batch.status = "failed" if blocked else "staged"
        if blocked:
            logger.warning("Batch %s refused: %s", batch_at, batch.reason)
    return batches


def validate_batches(table: StoredTable, batches: Sequence[BatchLoad]) -> None:
    """Validate the table version created by each loaded batch and record the results.

    A failed check does not revert the load; use :func:`~.recovery.roll_back` for that.
    """
    loaded = [batch for batch in batches if batch.version]
    if not loaded:
        return
    base_version = table.version(loaded[0].version.number - 1)
    _, *batch_metrics = compute_load_metrics(
        table, base_version, [batch.version for batch in loaded]
    )
    for batch, metrics in zip(loaded, batch_metrics):
        batch.figures = metrics
        if failed_check := metrics.failed_check(batch.rows):
            batch.status, batch.reason = "failed", failed_check
            logger.warning(
                "Batch %s failed validation: %s", batch.batch_at, failed_check
            )
    record_batches(table, loaded)


def rerun_batch(
    table: StoredTable,
    staged_df: DataFrame,
    batch_at: dt.datetime,
    run_at: dt.datetime,
    on_invalid: InvalidRowPolicy = InvalidRowPolicy.FAIL,
) -> list[BatchLoad]:
    """Reload a batch as a new run. Rerunning the latest batch changes only ``loaded_at``."""
    rerun_df = staged_df.filter(
        F.col("batch_at") == timestamp_ntz_literal(batch_at)
    ).withColumn("batch_at", timestamp_ntz_literal(run_at))
    return load_batches(table, rerun_df, on_invalid)
