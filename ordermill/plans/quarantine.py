"""Daily load that quarantines invalid records, for large feeds where some are always expected."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.plans import ledger
from ordermill.plans.arrivals import report_unloaded_files, find_pending_drops
from ordermill.plans.load import to_warehouse_schema
from ordermill.plans.transform import get_latest_valid_records, get_invalid_records
from ordermill.plans.validate import TableMetrics, compute_load_metrics
from ordermill.schema import LANDED_RECORDS
from ordermill.sources.csv_files import read_csv_files
from ordermill.sources.scratch import temporary_dir
from ordermill.sources.table import StoredTable

logger = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = StructType([*LANDED_RECORDS, StructField("reason", StringType())])


@dataclass(frozen=True)
class QuarantineLoadResult:
    """Upserted row count, post-load table metrics and the failed validation check, if any."""

    loaded_rows: int
    figures: TableMetrics
    failed_check: str | None


def quarantine_table(orders: StoredTable) -> StoredTable:
    """Return the table of raw records rejected from ``orders``, each with its ``reason``."""
    key = ["drop_date", "record_no"]
    return StoredTable(
        orders.spark, f"{orders.path}/quarantine", _QUARANTINE_SCHEMA, key
    )


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Return the invalid records with a reason such as ``city:missing, sales:out_of_range``."""
    reason_expr = "array_join(transform(faults, fault -> concat(fault.field, ':', fault.reason)), ', ')"
    return get_invalid_records(records).selectExpr(
        "* EXCEPT (faults)", f"{reason_expr} AS reason"
    )


def load_with_quarantine(
    table: StoredTable,
    records: DataFrame,
    fingerprints: Mapping[dt.date, int] | None = None,
) -> QuarantineLoadResult | None:
    """Upsert the latest valid record per key from each new or changed drop.

    Each drop creates one table version. Invalid records are quarantined first. That write is an
    idempotent upsert keyed by record, so a job that fails between the writes is safe to rerun.
    Changes are detected using ``fingerprints``, computed from each drop's records by default.
    Returns None if no drops are pending.
    """
    if fingerprints is None:
        fingerprints_df = records.groupBy("drop_date").agg(
            ledger.content_fingerprint(records)
        )
        fingerprints = dict(fingerprints_df.collect())
    with table.writing():
        pending_dates = ledger.find_pending_loads(table, fingerprints)
        drop_date = F.col("drop_date")
        if not pending_dates:
            return None
        records, quarantine = records.filter(
            drop_date.isin(pending_dates)
        ), quarantine_table(table)
        quarantine.upsert(quarantine_rows(records))
        record_count = records.count()
        table.bucket_if_due(record_count)
        valid_df = to_warehouse_schema(
            get_latest_valid_records(records, ["record_no"], ["drop_date", "row_id"]),
            drop_date,
        )
        valid_df = ledger.drop_superseded_rows(table, valid_df, pending_dates)
        segments = table.stage_each(valid_df, drop_date, pending_dates, record_count)
        for day, segment in zip(pending_dates, segments):
            version = ledger.publish_load(table, segment, day, fingerprints[day])

    loaded_rows = table.read_segments(segments).count()
    (metrics,) = compute_load_metrics(table, version)
    if failed_check := metrics.failed_check(loaded_rows):
        logger.warning(
            "The load up to %s failed validation: %s", pending_dates[-1], failed_check
        )
    quarantine.compact_if_due()
    table.compact_if_due()
    return QuarantineLoadResult(loaded_rows, metrics, failed_check)


def load_files_with_quarantine(
    table: StoredTable, landing_dir: str, run_date: dt.date
) -> QuarantineLoadResult | None:
    """Run :func:`load_with_quarantine` on the pending drops in ``landing_dir`` up to ``run_date``.

    A malformed file still fails the load because it yields no records to quarantine.
    """
    pending_drops = find_pending_drops(table, landing_dir, run_date)
    report_unloaded_files(table, landing_dir, {})
    if not pending_drops:
        return None
    with temporary_dir(table.spark, "extract") as work_dir:
        landed = read_csv_files(
            table.spark, [drop.folder for drop in pending_drops.values()], work_dir
        )
        if file := landed.malformed().first():
            raise ValueError(
                f"Malformed file in drop {file.drop_date}: {file.file_name}"
            )
        fingerprints = {day: drop.fingerprint for day, drop in pending_drops.items()}
        return load_with_quarantine(table, landed.numbered_records(), fingerprints)
