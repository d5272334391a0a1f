"""Discovery of pending drops and reporting of unloaded files in the landing directory."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructType

from ordermill.plans import ledger
from ordermill.sources.csv_files import MAX_LOGGED_FILES
from ordermill.sources.landing import (
    compute_drop_fingerprints,
    list_landed_drops,
    list_files,
    find_skipped_uploads,
)
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.table import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingDrop:
    """A drop's folder and the fingerprint of its files at discovery time."""

    folder: str
    fingerprint: int


def find_pending_drops(
    table: StoredTable, landing_dir: str, run_date: dt.date
) -> dict[dt.date, PendingDrop]:
    """Return the new or modified drops up to and including ``run_date``, oldest first."""
    folders = list_landed_drops(table.spark, landing_dir)
    fingerprints = compute_drop_fingerprints(
        table.spark, {day: folders[day] for day in folders if day <= run_date}
    )
    return {
        day: PendingDrop(folders[day], fingerprints[day])
        for day in ledger.find_pending_loads(table, fingerprints)
    }


def unloaded_files(orders: StoredTable) -> StoredTable:
    """Return the table with the ``path`` and ``reason`` for each file the latest load skipped."""
    schema = StructType.fromDDL("path string, reason string")
    return StoredTable(orders.spark, f"{orders.path}/unloaded_files", schema)


def report_unloaded_files(
    orders: StoredTable, landing_dir: str, unloaded_drops: Mapping[dt.date, str]
) -> None:
    """Record misplaced and hidden uploads, and the files of failed or blocked drops."""
    spark = orders.spark
    report = unloaded_files(orders)
    skipped = sorted(find_skipped_uploads(spark, landing_dir).items())
    for path, reason in skipped[:MAX_LOGGED_FILES]:
        logger.warning("Not loaded, as it is %s: %s", reason, path)
    df = create_small_dataframe(
        spark, ({"path": p, "reason": r} for p, r in skipped), report.schema
    )
    if unloaded_drops:
        folders = list_landed_drops(spark, landing_dir)
        reasons = (
            {"drop_date": day, "reason": reason}
            for day, reason in unloaded_drops.items()
        )
        df = df.union(
            list_files(spark, (folders[day] for day in unloaded_drops))
            .join(
                create_small_dataframe(spark, reasons, "drop_date date, reason string"),
                "drop_date",
            )
            .selectExpr("concat('drop_date=', drop_date, '/', file_name)", "reason")
        )
    if skipped or unloaded_drops or report.current().segments:
        report.replace(df)
