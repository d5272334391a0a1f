"""Data retention: erase inactive customers' names and postal codes while preserving sales data."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources import files
from ordermill.sources.lookup import TableLookups
from ordermill.sources.scratch import store, temporary_dir
from ordermill.sources.table import StoredTable

logger = logging.getLogger(__name__)

ERASED_NAME = "ERASED"
# Table subdirectories that hold raw or cleaned copies of the source records.
_FEED_COPIES = ("cleaned", "quarantine")


def erase_inactive_customers(table: StoredTable, cutoff: dt.date) -> list[str]:
    """Erase the PII of customers with no orders on or after ``cutoff``.

    All table versions are rewritten atomically and no longer reference the old files. Old files are
    deleted only if this process wrote them. Returns the remaining directories that contain PII, for
    their owner to purge.
    """
    spark = table.spark
    with table.writing(), temporary_dir(spark, "erasure") as work_dir:
        recent_orders = table.read().filter(F.col("order_date") >= cutoff)
        active_ids = store(
            recent_orders.selectExpr("customer_id AS active_id").distinct(),
            f"{work_dir}/ids",
        )

        def redact_pii(df: DataFrame) -> DataFrame:
            is_active = F.isnotnull("active_id")
            return df.join(
                active_ids, F.expr("active_id = customer_id"), "left"
            ).withColumns(
                {
                    "customer_name": F.when(
                        is_active, F.col("customer_name")
                    ).otherwise(ERASED_NAME),
                    "postal_code": F.when(is_active, F.col("postal_code")),
                }
            )

        replaced = table.rewrite_history(redact_pii)

    stale_dirs = [
        *map(table.location, replaced),
        *filter(None, map(TableLookups(table).copy_of, replaced)),
    ]
    remaining_dirs = [path for path in stale_dirs if not files.discard(spark, path)]
    remaining_dirs += [f"{table.path}/{name}" for name in _FEED_COPIES]
    dirs_to_purge = sorted(path for path in remaining_dirs if files.exists(spark, path))
    for path in dirs_to_purge:
        logger.warning(
            "No version of the table reads it, but it still has personal data: %s", path
        )
    return dirs_to_purge
