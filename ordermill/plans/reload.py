"""Full reload: rebuild the warehouse table from all files in the landing directory."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.plans.arrivals import report_unloaded_files
from ordermill.plans.ledger import build_reload_metadata
from ordermill.plans.load import to_warehouse_schema
from ordermill.plans.transform import get_latest_valid_records, get_invalid_records
from ordermill.sources import files
from ordermill.sources.buckets import bucket_count
from ordermill.sources.csv_files import read_csv_files
from ordermill.sources.landing import compute_drop_fingerprints, list_landed_drops
from ordermill.sources.scratch import store, temporary_dir
from ordermill.sources.table import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reload:
    """The result of a reload: the malformed files skipped and the number of invalid records."""

    skipped_files: DataFrame
    records_left_out: int


def reload_table(table: StoredTable, landing_dir: str) -> Reload:
    """Overwrite the table with the latest valid record per key across all landed files.

    All drops are deduplicated in one shuffle rather than replayed one by one. Readers see the old
    version until the new one is complete. The list of skipped files is stored alongside the table.
    """
    spark = table.spark
    drops = list_landed_drops(spark, landing_dir)
    metadata = build_reload_metadata(compute_drop_fingerprints(spark, drops))
    with table.writing(), temporary_dir(spark, "reload") as work_dir:
        landed = read_csv_files(spark, list(drops.values()), work_dir)
        landed.log_malformed()
        skipped_df = store(
            landed.malformed(), f"{table.path}/skipped_files/{uuid.uuid4().hex}"
        )
        invalid_count = get_invalid_records(landed.records).count()
        latest_df = get_latest_valid_records(
            landed.records, ["file_name", "record_pos"]
        )
        num_buckets = bucket_count(spark, files.total_bytes(spark, landing_dir))
        table.replace(
            to_warehouse_schema(latest_df, F.localtimestamp()), metadata, num_buckets
        )
    report_unloaded_files(table, landing_dir, {})
    logger.info(
        "Reload skipped %d files and left out %d records",
        skipped_df.count(),
        invalid_count,
    )
    return Reload(skipped_df, invalid_count)
