"""The daily job: extract the landed CSV files, transform them, load the table and validate it."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.keyed import keep_last
from ordermill.plans import ledger
from ordermill.plans.arrivals import (
    PendingDrop,
    report_unloaded_files,
    find_pending_drops,
)
from ordermill.plans.load import to_warehouse_schema
from ordermill.plans.transform import clean_and_validate_drops, write_cleaned
from ordermill.plans.validate import FIGURES_SCHEMA, TableMetrics, compute_load_metrics
from ordermill.session import CODEGEN_METHOD_LIMIT_CONF, session_settings
from ordermill.sources import files
from ordermill.sources.csv_files import parse_csv_files
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.scratch import temporary_dir
from ordermill.sources.table import StoredTable, Version
from ordermill.warehouse import get_or_create_orders_table, refresh_catalog_entry

logger = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = f"""
    run_no bigint, drop_date date, status string, reason string, failed_check string,
    file_count bigint, raw_rows bigint, zero_rows bigint, duplicate_rows bigint, clean_rows bigint,
    removed_pct double, inserted_rows bigint, updated_rows bigint, {FIGURES_SCHEMA}
"""
# Watermark key for the last orders table version recorded in the run log.
_LOGGED_UNTIL = "logged_until"
# Record-level errors in priority order. The first that applies is reported as the failure reason.
_RECORD_ERRORS = ("malformed_file", "bad_date", "unfit_row")
# Metrics stored in each version's note, for recovery if the job stops before logging them.
_NOTE_METRICS = ("file_count", "raw_rows", "zero_rows", "clean_rows")


@dataclass
class DropRun:
    """Outcome of one drop: ``loaded``, ``failed`` with a reason, or ``blocked`` by an earlier drop.

    ``figures`` holds the table metrics after the run. ``failed_check`` is set if the drop was
    loaded but the table then failed validation. A rollback logs reverted drops as ``rolled_back``.
    """

    drop_date: dt.date
    status: str = "blocked"
    reason: str | None = None
    file_count: int = 0
    raw_rows: int | None = None
    zero_rows: int | None = None
    clean_rows: int | None = None
    inserted_rows: int | None = None
    updated_rows: int | None = None
    failed_check: str | None = None
    figures: TableMetrics | None = None

    @property
    def succeeded(self) -> bool:
        """True if the drop was loaded and the table passed validation."""
        return self.status == "loaded" and self.failed_check is None


def run_daily_load(
    spark: SparkSession, landing_dir: str, table_dir: str, run_date: dt.date
) -> list[DropRun]:
    """Load every drop up to ``run_date`` that is new or has new or replaced files, oldest first.

    Each drop is committed as one table version and never overwrites rows from a later drop. A drop
    fails if it has a malformed file, no records, an invalid date, or a retained row that does not
    fit the schema. A failed drop leaves the table unchanged and blocks later drops until it is
    fixed and the job is rerun. Post-load validation failures are recorded but do not roll back or
    block any load. Unloaded files are listed in a report stored with the table.

    Progress is derived from the table alone, so the job can be interrupted at any point and rerun.
    Pending drops are processed as a batch, sharing scans of their files and of the table.
    """
    table = get_or_create_orders_table(spark, table_dir)
    with table.writing():
        refresh_catalog_entry(table)
        recovered_runs = _recover_interrupted_runs(table)
        pending = find_pending_drops(table, landing_dir, run_date)
        runs = _run_drops(table, pending) if pending else []
        unloaded_drops = {
            run.drop_date: run.status for run in runs if run.status != "loaded"
        }
        report_unloaded_files(table, landing_dir, unloaded_drops)
        table.compact_if_due()
    return recovered_runs + runs


def run_log(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table that records the outcome of each drop in each run."""
    schema = StructType.fromDDL(_RUN_LOG_SCHEMA)
    return StoredTable(spark, f"{table_dir}/run_log", schema)


def latest_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the latest :func:`run_log` entry for each drop."""
    return keep_last(run_log(spark, table_dir).read(), ["drop_date"], ["run_no"])


def record_runs(table: StoredTable, runs: Sequence[DropRun]) -> None:
    """Write the drop outcomes to the :func:`run_log` under a single run number."""
    log_table = run_log(table.spark, table.path)
    entries = []
    for run in runs:
        logger.log(
            logging.INFO if run.succeeded else logging.WARNING,
            "Drop %s %s: %s",
            run.drop_date,
            run.status,
            run.reason or run.failed_check or f"{run.clean_rows or 0} rows taken",
        )
        entry = {"run_no": log_table.current().number + 1, **asdict(run)}
        if run.figures:
            entry |= asdict(run.figures)
        if run.raw_rows:
            removed_rows = run.raw_rows - run.clean_rows
            entry["duplicate_rows"] = removed_rows - run.zero_rows
            entry["removed_pct"] = 100 * removed_rows / run.raw_rows
        entries.append(entry)
    if entries:
        df = create_small_dataframe(
            log_table.spark, entries, log_table.schema
        ).coalesce(1)
        log_table.upsert(df, {_LOGGED_UNTIL: table.current().number})
        log_table.compact_if_due()


def _run_drops(
    table: StoredTable, pending: Mapping[dt.date, PendingDrop]
) -> list[DropRun]:
    spark = table.spark
    runs = [DropRun(day) for day in pending]
    cleaned_dir = files.new_folder_path(f"{table.path}/cleaned")
    try:
        with temporary_dir(spark, "extract") as work_dir:
            records = _extract(
                spark, [drop.folder for drop in pending.values()], runs, work_dir
            )
            cleaned = _transform(records, runs, cleaned_dir)
        table.bucket_if_due(_count_rows_to_load(runs))
        base_version = table.current()
        versions = _load(table, cleaned, runs, pending)
    finally:
        _discard_unloaded_records(spark, cleaned_dir, runs)
    _validate(table, base_version, versions, runs)
    record_runs(table, runs)
    return runs


def _discard_unloaded_records(
    spark: SparkSession, cleaned_dir: str, runs: Sequence[DropRun]
) -> None:
    """Delete cleaned records that were not loaded, so they do not accumulate across retries."""
    for run in runs:
        subpartition = "/zero=true" if run.status == "loaded" else ""
        files.discard(spark, f"{cleaned_dir}/drop_date={run.drop_date}{subpartition}")
    if runs[0].status != "loaded":
        files.discard(spark, cleaned_dir)


def _runs_before_first_failure(runs: Sequence[DropRun]) -> list[DropRun]:
    return list(takewhile(lambda run: run.reason is None, runs))


def _count_rows_to_load(runs: Sequence[DropRun]) -> int:
    return sum(run.clean_rows for run in _runs_before_first_failure(runs))


def _filter_by_drops(df: DataFrame, runs: Sequence[DropRun]) -> DataFrame:
    return df.filter(F.col("drop_date").isin([run.drop_date for run in runs]))


def _extract(
    spark: SparkSession, folders: Sequence[str], runs: Sequence[DropRun], work_dir: str
) -> DataFrame:
    """Parse the CSV files and update ``runs`` with file and record counts and file-level errors."""
    parsed = parse_csv_files(spark, folders, work_dir)
    stats_df = parsed.files.groupBy("drop_date").agg(
        F.count("*"),
        F.sum("record_count"),
        F.when(F.expr("bool_or(record_count IS NULL)"), "malformed_file").when(
            F.sum("record_count") == 0, "no_records"
        ),
    )
    stats = {day: values for day, *values in stats_df.collect()}
    for run in runs:
        run.file_count, run.raw_rows, run.reason = stats.get(
            run.drop_date, (0, 0, "no_records")
        )
    error = F.when(F.col("faulty"), "malformed_file")
    return parsed.records.withColumn("fault", error).drop("faulty")


def _transform(
    records: DataFrame, runs: Sequence[DropRun], cleaned_dir: str
) -> DataFrame:
    """Clean and write each readable drop, updating its run with counts and record-level errors."""
    readable = _runs_before_first_failure(runs)
    cleaned = clean_and_validate_drops(
        _filter_by_drops(records, readable), ["file_name", "record_pos"]
    )
    with session_settings(records.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
        cleaned = write_cleaned(cleaned, cleaned_dir, "zero")
    is_zero = F.col("zero")
    aggs = F.count_if(is_zero), F.count_if(~is_zero), F.collect_set("fault")
    stats = {
        day: values
        for day, *values in cleaned.groupBy("drop_date").agg(*aggs).collect()
    }
    for run in readable:
        run.zero_rows, run.clean_rows, errors = stats.get(run.drop_date, (0, 0, []))
        run.reason = min(errors, key=_RECORD_ERRORS.index, default=None)
    return cleaned.filter(~is_zero)


def _load(
    table: StoredTable,
    cleaned: DataFrame,
    runs: Sequence[DropRun],
    pending: Mapping[dt.date, PendingDrop],
) -> list[Version]:
    """Publish each drop before the first failure in order, and set every run's final status."""
    valid_runs = _runs_before_first_failure(runs)
    versions = []
    if valid_runs:
        drop_date = F.col("drop_date")
        df = to_warehouse_schema(
            _filter_by_drops(cleaned, valid_runs), loaded_at=drop_date
        )
        df = ledger.drop_superseded_rows(table, df, list(pending))
        drop_dates = [run.drop_date for run in valid_runs]
        segments = table.stage_each(
            df, drop_date, drop_dates, _count_rows_to_load(runs)
        )
        for run, segment, drop in zip(valid_runs, segments, pending.values()):
            note = {
                "drop": run.drop_date.isoformat(),
                **{n: getattr(run, n) for n in _NOTE_METRICS},
            }
            versions.append(
                ledger.publish_load(
                    table, segment, run.drop_date, drop.fingerprint, note
                )
            )
            run.status = "loaded"
    for index, run in enumerate(runs[len(valid_runs) :]):
        run.raw_rows = run.clean_rows = None
        run.status, run.reason = ("blocked", None) if index else ("failed", run.reason)
    return versions


def _validate(
    table: StoredTable,
    base_version: Version,
    versions: Sequence[Version],
    runs: Sequence[DropRun],
) -> None:
    """Validate the table after each loaded drop; derive inserts and updates from its row counts."""
    metrics = compute_load_metrics(table, base_version, versions)
    for run, version, before, after in zip(runs, versions, metrics, metrics[1:]):
        upserted_rows = run.clean_rows
        if run.drop_date < ledger.get_load_watermark(version).date():
            # Some rows of a late-arriving drop may have been superseded by later drops.
            upserted_rows = table.read_segments(version.segments[-1:]).count()
        run.figures = after
        run.inserted_rows = after.table_rows - before.table_rows
        run.updated_rows = upserted_rows - run.inserted_rows
        run.failed_check = after.failed_check(run.clean_rows)
    for run in runs[len(versions) :]:
        run.figures = metrics[-1]


def _recover_interrupted_runs(table: StoredTable) -> list[DropRun]:
    """Validate and record the drops that an interrupted job loaded but did not log."""
    logged_until = run_log(table.spark, table.path).mark(_LOGGED_UNTIL) or 0
    runs = []
    for version_number in range(logged_until + 1, table.current().number + 1):
        version = table.version(version_number)
        if "drop" in version.note:
            counts = {name: version.note[name] for name in _NOTE_METRICS}
            run = DropRun(
                dt.date.fromisoformat(version.note["drop"]), "loaded", **counts
            )
            _validate(table, table.version(version_number - 1), [version], [run])
            runs.append(run)
    record_runs(table, runs)
    return runs
