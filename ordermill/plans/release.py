"""The release check: run the whole flow on a fresh warehouse and judge what comes out."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from ordermill.plans.daily import run_daily_load
from ordermill.reports.views import VIEWS
from ordermill.warehouse import TABLE_NAME, Warehouse

logger = logging.getLogger(__name__)

# Acceptance criteria for a release.
MIN_ROWS = 200_000
EXPECTED_VIEWS = 9


@dataclass(frozen=True)
class CheckResult:
    """The result of a single release check."""

    check_name: str
    observed: Decimal
    passed: bool


@dataclass(frozen=True)
class Release:
    """The results of all release checks."""

    checks: tuple[CheckResult, ...]

    @property
    def passed(self) -> bool:
        """True only if every check passed."""
        return all(check.passed for check in self.checks)


def check_release(
    spark: SparkSession, landing_dir: str, table_dir: str, min_rows: int = MIN_ROWS
) -> Release:
    """Set up a warehouse in ``table_dir``, load all drops and validate each pipeline step."""
    warehouse = Warehouse.set_up(spark, table_dir)
    if warehouse.table.current().number:
        raise ValueError(
            f"The release check needs a fresh warehouse, but {table_dir} is in use."
        )
    runs = run_daily_load(spark, landing_dir, table_dir, dt.date.max)

    file_count = sum(run.file_count for run in runs)
    not_loaded_count = sum(run.status != "loaded" for run in runs)
    totals_query = f"SELECT count(*), coalesce(sum(sales), 0) FROM {TABLE_NAME}"
    row_count, revenue = warehouse.sql(totals_query).first()
    view_count = _count_queryable_views(warehouse)
    release = Release(
        (
            CheckResult("files_present", Decimal(file_count), file_count > 0),
            CheckResult(
                "drops_not_loaded", Decimal(not_loaded_count), not_loaded_count == 0
            ),
            CheckResult("row_count", Decimal(row_count), row_count >= min_rows),
            CheckResult("revenue", revenue, revenue > 0),
            CheckResult(
                "view_count", Decimal(view_count), view_count == EXPECTED_VIEWS
            ),
        )
    )
    if not release.passed:
        failed_checks = [
            check.check_name for check in release.checks if not check.passed
        ]
        logger.error("Release failed: %s", ", ".join(failed_checks))
    return release


def _count_queryable_views(warehouse: Warehouse) -> int:
    """Fully evaluate all views concurrently and return the number that succeed."""

    def is_queryable(name: str) -> bool:
        try:
            warehouse.sql(f"SELECT * FROM {name}").write.format("noop").mode(
                "append"
            ).save()
        except (PySparkException, Py4JJavaError):
            logger.exception("View %s does not answer", name)
            return False
        return True

    spark = warehouse.table.spark
    with ThreadPoolExecutor(len(VIEWS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(is_queryable), name)
            for name in VIEWS
        ]
        return sum(future.result() for future in futures)
