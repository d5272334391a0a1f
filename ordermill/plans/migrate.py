"""Migrate order lines from another system into a new orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.audits.stored import build_constraint_report
from ordermill.schema import ORDERS
from ordermill.sources.buckets import bucket_count_for_scan
from ordermill.sources.table import StoredTable, Version


def import_orders(
    table: StoredTable, orders: DataFrame, num_buckets: int | None = None
) -> Version:
    """Import existing order lines into an empty table, failing on any constraint violation.

    If the columns are missing, ``sales`` defaults to 0 and ``loaded_at`` to the current time.
    Constraints are checked against the written data before it is committed and visible to readers.
    """
    if table.current().segments:
        raise ValueError(f"{table.path} is not empty.")
    defaults = {"sales": F.lit(0), "loaded_at": F.localtimestamp()}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in orders.columns
    }
    num_buckets = num_buckets or bucket_count_for_scan(orders)
    segment = table.stage(
        orders.withColumns(missing_columns).select(*ORDERS.names).to(ORDERS),
        num_buckets,
    )
    violations = (
        build_constraint_report(table.read_segments([segment]))
        .filter("violations > 0")
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{field} {rule} ({count})" for field, rule, count in sorted(violations)
        )
        raise ValueError(f"The lines break constraints: {details}")
    return table.publish(segment)
