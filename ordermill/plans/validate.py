"""Post-load validation of the whole warehouse table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.keyed import MAX_STEPS
from ordermill.sources.table import StoredTable, Version

FIGURES_SCHEMA = """
    table_rows bigint, null_order_dates bigint, total_revenue decimal(22,4), earliest_order date,
    latest_order date, unique_orders bigint
"""


@dataclass(frozen=True)
class TableMetrics:
    """Validation metrics for one snapshot of the order table. Defaults describe an empty table."""

    table_rows: int = 0
    null_order_dates: int = 0
    total_revenue: Decimal | None = None
    earliest_order: dt.date | None = None
    latest_order: dt.date | None = None
    unique_orders: int = 0

    def failed_check(self, expected_rows: int) -> str | None:
        """Return the name of the first check that fails after loading ``expected_rows``, if any.

        The date range and the order count are informational and never fail validation.
        """
        if self.table_rows < expected_rows:
            return "row_count"
        if self.null_order_dates:
            return "null_dates"
        if self.total_revenue is None or self.total_revenue <= 0:
            return "revenue"
        return None


def compute_load_metrics(
    table: StoredTable, start: Version, versions: Sequence[Version] = ()
) -> list[TableMetrics]:
    """Compute the table metrics at ``start`` and after each subsequent upsert.

    A backfill scans the table once per ``MAX_STEPS`` loads, not once per load.
    """
    chunk = versions[:MAX_STEPS]
    rest = versions[MAX_STEPS:]
    rows = table.read_states(start, [version.segments[-1] for version in chunk])
    by_state = {
        state: values
        for state, *values in _compute_state_metrics(rows, len(chunk)).collect()
    }
    metrics = [
        TableMetrics(*by_state.get(state, ())) for state in range(len(chunk) + 1)
    ]
    return (
        metrics + compute_load_metrics(table, chunk[-1], rest)[1:] if rest else metrics
    )


def _compute_state_metrics(rows: DataFrame, last_state: int) -> DataFrame:
    """Compute one row of metrics per non-empty table state in a single scan.

    Lines are aggregated by their ``states`` bitmask. An order's bitmask is the bitwise OR over its
    lines, and orders are counted per bitmask too. Only then are the bitmasks exploded into states.
    """
    line_metrics = {
        "table_rows": F.count("*"),
        "null_order_dates": F.count_if(F.isnull("order_date")),
        "total_revenue": F.sum("sales"),
        "earliest_order": F.min("order_date"),
        "latest_order": F.max("order_date"),
    }
    is_line_group = F.grouping("order_id") == 1
    grouped_df = rows.groupingSets(
        [["states"], ["order_id"]], "states", "order_id"
    ).agg(
        F.bit_or("states").alias("present"),
        *(
            F.when(is_line_group, metric).alias(name)
            for name, metric in line_metrics.items()
        ),
    )
    grouped_df = grouped_df.withColumn(
        "unique_orders", F.isnotnull("order_id").cast("int")
    )
    exploded_df = (
        _combine_metrics(grouped_df, "present")
        .selectExpr("*", f"explode(sequence(0, {last_state})) AS state")
        .filter("bit_get(present, state) = 1")
    )
    return _combine_metrics(exploded_df, "state")


def _combine_metrics(metrics_df: DataFrame, key: str) -> DataFrame:
    agg_overrides = {"earliest_order": F.min, "latest_order": F.max}
    names = (field.name for field in fields(TableMetrics))
    agg_exprs = (agg_overrides.get(name, F.sum)(name).alias(name) for name in names)
    return metrics_df.groupBy(key).agg(*agg_exprs)
