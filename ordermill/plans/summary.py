"""A materialized daily summary, updated incrementally from each batch's changes.

Late-arriving lines and corrections affect nearly every past day, so recomputing the affected days
would mean aggregating the whole table for every batch. Instead the summary stores exact sums and
counts, and each batch adds its incoming lines and subtracts the lines they replace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.rounding import round_half_up, rounded_ratio
from ordermill.operators.keyed import MAX_STEPS
from ordermill.plans.load import (
    BatchLoad,
    InvalidRowPolicy,
    publish_batch,
    record_batches,
    precheck_batches,
    stage_batches,
)
from ordermill.sources.scratch import store, temporary_dir
from ordermill.sources.table import StoredTable

_SCHEMA = """
    order_date date, orders bigint, lines bigint, units bigint, sales decimal(22,4),
    profit decimal(22,4), discount_sum decimal(22,2), discounts bigint
"""
# SQL expressions for one order line's contribution to the daily totals.
_LINE_MEASURES = {
    "lines": "1",
    "units": "bigint(quantity)",
    "sales": "sales",
    "profit": "profit",
    "discount_sum": "discount",
    "discounts": "int(discount IS NOT NULL)",
}
# Metadata key for the order table version that the summary reflects.
_SOURCE_VERSION_KEY = "orders_version"


class StoredDailySummary:
    """The materialized daily summary of an order table, stored alongside it."""

    def __init__(self, orders: StoredTable) -> None:
        self.orders = orders
        self.days = StoredTable(
            orders.spark,
            f"{orders.path}/daily_summary",
            StructType.fromDDL(_SCHEMA),
            key=["order_date"],
        )

    def read(self) -> DataFrame:
        """Return the stored summary with the columns of the ``daily_summary`` view."""
        return (
            self.days.read()
            .filter("lines > 0")
            .select(
                "order_date",
                F.col("orders").alias("order_count"),
                F.col("lines").alias("line_item_count"),
                F.col("units").alias("total_units"),
                round_half_up(F.col("sales"), 2).alias("total_revenue"),
                round_half_up(F.col("profit"), 2).alias("total_profit"),
                rounded_ratio(F.col("discount_sum"), F.col("discounts"), 3).alias(
                    "avg_discount"
                ),
            )
        )

    def rebuild_if_stale(self) -> None:
        """Fully recompute the summary if the order table was modified outside :meth:`load`."""
        version = self.orders.current()
        if self.days.mark(_SOURCE_VERSION_KEY) == version.changed_in:
            return
        sum_exprs = (
            F.expr(f"sum({expr}) AS {name}") for name, expr in _LINE_MEASURES.items()
        )
        order_totals = (
            self.orders.read(version).groupBy("order_date", "order_id").agg(*sum_exprs)
        )
        daily_totals = self._add_up(
            order_totals.withColumn("orders", F.lit(1)), "order_date"
        )
        self.days.replace(daily_totals, {_SOURCE_VERSION_KEY: version.changed_in})

    def load(
        self, staged: DataFrame, on_invalid: InvalidRowPolicy = InvalidRowPolicy.FAIL
    ) -> list[BatchLoad]:
        """Upsert the pending batches, updating the affected daily totals after each one."""
        with self.orders.writing():
            self.orders.compact_if_due()
            self.rebuild_if_stale()
            batches = precheck_batches(self.orders, staged, on_invalid)
            accepted = stage_batches(self.orders, staged, batches, on_invalid)
            for offset in range(0, len(accepted), MAX_STEPS):
                self._publish(accepted[offset : offset + MAX_STEPS])
            record_batches(self.orders, batches)
        return batches

    def _publish(self, batches: Sequence[BatchLoad]) -> None:
        with temporary_dir(self.orders.spark, "summary") as work_dir:
            deltas = self._day_changes(batches, work_dir)
            for step, batch in enumerate(batches, start=1):
                publish_batch(self.orders, batch)
                self._apply(
                    deltas.filter(f"step = {step}").drop("step"), batch.version.number
                )

    def _apply(self, deltas: DataFrame, orders_version: int) -> None:
        # With one row per day, the summary is small enough to overwrite in full.
        daily_totals = self._add_up(
            self.days.read().unionByName(deltas).coalesce(1), "order_date"
        )
        self.days.replace(daily_totals, {_SOURCE_VERSION_KEY: orders_version})

    def _day_changes(self, batches: Sequence[BatchLoad], work_dir: str) -> DataFrame:
        """Compute the deltas per day and batch (``step``) for all batches at once."""
        num_steps = len(batches)
        order_keys = ["order_date", "order_id"]
        all_states_mask = 2 ** (num_steps + 1) - 1
        lines = self.orders.read_states(
            self.orders.current(), [batch.segment for batch in batches]
        )
        measures = (f"{expr} AS {name}" for name, expr in _LINE_MEASURES.items())
        changed_lines = store(
            lines.filter(f"states != {all_states_mask}").selectExpr(
                *order_keys, "states", *measures
            ),
            f"{work_dir}/moving",
        )
        # An order counts toward a day as long as it has a line on that day, even an unchanged one.
        # Deduplicate the keys of unchanged lines before the join, in case one order has very many.
        # If few lines changed, Spark broadcasts them and applies the semi join first.
        orders_with_unchanged_lines = (
            lines.filter(f"states = {all_states_mask}")
            .select(*order_keys)
            .distinct()
            .join(changed_lines, order_keys, "left_semi")
        )
        orders = (
            changed_lines.groupBy(*order_keys)
            .agg(F.bit_or("states").alias("states"))
            .join(orders_with_unchanged_lines, order_keys, "left_anti")
            .withColumn("orders", F.lit(1))
        )
        contributions = self._add_up(
            changed_lines.unionByName(orders, allowMissingColumns=True),
            "order_date",
            "states",
        )
        deltas = (
            contributions.selectExpr("*", f"explode(sequence(1, {num_steps})) AS step")
            .selectExpr(
                "*", "bit_get(states, step) - bit_get(states, step - 1) AS sign"
            )
            .filter("sign != 0")
            .withColumns(
                {name: F.expr(f"sign * {name}") for name in ("orders", *_LINE_MEASURES)}
            )
        )
        return store(self._add_up(deltas, "order_date", "step"), f"{work_dir}/changes")

    def _add_up(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                F.zeroifnull(F.sum(field.name)).cast(field.dataType).alias(field.name)
                for field in self.days.schema.fields[1:]
            )
        )
