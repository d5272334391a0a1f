"""Dry-run audits of staged batches: constraint violations and the changes a load would make.

``row_id`` is unique within a batch, so a window partitioned by it has at most one row per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.constraints import violated_constraints, fits
from ordermill.functions.measures import exact_sum, order_month
from ordermill.functions.rounding import EXACT_SUM_TYPE
from ordermill.operators.keyed import keep_first, keep_last
from ordermill.plans.load import loadable_rows
from ordermill.schema import FIELD_NAMES

_VERSIONED_FIELDS = ["quantity", "discount", "sales", "profit"]
# Arrival delay buckets as (label, inclusive upper bound in days); longer delays fall in "366+".
_DELAY_BANDS = (("future", -1), ("0-1", 1), ("2-7", 7), ("8-30", 30), ("31-365", 365))


def count_constraint_violations(staged: DataFrame) -> DataFrame:
    """Count violations per batch and constraint, and report the lowest violating ``row_id``."""
    return (
        staged.filter(~fits())
        .select("batch_at", "row_id", F.inline(violated_constraints()))
        .groupBy("batch_at", "field", "rule")
        .agg(F.count("*").alias("violations"), F.min("row_id").alias("first_row_id"))
    )


def _get_affected_rows(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Return existing rows that match a staged key. A small key set avoids shuffling the table."""
    return orders.join(staged.select("row_id"), "row_id", "left_semi")


def build_change_feed(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each loadable row as insert, update or unchanged, and list its changed fields."""
    value_cols = [name for name in FIELD_NAMES if name != "row_id"]
    value_struct = F.struct(*value_cols)
    incoming = loadable_rows(staged).select(
        "row_id", "batch_at", value_struct.alias("new")
    )
    existing = _get_affected_rows(orders, staged).select(
        "row_id", value_struct.alias("stored")
    )
    previous_values = F.lag("new").over(
        Window.partitionBy("row_id").orderBy("batch_at")
    )
    diff_sql = ", ".join(
        f"if(new.{name} <=> old.{name}, NULL, '{name}')" for name in value_cols
    )
    return (
        incoming.join(existing, "row_id", "left")
        .withColumn("old", F.coalesce(previous_values, "stored"))
        .withColumn(
            "changed_fields", F.expr(f"if(old IS NULL, '', concat_ws(',', {diff_sql}))")
        )
        .select(
            "row_id",
            "batch_at",
            F.when(F.isnull("old"), "insert")
            .when(F.col("changed_fields") != "", "update")
            .otherwise("unchanged")
            .alias("change_type"),
            "changed_fields",
            (F.col("new.sales") - F.zeroifnull("old.sales"))
            .cast(EXACT_SUM_TYPE)
            .alias("sales_delta"),
        )
    )


def build_line_history(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order line's quantity and amounts."""
    # Existing rows have a null batch_at, and nulls sort first, so they precede all staged rows.
    existing = orders.select("row_id", *_VERSIONED_FIELDS, "loaded_at")
    incoming = loadable_rows(staged).select(*existing.columns, "batch_at")
    version_window = Window.partitionBy("row_id").orderBy("batch_at")
    value_struct = F.struct(*_VERSIONED_FIELDS)
    versions = (
        _get_affected_rows(existing, staged)
        .unionByName(incoming, allowMissingColumns=True)
        .withColumn(
            "repeats", value_struct.eqNullSafe(F.lag(value_struct).over(version_window))
        )
        .filter("NOT repeats")
        .select(
            "row_id",
            F.row_number().over(version_window).alias("version"),
            *_VERSIONED_FIELDS,
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(version_window).alias("valid_to"),
        )
    )
    unaffected = existing.join(
        staged.select("row_id"), "row_id", "left_anti"
    ).selectExpr(
        "row_id", "1 AS version", *_VERSIONED_FIELDS, "loaded_at AS valid_from"
    )
    return versions.unionByName(unaffected, allowMissingColumns=True)


def compute_revenue_restatement(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute monthly sales before and after the staged loads, with adjustments by type."""
    old = orders.select(
        "row_id", order_month().alias("old_month"), F.col("sales").alias("old")
    )
    new = keep_last(staged.filter(fits()), ["row_id"], ["batch_at"]).select(
        "row_id", order_month().alias("new_month"), F.col("sales").alias("new")
    )
    adjustment = (
        F.when(F.isnull("old_month"), _ledger_entry("new_month", "added", "new"))
        .when(
            F.expr("old_month = new_month"),
            _ledger_entry("new_month", "corrected", "new - old"),
        )
        .otherwise(_ledger_entry("new_month", "moved_in", "new"))
    )
    reversal = F.when(
        F.expr("old_month != new_month"), _ledger_entry("old_month", "moved_out", "old")
    )
    ledger_totals = (
        new.join(_get_affected_rows(old, staged), "row_id", "left")
        .select(
            F.explode(F.array_compact(F.array(adjustment, reversal))).alias("posting")
        )
        .union(old.select(_ledger_entry("old_month", "sales_before", "old")))
        .groupBy("posting.month", "posting.kind")
        .agg(F.sum("posting.amount").alias("amount"))
    )
    entry_kinds = ("sales_before", "added", "corrected", "moved_in", "moved_out")
    sales_after = F.expr("sales_before + added + corrected + moved_in - moved_out")
    return (
        ledger_totals.groupBy("month")
        .agg(
            *(
                exact_sum("amount", F.col("kind") == kind).alias(kind)
                for kind in entry_kinds
            )
        )
        .withColumn("sales_after", sales_after.cast(EXACT_SUM_TYPE))
    )


def _ledger_entry(month_col: str, kind: str, amount_sql: str) -> Column:
    return F.expr(
        f"struct({month_col} AS month, '{kind}' AS kind, {amount_sql} AS amount)"
    )


def count_late_arrivals(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Count lines new to the warehouse per batch, bucketed by days from order to arrival."""
    first_arrivals = keep_first(staged, ["row_id"], ["batch_at"])
    delay_days = F.datediff(F.col("batch_at").cast("date"), "order_date")
    delay_band = F.when(delay_days.isNull(), "unknown")
    for label, max_days in _DELAY_BANDS:
        delay_band = delay_band.when(delay_days <= max_days, label)
    return (
        first_arrivals.join(_get_affected_rows(orders, staged), "row_id", "left_anti")
        .groupBy("batch_at", delay_band.otherwise("366+").alias("delay_band"))
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("sales").alias("total_sales"),
            F.count_distinct("order_date").alias("days_touched"),
        )
    )
