"""Query entry points that run the audits on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.audits import feed, loads, stored
from ordermill.sources.datasets import LANDING_ROWS, RAW_ORDERS, STAGED_ORDERS
from ordermill.sources.scratch import new_scratch_dir
from ordermill.sources.table import StoredTable


def _read_orders_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return RAW_ORDERS.read(spark, data_dir), STAGED_ORDERS.read(spark, data_dir)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records modified or removed by each cleaning step, per drop."""
    return feed.compute_cleaning_stats(LANDING_ROWS.read(spark, data_dir))


def landing_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics directly from landing records, without reading the warehouse."""
    return feed.compute_monthly_summary(LANDING_ROWS.read(spark, data_dir))


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landing history, keeping the latest record per key."""
    return feed.get_latest_records(LANDING_ROWS.read(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within each drop, whether exact duplicates or conflicting versions."""
    return feed.find_duplicate_keys(LANDING_ROWS.read(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing field that fails validation, with the rejection reason."""
    return feed.find_rejected_fields(LANDING_ROWS.read(spark, data_dir))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column in each drop."""
    return feed.profile_columns(LANDING_ROWS.read(spark, data_dir))


def date_form_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's date formats and count values with an ambiguous day/month order."""
    return feed.profile_date_formats(LANDING_ROWS.read(spark, data_dir))


def landing_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each drop's categorical columns against the warehouse."""
    return feed.compute_label_drift(
        LANDING_ROWS.read(spark, data_dir), RAW_ORDERS.read(spark, data_dir)
    )


def batch_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint per staged batch."""
    return loads.count_constraint_violations(STAGED_ORDERS.read(spark, data_dir))


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid staged row as insert, update or unchanged."""
    return loads.build_change_feed(*_read_orders_and_staged(spark, data_dir))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order line's version history across upserts to a table and read it back."""
    history = loads.build_line_history(*_read_orders_and_staged(spark, data_dir))
    table_dir = new_scratch_dir(spark, "history")
    table = StoredTable(spark, table_dir, history.schema, key=["row_id", "version"])
    table.replace(history)
    return table.read()


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of the staged batches on monthly revenue."""
    return loads.compute_revenue_restatement(*_read_orders_and_staged(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new order lines per batch by arrival delay."""
    return loads.count_late_arrivals(*_read_orders_and_staged(spark, data_dir))


def table_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the table's unique key, not-null, length and range constraints."""
    return stored.build_constraint_report(RAW_ORDERS.read(spark, data_dir))


def views_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each of the eight revenue views against the table's total revenue."""
    return stored.reconcile_views(RAW_ORDERS.read(spark, data_dir))


def order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting order-level fields or a ship date before the order date."""
    return stored.find_inconsistent_orders(RAW_ORDERS.read(spark, data_dir))


def double_entered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines with different row IDs."""
    return stored.find_duplicate_lines(RAW_ORDERS.read(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers split across leaderboard rows by name variants, and pick a canonical name."""
    return stored.find_name_variants(RAW_ORDERS.read(spark, data_dir))
