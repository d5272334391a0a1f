"""Data profiling for landing records, including cleaning impact and validation failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import measures as m
from ordermill.functions.parsing import (
    MONTH_FIRST_FORMATS,
    detect_date_format,
    parse_date,
    parse_number,
)
from ordermill.functions.text import is_missing, is_padded, null_if_missing
from ordermill.operators.keyed import keep_last_with_count
from ordermill.plans.load import to_warehouse_schema
from ordermill.plans.transform import (
    is_zero_record,
    get_latest_valid_records,
    get_invalid_records,
)
from ordermill.reports.views import summarize
from ordermill.schema import DATE_FIELDS, FIELD_NAMES, LANDED_TEXT_FIELDS

# Low-cardinality categorical columns that the views group by.
LABEL_FIELDS = ["ship_mode", "segment", "state", "region", "category", "sub_category"]


def compute_cleaning_stats(records: DataFrame) -> DataFrame:
    """Count the records modified or removed by each cleaning step, per drop."""
    is_zero = is_zero_record()
    counts = records.groupBy("drop_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_padded(F.col("customer_name"))).alias("names_stripped"),
        F.count_if(is_missing(F.col("postal_code"))).alias("postal_codes_filled"),
        F.count_if(parse_number(F.col("discount")).isNull()).alias("discounts_filled"),
        F.count_if(is_zero).alias("zero_rows"),
        F.count_if(~is_zero & F.isnull("row_id")).alias("keyless_rows"),
        F.count_distinct(F.when(~is_zero, F.col("row_id"))).alias("clean_rows"),
    )
    return counts.selectExpr(
        "* EXCEPT (clean_rows)",
        "raw_rows - zero_rows - keyless_rows - clean_rows AS duplicate_rows",
        "clean_rows",
        "100 * (raw_rows - clean_rows) / raw_rows AS removed_pct",
    )


def compute_monthly_summary(records: DataFrame) -> DataFrame:
    """Compute monthly metrics from landing records only, cleaned as they would be on load."""
    lines = to_warehouse_schema(
        get_latest_valid_records(records, ["record_no"]), F.col("drop_date")
    )
    return summarize(
        lines,
        [m.order_month().alias("month")],
        line_count=m.lines(),
        order_count=m.orders(),
        unique_customers=m.customers(),
        total_sales=m.exact_sum("sales"),
        total_profit=m.exact_sum("profit"),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record per key across all drops, with the key's count as ``copies``."""
    eligible_records = records.filter(F.isnotnull("row_id") & ~is_zero_record())
    return keep_last_with_count(
        eligible_records, ["row_id"], ["drop_date", "record_no"]
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find duplicate keys within each drop; ``versions`` is 1 if the records are identical."""
    versions = (
        records.filter("row_id IS NOT NULL")
        .groupBy("drop_date", *FIELD_NAMES)
        .agg(
            F.count("*").alias("copies"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
        )
    )
    return (
        versions.groupBy("drop_date", "row_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_record_no").alias("first_record_no"),
            F.max("last_record_no").alias("last_record_no"),
        )
        .filter("copies > 1")
    )


def find_rejected_fields(records: DataFrame) -> DataFrame:
    """Return one row per field that fails validation, with the rejection reason."""
    return (
        get_invalid_records(records)
        .select("record_no", "drop_date", "row_id", F.inline_outer("faults"))
        .select("record_no", "field", "drop_date", "row_id", "reason")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile nulls, missing-value tokens, padding, cardinality and length by drop and text column.

    Pre-aggregating by value evaluates each value once and avoids a separate distinct aggregation.
    """
    value_counts = (
        records.unpivot("drop_date", LANDED_TEXT_FIELDS, "field", "value")
        .groupBy("drop_date", "field", "value")
        .agg(F.count("*").alias("copies"))
    )
    value = F.col("value")
    normalized_value = null_if_missing(value)
    conditions = {
        "null_count": value.isNull(),
        "token_count": value.isNotNull() & normalized_value.isNull(),
        "present_count": normalized_value.isNotNull(),
        "padded_count": is_padded(normalized_value),
    }
    return value_counts.groupBy("drop_date", "field").agg(
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count(normalized_value).alias("distinct_count"),
        F.max(F.length(normalized_value)).alias("max_length"),
    )


def profile_date_formats(records: DataFrame) -> DataFrame:
    """Count the values in each date format, and how many have an ambiguous day/month order."""
    value_counts = (
        records.unpivot([], DATE_FIELDS, "field", "text")
        .groupBy("field", "text")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "form": detect_date_format(F.col("text")),
                "day": parse_date(F.col("text")),
            }
        )
    )
    is_swappable = (F.day("day") <= 12) & (F.day("day") != F.month("day"))
    is_ambiguous = F.col("form").isin(*MONTH_FIRST_FORMATS) & is_swappable
    return value_counts.groupBy("field", "form").agg(
        F.sum("copies").alias("value_count"),
        F.sum(F.when(is_ambiguous, F.col("copies")).otherwise(0)).alias(
            "ambiguous_count"
        ),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
    )


def compute_label_drift(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Measure unseen labels and distribution drift against the warehouse, per drop and field.

    ``drift`` is the total variation distance between the drop's label distribution and the
    warehouse's: 0 if identical, 1 if disjoint. It catches problems that pass every constraint,
    such as a renamed region or swapped columns, before they split the groups in the views.
    Missing values are excluded from the distribution and counted in ``records_without_label``.
    """
    baseline = (
        orders.unpivot([], LABEL_FIELDS, "field", "label")
        .groupBy("field", "label")
        .count()
        .select(
            "field",
            "label",
            (F.col("count") / orders.agg(m.lines()).scalar()).alias("usual"),
        )
    )
    label_counts = (
        records.unpivot("drop_date", LABEL_FIELDS, "field", "label")
        .groupBy("drop_date", "field", null_if_missing(F.col("label")).alias("label"))
        .agg(F.count("*").alias("copies"))
    )
    non_null_counts = label_counts.groupBy("drop_date", "field").agg(
        F.expr("sum(copies) FILTER (WHERE label IS NOT NULL) AS size")
    )
    is_new = "label IS NOT NULL AND usual IS NULL"
    share_diff = "copies / size - coalesce(usual, 0)"
    return (
        label_counts.join(non_null_counts, ["drop_date", "field"])
        .join(baseline, ["field", "label"], "left")
        .groupBy("drop_date", "field")
        .agg(
            F.expr(f"count_if({is_new}) AS new_labels"),
            F.expr(f"sum(if({is_new}, copies, 0)) AS records_with_new_labels"),
            F.expr("sum(if(label IS NULL, copies, 0)) AS records_without_label"),
            F.expr(f"sum(if(label IS NULL, 0, greatest({share_diff}, 0))) AS drift"),
        )
    )
