"""Running metrics over append-only streams, computed as stateful aggregations.

None uses a watermark: late rows must not be dropped, and the result must not depend on
micro-batch boundaries. Each aggregation also works on a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.measures import exact_sum
from ordermill.functions.parsing import parse_date
from ordermill.functions.text import is_missing, is_padded
from ordermill.plans.transform import has_bad_date
from ordermill.sources.table import StoredTable
from ordermill.streaming.runner import start_stream

ALLOWED_LATENESS_DAYS = 21
# Input columns required by :func:`compute_drop_quality_metrics`.
DROP_QUALITY_INPUT_COLUMNS = (
    *("row_id", "order_date", "customer_name", "sales", "quantity"),
    *("drop_date", "ship_date", "postal_code", "discount"),
)


def _week_start() -> Column:
    return F.date_sub("order_date", F.weekday("order_date"))


def is_late() -> Column:
    """True if an order line was loaded on or after the lateness cutoff for its order week."""
    cutoff_date = F.date_add(_week_start(), ALLOWED_LATENESS_DAYS)
    return F.coalesce(F.col("loaded_at").cast("date") >= cutoff_date, F.lit(False))


def aggregate_weekly_region_sales(lines_df: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by week and region, reporting late arrivals separately."""
    late = is_late()
    return lines_df.groupBy(_week_start().alias("week_start"), "region").agg(
        F.count_if(~late).alias("line_count"),
        exact_sum("sales", ~late).alias("total_sales"),
        F.count_if(late).alias("late_lines"),
        exact_sum("sales", late).alias("late_sales"),
    )


def start_late_line_sink(
    lines_df: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends late-arriving order lines to a table."""
    return start_stream(
        lines_df.filter(is_late()),
        lambda late_df, batch: batch.upsert(table, late_df),
        f"{table.path}/checkpoint",
        every,
    )


def compute_drop_quality_metrics(records_df: DataFrame) -> DataFrame:
    """Compute data quality metrics per drop; ``alert`` flags drops that will fail the transform."""
    unparseable_count = F.count_if(
        F.isnull("row_id") | F.isnull("quantity") | has_bad_date()
    )
    return (
        records_df.withColumn("ordered", parse_date(F.col("order_date")))
        .groupBy("drop_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_missing(F.col("postal_code"))).alias("missing_postal_codes"),
            F.count_if(is_missing(F.col("discount"))).alias("missing_discounts"),
            F.count_if(is_padded(F.col("customer_name"))).alias("whitespace_names"),
            F.count_if(F.col("sales") == 0).alias("zero_sales"),
            unparseable_count.alias("unreadable_rows"),
            (unparseable_count > 0).alias("alert"),
            F.min("ordered").alias("earliest_order"),
            F.max("ordered").alias("latest_order"),
        )
    )
