"""Cleaning of landed records.

The steps, in logical order:

1. trim whitespace from the customer name,
2. fill a missing postal code with ``UNKNOWN``,
3. parse the discount, defaulting to 0 if it is missing or non-numeric,
4. parse both dates,
5. filter out records whose sales and profit are both 0,
6. deduplicate by ``row_id``, keeping the last record,
7. round sales and profit to four decimal places and the discount to two.

As a result, a zero record never supersedes an earlier duplicate, and a tiny amount that rounds to 0
is retained. Steps 1 to 4 and 7 are row-level, so they are applied last, to the remaining records.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cache
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.constraints import violated_constraints, fits
from ordermill.functions.parsing import is_bad_date, parse_date, parse_number
from ordermill.functions.rounding import round_half_even
from ordermill.functions.text import is_missing, null_if_missing, strip
from ordermill.operators.keyed import keep_last
from ordermill.schema import (
    AMOUNT_FIELDS,
    CLEANED_RECORDS,
    DATE_FIELDS,
    LANDED_TEXT_FIELDS,
    UNKNOWN_POSTAL_CODE,
)
from ordermill.sources.files import literal_path
from ordermill.sources.literals import create_small_dataframe

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "drop_date date, status string, reason string, "
    "read_rows bigint, kept_rows bigint, removed_rows bigint"
)


def is_zero_record() -> Column:
    """True for a data entry error: sales and profit both 0 before rounding. Null is not 0."""
    return F.expr("sales <=> 0 AND profit <=> 0")


@cache
def has_bad_date() -> Column:
    """True if either date of the landed record is present but cannot be parsed."""
    return is_bad_date(F.col("order_date")) | is_bad_date(F.col("ship_date"))


@cache
def _repair_expressions() -> dict[str, Column]:
    exprs = {name: null_if_missing(F.col(name)) for name in LANDED_TEXT_FIELDS}
    exprs["customer_name"] = strip(exprs["customer_name"])
    exprs["postal_code"] = F.coalesce(exprs["postal_code"], F.lit(UNKNOWN_POSTAL_CODE))
    exprs["discount"] = F.coalesce(parse_number(F.col("discount")), F.lit(0.0))
    for name in DATE_FIELDS:
        exprs[name] = parse_date(F.col(name))
    for name in ("sales", "profit"):
        exprs[name] = F.nanvl(name, F.lit(None))
    for field in AMOUNT_FIELDS:
        exprs[field.name] = round_half_even(exprs[field.name], field.dtype.scale)
    return exprs


def repair_records(records: DataFrame) -> DataFrame:
    """Apply steps 1 to 4 and 7. Missing strings, NaN amounts and unparseable dates become null."""
    return records.withColumns(_repair_expressions())


def clean_drops(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Clean each drop independently, keeping the last duplicate as sorted by ``order_by``."""
    deduped_df = keep_last(
        records.filter(~is_zero_record()), ["drop_date", "row_id"], order_by
    )
    return repair_records(deduped_df).selectExpr(*CLEANED_RECORDS.names)


def clean_and_validate_drops(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`clean_drops`, but the same pass also flags errors that fail a drop's load.

    An existing ``fault`` value is preserved. Otherwise it is set to ``bad_date`` for an unparseable
    date, or ``unfit_row`` for a retained record that violates the table constraints. Every error
    type in a drop appears in at least one of its rows, because deduplication never replaces a
    flagged record with an unflagged one. All zero records are retained and flagged as ``zero`` so
    that they can be counted.
    """
    flagged_df = records.withColumns(
        {
            "fault": F.coalesce("fault", F.when(has_bad_date(), "bad_date")),
            "zero": is_zero_record(),
            "zero_at": F.when(is_zero_record(), F.concat_ws("/", *order_by)),
        }
    )
    deduped_df = keep_last(
        flagged_df, ["drop_date", "row_id", "fault", "zero_at"], order_by
    )
    error = F.coalesce("fault", F.when(~F.col("zero") & ~fits(), "unfit_row"))
    return repair_records(deduped_df).select(
        *CLEANED_RECORDS.names, error.alias("fault"), "zero"
    )


def get_latest_valid_records(
    records: DataFrame, order_by: Sequence[str], key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Clean the records and return the latest valid one per key across all drops."""
    # Rank invalid records below valid ones; filtering them first would repair each record twice.
    flagged_df = repair_records(records.filter(~is_zero_record())).withColumn(
        "fits", fits()
    )
    return (
        keep_last(flagged_df, key, ["fits", "drop_date", *order_by])
        .filter("fits")
        .drop("fits")
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that violate the table constraints, with their raw values.

    The ``faults`` column lists the violations as ``(field, reason)`` structs. Zero records are
    filtered out rather than rejected, so they are not included.
    """
    with_raw_df = records.filter(~is_zero_record()).selectExpr(
        "*", "struct(*) AS landed"
    )
    violations = F.transform(violated_constraints(), _violation_struct)
    return (
        repair_records(with_raw_df)
        .filter(~fits())
        .select("landed.*", violations.alias("faults"))
    )


def _violation_struct(broken: Column) -> Column:
    reason = F.when(broken.rule == "max_length", "too_long").when(
        broken.rule == "range", "out_of_range"
    )
    for name in DATE_FIELDS:
        was_present = ~is_missing(F.col(f"landed.{name}"))
        reason = reason.when((broken.field == name) & was_present, "bad_date")
    return F.struct(
        broken.field.alias("field"), reason.otherwise("missing").alias("reason")
    )


def write_cleaned(cleaned_df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write cleaned records to a new directory, partitioned by drop date, and read them back."""
    cleaned_df.write.partitionBy("drop_date", *partition_by).parquet(path)
    return read_cleaned(cleaned_df.sparkSession, path, cleaned_df.schema)


def read_cleaned(
    spark: SparkSession, path: str, schema: StructType = CLEANED_RECORDS
) -> DataFrame:
    """Read cleaned records from ``path`` using the schema they were written with."""
    return (
        spark.read.schema(schema).parquet(literal_path(path)).selectExpr(*schema.names)
    )


@dataclass
class DropCleaningResult:
    """A drop's outcome: ``cleaned``, ``failed`` with a reason, or ``blocked`` by an earlier one."""

    drop_date: dt.date
    read_rows: int
    status: str = "blocked"
    reason: str | None = None
    kept_rows: int | None = None
    removed_rows: int | None = None


def transform_drops(
    records: DataFrame, out_dir: str
) -> tuple[DataFrame, list[DropCleaningResult]]:
    """Run the transform task: write each drop's cleaned records and a report under ``out_dir``.

    A drop fails if any of its records has a null key, a null quantity or an unparseable date.
    No records are written for it, nor for later drops, since they may contain corrections to it.
    """
    error = (
        F.when(F.expr("bool_or(row_id IS NULL)"), "null_row_id")
        .when(F.expr("bool_or(quantity IS NULL)"), "null_quantity")
        .when(F.bool_or(has_bad_date()), "bad_date")
    )
    drop_stats = records.groupBy("drop_date").agg(
        F.count("*").alias("rows"), error.alias("fault")
    )
    drops = sorted(drop_stats.collect())
    valid_dates = [
        drop.drop_date for drop in takewhile(lambda drop: not drop.fault, drops)
    ]

    cleaned_df = write_cleaned(
        clean_drops(
            records.filter(F.col("drop_date").isin(valid_dates)), ["record_no"]
        ),
        f"{out_dir}/cleaned",
    )
    cleaned_counts = dict(cleaned_df.groupBy("drop_date").count().collect())

    results = [DropCleaningResult(drop.drop_date, drop.rows) for drop in drops]
    for result in results[: len(valid_dates)]:
        result.status, result.kept_rows = "cleaned", cleaned_counts.get(
            result.drop_date, 0
        )
        result.removed_rows = result.read_rows - result.kept_rows
    if len(valid_dates) < len(drops):
        failed = results[len(valid_dates)]
        failed.status, failed.reason = "failed", drops[len(valid_dates)].fault
        logger.warning("Drop %s cannot be cleaned: %s", failed.drop_date, failed.reason)
    report_df = create_small_dataframe(
        records.sparkSession, map(asdict, results), _REPORT_SCHEMA
    )
    report_df.coalesce(1).write.parquet(f"{out_dir}/report")
    return cleaned_df, results
