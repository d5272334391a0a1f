"""Running totals and exact percentiles over groups of any size, up to the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; ``order`` must have no ties.

    Each entry in ``sums`` adds ``<name>_before`` (0 for the first row) and the group total
    ``<name>_total``. Each entry in ``maxima`` adds ``<name>_before`` (null for the first row).

    A plain window would sort each group in a single task. Instead, rows are range-partitioned about
    evenly, so a large group spans many partitions. Windows are evaluated within each partition and
    combined with offsets from the other partitions.
    """
    maxima = maxima or {}
    # Range bounds are sampled, so materialize to keep partition IDs stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    ).withColumn("_group", F.struct(F.lit(0).alias("_any"), *group))
    # Safe to broadcast: only groups that cross a boundary need offsets, at most two per partition.
    with_offsets = partitioned.join(
        F.broadcast(_compute_slice_offsets(partitioned, sums, maxima)),
        ["_slice", "_group"],
        "left",
    )

    window = Window.partitionBy("_slice", *group).orderBy(*order)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = []
    for name, value in sums.items():
        before = F.zeroifnull(F.sum(value).over(preceding_frame)) + F.zeroifnull(
            f"_{name}_before"
        )
        total = F.coalesce(f"_{name}_total", F.sum(value).over(full_frame))
        agg_cols += [before.alias(f"{name}_before"), total.alias(f"{name}_total")]
    for name, value in maxima.items():
        before = F.greatest(F.max(value).over(preceding_frame), f"_{name}_before")
        agg_cols.append(before.alias(f"{name}_before"))
    return with_offsets.select(*df.columns, *agg_cols)


def _compute_slice_offsets(
    partitioned: DataFrame, sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions."""
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.groupBy("_slice", "_group")
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
        )
        .select(
            "_slice",
            "_group",
            F.count("*").over(full_frame).alias("_slices"),
            *(
                F.sum(name).over(preceding_frame).alias(f"_{name}_before")
                for name in sums
            ),
            *(F.sum(name).over(full_frame).alias(f"_{name}_total") for name in sums),
            *(
                F.max(name).over(preceding_frame).alias(f"_{name}_before")
                for name in maxima
            ),
        )
        .filter("_slices > 1")
    )


def value_ranks(
    df: DataFrame, group: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its count (``copies``) and running count.

    Pre-aggregating avoids skew from frequent values. ``aggs`` are additional aggregates to compute
    per value. Null values are kept but not ranked. Aggregate the result with :func:`percentile`.
    """
    counts = df.groupBy(*group, value_col).agg(
        F.count(value_col).alias("copies"), *aggs
    )
    return with_running_totals(counts, group, [value_col], {"copies": F.col("copies")})


def percentile(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of :func:`value_ranks`.

    It selects the value at position ``ceil(percent / 100 * count)``.
    """
    meets_threshold = F.expr(
        f"(copies_before + copies) * 100 >= copies_total * {percent}"
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))
