"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Table states are tracked in a signed 64-bit bitmask, with bit 0 reserved for the initial state.
MAX_STEPS = 60


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark also applies the ``row_number() = 1`` filter map-side, so each task shuffles at most one
    row per key regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row according to ``order_by``."""
    return keep_first(df, keys, [F.desc(name) for name in order_by])


def keep_last_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_last` and add the input row count per key as ``copies``."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("last"),
            F.count("*").alias("copies"),
        )
        .selectExpr(
            *(name if name in keys else f"last.{name}" for name in df.columns), "copies"
        )
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted. Keys must be unique in ``changes``.

    ``keys_of`` is an optional DataFrame with the same keys as ``changes`` but cheaper to compute.
    """
    changed_keys = (changes if keys_of is None else keys_of).select(*keys)
    unchanged = target.join(changed_keys, list(keys), "left_anti").selectExpr(
        *target.columns
    )
    return unchanged.unionByName(changes)


def build_upsert_history(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    """Return every row version of ``target`` across a series of upserts, with a validity bitmask.

    ``changes`` must have a ``step`` column from 1 to ``steps``, with unique keys within each step.
    Bit *i* of the added ``states`` column is set if the row exists after step *i*, and bit 0 if it
    exists initially. This allows metrics for all states to be computed in a single pass.
    """
    if steps > MAX_STEPS:
        raise ValueError(
            f"At most {MAX_STEPS} upserts can be traced at once, not {steps}."
        )
    first_change = changes.groupBy(*keys).agg(F.min("step").alias("replaced_at"))
    original = target.join(first_change, list(keys), "left").withColumn(
        "step", F.lit(0)
    )
    next_change = F.lead("step").over(Window.partitionBy(*keys).orderBy("step"))
    return original.unionByName(
        changes.withColumn("replaced_at", next_change)
    ).selectExpr(
        *target.columns,
        f"shiftleft(1L, coalesce(replaced_at, {steps + 1})) - shiftleft(1L, step) AS states",
    )
