"""Exact distinct counts for every grouping set of a cube."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], entity_col: str, output_col: str
) -> DataFrame:
    """Count the distinct values of ``entity_col`` in each cube cell as ``output_col``.

    Dimensions must be non-null, since null marks a rollup, and should have low cardinality.

    ``cube(...).agg(count_distinct(...))`` would shuffle each entity once per grouping set. This
    shuffles it once, to collect the finest-grained cells it occurs in; that set is bounded by the
    output row count. Entities with the same set of cells are then counted together, and only the
    distinct sets are rolled up.
    """
    cell_set_counts = (
        df.groupBy(entity_col)
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("entities"))
    )
    types = dict(df.dtypes)
    rollups = []
    for grouping_mask in product((True, False), repeat=len(dimensions)):
        struct_fields = ", ".join(
            f"'{dimension}', {f'cell.{dimension}' if keep else f'CAST(NULL AS {types[dimension]})'}"
            for dimension, keep in zip(dimensions, grouping_mask)
        )
        rollups.append(
            f"array_distinct(transform(cells, cell -> named_struct({struct_fields})))"
        )
    return (
        cell_set_counts.selectExpr(f"inline(concat({', '.join(rollups)}))", "entities")
        .groupBy(*dimensions)
        .agg(F.sum("entities").alias(output_col))
    )
