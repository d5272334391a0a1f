"""Materialize the flat order table as a star schema: three dimension tables and a fact table.

Surrogate keys are hashes of the dimension columns, so the fact table gets its foreign keys without
a join or a shuffle, and keys are stable across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.files import literal_path
from ordermill.sources.scratch import store, temporary_dir

DIMENSIONS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "product": ("product_id", "category", "sub_category", "product_name"),
    "place": ("country", "region", "state", "city", "postal_code"),
}
_NUM_HASH_SEEDS = 32


def build_star_schema(orders: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the ``DIMENSIONS`` and ``facts`` tables under a new directory and read them back.

    Each dimension has one row per distinct combination of its columns, with the surrogate key
    ``<dimension>_key``. Joining the fact table to all three reconstructs the order lines.
    """
    tables, keys = {}, []
    for name, columns in DIMENSIONS.items():
        with temporary_dir(orders.sparkSession, "members") as work_dir:
            dimension_df = store(orders.select(*columns).distinct(), f"{work_dir}/rows")
            keys.append(_find_surrogate_key(dimension_df, columns).alias(f"{name}_key"))
            tables[name] = _write(
                dimension_df.select(keys[-1], *columns), f"{output_dir}/{name}"
            )
    excluded_columns = {"row_id"}.union(*DIMENSIONS.values())
    fact_columns = (
        column for column in orders.columns if column not in excluded_columns
    )
    tables["facts"] = _write(
        orders.select("row_id", *keys, *fact_columns), f"{output_dir}/facts"
    )
    check_star_schema(tables)
    return tables


def check_star_schema(tables: dict[str, DataFrame]) -> None:
    """Raise unless dimension keys are unique and every fact row has a match in each dimension."""
    for name in DIMENSIONS:
        key = f"{name}_key"
        dimension_keys = tables[name].select(key, F.lit(1).alias("members"))
        grouped = dimension_keys.union(tables["facts"].select(key, F.lit(0))).groupBy(
            key
        )
        if (
            invalid := grouped.agg(F.sum("members").alias("members"))
            .filter("members != 1")
            .first()
        ):
            raise ValueError(
                f"The {name} key {invalid[key]} has {invalid.members} members."
            )


def _find_surrogate_key(dimension_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the hash expression for the first seed that produces no key collisions."""
    for seed in range(_NUM_HASH_SEEDS):
        # JSON encoding distinguishes a null from an empty string and from a null in another column.
        key = F.xxhash64(F.lit(seed), F.to_json(F.struct(*columns)))
        if dimension_df.groupBy(key).count().filter("count > 1").isEmpty():
            return key
    raise ValueError(
        f"There are too many combinations of {', '.join(columns)} for 64-bit keys."
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
