"""Joins of rows with figures of their own group, where a few groups may be huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import shuffle_partitions
from ordermill.sources.scratch import materialize

# A hot group is cut into shares so small that a task gets this many, which evens out their hashing.
_SHARES_PER_TASK = 8
MIN_SHARE_ROWS = 50_000


def salted_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    size: str,
    spread_by: str,
    min_share_rows: int | None = None,
) -> DataFrame:
    """Inner join of rows with one row per group, whose column ``size`` counts the group's rows.

    A group larger than one share is spread over as many as it needs by the column ``spread_by``,
    and only its group row is repeated for each. ``groups`` is read thrice, so it should be stored.
    """
    key = list(key)
    total, largest = groups.agg(F.sum(size), F.max(size)).first()
    all_shares = _SHARES_PER_TASK * shuffle_partitions(rows.sparkSession)
    share_rows = max(min_share_rows or MIN_SHARE_ROWS, (total or 0) // all_shares)
    if (largest or 0) <= share_rows:
        return rows.join(groups, key)

    shares = F.ceil(F.col(size) / share_rows)
    # There cannot be more hot groups than shares, whatever the size of the data.
    hot = F.broadcast(
        groups.filter(F.col(size) > share_rows).select(*key, shares.alias("_shares"))
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(spread_by), "_shares"))
    salted_rows = rows.join(hot, key, "left").withColumn("_salt", salt)
    salted_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), shares - 1))
    )
    return salted_rows.join(salted_groups, [*key, "_salt"]).drop("_shares", "_salt")


def salted_join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Like :func:`join_groups`, for a ``lookup`` of one row per key that does not know the sizes.

    They are counted first, so ``rows`` is read twice and should be stored.
    """
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_size"))
    groups = materialize(lookup.join(sizes, list(key)), "lookup")
    return salted_join_groups(rows, groups, key, "_size", spread_by).drop("_size")


def with_group_minimum(
    rows: DataFrame, key: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the lowest ``value`` in each row's group as ``name``, without an action of its own.

    Every group is salted by its values. Only one minimum per salt meets in a window.
    """
    salts = _SHARES_PER_TASK * shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(salts)))
    minima = (
        salted.groupBy(*key, "_salt")
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(*key)))
    )
    return salted.join(minima, [*key, "_salt"]).drop("_salt")
