"""Exact co-occurrence counts for item pairs in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import salted_join_groups
from ordermill.session import shuffle_partitions
from ordermill.sources.scratch import materialize

BLOCK_ITEMS = 256
# Baskets excluded from pair expansion are tracked in a signed 64-bit bitmask.
_MAX_HELD_BACK = 63


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` has the columns ``basket`` and ``item``. The result counts the baskets with
    both items (``both``), with each item (``baskets_a``, ``baskets_b``) and in total
    (``all_baskets``). Counts are exact for any basket size, but pair expansion is limited:

    * A pair that occurs only in the ``min_support - 1`` largest baskets cannot qualify, so these
      (up to 63) are never expanded. Each item records its membership in them in a bitmask, and the
      number of bits that two items share is added to their count.
    * Items in fewer than ``min_support`` baskets are pruned first.
    * The remaining baskets are split into blocks, and block pairs are counted in parallel.
      Only partial counts are shuffled, never a basket's exploded pairs.
    """
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "baskets"
    )
    sizes = materialize(
        basket_items.groupBy("basket").agg(F.count("*").alias("size")), "sizes"
    )
    largest = sizes.orderBy(F.desc("size"), "basket").limit(
        min(min_support - 1, _MAX_HELD_BACK)
    )
    excluded = [row.basket for row in largest.collect()]
    bits = (
        F.when(F.col("basket") == basket, 1 << bit)
        for bit, basket in enumerate(excluded)
    )
    basket_items = basket_items.withColumn(
        "bit", F.coalesce(*bits, F.lit(0).cast("bigint"))
    )

    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or("bit").alias("held"))
        .filter(F.col("baskets") >= min_support),
        "items",
    )
    expandable = salted_join_groups(
        basket_items.filter("bit = 0"), items, ["item"], "baskets", "basket"
    )
    pair_counts = (
        _build_block_pairs(expandable, sizes.filter("size > 1"), block_items)
        .selectExpr("same_block", "explode(some) AS one", "others")
        .selectExpr("same_block", "one", "explode(others) AS other")
        .filter("NOT same_block OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("expanded"))
    )
    return (
        pair_counts.join(items.toDF("item_a", "baskets_a", "held_a"), "item_a")
        .join(items.toDF("item_b", "baskets_b", "held_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            F.expr("expanded + bit_count(held_a & held_b)").alias("both"),
            "baskets_a",
            "baskets_b",
            sizes.agg(F.count("*")).scalar().alias("all_baskets"),
        )
        .filter(F.col("both") >= min_support)
    )


def _build_block_pairs(
    basket_items: DataFrame, sizes: DataFrame, block_items: int
) -> DataFrame:
    """Pair each block of a basket with itself and every later block, as two bounded item arrays."""
    blocks = (
        salted_join_groups(basket_items, sizes, ["basket"], "size", spread_by="item")
        .withColumn("blocks", F.ceil(F.col("size") / block_items))
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    blocks = materialize(blocks, "blocks")
    multi_block = blocks.filter("blocks > 1")
    left = multi_block.filter("block < blocks - 1").selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "items AS some",
    )
    right = multi_block.filter("block > 0").selectExpr(
        "basket",
        "explode(sequence(0L, block - 1)) AS low",
        "block AS high",
        "items AS others",
    )
    # Block pairs are small but expensive to expand, so partitions must not be coalesced by size.
    num_tasks = shuffle_partitions(basket_items.sparkSession)
    keys = ["basket", "low", "high"]
    cross_block = left.repartition(num_tasks, *keys).join(
        right.hint("shuffle_hash"), keys
    )
    return blocks.selectExpr(
        "true AS same_block", "items AS some", "items AS others"
    ).union(cross_block.selectExpr("false", "some", "others"))
