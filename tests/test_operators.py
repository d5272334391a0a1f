"""Tests comparing the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components
from ordermill.operators.cube import count_distinct_cube
from ordermill.operators.keyed import (
    keep_last,
    keep_last_with_count,
    upsert,
    build_upsert_history,
)
from ordermill.operators.pairs import frequent_pairs
from ordermill.operators.running import percentile, value_ranks, with_running_totals
from ordermill.operators.skew import (
    salted_join_groups,
    salted_join_lookup,
    with_group_minimum,
)
from ordermill.session import session_settings
from tests.support import values

NUM_ROWS = 3_000


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    """Disable partition coalescing and auto-broadcast, which would mask skew and partitioning."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 301) AS key", "pmod(hash(id), 100) - 50 AS amount"
    )


def test_keep_last_returns_full_latest_row_per_key(skewed):
    latest_rows = {row.key: tuple(row) for row in skewed.collect()}
    key_counts = Counter(row.key for row in skewed.collect())
    assert values(keep_last(skewed, ["key"], ["id"]), *skewed.columns) == sorted(
        latest_rows.values()
    )
    actual = keep_last_with_count(skewed, ["key"], ["id"])
    assert values(actual, *actual.columns) == sorted(
        (*latest_rows[key], key_counts[key]) for key in latest_rows
    )


def test_upsert_history_matches_sequential_upserts(spark):
    state = spark.range(10).selectExpr("id", "0 AS value")
    changes = spark.range(5, 20).selectExpr("id", "explode(array(1, 2, 4)) AS step")
    changes = changes.filter("id % (step + 1) = 0").selectExpr(
        "id", "step AS value", "step"
    )
    history = build_upsert_history(state, changes, ["id"], steps=4).collect()
    for step in range(5):
        state = upsert(
            state, changes.filter(F.col("step") == step).drop("step"), ["id"]
        )
        snapshot = sorted(
            (row.id, row.value) for row in history if row.states >> step & 1
        )
        assert snapshot == values(state, "id", "value")


def test_salted_join_groups_distributes_hot_key_and_preserves_rows(skewed):
    groups = skewed.groupBy("key").count()
    joined = salted_join_groups(
        skewed, groups, ["key"], "count", spread_by="id", min_share_rows=100
    )
    assert values(joined, "id", "count") == values(
        skewed.join(groups, "key"), "id", "count"
    )
    partition_sizes = Counter(
        values(joined.withColumn("task", F.spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) < NUM_ROWS / 3


def test_salted_join_lookup_detects_hot_key(skewed, monkeypatch):
    monkeypatch.setattr("ordermill.operators.skew.MIN_SHARE_ROWS", 100)
    lookup = skewed.sparkSession.range(-5, 200).selectExpr("id AS key", "-id AS found")
    joined = salted_join_lookup(skewed, lookup, ["key"], spread_by="id")
    expected = skewed.join(lookup, "key")
    assert joined.columns == expected.columns
    assert values(joined, "id", "found") == values(expected, "id", "found")
    partition_sizes = Counter(
        values(joined.withColumn("task", F.spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) < NUM_ROWS / 3


def test_group_minimum_matches_window_function(skewed):
    expected = skewed.withColumn("low", F.min("amount").over(Window.partitionBy("key")))
    actual = with_group_minimum(skewed, ["key"], "amount", "low")
    assert values(actual, "id", "low") == values(expected, "id", "low")


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_across_partitions_match_window_functions(skewed, group):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy(F.desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = {
        "sum_before": F.zeroifnull(F.sum("amount").over(preceding_window)),
        "sum_total": F.sum("amount").over(group_window),
        "top_before": F.max("amount").over(preceding_window),
    }
    amount = F.col("amount")
    actual = with_running_totals(
        df, group, [F.desc("id")], {"sum": amount}, {"top": amount}
    )
    assert values(actual, "id", *expected) == values(
        df.withColumns(expected), "id", *expected
    )


def test_percentiles_use_exact_nearest_rank(skewed):
    percents = (1, 50, 90, 100)
    ranks = value_ranks(skewed, ["key"], "amount")
    actual = ranks.groupBy("key").agg(
        F.array(*(percentile("amount", pct) for pct in percents))
    )
    amounts = (
        skewed.groupBy("key").agg(F.sort_array(F.collect_list("amount"))).collect()
    )
    assert dict(actual.collect()) == {
        key: [
            sorted_amounts[math.ceil(pct * len(sorted_amounts) / 100) - 1]
            for pct in percents
        ]
        for key, sorted_amounts in amounts
    }


def test_count_distinct_cube_matches_builtin_cube(skewed):
    df = skewed.selectExpr("key", "id % 3 AS a", "string(sign(amount)) AS b")
    expected = df.cube("a", "b").agg(F.count_distinct("key").alias("keys"))
    actual = count_distinct_cube(df, ["a", "b"], "key", "keys")
    assert values(actual, *expected.columns) == values(expected, *expected.columns)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = Random(3).sample(range(100), 100)
    star = [(999, node) for node in range(500, 900)]
    edges = [*pairwise(chain), *star, (200, 200), (301, 300), (300, 301)]
    roots = connected_components(spark.createDataFrame(edges, "one int, other int"))
    assert dict(roots.collect()) == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(501, 900), 999], 500),
        301: 300,
    }


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_for_multi_block_baskets(spark, min_baskets):
    rng = Random(min_baskets)
    sizes = [60, 55, 40, 30, 25, *(rng.randint(1, 5) for _ in range(80))]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = spark.createDataFrame(rows + rows[:30], "basket int, item int")

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs = frequent_pairs(basket_items, min_baskets, block_items=4)
    assert values(pairs, *pairs.columns) == sorted(
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
