"""Connected components of an implicit graph defined by candidate groups and a pairwise matcher.

Every edge connects two members of a group. Pairs are never materialized as rows: each task compares
pairs within a bounded-size tile, skips those already connected, and emits one edge per node. A large
group is split into tiles with its minimum node (the hub) replicated to each, so a group of true
duplicates resolves in one pass. Only nodes not connected to the hub are compared with other tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components
from ordermill.operators.skew import salted_join_groups, salted_join_lookup
from ordermill.sources.scratch import materialize

_PAIR_BATCH_SIZE = 2048
_EDGES_PER_TASK = 1_000_000


class PairMatcher(Protocol):
    """Matches pairs of rows within one tile, identified by row index."""

    def candidates(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs of left and right rows, most likely matches first."""

    def confirms(self, left: int, right: int) -> bool:
        """Return True if the candidate pair is a match."""


def find_linked_components(
    members: DataFrame,
    payload: DataFrame,
    matcher_factory: Callable[[pa.Table], PairMatcher],
    tile_weight: int,
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node in its connected component.

    ``members`` has ``group``, ``node`` and a ``weight`` of at least 1; weights sum to roughly
    ``tile_weight`` per tile. ``payload`` has one row per ``node`` with the columns the matcher needs.
    """
    # Most groups are singletons, so filter them out before doing any other work.
    group_sizes = materialize(
        members.groupBy("group").count().filter("count > 1"), "groups"
    )
    members = materialize(_join_group_stats(members, group_sizes), "members")
    # Deduplicate groups with identical members.
    groups = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("count"),
            F.min("node").alias("hub"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
            _num_partitions(tile_weight).alias("tiles"),
        )
        .dropDuplicates(["hub", "roster"])
    )
    groups = materialize(groups.drop("roster"), "groups")
    tile_ids = F.when(F.expr("node = hub"), _all_partition_ids("tiles")).otherwise(
        F.array(_node_partition_id("tiles"))
    )
    tiled_members = _join_group_stats(members, groups).withColumn(
        "tile", F.explode(tile_ids)
    )
    columns = tiled_members.columns

    def match_within_tile(rows: pa.Table) -> pa.Table:
        row_indices = np.arange(len(rows))
        matcher = matcher_factory(rows)
        left, right = matcher.candidates(row_indices, row_indices)
        roots = _merge_labels(
            rows["node"].to_numpy(), left[left < right], right[left < right], matcher
        )
        return rows.select(columns).append_column("root", pa.array(roots))

    tiles = tiled_members.join(payload, "node").groupBy("group", "tile")
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*tiled_members.dtypes, ("root", "long")]
    )
    linked = materialize(tiles.applyInArrow(match_within_tile, schema), "tiles")
    edges = linked.select("node", "root")
    multi_tile_members = linked.filter("tiles > 1 AND node != hub")
    if not multi_tile_members.filter("root != hub").isEmpty():
        edges = edges.union(
            _find_cross_tile_edges(
                multi_tile_members, payload, matcher_factory, tile_weight
            )
        )
    return _find_component_roots(edges.filter("node != root"))


def _join_group_stats(members: DataFrame, groups: DataFrame) -> DataFrame:
    return salted_join_groups(
        members, groups, ["group"], "count", spread_by="node"
    ).drop("count")


def _num_partitions(tile_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / tile_weight), F.count("*"))


def _node_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions_col)


def _all_partition_ids(num_partitions_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_partitions_col) - 1)


def _find_cross_tile_edges(
    members: DataFrame,
    payload: DataFrame,
    matcher_factory: Callable[[pa.Table], PairMatcher],
    tile_weight: int,
) -> DataFrame:
    """Compare nodes not connected to the hub with their group's other tiles, in batches of bounded weight."""
    batch_counts = (
        members.filter("root != hub")
        .groupBy("group")
        .agg(_num_partitions(tile_weight).alias("parties"))
    )
    unresolved = salted_join_lookup(members, batch_counts, ["group"], spread_by="node")
    probes = unresolved.filter("root != hub").withColumn(
        "party", _node_partition_id("parties")
    )
    targets = unresolved.withColumn("party", F.explode(_all_partition_ids("parties")))
    comparison_rows = (
        probes.withColumn("visited", F.explode(_all_partition_ids("tiles")))
        .filter("visited != tile")
        .unionByName(targets.withColumn("visited", F.col("tile")))
    )

    def match_across_tiles(rows: pa.Table) -> pa.Table:
        columns = ("node", "root", "hub", "tile", "visited")
        node, root, hub, tile, target_tile = (rows[name].to_numpy() for name in columns)
        matcher = matcher_factory(rows)
        is_target = tile == target_tile
        probe_idx, target_idx = matcher.candidates(
            np.flatnonzero(~is_target), np.flatnonzero(is_target)
        )
        # Two nodes not connected to the hub probe each other's tiles, so compare the pair only once.
        should_compare = (root[target_idx] == hub[target_idx]) | (
            node[probe_idx] < node[target_idx]
        )
        merged_roots = _merge_labels(
            root, probe_idx[should_compare], target_idx[should_compare], matcher
        )
        return pa.table({"node": root, "root": merged_roots}).filter(
            merged_roots != root
        )

    tiles = comparison_rows.join(payload, "node").groupBy("group", "party", "visited")
    return tiles.applyInArrow(match_across_tiles, "node long, root long")


def _merge_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, matcher: PairMatcher
) -> np.ndarray:
    """Propagate the minimum label across rows connected by confirmed matches."""
    labels = labels.copy()
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [side[start : start + _PAIR_BATCH_SIZE] for side in (left, right)], axis=1
        )
        for i, j in pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]].tolist():
            if labels[i] != labels[j] and matcher.confirms(i, j):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return labels


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root, first contracting bounded edge partitions in memory to save distributed passes."""
    edges = materialize(edges.distinct(), "edges")
    partitioned_edges = edges.repartition(
        max(1, math.ceil(edges.count() / _EDGES_PER_TASK))
    )
    components = connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "node long, root long")
    )
    return components.union(components.selectExpr("root AS node", "root").distinct())


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
