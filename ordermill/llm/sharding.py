"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many virtual nodes on a ring of 64-bit hashes. A row maps to the first node
clockwise from its key's hash, skipping nodes whose shards are full. All rows in an arc share one
probe sequence, so the allocation is computed from per-arc row counts, and each row's shard is then
looked up by its rank within its arc. Rows are shuffled once, however far they overflow.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.running import with_running_totals
from ordermill.sources.literals import create_small_dataframe

# Maximum number of rows of one arc to rank in a single task.
MAX_ARC_ROWS = 2_000_000
_HANDOVER = "arc int, first_rank long, taken long, shard int, first_slot long"


class HashRing:
    """A consistent hash ring of virtual nodes in clockwise order. Arc *i* ends at node *i*."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        nodes = sorted(
            (_ring_position(shard, replica), shard)
            for shard in range(num_shards)
            for replica in range(virtual_nodes)
        )
        self.positions = [position for position, _ in nodes]
        self.owners = [shard for _, shard in nodes]

    def arc(self, position: Column) -> Column:
        """Find the arc containing a hash by binary search."""
        nodes = _constant_array(self.positions)
        num_nodes = len(self.positions)
        steps = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(num_nodes.bit_length())))
        )

        def advance(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get(nodes, index + step - 1) < position, step
            ).otherwise(0)

        return F.aggregate(steps, F.lit(0), advance) % num_nodes

    def owner(self, arc: Column) -> Column:
        """Return the shard that owns the node at the end of an arc."""
        return _constant_array(self.owners)[arc].cast("int")


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in it (contiguous from 0) and its key's ``home_shard``.

    No shard gets more than ``ceil((1 + slack) * rows / num_shards)`` rows; without slack, counts
    differ by at most one. A row overflows only if its home shard is full, so more slack moves fewer
    rows when shards or rows are added. ``rows`` is evaluated twice and must be deterministic.

    Null keys are treated like any other key. Rows with equal keys, including duplicates, each get a
    slot, in unspecified order. Only key columns affect assignment. Empty input gives empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative."
        )
    ring = HashRing(num_shards, virtual_nodes)
    hashed_df = rows.select(
        F.struct("*").alias("row"),
        F.struct(*key).alias("key"),
        F.xxhash64(*key).alias("hash"),
    ).withColumns({"arc": ring.arc(F.col("hash")), "priority": F.xxhash64("hash")})

    # Driver-side data is at most one count per virtual node and one allocation per node and shard.
    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    capacity, remainder = divmod(
        math.ceil(sum(arc_counts.values()) * (1 + slack)), num_shards
    )
    capacities = [capacity + (shard < remainder) for shard in range(num_shards)]
    allocations = create_small_dataframe(
        rows.sparkSession, _allocate_slots(ring, arc_counts, capacities), _HANDOVER
    )

    offset = F.col("rank") - F.col("first_rank")
    new_columns = {
        "shard": F.col("shard"),
        "slot": F.col("first_slot") + offset,
        "home_shard": ring.owner(F.col("arc")),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in new_columns
    ]
    return (
        _rank_within_arc(hashed_df, max(arc_counts.values(), default=0))
        .join(F.broadcast(allocations), "arc")
        .filter((offset >= 0) & (offset < F.col("taken")))
        .select(
            *passthrough_columns,
            *(column.alias(name) for name, column in new_columns.items()),
        )
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write sharded rows to a new directory: ``shard=N`` holds Parquet files of consecutive slots."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    (
        sharded_df.repartition("shard", file_index)
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .parquet(output_dir, partitionBy="shard")
    )


def _ring_position(shard: int, replica: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _constant_array(values: Sequence[int]) -> Column:
    """Build an array that Spark constant-folds; one literal per value would slow query planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _rank_within_arc(hashed_df: DataFrame, largest_arc_size: int) -> DataFrame:
    """Add each row's zero-based ``rank`` within its arc. Oversized arcs are split across tasks."""
    order_by = ["priority", "key"]
    if largest_arc_size <= MAX_ARC_ROWS:
        arc_window = Window.partitionBy("arc").orderBy(*order_by)
        return hashed_df.withColumn("rank", F.row_number().over(arc_window) - 1)
    with_tiebreaker = hashed_df.withColumn("tie", F.monotonically_increasing_id())
    with_counts = with_running_totals(
        with_tiebreaker, ["arc"], [*order_by, "tie"], {"rows": F.lit(1)}
    )
    return with_counts.withColumnRenamed("rows_before", "rank")


def _allocate_slots(
    ring: HashRing, arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[dict[str, int]]:
    """Yield allocations that map a rank range in an arc to a slot range in a shard.

    Each round routes pending rows to the next shard clockwise with free capacity. A shard that
    cannot fit them all accepts the same fraction from every arc and is then full.
    """
    pending, loads = dict(sorted(arc_counts.items())), [0] * len(capacities)
    while pending:
        available_nodes = [
            node
            for node, shard in enumerate(ring.owners)
            if loads[shard] < capacities[shard]
        ]
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[
                ring.owners[
                    available_nodes[
                        bisect_left(available_nodes, arc) % len(available_nodes)
                    ]
                ]
            ].append(arc)
        for shard, arcs in arcs_by_shard.items():
            requested = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                allocated = (
                    pending[arc]
                    * min(requested, capacities[shard] - loads[shard])
                    // requested
                )
                if allocated:
                    yield {
                        "arc": arc,
                        "first_rank": arc_counts[arc] - pending[arc],
                        "taken": allocated,
                        "shard": shard,
                        "first_slot": loads[shard],
                    }
                requested -= pending[arc]
                pending[arc] -= allocated
                loads[shard] += allocated
        pending = {arc: count for arc, count in pending.items() if count}
