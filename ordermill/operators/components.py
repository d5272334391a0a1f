"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import with_group_minimum
from ordermill.sources import files
from ordermill.sources.scratch import new_scratch_dir, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have exactly two columns of node IDs. Roots have no output row of their own.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ).filter("node != root")
    spark, previous_dir = edges.sparkSession, None
    while True:
        work_dir = new_scratch_dir(spark, "links")
        links = store(links.distinct(), f"{work_dir}/small")
        if previous_dir:
            files.discard(spark, previous_dir)
        if _has_converged(links):
            return links
        links = _small_star(store(_large_star(links), f"{work_dir}/large"))
        previous_dir = work_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and all its neighbours."""
    fwd = "struct(node AS centre, root AS other)"
    rev = "struct(root AS centre, node AS other)"
    bidirectional = links.selectExpr(f"inline(array({fwd}, {rev}))")
    return (
        with_group_minimum(bidirectional, ["centre"], "other", "lowest")
        .filter("other > centre")
        .selectExpr("other AS node", "least(centre, lowest) AS root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return with_group_minimum(links, ["node"], "root", "lowest").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = links.selectExpr(
        "inline(array(struct(node AS id, true AS leaf), struct(root AS id, false AS leaf)))"
    )
    not_converged = F.expr("bool_or(leaf) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("id").agg(not_converged).filter("unsettled").isEmpty()
