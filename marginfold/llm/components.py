"""Connected components of an edge list, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginfold.operators.joins import lookup_join
from marginfold.runtime import materialize, materialize_with_count

# Upper bound on the size of a node pair in a broadcast table; nodes are numbers or small structs of numbers.
PAIR_BYTES = 160


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two node columns and is undirected. In each iteration, every node takes its smallest neighbour
    as its parent, the edge to the parent is redirected to the grandparent, and all other edges are redirected to
    the parents of their endpoints (based on Liu and Tarjan, 2019). The edge count never grows and path lengths
    halve. Parents are computed with map-side partial aggregation, so even a node with a third of all edges does
    not cause task skew. Each iteration is materialized to the shared directory.
    """
    src, dst = edges.columns
    high, low, parent, next_low = map(F.col, ("high", "low", "parent", "next_low"))
    ordered_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(ordered_edges.filter(high != low))
    while True:
        parents, n_parents = materialize_with_count(
            edges.groupBy("high").agg(F.min(low).alias("parent"))
        )
        parents_bytes = n_parents * PAIR_BYTES
        joined = lookup_join(
            edges, parents, ["high"], ["low"], lookup_bytes=parents_bytes
        )
        joined = lookup_join(
            joined,
            parents.toDF("low", "next_low"),
            ["low"],
            ["high"],
            lookup_bytes=parents_bytes,
        )
        new_src = F.when(low == parent, high).otherwise(parent)
        new_dst = F.coalesce(next_low, low)
        updated_edges = joined.filter(new_src != new_dst).select(
            F.greatest(new_src, new_dst).alias("high"),
            F.least(new_src, new_dst).alias("low"),
            ((low != parent) | next_low.isNotNull()).alias("moved"),
        )
        edges, n_changed = materialize_with_count(updated_edges, F.col("moved"))
        if not n_changed:
            return parents.toDF("node", "root")
