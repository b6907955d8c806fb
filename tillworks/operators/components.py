"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from tillworks.operators.joins import skew_join
from tillworks.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the minimum node of its component, given ``edges`` from a ``node`` to a smaller ``root``.

    The minimum nodes themselves are omitted. The number of iterations is logarithmic in the component size.
    Neighbors are only ever aggregated to their minimum, so nodes of any degree fit in memory.
    """
    edges = scratch.keep(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbor."""
    joined = skew_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = _find_min_neighbours(edges)
    neighbor_edges = (
        skew_join(edges, min_neighbors, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbors.union(neighbor_edges).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_node)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        bool_or("is_node").alias("is_node"), count("*").alias("links")
    )
    return degrees.filter("is_node AND links > 1").isEmpty()
