"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import join_broadcast_or_salted
from starflow.storage.scratch import RollingCheckpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest node in its ``component``, omitting that root node itself.

    ``links`` is a two-column edge list. Large-star and small-star steps alternate until every component is
    a star rooted at its smallest node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Neither step increases the edge count, and a path of n nodes converges in about log(n) iterations.
    """
    checkpoint = RollingCheckpoint()
    edges = checkpoint(_canonical_edges(links.toDF("a", "b"), "a", "b"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    checkpoint.release_all_but(edges)
    return edges.toDF("node", "component")


def _canonical_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.selectExpr(
            f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
        )
        .filter("high != low")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = join_broadcast_or_salted(
        edges, _min_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_broadcast_or_salted(edges, _min_neighbours(edges, "high"), ["high"])
    return _canonical_edges(joined, "IF(low = smallest, high, low)", "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
