"""Louvain community detection for weighted graphs, based on Blondel et al., "Fast unfolding of
communities in large networks", 2008.

Nodes move to the neighbouring community with the highest modularity gain. On convergence, each
community is contracted into one node and the process repeats. Nodes move in parallel, so a step can
reduce modularity; such a step is rolled back and retried with fewer nodes. Nodes are sampled by hash,
so the result is deterministic for a given graph.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starflow.operators.joins import join_broadcast_or_salted
from starflow.storage.scratch import CheckpointScope, materialize

# Fraction of nodes allowed to move in a step, indexed by a backoff level that rises with each rejected step.
_MOVE_FRACTIONS = (0.8, 0.4, 0.1, 0.0)


@dataclass(frozen=True)
class _CommunityAssignment:
    """Nodes with their current ``community`` and the ``best`` community to move to.

    ``promise`` is the sum of the modularity gains if each node moved alone, and ``leader`` is the
    node with the largest gain.
    """

    nodes: DataFrame
    modularity: float
    promise: float
    leader: Row


def modularity_communities(links: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return each ``node`` with its ``strength`` (weighted degree) and ``community`` (smallest member node).

    Args:
        links: One row per undirected edge, without self-loops: ``a``, ``b`` and an integer ``weight``.
        tolerance: Stop moving nodes once the gain is at most this fraction of the current modularity.
    """
    with CheckpointScope() as checkpoint:
        return materialize(
            _detect_communities(checkpoint(links), tolerance, checkpoint)
        )


def _detect_communities(
    links: DataFrame, tolerance: float, checkpoint: CheckpointScope
) -> DataFrame:
    symmetric_edges = links.selectExpr(
        "stack(2, a, b, b, a) AS (name, other)", "weight"
    )
    members = (
        symmetric_edges.groupBy("name")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("node", F.xxhash64("name"))
    )
    edges = symmetric_edges.selectExpr(
        "xxhash64(name) AS node", "xxhash64(other) AS neighbour", "weight"
    )
    total_weight = edges.agg(F.sum("weight")).first()[0]

    while (
        total_weight
        and (labels := _move_nodes(edges, total_weight, tolerance, checkpoint))
        is not None
    ):
        superseded = members, edges, labels
        members = checkpoint(_relabel(members, labels, "node"))
        contracted = _relabel(
            _relabel(edges, labels, "node"), labels, "neighbour", keys_from=edges
        )
        edges = checkpoint(
            contracted.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        )
        checkpoint.release(*superseded)

    community_ids = members.groupBy("node").agg(F.min("name").alias("community"))
    return join_broadcast_or_salted(members, community_ids, ["node"]).selectExpr(
        "name AS node", "strength", "community"
    )


def _relabel(
    df: DataFrame, labels: DataFrame, column: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace the node IDs in ``column`` with their community labels."""
    lookup = labels.selectExpr(f"node AS {column}", "community")
    return (
        join_broadcast_or_salted(df, lookup, [column], keys_from=keys_from)
        .drop(column)
        .withColumnRenamed("community", column)
    )


def _move_nodes(
    edges: DataFrame, total_weight: int, tolerance: float, checkpoint: CheckpointScope
) -> DataFrame | None:
    """Run the local moving phase from singleton communities. Return the labels, or None if no step was accepted."""
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    # Zero-weight self-loops ensure that each node's current community is a candidate.
    self_loops = nodes.selectExpr(
        "node", "node AS neighbour", "0L AS weight", "strength"
    )
    edges = checkpoint(
        join_broadcast_or_salted(edges, nodes, ["node"]).unionByName(self_loops)
    )
    initial = current = _evaluate_communities(
        edges, nodes.withColumn("community", F.col("node")), total_weight, checkpoint
    )
    backoff_level = 0
    for step in itertools.count():
        min_gain = tolerance * max(current.modularity, 0)
        if current.promise <= min_gain or backoff_level == len(_MOVE_FRACTIONS):
            break
        trial = _evaluate_communities(
            edges,
            _apply_moves(current, step, _MOVE_FRACTIONS[backoff_level]),
            total_weight,
            checkpoint,
        )
        gain = trial.modularity - current.modularity
        checkpoint.release((trial if gain <= 0 else current).nodes)
        if gain <= 0:
            backoff_level += 1
            continue
        current = trial
        backoff_level = max(backoff_level - 1, 0)
        if gain <= min_gain:
            break
    checkpoint.release(edges)
    return None if current is initial else current.nodes


def _apply_moves(
    assignment: _CommunityAssignment, step: int, move_fraction: float
) -> DataFrame:
    """Move the highest-gain node and a sample of the rest. Nodes in its target community stay, to prevent swaps."""
    is_sampled = F.xxhash64("node", F.lit(step)) / 2.0**64 + 0.5 < move_fraction
    should_move = (F.col("node") == assignment.leader.node) | (
        is_sampled & (F.col("community") != assignment.leader.best)
    )
    community = F.when(should_move, F.col("best")).otherwise(F.col("community"))
    return assignment.nodes.select("node", "strength", community.alias("community"))


def _evaluate_communities(
    edges: DataFrame, labels: DataFrame, total_weight: int, checkpoint: CheckpointScope
) -> _CommunityAssignment:
    """Compute the modularity of the assignment in ``labels`` and find each node's best move."""
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbours = join_broadcast_or_salted(labels, volumes, ["community"]).selectExpr(
        "node AS neighbour", "community", "volume"
    )
    candidates = (
        join_broadcast_or_salted(edges, neighbours, ["neighbour"], sized_like=labels)
        .groupBy("node", "strength", "community", "volume")
        .agg(
            F.expr("sum(IF(node = neighbour, 0, weight)) AS tie"),
            F.expr("sum(IF(node = neighbour, weight, NULL)) AS loop"),
        )
        .selectExpr(
            "*",
            "loop IS NOT NULL AS is_own",
            f"tie - strength / {total_weight} * (volume - IF(is_own, strength, 0)) AS pull",
        )
    )
    best_moves = candidates.groupBy("node", "strength").agg(
        F.expr("max(struct(pull, is_own, community)) AS best"),
        F.expr("max(struct(pull, loop, community)) FILTER (WHERE is_own) AS own"),
    )
    # Sum decimals rather than doubles so the result does not depend on row order.
    state = checkpoint(
        best_moves.selectExpr(
            "node",
            "strength",
            "own.community",
            "best.community AS best",
            f"CAST((own.pull + own.loop - strength / {total_weight} * strength) / {total_weight} AS decimal(20,18)) AS modularity",
            f"CAST(2 * (best.pull - own.pull) / {total_weight} AS decimal(20,18)) AS gain",
        )
    )
    modularity, potential_gain, top_move = state.selectExpr(
        "sum(modularity)", "sum(gain)", "max(struct(gain, node, best))"
    ).first()
    return _CommunityAssignment(
        state, float(modularity), float(potential_gain), top_move
    )
