"""Weighted PageRank with a fixed number of iterations.

Each iteration redistributes the teleport mass and the scores of dangling nodes uniformly over all
nodes. Summing that mass would take a separate Spark job per iteration. Instead it is tracked as the
score of a virtual pool node, so an iteration is one join and one aggregation and can be chained lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import join_broadcast_or_salted
from starflow.storage.scratch import RollingCheckpoint, CheckpointScope, cached

_POOL_NODE_ID = -1
_STEPS_PER_CHECKPOINT = 7
_MIN_TRANSITIONS_PER_TASK = 40_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    num_iterations: int,
    damping: float,
    shard_size: int = 4096,
) -> DataFrame:
    """Add each node's ``score`` after ``num_iterations`` synchronous updates from a uniform distribution.

    Args:
        nodes: One row per ``node``, a non-negative integer id.
        edges: ``source``, ``target`` and a positive ``weight``. Both inputs are scanned several times.
        shard_size: Approximate number of edges per adjacency list shard. Sharding spreads high-degree
            nodes across tasks.
    """
    checkpoint = RollingCheckpoint()
    input_scope = CheckpointScope()
    transitions = input_scope(_transition_weights(nodes, edges, damping))
    max_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use at least two partitions, since Spark would reshuffle a single partition for every join.
    num_partitions = min(
        2 + transitions.count() // _MIN_TRANSITIONS_PER_TASK, max_partitions
    )
    with input_scope, cached(
        _build_adjacency_lists(transitions, shard_size, num_partitions)
    ) as adjacency_lists:
        # Populate the cache first, as Spark only uses a cached table's partitioning once it is materialized.
        adjacency_lists.count()
        # The pool node starts with all the mass, so one extra iteration yields the uniform distribution.
        scores = adjacency_lists.selectExpr(
            "node", "shard", f"double(node = {_POOL_NODE_ID}) AS score"
        )
        for remaining_iterations in range(num_iterations, -1, -1):
            partitioned_scores = scores.repartition(
                num_partitions, "node", "shard"
            ).hint("shuffle_hash")
            contributions = adjacency_lists.join(
                partitioned_scores, ["node", "shard"]
            ).selectExpr("score", "inline(targets)")
            totals = contributions.groupBy("target").agg(
                F.expr("sum(score * share) AS score"), F.expr("max(shards) AS shards")
            )
            scores = totals.selectExpr(
                "target AS node", "explode(sequence(0, shards - 1)) AS shard", "score"
            )
            if remaining_iterations % _STEPS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
    checkpoint.release_all_but(scores)
    return nodes.join(scores.filter("shard = 0"), "node").select(
        *nodes.columns, "score"
    )


def _transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the fraction (``share``) of its score that each ``source`` contributes to each ``target`` per iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = join_broadcast_or_salted(edges, out_weights, ["source"]).select(
        "source", "target", (F.col("weight") / F.col("total") * damping).alias("share")
    )
    node_transitions = edge_transitions.union(
        nodes.select(F.lit(_POOL_NODE_ID), "node", F.lit(1 / max(nodes.count(), 1)))
    )
    # The pool is credited one iteration early with the part of each contribution that its target will not propagate.
    target_damping = out_weights.select(
        F.col("source").alias("target"), F.lit(damping).alias("passed_on")
    )
    pool_transitions = (
        join_broadcast_or_salted(
            node_transitions, target_damping, ["target"], "left", keys_from=edges
        )
        .groupBy("source", F.lit(_POOL_NODE_ID).alias("target"))
        .agg(F.expr("sum(share * (1 - zeroifnull(passed_on))) AS share"))
    )
    return node_transitions.union(pool_transitions)


def _build_adjacency_lists(
    transitions: DataFrame, shard_size: int, num_partitions: int
) -> DataFrame:
    """Group transitions by source ``node`` and ``shard``, partitioned so that iterations never reshuffle them.

    Each list includes a zero-weight self-loop carrying the node's shard count, which is used to replicate
    its score to every shard.
    """
    shard_counts = transitions.groupBy("source").agg(
        F.expr(f"int(ceil(count(*) / {shard_size})) AS shards")
    )
    out_edges = "collect_list(struct(target, share, 1 AS shards))"
    self_loop = "struct(node AS target, 0D AS share, max(shards) AS shards)"
    return (
        join_broadcast_or_salted(transitions, shard_counts, ["source"])
        .selectExpr("*", "source AS node", "pmod(hash(target), shards) AS shard")
        .repartition(num_partitions, "node", "shard")
        .groupBy("node", "shard")
        .agg(F.expr(f"array_append({out_edges}, {self_loop}) AS targets"))
    )
