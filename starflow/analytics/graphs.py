"""Graph analytics on songs and artists, with edges defined by consecutive plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.analytics.sessions import plays_with_next
from starflow.operators.communities import modularity_communities
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import with_adjacent_row
from starflow.operators.pagerank import pagerank
from starflow.plans.star import SONG_JOIN_KEYS, filter_plays
from starflow.storage.scratch import materialize


def song_flow_rank(
    events: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the song transition graph, weighted by transition count and excluding self-loops."""
    transitions = materialize(
        plays_with_next(events)
        .groupBy(
            *SONG_JOIN_KEYS,
            F.col("next.artist").alias("to_artist"),
            F.col("next.song").alias("to_song"),
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = materialize(
        transitions.select(*SONG_JOIN_KEYS)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = join_broadcast_or_salted(
        transitions.dropna(), nodes.toDF(*SONG_JOIN_KEYS, "source"), SONG_JOIN_KEYS
    )
    edges = join_broadcast_or_salted(
        edges,
        nodes.toDF("to_artist", "to_song", "target"),
        ["to_artist", "to_song"],
        keys_from=transitions,
    )
    edges = materialize(
        edges.filter("source != target").select("source", "target", "weight")
    )
    return pagerank(nodes, edges, num_iterations, damping).drop("node")


def artist_links(events: DataFrame) -> DataFrame:
    """Build undirected artist edges (``a < b``), weighted by the number of consecutive plays within sessions."""
    plays = (
        filter_plays(events, "artist").select("sessionid", "ts", "artist").distinct()
    )
    with_next = with_adjacent_row(
        plays, "sessionid", ("ts", "artist"), "next", keys_from=events
    )
    transitions = with_next.filter("artist != next.artist")
    pairs = transitions.selectExpr(
        "least(artist, next.artist) AS a", "greatest(artist, next.artist) AS b"
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("weight"))


def artist_communities(events: DataFrame) -> DataFrame:
    """Detect communities in the artist graph, labeling each with its lexicographically smallest artist."""
    return modularity_communities(artist_links(events)).toDF(
        "artist", "strength", "community"
    )
