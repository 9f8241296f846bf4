"""Populate a small development warehouse by sampling a large one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import join_broadcast_or_salted
from starflow.storage.warehouse import Warehouse
from starflow.tables import STAGING_EVENTS, STAGING_SONGS


def is_sampled(user_id_column: str, fraction: float) -> Column:
    """Return a predicate that selects about ``fraction`` of the users. Hashing the id makes it deterministic."""
    normalized_hash = F.xxhash64(user_id_column) / 2.0**64 + 0.5
    return F.isnotnull(user_id_column) & (normalized_hash < fraction)


def sample_listeners(
    target: Warehouse, events: DataFrame, songs: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Stage all events of the sampled users and the songs they reference, and report event counts for every user."""
    target.replace(STAGING_EVENTS, events.filter(is_sampled("userid", fraction)))
    sampled_events = target.read(STAGING_EVENTS)
    song_keys = sampled_events.selectExpr(
        "artist AS artist_name", "song AS title"
    ).distinct()
    target.replace(
        STAGING_SONGS,
        join_broadcast_or_salted(songs, song_keys, song_keys.columns, "left_semi"),
    )

    tagged_events = events.selectExpr("userid", "false AS stored").union(
        sampled_events.selectExpr("userid", "true")
    )
    return (
        tagged_events.filter("userid IS NOT NULL")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.count_if(~F.col("stored")).alias("events"),
            F.count_if("stored").alias("stored_events"),
        )
        .select(
            "user_id",
            "events",
            is_sampled("user_id", fraction).alias("chosen"),
            "stored_events",
        )
    )
