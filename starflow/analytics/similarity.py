"""Song co-occurrence and listener similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starflow.operators.overlap import top_k_similar_sets, similar_set_pairs


def songs_played_together(facts: DataFrame, size: int = 10) -> DataFrame:
    """Return each song's most similar songs by session overlap, requiring at least two shared sessions."""
    song_sessions = facts.selectExpr(
        "song_id AS owner", "session_id AS member"
    ).distinct()
    return top_k_similar_sets(song_sessions, size).toDF(
        "song_id", "rank", "other_song_id", "shared_sessions", "similarity"
    )


def similar_listeners(
    facts: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return user pairs with similar song sets, excluding users with too few songs to compare reliably."""
    user_songs = facts.selectExpr("user_id AS owner", "song_id AS member").distinct()
    return similar_set_pairs(user_songs, threshold, min_songs).toDF(
        "user_a", "user_b", "shared_songs", "similarity"
    )
