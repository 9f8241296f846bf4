"""Song embeddings learned from adjacent plays within a session.

The song-context co-occurrence matrix is factorized with ALS, which keeps the factors distributed across
the cluster. Word2Vec would hold the vectors for the entire catalog in a single process.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import to_epoch_millis
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import assign_identity, with_adjacent_row
from starflow.storage.scratch import materialize


def song_contexts(facts: DataFrame) -> DataFrame:
    """Count co-occurrences of each song and ``context``: an adjacent song, that song's artist or its own artist.

    Artist contexts provide extra signal for songs with few plays. Contexts are hashed to the 32-bit IDs
    that ALS requires; a collision only merges two contexts.
    """
    plays = facts.select(
        "session_id", to_epoch_millis("start_time").alias("ts"), "song_id", "artist_id"
    ).distinct()
    transitions = with_adjacent_row(
        materialize(plays), "session_id", ("ts", "song_id", "artist_id"), "next"
    )
    cooccurrences = transitions.selectExpr("""stack(5,
            song_id, artist_id,
            song_id, next.song_id,
            song_id, next.artist_id,
            next.song_id, song_id,
            next.song_id, artist_id
        ) AS (song_id, context)""")
    return (
        cooccurrences.dropna()
        .groupBy("song_id", F.hash("context").alias("context"))
        .agg(F.count("*").alias("times"))
    )


def song_embeddings(
    facts: DataFrame, dimensions: int = 12, max_iter: int = 5, num_blocks: int = 8
) -> DataFrame:
    """Return an L2-normalized ``embedding`` for every played song, so dot products are cosine similarities.

    ALS runs ``num_blocks`` tasks and seeds each separately, so a fixed block count gives the same vectors
    on any cluster. Increase it to about one block per ten million song-context pairs.
    """
    contexts = materialize(song_contexts(facts))
    if contexts.isEmpty():
        return contexts.selectExpr("song_id", "array(0F) AS embedding")
    songs = materialize(
        assign_identity(contexts.select("song_id").distinct(), "id", ["song_id"])
    )
    als = ALS(
        rank=dimensions,
        maxIter=max_iter,
        implicitPrefs=True,
        alpha=40,
        regParam=1,
        seed=0,
    )
    ratings = join_broadcast_or_salted(contexts, songs, ["song_id"]).selectExpr(
        "id AS user", "context AS item", "log1p(times) AS rating"
    )
    model = als.setNumBlocks(num_blocks).fit(ratings)
    factors = model.userFactors.selectExpr(
        "*", "sqrt(aggregate(features, 0D, (total, x) -> total + x * x)) AS norm"
    )
    normalized = factors.selectExpr(
        "id",
        "transform(features, x -> float(zeroifnull(try_divide(x, norm)))) AS embedding",
    )
    return materialize(songs.join(normalized, "id").drop("id"))


def nearest_songs(embeddings: DataFrame, song_id: str, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` nearest neighbors of the given song, with their cosine ``similarity``."""
    query_song = embeddings.filter(F.col("song_id") == song_id).first()
    if query_song is None:
        raise KeyError(f"song {song_id} has no embedding")
    similarity = sum(
        F.col("embedding")[i] * value for i, value in enumerate(query_song.embedding)
    )
    candidates = embeddings.filter(F.col("song_id") != song_id).select(
        "song_id", similarity.alias("similarity")
    )
    return candidates.orderBy(F.desc("similarity"), "song_id").limit(top_k)
