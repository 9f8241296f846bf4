"""Song recommendations based on clusters of users with similar taste.

Users are clustered by their listens per artist. All played songs are ranked once per cluster,
and each user is recommended the top-ranked songs in their cluster that they have not heard.
The cost therefore scales with users plus songs rather than users times songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.models.fitting import assign_clusters
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import number_rows, top_per_group
from starflow.storage.scratch import materialize

# Weight, in listens, of the global prior used to smooth each cluster's artist affinity.
_PRIOR_LISTENS = 300
_PAGE_SIZE = 4096


def recommend_songs(
    facts: DataFrame, count: int = 10, num_clusters: int = 16, num_features: int = 512
) -> DataFrame:
    """Return the top ``count`` unheard songs for each user, or all of them if there are fewer.

    Args:
        num_clusters: The number of taste clusters.
        num_features: The size of the feature vector into which a user's artists are hashed.
    """
    user_songs = materialize(
        facts.groupBy("user_id", "song_id").agg(F.min("artist_id").alias("artist_id"))
    )
    if user_songs.isEmpty():
        return user_songs.selectExpr("user_id", "1 AS rank", "song_id", "0D AS score")
    user_artists = materialize(
        user_songs.groupBy("user_id", "artist_id").agg(F.count("*").alias("listens"))
    )
    users = materialize(
        _cluster_users_by_taste(user_artists, num_clusters, num_features)
    )
    ranking = number_rows(
        _song_scores(user_songs, user_artists, users),
        ["taste"],
        [F.desc("score"), "song_id"],
        "position",
    )

    # For a user who has heard n songs, the top n + count positions contain enough unheard songs.
    positions = (
        users.selectExpr("user_id", "taste", f"heard + {count} AS depth")
        .selectExpr("*", f"explode(sequence(1L, depth, {_PAGE_SIZE})) AS page")
        .repartition("user_id", "page")
        .selectExpr(
            "user_id",
            "taste",
            f"explode(sequence(page, least(depth, page + {_PAGE_SIZE - 1}))) AS position",
        )
    )
    candidates = join_broadcast_or_salted(positions, ranking, ["taste", "position"])
    unheard = candidates.join(user_songs, ["user_id", "song_id"], "left_anti")
    return top_per_group(unheard, ["user_id"], ["position"], count).select(
        "user_id", "rank", "song_id", "score"
    )


def _cluster_users_by_taste(
    user_artists: DataFrame, num_clusters: int, num_features: int
) -> DataFrame:
    """Return each user's ``taste`` cluster and number of songs ``heard``.

    Each artist is hashed to a feature index and a sign, which preserves the angles between user vectors
    on average (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009).
    """
    feature_index = f"pmod(hash(artist_id), {num_features}) AS axis"
    sign = "IF(xxhash64(artist_id) < 0, -1, 1)"
    hashed_features = user_artists.groupBy("user_id", F.expr(feature_index)).agg(
        F.expr("sum(listens) AS listens"),
        # Sum decimals rather than doubles so the result does not depend on row order.
        F.expr(f"double(sum({sign} * CAST(sqrt(listens) AS decimal(16,6)))) AS extent"),
    )
    users = hashed_features.groupBy("user_id").agg(
        F.expr("sum(listens) AS heard"),
        F.expr("map_from_entries(collect_list(struct(axis, extent))) AS per_axis"),
    )
    # Square roots of listen shares give roughly unit-length vectors, making heavy and light users comparable.
    normalized_vector = f"transform(sequence(0, {num_features - 1}), axis -> zeroifnull(per_axis[axis]) / sqrt(heard))"
    user_features = materialize(
        users.selectExpr("user_id", "heard", f"{normalized_vector} AS features")
    )
    return assign_clusters(
        user_features, ["user_id"], num_clusters, "taste", max_steps=15
    ).drop("features")


def _song_scores(
    user_songs: DataFrame, user_artists: DataFrame, users: DataFrame
) -> DataFrame:
    """Score songs per cluster as the cluster's artist affinity times the song's share of the artist's listens."""
    songs = user_songs.groupBy("song_id").agg(
        F.min("artist_id").alias("artist_id"), F.count("*").alias("listeners")
    )
    artists = (
        join_broadcast_or_salted(user_artists, users, ["user_id"])
        .groupBy("artist_id", "taste")
        .agg(F.sum("listens").alias("listens"))
        .groupBy("artist_id")
        .agg(
            F.expr("sum(listens) AS overall"),
            F.expr(
                "map_from_entries(collect_list(struct(taste, listens))) AS per_group"
            ),
        )
    )
    cluster_totals = dict(users.groupBy("taste").agg(F.sum("heard")).collect())
    map_entries = ", ".join(
        f"{cluster}, {total + _PRIOR_LISTENS}L"
        for cluster, total in cluster_totals.items()
    )
    prior = _PRIOR_LISTENS / sum(cluster_totals.values())
    score = f"listeners * (zeroifnull(per_group[taste]) / overall + {prior!r}D) / total AS score"
    return (
        join_broadcast_or_salted(
            songs, artists, ["artist_id"], keys_from=user_songs, sized_like=user_artists
        )
        .selectExpr("*", f"explode(map({map_entries})) AS (taste, total)")
        .selectExpr("taste", "song_id", score)
    )
