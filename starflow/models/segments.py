"""Segment users by their time-of-day listening patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import DAY_MS
from starflow.models.fitting import assign_clusters
from starflow.plans.star import filter_plays
from starflow.storage.scratch import materialize

TIME_BANDS = 8

# Floating-point tolerance for the distance between identical profiles and their mean.
_PROFILE_TOLERANCE = 1e-12


def daily_profiles(events: DataFrame) -> DataFrame:
    """Return each user's distinct play count and the fraction of plays in each three-hour UTC band."""
    plays = (
        filter_plays(events, "userid").selectExpr("userid AS user_id", "ts").distinct()
    )
    band_expr = f"pmod(ts, {DAY_MS}) div {DAY_MS // TIME_BANDS}"
    shares = ", ".join(
        f"count_if({band_expr} = {band}) / count(*)" for band in range(TIME_BANDS)
    )
    return plays.groupBy("user_id").agg(
        F.count("*").alias("plays"), F.expr(f"array({shares}) AS profile")
    )


def segment_listeners(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each user to a segment and compute the distance from their profile to its centroid.

    Empty segments are reseeded with outliers as long as there are enough distinct profiles.
    """
    profiles = materialize(daily_profiles(events))
    if profiles.isEmpty():
        return profiles.selectExpr("user_id", "plays", "0 AS segment", "0D AS distance")
    user_features = profiles.withColumn("features", F.col("profile"))
    users = materialize(
        assign_clusters(
            user_features, ["user_id"], num_segments, "segment", restarts=4
        ).drop("features")
    )
    used_segments = {
        segment for (segment,) in users.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(num_segments)) - used_segments):
        outlier = (
            _with_centroid_distance(users)
            .orderBy(F.desc("distance"), "user_id")
            .first()
        )
        if outlier.distance <= _PROFILE_TOLERANCE:
            break
        new_segment = F.when(
            F.col("profile") == F.lit(outlier.profile), empty_segment
        ).otherwise(F.col("segment"))
        users = users.withColumn("segment", new_segment)
    return _with_centroid_distance(users).select(
        "user_id", "plays", "segment", "distance"
    )


def _with_centroid_distance(users: DataFrame) -> DataFrame:
    means = ", ".join(f"avg(profile[{band}])" for band in range(TIME_BANDS))
    centroids = users.groupBy("segment").agg(F.expr(f"array({means}) AS centre"))
    squared_distance = " + ".join(
        f"pow(profile[{band}] - centre[{band}], 2)" for band in range(TIME_BANDS)
    )
    return users.join(F.broadcast(centroids), "segment").withColumn(
        "distance", F.expr(f"sqrt({squared_distance})")
    )
