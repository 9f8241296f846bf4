"""Approximate aggregations using bounded-size sketches, for when exact counts are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import utc_day, week_start
from starflow.plans.star import SONG_JOIN_KEYS, filter_plays
from starflow.tables import Table

PERCENTILES = (25, 50, 75, 90, 99)

ARTIST_DAYS = Table(
    "artist_days",
    {"artist": "string", "day": "date", "plays": "bigint", "listeners": "binary"},
    partition_by="trunc(day, 'month')",
)


def summarize_artist_days(events: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per artist and day.

    At the default size a sketch takes at most 8 KiB and has a standard error of about 1%.
    """
    return (
        filter_plays(events, "artist", "userid")
        .groupBy("artist", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", log2_buckets).alias("listeners"),
        )
    )


def artist_listeners(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into each artist's plays and estimated listeners, per month and overall (``all``)."""
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day"))
    periods = daily_sketches.withColumn(
        "period", F.explode(F.array(month, F.lit("all")))
    )
    return periods.groupBy("artist", "period").agg(
        F.sum("plays").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"),
    )


def session_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate weekly ``PERCENTILES`` of session duration, with a relative rank error of at most ``1 / accuracy``."""
    sessions = events.groupBy("sessionid").agg(
        F.min("ts").alias("start"), F.expr("max(ts) - min(ts) AS duration_ms")
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    weekly_stats = sessions.groupBy(
        week_start(utc_day("start")).alias("week_start")
    ).agg(
        F.count("*").alias("sessions"),
        F.percentile_approx("duration_ms", quantiles, accuracy).alias("durations"),
    )
    estimates = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "durations")
    ).alias("percentile", "duration_ms")
    return weekly_stats.select("*", estimates).select(
        "week_start", "percentile", "sessions", "duration_ms"
    )


def heavy_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the heavy hitters: songs with at least ``min_share`` of all plays.

    The first pass uses a fixed number of counters to find candidates, with no false negatives.
    The second pass computes exact counts for the candidates only.
    """
    plays = filter_plays(events, *SONG_JOIN_KEYS).select(
        *SONG_JOIN_KEYS, F.xxhash64(*SONG_JOIN_KEYS).alias("key")
    )
    candidates = plays.stat.freqItems(["key"], support=min_share / 2).first()[0]
    is_candidate = F.expr(f"key IN ({', '.join(map(str, candidates)) or 'NULL'})")
    # Non-candidates are grouped into a single null-keyed row that only contributes to the total.
    group_keys = (
        F.when(is_candidate, F.col(name)).alias(name) for name in SONG_JOIN_KEYS
    )
    counts = plays.groupBy(*group_keys).agg(F.count("*").alias("plays"))
    totals = counts.selectExpr("*", "sum(plays) OVER () AS total_plays")
    return totals.filter(
        F.isnotnull("artist") & (F.col("plays") / F.col("total_plays") >= min_share)
    )
