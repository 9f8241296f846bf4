"""Analytics jobs that run on the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.analytics import audience, charts, graphs, sessions, similarity, sketches
from starflow.plans.star import play_facts
from starflow.sources.staged import (
    read_staging_tables,
    read_staged_events,
    read_staged_songs,
)
from starflow.storage.warehouse import store_and_read


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_facts(*read_staging_tables(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most played songs."""
    return charts.top_songs(_facts(spark, data_dir), read_staged_songs(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly top 40 with each song's previous position and weeks on chart."""
    return charts.weekly_song_chart(_facts(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five artists per location, with lift over their overall play share."""
    return charts.top_artists_by_location(_facts(spark, data_dir))


def artist_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly play share, with a cumulative share to measure concentration."""
    return charts.artist_play_share(_facts(spark, data_dir))


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the catalog played at least once, by release decade."""
    return charts.catalog_reach_by_decade(
        _facts(spark, data_dir), read_staged_songs(spark, data_dir)
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday and hour."""
    return audience.plays_by_weekday_hour(_facts(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by month, level and gender, with all subtotals, for dashboards."""
    return audience.audience_cube(read_staged_events(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening activity."""
    return audience.listener_profiles(_facts(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners, plus new listeners."""
    return audience.active_listeners(read_staged_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly listener cohorts."""
    return audience.cohort_retention(read_staged_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each free-tier user through the free-to-paid conversion funnel."""
    return audience.upgrade_funnel(read_staged_events(spark, data_dir))


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly traffic and errors by client platform."""
    return audience.platform_usage(read_staged_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event log into one row per session."""
    return sessions.session_summary(read_staged_events(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song-to-song transitions for next-song recommendations."""
    return sessions.song_transitions(read_staged_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each song is skipped before its halfway point."""
    return sessions.song_skip_rates(read_staged_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return sessions.peak_concurrent_plays(read_staged_events(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's ten most similar songs by session co-occurrence."""
    return similarity.songs_played_together(_facts(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with similar song sets, such as duplicate accounts or streaming fraud rings."""
    return similarity.similar_listeners(_facts(spark, data_dir))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank on the transition graph to select seeds for radio playlists."""
    return graphs.song_flow_rank(read_staged_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of consecutively played artists, since the catalog has no genres."""
    return graphs.artist_communities(read_staged_events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per artist and day, then estimate distinct listeners from the sketches."""
    daily_sketches = sketches.summarize_artist_days(read_staged_events(spark, data_dir))
    return sketches.artist_listeners(
        store_and_read(sketches.ARTIST_DAYS, daily_sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of session duration."""
    return sketches.session_quantiles(read_staged_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs (at least 0.2% of all plays) without keeping a count for every song."""
    return sketches.heavy_songs(read_staged_events(spark, data_dir))
