"""Machine learning jobs that run on the staging tables in a data directory."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.time import midnight_millis
from starflow.models import (
    embeddings,
    forecast,
    lapse,
    matcher,
    recommender,
    release_year,
    segments,
)
from starflow.plans.star import play_facts
from starflow.sources.staged import (
    read_staging_tables,
    read_staged_events,
    read_staged_songs,
)

# Predictions use only events before this UTC date. Events on or after it are held out for evaluation.
DEFAULT_CUTOFF = datetime.date(2021, 2, 8)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten songs each user has not played, based on plays before the cutoff."""
    events, songs = read_staging_tables(spark, data_dir)
    return recommender.recommend_songs(
        play_facts(events.filter(F.col("ts") < midnight_millis(cutoff)), songs)
    )


def predict_lapse(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which recently active users will churn (no plays in the two weeks starting at the cutoff)."""
    return lapse.predict_lapse(read_staged_events(spark, data_dir), cutoff)


def forecast_daily_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast daily plays per location for the two weeks starting at the cutoff."""
    return forecast.forecast_daily_plays(read_staged_events(spark, data_dir), cutoff)


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day they listen."""
    return segments.segment_listeners(read_staged_events(spark, data_dir))


def impute_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every song's release year from the years of other songs."""
    return release_year.impute_release_year(read_staged_songs(spark, data_dir))


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each played song, for similarity search and playlist generation."""
    return embeddings.song_embeddings(play_facts(*read_staging_tables(spark, data_dir)))


def learn_song_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched plays to catalog songs by name similarity, duration and session context."""
    return matcher.link_plays(*read_staging_tables(spark, data_dir))
