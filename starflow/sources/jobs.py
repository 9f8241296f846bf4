"""Jobs that load, list and compact the delivery in a data directory."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from starflow.operators.relational import preview
from starflow.sources import records
from starflow.sources.archive import SONG_ARCHIVE, archived_sizes, archive_song_files
from starflow.sources.delivery import Delivery
from starflow.sources.files import describe_listing
from starflow.storage.warehouse import Warehouse, store_and_read
from starflow.tables import STAGING_EVENTS, STAGING_SONGS


def load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON logs into event staging using the JSONPaths mapping, quarantining invalid records."""
    return store_and_read(
        STAGING_EVENTS, Delivery.archived_in(spark, data_dir).checked_events
    )


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON song files into song staging by key name, quarantining invalid records."""
    return store_and_read(
        STAGING_SONGS, Delivery.archived_in(spark, data_dir).checked_songs
    )


def preview_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song files and return the five songs with the lowest IDs as a spot check."""
    return preview(
        load_song_files(spark, data_dir),
        order=[STAGING_SONGS.key, *STAGING_SONGS.columns],
    )


def load_event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs with event and registration times as millisecond-precision timestamps."""
    timestamp_columns = ("ts", "registration")
    validated_df = records.parse_load_times(
        Delivery.archived_in(spark, data_dir).checked_events, *timestamp_columns
    )
    staged_df = store_and_read(
        records.with_timestamps(STAGING_EVENTS, *timestamp_columns), validated_df
    )
    return staged_df.select(
        "sessionid", "iteminsession", "userid", "page", *timestamp_columns
    )


def load_songs_with_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song files with three decimal places for durations and coordinates."""
    scaled_table = records.with_scale(STAGING_SONGS, 3)
    validated_df = records.load_json_auto(
        Delivery.archived_in(spark, data_dir).raw_songs, scaled_table
    )
    target_table = dataclasses.replace(
        scaled_table,
        columns={"file_path": "string", **scaled_table.columns},
        max_text_bytes=None,
    )
    staged_df = store_and_read(target_table, validated_df)
    return staged_df.select(
        "file_path",
        "song_id",
        "artist_id",
        "duration",
        "artist_latitude",
        "artist_longitude",
    )


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery's log and song files with their sizes, as a pre-load check."""
    delivery = Delivery.archived_in(spark, data_dir)
    log_files = describe_listing(
        archived_sizes(delivery.raw_logs, lines=True), "log_data"
    )
    return log_files.unionByName(
        describe_listing(archived_sizes(delivery.raw_songs, lines=False), "song_data")
    )


def compact_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly compact the single-song files into a few large files, and read the archive back."""
    warehouse = Warehouse.temporary(spark)
    archive_song_files(warehouse, Delivery.archived_in(spark, data_dir).raw_songs)
    return warehouse.read(SONG_ARCHIVE)
