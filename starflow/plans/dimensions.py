"""Deduplicated dimensions with one row per key, and the SCD Type 2 history of user levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import from_epoch_millis_exact
from starflow.operators.ordering import number_rows, with_adjacent_row
from starflow.operators.relational import max_per_key
from starflow.plans.star import filter_plays
from starflow.storage.warehouse import Warehouse
from starflow.tables import SONGS, STAGING_SONGS, USERS, Table

CURRENT_USERS = Table(
    "current_users",
    {**USERS.columns, "last_ts": "bigint", "action": "string"},
    key="user_id",
)
CURRENT_SONGS = Table(
    "current_songs", {**SONGS.columns, "action": "string"}, key="song_id"
)

SONG_VERSIONS = Table(
    "song_versions",
    {**STAGING_SONGS.columns, "file_path": "string", "modified_at": "timestamp_ntz"},
    key="file_path",
    required=STAGING_SONGS.required,
)
"""Staged songs with the source file path and upload time used to order each song's versions."""

# Each key keeps its maximum row in this sort order, so the result never depends on arrival order.
_USER_ATTRIBUTES = ("level", "first_name", "last_name", "gender")
_USER_ORDER = ("last_ts", *_USER_ATTRIBUTES)
_SONG_ATTRIBUTES = ("year", "duration", "title", "artist_id")


def latest_users(events: DataFrame) -> DataFrame:
    """Return each user's attributes from their latest play, with their first and last play timestamps."""
    plays = filter_plays(events, "userid").selectExpr(
        "userid AS user_id",
        "ts AS last_ts",
        "level",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
    )
    return max_per_key(
        plays, "user_id", _USER_ORDER, F.min("last_ts").alias("first_ts")
    )


def upsert_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert users from plays into ``current_users``. A late-arriving play never overwrites a newer one."""
    _merge_versions(
        warehouse,
        CURRENT_USERS,
        latest_users(events),
        _USER_ORDER,
        _USER_ATTRIBUTES,
        F.greatest("old", "new"),
    )


def merge_staged_songs(warehouse: Warehouse, songs: DataFrame) -> None:
    """Upsert staged songs into ``current_songs``. They have no timestamp, so duplicates resolve to the maximum row."""
    _merge_songs(warehouse, max_per_key(songs, "song_id", _SONG_ATTRIBUTES))


def merge_song_files(warehouse: Warehouse, songs: DataFrame) -> None:
    """Upsert loaded song files into ``current_songs``, using the latest file for each song."""
    _merge_songs(
        warehouse,
        max_per_key(songs, "song_id", ("modified_at", "file_path", *_SONG_ATTRIBUTES)),
    )


def _merge_songs(warehouse: Warehouse, updates: DataFrame) -> None:
    _merge_versions(
        warehouse,
        CURRENT_SONGS,
        updates,
        _SONG_ATTRIBUTES,
        _SONG_ATTRIBUTES,
        F.coalesce("new", "old"),
    )


def _merge_versions(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    columns: Sequence[str],
    tracked_cols: Sequence[str],
    merge_expr: Column,
) -> None:
    """Upsert ``updates``, choosing each key's ``old`` or ``new`` struct with ``merge_expr`` and recording the ``action``."""
    target_df = warehouse.read(table).select(table.key, F.struct(*columns).alias("old"))
    source_df = updates.select(table.key, F.struct(*columns).alias("new"))
    is_unchanged = " AND ".join(f"kept.{name} <=> old.{name}" for name in tracked_cols)
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action"
    merged_df = target_df.join(source_df, table.key, "full").withColumn(
        "kept", merge_expr
    )
    warehouse.replace(table, merged_df.selectExpr(table.key, "kept.*", action))


def user_level_history(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per run of a user's consecutive plays at one level, valid until the next run."""
    levels = (
        filter_plays(events, "userid", "level")
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    lagged_df = with_adjacent_row(
        levels, "userid", ("ts", "level"), "before", previous=True, keys_from=events
    )
    changes = lagged_df.filter("NOT (level <=> before.level)").drop("before")
    numbered_df = number_rows(changes, ["userid"], ["ts"], "version")
    versions = with_adjacent_row(
        numbered_df, "userid", ["ts"], "next", keys_from=events
    )
    return versions.select(
        F.col("userid").alias("user_id"),
        F.col("version").cast("int"),
        "level",
        from_epoch_millis_exact("ts").alias("valid_from"),
        from_epoch_millis_exact("next.ts").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )


def consolidate_artists(songs: DataFrame) -> DataFrame:
    """Return one row per artist id, with the most frequent name, location and coordinates across its songs.

    Ties resolve to the smallest value. Nulls and empty strings are ignored, and latitude and longitude
    are counted as a pair.
    """
    normalized_df = songs.filter("artist_id IS NOT NULL").selectExpr(
        "artist_id",
        "song_id",
        "nullif(artist_name, '') AS name",
        "nullif(artist_location, '') AS location",
        "IF(artist_latitude + artist_longitude IS NULL, NULL, struct(artist_latitude, artist_longitude)) AS place",
    )
    attributes = ("name", "location", "place")
    grouping_sets = [("artist_id",), *(("artist_id", attr) for attr in attributes)]
    value_counts = normalized_df.groupingSets(
        grouping_sets, "artist_id", *attributes
    ).agg(F.count_distinct("song_id").alias("votes"))
    mode_exprs = (
        F.expr(
            f"min(struct(-votes, {attr})) FILTER (WHERE {attr} IS NOT NULL).{attr} AS {attr}"
        )
        for attr in attributes
    )
    # No value's count exceeds the artist's song count, so the maximum is the first grouping set's count.
    artists = value_counts.groupBy("artist_id").agg(
        *mode_exprs, F.max("votes").alias("songs")
    )
    return artists.selectExpr(
        "artist_id",
        "name",
        "location",
        "place.artist_latitude AS latitude",
        "place.artist_longitude AS longitude",
        "songs",
    )
