"""Transformations that build the songplays fact table and its four dimensions from the staging tables.

Each table is deduplicated on all columns, so a dimension's key repeats when its attributes vary,
for example when a user changes level. No cleansing is applied, and rows with a null in a required
column are quarantined or rejected at write time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import fingerprint
from starflow.functions.time import (
    MAX_EPOCH_SECONDS,
    calendar_parts,
    from_epoch_millis,
    from_epoch_seconds,
)
from starflow.operators.constraints import drop_missing_required
from starflow.operators.joins import fits_broadcast, join_broadcast_or_salted
from starflow.operators.ordering import distinct_range_partitioned
from starflow.operators.relational import distinct_rows, project_rename
from starflow.tables import ARTISTS, PLAY_COLUMNS, SONGPLAYS, SONGS, TIME, USERS, Table

PLAY_PAGE = "NextSong"

SONG_JOIN_KEYS = ("artist", "song")
"""The event columns used to join to the song catalog."""


def filter_plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the song play events that have no nulls in ``required_columns``."""
    return events.filter(
        " AND ".join(
            [
                f"page = '{PLAY_PAGE}'",
                *(f"{name} IS NOT NULL" for name in required_columns),
            ]
        )
    )


def distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events on all columns and return ``ts`` and the given columns.

    A row fingerprint distinguishes events in the same millisecond, so the other columns are not shuffled.
    """
    return (
        events.select("ts", *columns, fingerprint(*events.columns).alias("_rest"))
        .distinct()
        .drop("_rest")
    )


def select_catalog_columns(songs: DataFrame, *columns: str) -> DataFrame:
    """Select the join keys (as ``artist`` and ``song``) and the given columns, dropping rows with a null key."""
    return songs.selectExpr("artist_name AS artist", "title AS song", *columns).dropna(
        subset=SONG_JOIN_KEYS
    )


def _distinct_catalog_entries(songs: DataFrame) -> DataFrame:
    return select_catalog_columns(songs, "song_id", "artist_id").distinct()


def look_up_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to the catalog. ``listed`` is true for matched plays and null for unmatched ones.

    Materialize the result when both are needed. Pass it to ``match_songs``, ``find_unmatched_plays``
    or the fact builders without ``songs`` to avoid repeating the join.
    """
    return join_broadcast_or_salted(
        plays,
        _distinct_catalog_entries(songs).withColumn("listed", F.lit(True)),
        SONG_JOIN_KEYS,
        "left",
    )


def match_songs(plays: DataFrame, songs: DataFrame | None = None) -> DataFrame:
    """Join each play to every ``song_id`` and ``artist_id`` with exactly the same artist name and title."""
    if songs is None:
        return plays.filter("listed").drop("listed")
    return join_broadcast_or_salted(
        plays, _distinct_catalog_entries(songs), SONG_JOIN_KEYS
    )


def find_unmatched_plays(plays: DataFrame, songs: DataFrame | None = None) -> DataFrame:
    """Return the plays that have no match in the catalog."""
    if songs is None:
        return plays.filter("listed IS NULL").drop("song_id", "artist_id", "listed")
    return join_broadcast_or_salted(
        plays, select_catalog_columns(songs).distinct(), SONG_JOIN_KEYS, "left_anti"
    )


def build_facts_with_duplicates(
    plays: DataFrame, songs: DataFrame | None = None
) -> DataFrame:
    """Return one row per play and matching song, projected to the fact table's columns."""
    return project_rename(
        match_songs(plays if songs is None else plays.select(*PLAY_COLUMNS), songs),
        {
            "start_time": from_epoch_millis("ts"),
            "user_id": "userid",
            "level": "level",
            "song_id": "song_id",
            "artist_id": "artist_id",
            "session_id": "sessionid",
            "location": "location",
            "user_agent": "useragent",
        },
    )


def build_distinct_facts(
    plays: DataFrame, songs: DataFrame | None = None, *, arranged: bool = False
) -> DataFrame:
    """Return one row per play and matching song, deduplicated with timestamps truncated to the second.

    With ``arranged``, facts are range-partitioned and sorted by their columns, ready for id assignment or writing by day.
    """
    facts = build_facts_with_duplicates(plays, songs)
    return distinct_range_partitioned(facts) if arranged else facts.distinct()


def build_songplays(
    events: DataFrame, songs: DataFrame | None = None, *, arranged: bool = False
) -> DataFrame:
    """Build the fact rows, without their surrogate key."""
    return build_distinct_facts(filter_plays(events), songs, arranged=arranged)


def build_users(events: DataFrame) -> DataFrame:
    """Build the user dimension from all plays, whether or not the song is in the catalog."""
    return distinct_rows(
        filter_plays(events),
        {
            "user_id": "userid",
            "first_name": "firstname",
            "last_name": "lastname",
            "gender": "gender",
            "level": "level",
        },
    )


def build_songs(songs: DataFrame) -> DataFrame:
    """Build the song dimension from the catalog, including songs with no plays."""
    return songs.select(*SONGS.columns).distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    """Build the artist dimension from the artist attributes on songs."""
    column_mapping = {
        name: f"artist_{name}" for name in ARTISTS.columns if name != ARTISTS.key
    }
    return distinct_rows(songs, {ARTISTS.key: ARTISTS.key, **column_mapping})


def build_time(events: DataFrame) -> DataFrame:
    """Build the time dimension: one row for each second in which a play started, with its calendar parts."""
    start_times = distinct_rows(
        filter_plays(events), {"start_time": from_epoch_millis("ts")}
    )
    return start_times.withColumns(calendar_parts("start_time"))


def build_legacy_time(events: DataFrame) -> DataFrame:
    """Build the legacy time dimension, for comparing a migrated warehouse with a legacy one.

    Two legacy bugs are preserved: milliseconds are read as seconds, and ``weekday`` duplicates ``week``.
    The timestamps fall after the year 9999, which Python cannot represent, so they are returned as epoch seconds.
    """
    start_times = distinct_rows(filter_plays(events), {"start_seconds": "ts"})
    parts = calendar_parts(from_epoch_seconds("start_seconds"))
    in_range = F.col("start_seconds").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return start_times.filter(in_range).withColumns({**parts, "weekday": parts["week"]})


def offered_rows(table: Table, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the unvalidated input rows for one of the five star tables. Facts are range-partitioned and sorted."""
    builders = {
        SONGPLAYS.name: lambda: build_songplays(events, songs, arranged=True),
        USERS.name: lambda: build_users(events),
        SONGS.name: lambda: build_songs(songs),
        ARTISTS.name: lambda: build_artists(songs),
        TIME.name: lambda: build_time(events),
    }
    return builders[table.name]()


def build_valid_rows(table: Table, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the rows that a star table would contain after a load, without writing them."""
    return drop_missing_required(offered_rows(table, events, songs), table)


def play_facts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the valid facts without ``user_agent``. Reports accept either these or the stored ``songplays``.

    The user agent is needed only for deduplication here, so the long string is replaced with a hash.
    """
    facts = build_songplays(
        events.withColumn("useragent", F.xxhash64("useragent")), songs
    )
    return drop_missing_required(facts, SONGPLAYS).drop("user_agent")


def join_star(
    facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize the facts by joining them to their dimensions. Duplicate dimension keys cause fan-out.

    The time attributes are derived from ``start_time`` instead of joined, which avoids a shuffle of the facts.
    """
    dimensions_by_key = {
        "user_id": users.selectExpr(
            "user_id", "first_name", "last_name", "gender", "level AS user_level"
        ),
        "song_id": songs.selectExpr(
            "song_id", "title", "year AS song_year", "duration"
        ),
        "artist_id": artists.selectExpr(
            "artist_id",
            "name AS artist_name",
            "location AS artist_location",
            "latitude",
            "longitude",
        ),
    }
    columns = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id"]
    joined_df = facts.select(*columns)
    # Join broadcast dimensions last, so the rows they fan out are never shuffled.
    for key in sorted(
        dimensions_by_key, key=lambda key: fits_broadcast(dimensions_by_key[key])
    ):
        joined_df = join_broadcast_or_salted(
            joined_df, dimensions_by_key[key], [key], keys_from=facts
        )
    columns += [
        name
        for dimension in dimensions_by_key.values()
        for name in dimension.columns[1:]
    ]
    parts = calendar_parts("start_time")
    return joined_df.select(
        *columns, *(parts[name].alias(name) for name in ("hour", "week", "weekday"))
    )
