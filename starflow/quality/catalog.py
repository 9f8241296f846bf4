"""Audit name-based joins between plays and the song catalog, and recover unmatched plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import normalize_name
from starflow.operators.components import connected_components
from starflow.operators.edit_distance import edit_distance_join
from starflow.operators.joins import join_broadcast_or_salted
from starflow.plans.star import (
    SONG_JOIN_KEYS,
    select_catalog_columns,
    filter_plays,
    find_unmatched_plays,
)
from starflow.storage.scratch import materialize

_MATCH_KEYS = ("spelled_song", "spelled_artist", "match_kind")


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played song and artist pairs with no catalog match, with the likely reason and play statistics."""
    plays = filter_plays(events).select(*SONG_JOIN_KEYS, "userid", "ts")
    unmatched_stats = (
        find_unmatched_plays(plays, songs)
        .groupBy(*SONG_JOIN_KEYS)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    artists = songs.selectExpr("artist_name AS artist", "true AS listed").distinct()
    reason = (
        F.when(F.isnull("artist") | F.isnull("song"), "missing_name")
        .when(F.col("listed"), "unknown_title")
        .otherwise("unknown_artist")
    )
    joined = join_broadcast_or_salted(
        unmatched_stats, artists, ["artist"], "left", keys_from=plays
    )
    return joined.select(
        *SONG_JOIN_KEYS,
        reason.alias("reason"),
        "plays",
        "listeners",
        "first_ts",
        "last_ts",
    )


def _count_plays_per_name(events: DataFrame) -> DataFrame:
    return (
        filter_plays(events, *SONG_JOIN_KEYS)
        .groupBy(*SONG_JOIN_KEYS)
        .agg(F.count("*").alias("plays"))
    )


def ambiguous_song_names(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return song and artist pairs with multiple song IDs. Each of their plays fans out to multiple fact rows."""
    catalog = select_catalog_columns(songs, "song_id", "artist_id").distinct()
    key_stats = catalog.groupBy(*SONG_JOIN_KEYS).agg(
        F.expr("min(song_id) != max(song_id) AS is_ambiguous"),
        F.count_distinct("artist_id").alias("artist_ids"),
    )
    ambiguous = (
        join_broadcast_or_salted(
            catalog,
            key_stats.filter("is_ambiguous"),
            SONG_JOIN_KEYS,
            keys_from=select_catalog_columns(songs),
        )
        .groupBy(*SONG_JOIN_KEYS, "artist_ids")
        .agg(F.sort_array(F.collect_set("song_id")).alias("song_ids"))
        .join(_count_plays_per_name(events), list(SONG_JOIN_KEYS), "left")
    )
    return ambiguous.selectExpr(
        "artist AS artist_name",
        "song AS title",
        "song_ids",
        "artist_ids",
        "zeroifnull(plays) AS plays",
    )


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Emit each row twice with ``_MATCH_KEYS`` columns: once with exact names and once with normalized names."""
    normalized = df.withColumns(
        {f"plain_{name}": normalize_name(F.col(name)) for name in SONG_JOIN_KEYS}
    )
    stack_expr = (
        "stack(2, song, artist, 'exact', plain_song, plain_artist, 'normalized')"
    )
    return normalized.selectExpr(
        *df.columns, f"{stack_expr} AS ({', '.join(_MATCH_KEYS)})"
    )


def _duration_difference(candidate_col: str) -> Column:
    """Return a struct of the candidate's absolute duration difference and song ID, or null if either length is null."""
    difference = F.abs(F.col(f"{candidate_col}.length") - F.col("length"))
    return F.when(
        difference.isNotNull(),
        F.struct(difference.alias("gap"), f"{candidate_col}.song_id"),
    )


def match_songs_normalized(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Match each played title, artist and length to one song, ignoring case, whitespace and Unicode form.

    Exact matches rank above normalized ones. Ties are broken by closest duration, then lowest song ID.
    Play lengths and catalog durations are sorted together per match key, so each length is compared
    only with the nearest duration on either side rather than with every candidate.
    """
    play_counts = (
        filter_plays(events)
        .groupBy(*SONG_JOIN_KEYS, "length")
        .agg(F.count("*").alias("plays"))
    )
    catalog = (
        _explode_match_keys(
            select_catalog_columns(songs, "duration AS length", "song_id")
        )
        .groupBy(*_MATCH_KEYS, "length")
        .agg(F.min("song_id").alias("song_id"))
    )
    combined = _explode_match_keys(play_counts).unionByName(
        catalog, allowMissingColumns=True
    )

    window = Window.partitionBy(*_MATCH_KEYS)
    song_with_duration = F.when(
        F.isnotnull("song_id") & F.isnotnull("length"), F.struct("length", "song_id")
    )
    shorter = F.max(song_with_duration).over(window.orderBy("length"))
    longer = F.min(song_with_duration).over(window.orderBy(F.desc("length")))
    closest_song_id = F.least(
        _duration_difference("shorter"), _duration_difference("longer")
    )["song_id"]
    candidates = (
        combined.withColumns(
            {
                "shorter": shorter,
                "longer": longer,
                "any_song": F.min("song_id").over(window),
            }
        )
        .filter("plays IS NOT NULL")
        .withColumn("song_id", F.coalesce(closest_song_id, "any_song"))
    )
    best_matches = candidates.groupBy(*SONG_JOIN_KEYS, "length", "plays").agg(
        F.expr(
            "min(struct(match_kind, song_id)) FILTER (WHERE song_id IS NOT NULL) AS best"
        )
    )
    return best_matches.selectExpr(
        *SONG_JOIN_KEYS,
        "length",
        "plays",
        "best.song_id",
        "coalesce(best.match_kind, 'none') AS match_kind",
    )


def suggest_title_fixes(
    events: DataFrame, songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched title, suggest the same artist's closest catalog title within ``max_distance`` edits."""
    titles = (
        select_catalog_columns(songs, "song_id")
        .groupBy(*SONG_JOIN_KEYS)
        .agg(F.min("song_id").alias("song_id"))
    )
    unmatched = _count_plays_per_name(events).join(
        titles, list(SONG_JOIN_KEYS), "left_anti"
    )
    suggestions = titles.withColumnRenamed("song", "suggested_title")
    candidates = edit_distance_join(
        unmatched, suggestions, "artist", "song", "suggested_title", max_distance
    )
    best_candidate = F.min(F.struct("distance", "suggested_title", "song_id")).alias(
        "best"
    )
    best_matches = candidates.groupBy(*SONG_JOIN_KEYS, "plays").agg(best_candidate)
    return best_matches.select(
        *SONG_JOIN_KEYS,
        "best.suggested_title",
        "best.song_id",
        "best.distance",
        "plays",
    )


def artist_identity_groups(songs: DataFrame) -> DataFrame:
    """Group artist IDs that are linked by a shared artist name, directly or transitively."""
    songs_with_artist = songs.filter("artist_id IS NOT NULL")
    artist_names = (
        songs_with_artist.filter("artist_name != ''")
        .select("artist_name", "artist_id")
        .distinct()
    )
    # Linking each ID to the lowest ID for its name gives the same connected components as linking all pairs.
    min_ids = artist_names.groupBy("artist_name").agg(
        F.min("artist_id").alias("first_id")
    )
    edges = join_broadcast_or_salted(
        artist_names, min_ids, ["artist_name"], keys_from=songs_with_artist
    ).select("artist_id", "first_id")
    components = connected_components(edges).toDF("artist_id", "component")

    artist_songs = songs_with_artist.select("artist_id", "song_id").distinct()
    grouped = join_broadcast_or_salted(
        artist_songs, components, ["artist_id"], "left", keys_from=songs_with_artist
    )
    grouped = materialize(
        grouped.selectExpr(
            "artist_id", "coalesce(component, artist_id) AS group_id", "song_id"
        )
    )
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("artist_id").alias("group_size"),
        F.count_distinct("song_id").alias("group_songs"),
    )
    members = grouped.select("artist_id", "group_id").distinct()
    return join_broadcast_or_salted(
        members, group_sizes, ["group_id"], keys_from=grouped
    ).select("artist_id", *group_sizes.columns)
