"""Incrementally load a delivery into populated fact and summary tables instead of rebuilding them.

Each step is idempotent, so a failed run can simply be retried.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import DAY_MS, floor_divide, utc_day
from starflow.operators.concurrency import map_concurrently
from starflow.operators.constraints import ERROR_COLUMN, filter_valid_rows
from starflow.operators.joins import prefilter_by_keys
from starflow.plans.etl import WritePolicy, append_in_order
from starflow.plans.star import (
    PLAY_PAGE,
    SONG_JOIN_KEYS,
    build_songplays,
    select_catalog_columns,
    distinct_events,
    build_distinct_facts,
    build_facts_with_duplicates,
    filter_plays,
    look_up_songs,
    find_unmatched_plays,
    offered_rows,
)
from starflow.sources.delivery import Delivery
from starflow.storage.merge import append_missing
from starflow.storage.scratch import CheckpointScope, cached, materialize
from starflow.storage.warehouse import Warehouse, get_affected_partitions
from starflow.tables import (
    ALL_TABLES,
    PLAY_COLUMNS,
    PLAYS_BY_SONG,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)

_CATALOG_COLUMNS = ("artist_name", "title", "song_id", "artist_id")
_MAX_PUSHDOWN_TITLES = 200

NUMBERED_SONGPLAYS = dataclasses.replace(
    SONGPLAYS, columns={**SONGPLAYS.columns, "load_no": "int"}
)
"""The fact table with a ``load_no`` column recording which load wrote each row."""

WAITING_PLAYS = Table(
    "waiting_plays", {name: STAGING_EVENTS.columns[name] for name in PLAY_COLUMNS}
)

DAILY_TOTALS = Table(
    "daily_totals",
    {
        "day": "date",
        "plays": "bigint",
        "listeners": "bigint",
        "seconds": "bigint",
        "refreshed": "boolean",
    },
    key="day",
    partition_by="day",
)


def load_increment(warehouse: Warehouse, delivery: Delivery, load_id: str) -> None:
    """Stage a delivery once per ``load_id`` and append only the missing rows to the star schema."""
    warehouse.create(*ALL_TABLES)
    validated_dfs = [
        delivery.checked(table).select(*table.columns, ERROR_COLUMN)
        for table in STAGING_TABLES
    ]
    events, songs = map_concurrently(warehouse.spark, materialize, validated_dfs)
    policy = WritePolicy().resuming(warehouse, load_id)
    append_in_order(
        warehouse,
        STAGING_TABLES,
        lambda table: events if table is STAGING_EVENTS else songs,
        policy,
    )
    update_star(warehouse, filter_valid_rows(events), filter_valid_rows(songs))


def update_star(
    warehouse: Warehouse,
    new_events: DataFrame,
    new_songs: DataFrame,
    tables: Sequence[Table] = STAR_TABLES,
) -> None:
    """Update the star tables from newly staged rows, with the same result as a full rebuild."""

    def update_table(table: Table) -> None:
        if table == SONGPLAYS:
            _update_facts(warehouse, new_events, new_songs)
        else:
            append_missing(
                warehouse,
                table,
                offered_rows(table, new_events, new_songs),
                table.supplied,
            )

    map_concurrently(warehouse.spark, update_table, tables)


def _update_facts(
    warehouse: Warehouse, new_events: DataFrame, new_songs: DataFrame
) -> None:
    """Join new plays to the catalog and append missing facts. Historical plays are read only for new catalog entries."""
    catalog = warehouse.read(STAGING_SONGS).select(*_CATALOG_COLUMNS)
    play_keys = filter_plays(new_events).selectExpr(
        "artist AS artist_name", "song AS title"
    )
    facts = build_facts_with_duplicates(
        filter_plays(new_events),
        prefilter_by_keys(catalog, play_keys, play_keys.columns, play_keys.count()),
    )
    with cached(
        _new_catalog_entries(catalog, new_songs.select(*_CATALOG_COLUMNS))
    ) as new_entries:
        new_song_keys = select_catalog_columns(new_entries)
        if buckets := get_affected_partitions(PLAYS_BY_SONG, new_song_keys):
            index_staged_plays(warehouse)
            plays = _push_down_title_filter(
                warehouse.read(PLAYS_BY_SONG, buckets), new_entries
            )
            plays = prefilter_by_keys(
                plays, new_song_keys, SONG_JOIN_KEYS, new_song_keys.count()
            )
            facts = facts.union(build_facts_with_duplicates(plays, new_entries))
        append_missing(warehouse, SONGPLAYS, facts.distinct(), SONGPLAYS.supplied)


def _new_catalog_entries(catalog: DataFrame, new_songs: DataFrame) -> DataFrame:
    """Return the entries whose rows all come from ``new_songs``. The catalog must already include those rows."""
    candidates = prefilter_by_keys(
        catalog, new_songs, _CATALOG_COLUMNS, new_songs.count()
    )
    signed_counts = candidates.withColumn("rows", F.lit(1)).union(
        new_songs.withColumn("rows", F.lit(-1))
    )
    return (
        signed_counts.groupBy(*_CATALOG_COLUMNS)
        .agg(F.sum("rows").alias("earlier"))
        .filter("earlier = 0")
    )


def _push_down_title_filter(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Push down a title filter when there are few titles, so the scan skips most pages of the sorted files."""
    titles = [
        title
        for (title,) in songs.select("title").dropna().take(_MAX_PUSHDOWN_TITLES + 1)
    ]
    return (
        plays.filter(F.col("song").isin(titles))
        if len(titles) <= _MAX_PUSHDOWN_TITLES
        else plays
    )


def index_staged_plays(warehouse: Warehouse) -> None:
    """Append plays staged since the last update to ``plays_by_song``, or rebuild it if staging was rewritten."""
    warehouse.create(PLAYS_BY_SONG)
    indexed_version = warehouse.mark(PLAYS_BY_SONG, STAGING_EVENTS.name)
    staged_version = warehouse.version(STAGING_EVENTS)
    if indexed_version == staged_version:
        return
    new_events = (
        None
        if indexed_version is None
        else warehouse.appended_since(STAGING_EVENTS, indexed_version)
    )
    write, events = (
        (warehouse.replace, warehouse.read(STAGING_EVENTS))
        if new_events is None
        else (warehouse.append, new_events)
    )
    write(
        PLAYS_BY_SONG,
        filter_plays(events, *SONG_JOIN_KEYS),
        mark=(STAGING_EVENTS.name, staged_version),
    )


def append_new_facts(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_no: int | None = None,
) -> None:
    """Append the facts from ``events`` that are not yet stored. Only the affected day partitions are read.

    The facts include ``load_no`` if the table was created as ``NUMBERED_SONGPLAYS``.
    """
    facts = build_songplays(events, catalog).withColumn(
        "load_no", F.lit(load_no).cast("int")
    )
    append_missing(
        warehouse, warehouse.describe(SONGPLAYS.name), facts, SONGPLAYS.supplied
    )


def store_facts_and_waiting_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Append the facts from ``events`` and save unmatched plays for a later backfill.

    The plays are shuffled once for the catalog join, and the facts once to deduplicate and partition them by day.
    """
    with CheckpointScope() as checkpoint:
        plays = checkpoint(
            look_up_songs(filter_plays(events).select(*PLAY_COLUMNS), catalog)
        )
        dfs_by_table = {
            SONGPLAYS.name: build_songplays(
                plays.withColumn("page", F.lit(PLAY_PAGE)), arranged=True
            ),
            WAITING_PLAYS.name: find_unmatched_plays(plays),
        }
        append_in_order(
            warehouse,
            (SONGPLAYS, WAITING_PLAYS),
            lambda table: dfs_by_table[table.name],
            arranged=[SONGPLAYS],
        )


def backfill_late_songs(warehouse: Warehouse, new_songs: DataFrame) -> DataFrame:
    """Backfill facts for the waiting plays that match ``new_songs`` and return the inserted facts."""
    first_new_id = warehouse.next_id(SONGPLAYS)
    with CheckpointScope() as checkpoint:
        joined_plays = checkpoint(
            look_up_songs(warehouse.read(WAITING_PLAYS), new_songs)
        )
        append_missing(
            warehouse, SONGPLAYS, build_distinct_facts(joined_plays), SONGPLAYS.supplied
        )
        warehouse.replace(WAITING_PLAYS, find_unmatched_plays(joined_plays))
    return warehouse.read(SONGPLAYS).filter(F.col(SONGPLAYS.identity) >= first_new_id)


def daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate plays, distinct listeners and song seconds per UTC day. Duplicate events count once."""
    plays = distinct_events(filter_plays(events), "userid", "length")
    return plays.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        F.zeroifnull(F.sum("length")).cast("bigint").alias("seconds"),
    )


def store_daily_totals(warehouse: Warehouse, events: DataFrame) -> None:
    """Recompute the totals for all days and overwrite the table."""
    warehouse.replace(
        DAILY_TOTALS, daily_totals(events).withColumn("refreshed", F.lit(False))
    )


def refresh_daily_totals(
    warehouse: Warehouse, existing_events: DataFrame, new_events: DataFrame
) -> None:
    """Recompute the totals for days with new plays and overwrite only those partitions."""
    epoch_day = floor_divide("ts", DAY_MS)
    affected_days = [
        day
        for (day,) in filter_plays(new_events).select(epoch_day).distinct().collect()
    ]
    if not affected_days:
        return
    # Unlike the IN filter on the derived day, the lower bound on ts lets the scan skip old files.
    is_affected = (F.col("ts") >= min(affected_days) * DAY_MS) & epoch_day.isin(
        affected_days
    )
    updated_totals = daily_totals(
        existing_events.filter(is_affected).unionByName(new_events)
    )
    warehouse.replace_partitions(
        DAILY_TOTALS, updated_totals.withColumn("refreshed", F.lit(True))
    )
