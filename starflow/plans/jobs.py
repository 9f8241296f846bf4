"""Jobs that build and maintain a warehouse from a data directory.

Each job uses its own temporary warehouse and returns the resulting contents.
"""

from __future__ import annotations

import contextlib
import dataclasses
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.time import from_epoch_millis
from starflow.operators import ordering
from starflow.operators.concurrency import map_concurrently, run_concurrently
from starflow.operators.constraints import (
    ERROR_COLUMN,
    ConstraintError,
    filter_valid_rows,
)
from starflow.operators.joins import build_id_lookup
from starflow.operators.relational import preview, create_summary_df, union_all
from starflow.plans import (
    dimensions,
    erasure,
    etl,
    incremental,
    inspection,
    sampling,
    star,
)
from starflow.sources.delivery import Delivery
from starflow.sources.records import load_json_auto, load_json_paths
from starflow.sources.staged import (
    read_staging_tables,
    read_staged_events,
    read_staged_songs,
)
from starflow.storage import upkeep
from starflow.storage.scratch import materialize
from starflow.storage.warehouse import PendingWrite, Warehouse, store_and_read
from starflow.tables import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the song plays from the event log and add ``start_time``, truncated to the second."""
    return star.filter_plays(read_staged_events(spark, data_dir)).withColumn(
        "start_time", from_epoch_millis("ts")
    )


def match_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to every matching song, to trace a fact back to its source events."""
    events, songs = read_staging_tables(spark, data_dir)
    return star.match_songs(star.filter_plays(events).select(*star.PLAY_COLUMNS), songs)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table from plays joined to the catalog on artist name and title."""
    return store_and_read(
        SONGPLAYS,
        star.build_songplays(*read_staging_tables(spark, data_dir), arranged=True),
        arranged=True,
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension from the user attributes on plays."""
    return store_and_read(USERS, star.build_users(read_staged_events(spark, data_dir)))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension from the staged catalog."""
    return store_and_read(SONGS, star.build_songs(read_staged_songs(spark, data_dir)))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension from the artist attributes on staged songs."""
    return store_and_read(
        ARTISTS, star.build_artists(read_staged_songs(spark, data_dir))
    )


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, with one row for each second in which a play started."""
    return store_and_read(TIME, star.build_time(read_staged_events(spark, data_dir)))


def build_time_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy time dimension, including its two bugs, to validate a migration."""
    return star.build_legacy_time(read_staged_events(spark, data_dir))


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the facts, sorted by their columns so a rebuild gives the same ids."""
    facts = star.build_valid_rows(SONGPLAYS, *read_staging_tables(spark, data_dir))
    return ordering.assign_identity(
        facts, SONGPLAYS.identity, SONGPLAYS.supplied, arranged=True
    )


def preview_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest stored facts to spot-check a load."""
    return preview(
        build_songplays(spark, data_dir),
        order=[F.desc("start_time"), *SONGPLAYS.supplied[1:]],
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions, producing one denormalized table for analysts."""
    staging_dfs = read_staging_tables(spark, data_dir)
    facts = star.play_facts(*staging_dfs).drop("location")
    dimension_dfs = [
        star.build_valid_rows(table, *staging_dfs) for table in (USERS, SONGS, ARTISTS)
    ]
    return star.join_star(
        *map_concurrently(spark, materialize, [facts, *dimension_dfs])
    )


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the five star tables from staging and report their sizes."""
    warehouse = Warehouse.temporary(spark, *STAR_TABLES)
    etl.populate_star(warehouse, *read_staging_tables(spark, data_dir))
    return inspection.table_sizes(warehouse, STAR_TABLES)


_INSERT_RESULT_SCHEMA = (
    "offered_rows bigint, violating_rows bigint, status string, stored_rows bigint"
)


def _try_insert(
    warehouse: Warehouse, table: Table, source: DataFrame | PendingWrite, strict: bool
) -> tuple[int, int, str, int]:
    """Try to insert into an empty table and return an ``_INSERT_RESULT_SCHEMA`` row. Facts must be pre-sorted."""
    try:
        if isinstance(source, PendingWrite):
            warehouse.publish(source, strict=strict)
        else:
            warehouse.append(table, source, strict=strict, arranged=table is SONGPLAYS)
    except ConstraintError as error:
        return (
            error.offered_rows,
            error.violating_rows,
            "refused",
            warehouse.read(table).count(),
        )
    stored_count = warehouse.read(table).count()
    quarantined_count = warehouse.quarantined(table).count()
    return stored_count + quarantined_count, quarantined_count, "stored", stored_count


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try a strict insert into each star table and report which ones fail a NOT NULL constraint."""
    events, songs = read_staging_tables(spark, data_dir)

    def try_strict_insert(table: Table) -> tuple:
        warehouse = Warehouse.temporary(spark, table)
        return table.name, *_try_insert(
            warehouse, table, star.offered_rows(table, events, songs), strict=True
        )

    return create_summary_df(
        spark,
        map_concurrently(spark, try_strict_insert, STAR_TABLES),
        f"table_name string, {_INSERT_RESULT_SCHEMA}",
    )


def enforce_varchar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strict and lenient insert results for every table, with input that includes rows over the length limit."""
    delivery, (events, songs) = Delivery.archived_in(
        spark, data_dir
    ), read_staging_tables(spark, data_dir)
    unbounded_events_table, unbounded_songs_table = (
        dataclasses.replace(table, max_text_bytes=None) for table in STAGING_TABLES
    )

    def union_valid_rows(base_df: DataFrame, validated_df: DataFrame) -> DataFrame:
        return base_df.union(
            materialize(filter_valid_rows(validated_df).select(*base_df.columns))
        )

    events = union_valid_rows(
        events,
        load_json_paths(delivery.raw_logs, unbounded_events_table, delivery.json_paths),
    )
    songs = union_valid_rows(
        songs, load_json_auto(delivery.raw_songs, unbounded_songs_table)
    )
    input_dfs = {STAGING_EVENTS.name: events, STAGING_SONGS.name: songs}
    input_dfs |= {
        table.name: star.build_valid_rows(table, events, songs) for table in STAR_TABLES
    }
    # Assigning fact ids takes two passes, so materialize to avoid repeating the sort in each.
    input_dfs[SONGPLAYS.name] = materialize(input_dfs[SONGPLAYS.name])

    def try_both_modes(table: Table) -> list[tuple]:
        """Insert in both modes. They differ only in how they publish, so rows are validated and written once."""
        warehouse = Warehouse.temporary(spark, table)
        lenient_result = _try_insert(
            warehouse, table, input_dfs[table.name], strict=False
        )
        strict_result = _try_insert(
            warehouse, table, warehouse.withdraw(table), strict=True
        )
        return [
            (table.name, "strict", *strict_result),
            (table.name, "quarantine", *lenient_result),
        ]

    results = [
        result
        for table_results in map_concurrently(spark, try_both_modes, ALL_TABLES)
        for result in table_results
    ]
    return create_summary_df(
        spark, results, f"table_name string, mode string, {_INSERT_RESULT_SCHEMA}"
    )


def cluster_by_sortkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions that have a sort key and report each key's file and position."""
    tables = [table for table in STAR_TABLES if table.sort_key]
    warehouse = Warehouse.temporary(spark, *tables)
    events, songs = read_staging_tables(spark, data_dir)
    etl.append_in_order(
        warehouse, tables, lambda table: star.offered_rows(table, events, songs)
    )
    return union_all(inspection.file_layout(warehouse, table) for table in tables)


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark, *STAGING_TABLES)
    events, songs = read_staging_tables(spark, data_dir)
    etl.append_in_order(
        warehouse,
        STAGING_TABLES,
        lambda table: events if table is STAGING_EVENTS else songs,
    )
    return warehouse


def _create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_staged_warehouse(spark, data_dir)
    warehouse.create(*STAR_TABLES)
    etl.populate_star(
        warehouse, warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    )
    return warehouse


def _lookup_by_table_name(counts: dict[str, int]) -> Column:
    """Look up each row's ``table_name`` in a map of precomputed counts."""
    return F.expr(
        "map("
        + ", ".join(f"'{name}', {value}L" for name, value in counts.items())
        + ")[table_name]"
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse with populated staging tables and describe its seven empty tables."""
    warehouse = Warehouse(spark, _create_staged_warehouse(spark, data_dir).location)
    etl.reset_warehouse(warehouse)
    return inspection.describe_columns(warehouse)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log files and song folders that have no invalid records, and report on every batch."""
    return etl.load_clean_batches(
        Warehouse.temporary(spark, *STAGING_TABLES),
        Delivery.archived_in(spark, data_dir),
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON into staging and the star schema, and return each fact with its dimension rows."""
    warehouse = Warehouse.temporary(spark)
    etl.run_etl(warehouse, Delivery.archived_in(spark, data_dir))
    return inspection.facts_with_dimension_rows(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a populated warehouse from the delivery, counting rows before reset, after reset and after reload."""
    warehouse = Warehouse(spark, _create_populated_warehouse(spark, data_dir).location)
    counts_before = inspection.row_counts(warehouse, ALL_TABLES)
    counts_after_reset = {}
    etl.full_refresh(
        warehouse,
        Delivery.archived_in(spark, data_dir),
        after_reset=lambda: counts_after_reset.update(
            inspection.row_counts(warehouse, ALL_TABLES)
        ),
    )
    return inspection.table_sizes(warehouse, ALL_TABLES).select(
        "table_name",
        _lookup_by_table_name(counts_before).alias("rows_before"),
        _lookup_by_table_name(counts_after_reset).alias("rows_after_reset"),
        F.col("row_count").alias("rows_after"),
        "distinct_keys",
    )


def rerun_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load twice without a reset: every row count doubles, and fact ids stay unique."""
    warehouse = Warehouse.temporary(spark)
    delivery = Delivery.archived_in(spark, data_dir)
    etl.run_etl(warehouse, delivery)
    first_run_counts = inspection.row_counts(warehouse, ALL_TABLES)
    etl.run_etl(warehouse, delivery)
    return inspection.table_sizes(warehouse, ALL_TABLES).select(
        "table_name",
        _lookup_by_table_name(first_run_counts).alias("rows_first"),
        F.col("row_count").alias("rows_second"),
        "distinct_keys",
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load at its fourth write, resume it, then rerun it."""
    warehouse, delivery, load_id = (
        Warehouse.temporary(spark),
        Delivery.archived_in(spark, data_dir),
        "rehearsal",
    )
    with contextlib.suppress(etl.LoadStopped):
        etl.run_etl(
            warehouse,
            delivery,
            load_id=load_id,
            stop_before=lambda table: table is USERS,
        )
    counts_at_stop = inspection.row_counts(warehouse, ALL_TABLES)
    for _ in range(2):
        warehouse = Warehouse(spark, warehouse.location)
        etl.run_etl(warehouse, delivery, load_id=load_id)
    final_counts = inspection.row_counts(warehouse, ALL_TABLES)
    rows = [
        (
            table.name,
            step_no,
            warehouse.mark(table, load_id),
            counts_at_stop[table.name],
            final_counts[table.name],
        )
        for step_no, table in enumerate(ALL_TABLES, start=1)
    ]
    schema = "table_name string, step_no int, written_by_run int, rows_at_stop bigint, rows_final bigint"
    return create_summary_df(spark, rows, schema)


def load_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the delivery into a populated warehouse, matching a full rebuild, and count the added rows."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    rows_before = _lookup_by_table_name(inspection.row_counts(warehouse, ALL_TABLES))
    incremental.load_increment(
        warehouse, Delivery.archived_in(spark, data_dir), "delivery"
    )
    return inspection.table_sizes(warehouse, ALL_TABLES).select(
        "table_name",
        rows_before.alias("rows_before"),
        (F.col("row_count") - rows_before).alias("rows_added"),
    )


def query_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load twice and reset again, counting rows through the seven tables' SQL views after each step."""
    warehouse = Warehouse.temporary(spark)
    delivery = Delivery.archived_in(spark, data_dir)
    warehouse.register_views()
    reset = partial(etl.reset_warehouse, warehouse)
    load = partial(etl.run_etl, warehouse, delivery)
    results = []
    for phase, step in (
        ("created", reset),
        ("loaded", load),
        ("appended", load),
        ("cleared", reset),
    ):
        step()
        results += [
            (phase, *row)
            for row in inspection.sizes_by_sql(spark, ALL_TABLES).collect()
        ]
    return create_summary_df(
        spark,
        results,
        "moment string, table_name string, row_count bigint, distinct_keys bigint",
    )


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staging once the star schema is populated, and report each table's disk usage before and after."""
    warehouse = Warehouse(spark, _create_populated_warehouse(spark, data_dir).location)
    tables_to_drop = (STAGING_EVENTS.name, STAGING_SONGS.name, "no_such_table")
    table_names = [*tables_to_drop, *(table.name for table in STAR_TABLES)]

    def measure_disk_usage() -> list[tuple[int, int]]:
        return map_concurrently(
            spark,
            lambda name: inspection.disk_usage(spark, f"{warehouse.location}/{name}"),
            table_names,
        )

    counts_before = inspection.row_counts(warehouse, ALL_TABLES)
    usage_before = measure_disk_usage()
    warehouse.drop(*tables_to_drop)
    status = {
        name: "kept" if warehouse.exists(name) else "dropped" for name in counts_before
    }
    rows = [
        (
            name,
            status.get(name, "absent"),
            counts_before.get(name, 0),
            rows_on_disk,
            bytes_before,
            bytes_after,
        )
        for name, (_, bytes_before), (rows_on_disk, bytes_after) in zip(
            table_names, usage_before, measure_disk_usage()
        )
    ]
    metrics_schema = "rows_before bigint, rows_on_disk bigint, bytes_before bigint, bytes_after bigint"
    return create_summary_df(
        spark, rows, f"table_name string, status string, {metrics_schema}"
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users with closed accounts from staging and the star schema, counting rows before and after."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    rows_before = _lookup_by_table_name(inspection.row_counts(warehouse, ALL_TABLES))
    erasure.erase_closed_accounts(warehouse)
    return inspection.table_sizes(warehouse, ALL_TABLES).select(
        "table_name",
        rows_before.alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        "distinct_keys",
    )


def compact_table(
    spark: SparkSession, data_dir: str, num_appends: int = 12
) -> DataFrame:
    """Write the facts with their ids in many appends, compact the files, and report each fact's file before and after."""
    warehouse = Warehouse.temporary(spark, SONGPLAYS)
    facts = materialize(assign_identity(spark, data_dir))
    for remainder in range(num_appends):
        warehouse.append(
            SONGPLAYS,
            facts.filter(F.col(SONGPLAYS.identity) % num_appends == remainder),
            arranged=True,
        )

    def read_facts_with_files() -> DataFrame:
        return upkeep.with_files(warehouse, SONGPLAYS).filter(F.isnull(ERROR_COLUMN))

    add_file_before = build_id_lookup(
        read_facts_with_files().selectExpr(
            SONGPLAYS.identity, "file.path AS file_before"
        ),
        step=num_appends,
    )
    upkeep.compact(warehouse, SONGPLAYS)
    file_columns = (
        "file.partition AS partition_name",
        "file_before",
        "file.path AS file_after",
        "file.bytes AS file_bytes",
    )
    return add_file_before(read_facts_with_files()).selectExpr(
        *SONGPLAYS.columns, *file_columns
    )


def _stage_during_initial_load(
    warehouse: Warehouse,
    data_dir: str,
    tables: Sequence[Table],
    initial_load: Callable[[], None],
) -> None:
    """Stage the delivery in ``tables`` concurrently with the initial load of another table."""
    delivery = Delivery.archived_in(warehouse.spark, data_dir)
    warehouse.create(*tables)
    run_concurrently(
        warehouse.spark,
        initial_load,
        lambda: etl.append_in_order(warehouse, tables, delivery.checked),
    )


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery's facts to a populated fact table, skipping those that already exist."""
    warehouse = Warehouse.temporary(spark, incremental.NUMBERED_SONGPLAYS)
    events, songs = read_staging_tables(spark, data_dir)
    _stage_during_initial_load(
        warehouse,
        data_dir,
        STAGING_TABLES,
        lambda: incremental.append_new_facts(warehouse, events, songs, 1),
    )
    catalog = songs.unionByName(warehouse.read(STAGING_SONGS))
    incremental.append_new_facts(
        warehouse, warehouse.read(STAGING_EVENTS), catalog, load_no=2
    )
    return warehouse.read(incremental.NUMBERED_SONGPLAYS)


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill facts for historical plays that match late-arriving songs in the delivery."""
    warehouse = Warehouse.temporary(spark, SONGPLAYS, incremental.WAITING_PLAYS)
    initial_load = partial(
        incremental.store_facts_and_waiting_plays,
        warehouse,
        *read_staging_tables(spark, data_dir),
    )
    _stage_during_initial_load(warehouse, data_dir, [STAGING_SONGS], initial_load)
    return incremental.backfill_late_songs(warehouse, warehouse.read(STAGING_SONGS))


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily play totals, then recompute only the days affected by the delivery."""
    warehouse = Warehouse.temporary(spark, incremental.DAILY_TOTALS)
    events = read_staged_events(spark, data_dir)
    _stage_during_initial_load(
        warehouse,
        data_dir,
        [STAGING_EVENTS],
        lambda: incremental.store_daily_totals(warehouse, events),
    )
    incremental.refresh_daily_totals(warehouse, events, warehouse.read(STAGING_EVENTS))
    return warehouse.read(incremental.DAILY_TOTALS)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the delivered logs, keeping one row per user from their latest play."""
    warehouse = Warehouse.temporary(spark, dimensions.CURRENT_USERS)
    events = read_staged_events(spark, data_dir)
    _stage_during_initial_load(
        warehouse,
        data_dir,
        [STAGING_EVENTS],
        lambda: dimensions.upsert_users(warehouse, events),
    )
    dimensions.upsert_users(warehouse, warehouse.read(STAGING_EVENTS))
    return warehouse.read(dimensions.CURRENT_USERS)


def merge_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert songs from the delivered song files, keeping one row per song from its latest file."""
    warehouse = Warehouse.temporary(spark, dimensions.CURRENT_SONGS)
    songs = read_staged_songs(spark, data_dir)
    _stage_during_initial_load(
        warehouse,
        data_dir,
        [dimensions.SONG_VERSIONS],
        lambda: dimensions.merge_staged_songs(warehouse, songs),
    )
    dimensions.merge_song_files(warehouse, warehouse.read(dimensions.SONG_VERSIONS))
    return warehouse.read(dimensions.CURRENT_SONGS)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of each user's subscription level with validity periods (SCD Type 2)."""
    return dimensions.user_level_history(read_staged_events(spark, data_dir))


def consolidate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate artists to one row per id, to avoid fan-out when joining them to the facts."""
    return dimensions.consolidate_artists(read_staged_songs(spark, data_dir))


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a deterministic 10% sample of users, with their events and songs, to a small warehouse."""
    return sampling.sample_listeners(
        Warehouse.temporary(spark, *STAGING_TABLES),
        *read_staging_tables(spark, data_dir),
    )
