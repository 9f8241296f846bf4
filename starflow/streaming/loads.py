"""Streaming ETL: load raw files into staging tables, and staged rows into the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starflow.functions.text import is_blank
from starflow.operators.constraints import ERROR_COLUMN, filter_valid_rows
from starflow.plans.etl import WritePolicy, append_in_order
from starflow.plans.incremental import append_new_facts, update_star
from starflow.sources.records import (
    validate_records,
    load_json_auto,
    mapped_keys,
    skip_blank,
)
from starflow.storage.scratch import cached
from starflow.storage.warehouse import CommitMarker, Warehouse
from starflow.streaming.runner import Runner
from starflow.tables import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)

_LINE_COUNT_COLUMNS = ("lines", "blank_lines", "loaded", "quarantined")

LOG_LEDGER = Table(
    "log_ledger",
    {
        "file_path": "string",
        **dict.fromkeys((*_LINE_COUNT_COLUMNS, "first_ts", "last_ts"), "bigint"),
    },
)
"""Load statistics per log file and micro-batch. ``read_ledger`` aggregates them per file."""


def _append_idempotently(
    warehouse: Warehouse, mark: CommitMarker, *writes: tuple[Table, DataFrame]
) -> None:
    """Append a micro-batch to each table, skipping tables where an earlier attempt already committed it."""
    tables = [table for table, _ in writes]
    dfs_by_table = {table.name: df for table, df in writes}
    policy = WritePolicy(
        mark=mark,
        completed=[table for table in tables if warehouse.has_mark(table, mark)],
    )
    append_in_order(warehouse, tables, lambda table: dfs_by_table[table.name], policy)


def load_logs(
    warehouse: Warehouse, json_paths: Sequence[str], lines: DataFrame, runner: Runner
) -> StreamingQuery:
    """Stage incoming log lines, quarantine invalid ones, and record the line counts in the ledger."""
    json_keys = mapped_keys(json_paths, STAGING_EVENTS)
    warehouse.create(STAGING_EVENTS, LOG_LEDGER)

    def write_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        validated_df = validate_records(batch_df, STAGING_EVENTS, json_keys)
        with cached(
            validated_df.withColumn("blank", is_blank("raw_text")).drop("raw_text")
        ) as df:
            writes = (STAGING_EVENTS, df.filter("NOT blank")), (
                LOG_LEDGER,
                _ledger_entries(df),
            )
            _append_idempotently(warehouse, mark, *writes)

    return runner.start(lines, write_batch)


def _ledger_entries(df: DataFrame) -> DataFrame:
    loaded_ts = F.when(F.isnull(ERROR_COLUMN), F.col("ts"))
    return df.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count(loaded_ts).alias("loaded"),
        F.count_if(F.isnotnull(ERROR_COLUMN) & ~F.col("blank")).alias("quarantined"),
        F.min(loaded_ts).alias("first_ts"),
        F.max(loaded_ts).alias("last_ts"),
    )


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each log file's line counts by load outcome and the time range of its loaded events."""
    totals = (F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS)
    return (
        warehouse.read(LOG_LEDGER)
        .groupBy("file_path")
        .agg(
            *totals,
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def load_facts(
    warehouse: Warehouse, catalog: DataFrame, events: DataFrame, runner: Runner
) -> StreamingQuery:
    """Join incoming events to a static song catalog and append them, deduplicating against the fact table."""
    warehouse.create(SONGPLAYS)
    return runner.start(
        events, lambda batch_df, _: append_new_facts(warehouse, batch_df, catalog)
    )


def load_star(
    warehouse: Warehouse,
    json_paths: Sequence[str],
    lines: DataFrame,
    song_files: DataFrame,
    runner: Runner,
    tables: Sequence[Table] = STAR_TABLES,
) -> StreamingQuery:
    """Load the star schema from raw logs and song files. A play and its song may arrive in either order.

    Plays are buffered in a table, bucketed by name, to match late-arriving songs. A stream-stream join
    would cause skew by keeping all plays of a popular song in one task's state.
    """
    json_keys = mapped_keys(json_paths, STAGING_EVENTS)
    warehouse.create(*STAGING_TABLES, *tables)

    def write_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        events = validate_records(
            skip_blank(batch_df.filter("is_log")), STAGING_EVENTS, json_keys
        ).drop("raw_text")
        songs = load_json_auto(batch_df.filter("NOT is_log"), STAGING_SONGS).drop(
            "raw_text"
        )
        with cached(events), cached(songs):
            _append_idempotently(
                warehouse, mark, (STAGING_EVENTS, events), (STAGING_SONGS, songs)
            )
            update_star(
                warehouse, filter_valid_rows(events), filter_valid_rows(songs), tables
            )

    record_columns = ("file_path", "line_no", "raw_text")
    combined_stream = lines.selectExpr(*record_columns, "true AS is_log").union(
        song_files.selectExpr(*record_columns, "false")
    )
    return runner.start(combined_stream, write_batch)
