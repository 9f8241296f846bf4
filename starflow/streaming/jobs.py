"""Jobs that replay a data folder through the streaming queries and return the final tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starflow.sources.delivery import Delivery
from starflow.sources.staged import read_staging_tables, read_staged_events
from starflow.storage.warehouse import Warehouse
from starflow.streaming import live, loads
from starflow.streaming.replay import replay
from starflow.tables import SONGPLAYS, Table


def stream_load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into staging and return the ledger of per-file load statistics."""
    warehouse = Warehouse.temporary(spark)
    delivery = Delivery.archived_in(spark, data_dir)
    replay(
        partial(loads.load_logs, warehouse, delivery.json_paths), [delivery.raw_logs]
    )
    return loads.read_ledger(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from an event stream, deduplicating across micro-batches."""
    warehouse = Warehouse.temporary(spark)
    events, songs = read_staging_tables(spark, data_dir)
    replay(partial(loads.load_facts, warehouse, songs), [events])
    return warehouse.read(SONGPLAYS)


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from raw log and song streams, handling late-arriving songs."""
    warehouse = Warehouse.temporary(spark)
    delivery = Delivery.archived_in(spark, data_dir)
    start_query = partial(
        loads.load_star, warehouse, delivery.json_paths, tables=[SONGPLAYS]
    )
    replay(start_query, [delivery.raw_logs, delivery.raw_songs])
    return warehouse.read(SONGPLAYS)


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    table: Table,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    replay(partial(start_query, warehouse), [read_staged_events(spark, data_dir)])
    return warehouse.read(table)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each user from out-of-order events."""
    return _run_stream_to_table(spark, data_dir, live.current_users, live.LIVE_USERS)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per subscription level, deduplicating redelivered events."""
    return _run_stream_to_table(spark, data_dir, live.hourly_plays, live.HOURLY_PLAYS)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten songs per 24-hour window, sliding every 6 hours."""
    return _run_stream_to_table(
        spark, data_dir, live.trending_songs, live.TRENDING_SONGS
    )


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays by inactivity gap, ignoring the app's session IDs."""
    return _run_stream_to_table(
        spark, data_dir, live.listening_spells, live.LISTENING_SPELLS
    )
