"""Audit jobs over the staging tables and the delivery in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.operators.constraints import audit_primary_key, filter_valid_rows
from starflow.operators.relational import union_all
from starflow.plans import star
from starflow.quality import audits, catalog, deliveries
from starflow.sources.delivery import Delivery
from starflow.sources.staged import (
    read_staging_tables,
    read_staged_events,
    read_staged_songs,
)
from starflow.storage.warehouse import store_and_read
from starflow.tables import ARTISTS, DIMENSIONS, SONGS, STAGING_TABLES, USERS


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw record that a load would reject to an error table, so it can be fixed upstream."""
    return store_and_read(
        deliveries.LOAD_ERRORS,
        deliveries.rejected_records(Delivery.archived_in(spark, data_dir)),
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: new or misspelled JSON keys that a load silently ignores."""
    return deliveries.json_key_drift(Delivery.archived_in(spark, data_dir))


def late_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag of late-arriving events, to size the lookback window for reloads."""
    incoming_events = filter_valid_rows(
        Delivery.archived_in(spark, data_dir).checked_events
    )
    return deliveries.late_log_records(
        incoming_events, read_staged_events(spark, data_dir)
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables."""
    return union_all(
        map(
            audits.profile_columns, read_staging_tables(spark, data_dir), STAGING_TABLES
        )
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary key values in the staging and dimension tables."""
    staging = read_staging_tables(spark, data_dir)
    dimension_audits = (
        audit_primary_key(star.build_valid_rows(table, *staging), table)
        for table in (USERS, SONGS, ARTISTS)
    )
    return union_all(
        [*map(audit_primary_key, staging, STAGING_TABLES), *dimension_audits]
    )


def audit_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with missing, duplicate or unnumbered records, or with more than one user."""
    return audits.audit_session_items(read_staged_events(spark, data_dir))


def audit_star_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's foreign keys against each dimension."""
    staging = read_staging_tables(spark, data_dir)
    dimensions = [
        (table, star.build_valid_rows(table, *staging)) for table in DIMENSIONS
    ]
    return audits.audit_star_references(star.play_facts(*staging), dimensions)


def reconcile_plays_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between staged events and the fact table."""
    return audits.reconcile_plays_to_facts(*read_staging_tables(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs with no catalog match, which the fact table excludes."""
    return catalog.unmatched_plays(*read_staging_tables(spark, data_dir))


def ambiguous_song_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist and title pairs that cause one play to fan out to multiple fact rows."""
    return catalog.ambiguous_song_names(*read_staging_tables(spark, data_dir))


def match_songs_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover plays that fail exact matching because of case, whitespace or Unicode form."""
    return catalog.match_songs_normalized(*read_staging_tables(spark, data_dir))


def suggest_title_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog title within an edit distance of two for each unmatched title."""
    return catalog.suggest_title_fixes(*read_staging_tables(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs that name-based matching cannot distinguish."""
    return catalog.artist_identity_groups(read_staged_songs(spark, data_dir))
