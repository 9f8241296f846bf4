"""Merge changes into warehouse tables, reading and writing only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starflow.operators.joins import join_null_safe, prefilter_by_keys
from starflow.storage.scratch import cached
from starflow.storage.warehouse import (
    CommitMarker,
    Warehouse,
    partition_name,
    get_affected_partitions,
)
from starflow.tables import Table


def append_missing(
    warehouse: Warehouse, table: Table, df: DataFrame, join_keys: Sequence[str]
) -> None:
    """Idempotently append the rows whose keys are not already in the table or its quarantine.

    Only the affected partitions are read, and only their candidate duplicates are shuffled.
    """
    if warehouse.is_empty(table):
        warehouse.append(table, df)
        return
    with cached(df):
        partition_counts = dict(df.groupBy(partition_name(table)).count().collect())
        existing_keys = (
            warehouse.read(table, partition_counts)
            .select(*join_keys)
            .union(warehouse.quarantined(table, partition_counts).select(*join_keys))
        )
        candidate_keys = prefilter_by_keys(
            existing_keys, df, join_keys, sum(partition_counts.values())
        )
        warehouse.append(
            table, join_null_safe(df, candidate_keys, join_keys, "left_anti")
        )


def merge(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    mark: CommitMarker | None = None,
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
    with cached(changes):
        if partitions := get_affected_partitions(table, changes):
            warehouse.replace(
                table,
                merge_fn(warehouse.read(table, partitions), changes),
                partitions,
                mark=mark,
            )


def apply_upserts(
    existing: DataFrame, changes: DataFrame, merge_keys: Sequence[str]
) -> DataFrame:
    """Return ``changes`` plus the existing rows that have no matching key in ``changes``."""
    return join_null_safe(
        existing, changes.select(*merge_keys), merge_keys, "left_anti"
    ).unionByName(changes)


def upsert(
    warehouse: Warehouse, table: Table, changes: DataFrame, merge_keys: Sequence[str]
) -> None:
    """Atomically update the rows that match on ``merge_keys`` and insert the rest."""
    merge(
        warehouse,
        table,
        changes,
        lambda existing, updates: apply_upserts(existing, updates, merge_keys),
    )
