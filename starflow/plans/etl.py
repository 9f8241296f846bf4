"""Full loads from raw JSON into the two staging tables, and from staging into the star schema.

Every write appends, so rerunning a load duplicates rows in all seven tables. Pass a ``load_id``
to make restarts idempotent, or use ``full_refresh`` to start from empty tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import parent_dir, is_blank
from starflow.operators.concurrency import map_concurrently
from starflow.operators.constraints import ERROR_COLUMN
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.relational import union_all
from starflow.plans.star import offered_rows
from starflow.sources.delivery import Delivery
from starflow.sources.records import validate_records, mapped_keys
from starflow.storage.scratch import materialize
from starflow.storage.warehouse import PendingWrite, CommitMarker, Warehouse
from starflow.tables import (
    ALL_TABLES,
    PLAYS_BY_SONG,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)


class LoadStopped(Exception):
    """Raised when a load is stopped on request. Committed writes are not rolled back."""


@dataclass(frozen=True)
class WritePolicy:
    """Write options for a single run.

    Attributes:
        strict: Fail the write and the run on any invalid record or row instead of quarantining it.
        mark: Commit marker recorded with each write.
        completed: Tables to skip because an earlier attempt already wrote them.
        stop_before: Called just before each table's commit; returning true raises ``LoadStopped``.
    """

    strict: bool = False
    mark: CommitMarker | None = None
    completed: Sequence[Table] = ()
    stop_before: Callable[[Table], bool] | None = None

    def resuming(self, warehouse: Warehouse, load_id: str) -> WritePolicy:
        """Return a copy for the load's next attempt that records commit markers and skips committed tables."""
        completed = [
            table for table in ALL_TABLES if warehouse.mark(table, load_id) is not None
        ]
        attempt = 1 + max(
            (warehouse.mark(table, load_id) for table in completed), default=0
        )
        return replace(self, mark=(load_id, attempt), completed=completed)


def append_in_order(
    warehouse: Warehouse,
    tables: Sequence[Table],
    build_df: Callable[[Table], DataFrame],
    policy: WritePolicy = WritePolicy(),
    arranged: Sequence[Table] = (),
) -> list[Table]:
    """Write independent tables concurrently, then commit them sequentially in the given order.

    Data for the ``arranged`` tables must already be partitioned and sorted for writing.
    Returns the tables that were written. Uncommitted files are deleted on failure.
    """
    pending_tables = [table for table in tables if table not in policy.completed]
    pending_writes: dict[str, PendingWrite] = {}

    def prepare_write(table: Table) -> None:
        pending_writes[table.name] = warehouse.draft(
            table, build_df(table), arranged=table in arranged
        )

    try:
        map_concurrently(warehouse.spark, prepare_write, pending_tables)
        for table in pending_tables:
            if policy.stop_before and policy.stop_before(table):
                raise LoadStopped(f"stopped before the write to {table.name}")
            warehouse.publish(
                pending_writes.pop(table.name), strict=policy.strict, mark=policy.mark
            )
    finally:
        for pending_write in pending_writes.values():
            warehouse.discard(pending_write)
    return pending_tables


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the two staging tables, their index and the five star schema tables, then recreate the seven tables empty."""
    warehouse.drop(*ALL_TABLES, PLAYS_BY_SONG)
    warehouse.create(*ALL_TABLES)


def load_staging(
    warehouse: Warehouse, delivery: Delivery, policy: WritePolicy = WritePolicy()
) -> list[Table]:
    """Append the delivery's events, then its songs, to staging."""
    return append_in_order(warehouse, STAGING_TABLES, delivery.checked, policy)


def populate_star(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    policy: WritePolicy = WritePolicy(),
) -> list[Table]:
    """Append to the fact table and then the four dimension tables, using the given staging rows."""
    return append_in_order(
        warehouse,
        STAR_TABLES,
        lambda table: offered_rows(table, events, songs),
        policy,
        arranged=[SONGPLAYS],
    )


def run_etl(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    strict: bool = False,
    load_id: str | None = None,
    stop_before: Callable[[Table], bool] | None = None,
) -> list[Table]:
    """Load a delivery into staging and populate the star schema from all staged data.

    With a ``load_id``, each commit records its attempt number, and retries skip tables already
    committed for that load. Returns the tables written by this call.
    """
    warehouse.create(*ALL_TABLES)
    policy = WritePolicy(strict, stop_before=stop_before)
    if load_id is not None:
        policy = policy.resuming(warehouse, load_id)
    written_tables = load_staging(warehouse, delivery, policy)
    return written_tables + populate_star(
        warehouse, warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS), policy
    )


def full_refresh(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    strict: bool = False,
    after_reset: Callable[[], None] | None = None,
) -> None:
    """Rebuild the warehouse from a delivery. Missing files or an invalid mapping fail before the reset."""
    map_concurrently(warehouse.spark, delivery.checked, STAGING_TABLES)
    reset_warehouse(warehouse)
    if after_reset:
        after_reset()
    run_etl(warehouse, delivery, strict=strict)


def load_clean_batches(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Stage only the batches in which every record is valid, and return a report on all batches.

    A batch is one log file or one directory of song files. A single invalid record rejects the whole
    batch, so it can be fixed and resubmitted without creating duplicates.
    """
    reports = []

    def get_accepted_records(table: Table) -> DataFrame:
        if table is STAGING_EVENTS:
            raw_df = delivery.raw_logs
            json_keys = mapped_keys(delivery.json_paths, table)
            batch_key = F.col("file_path")
        else:
            raw_df = delivery.raw_songs
            json_keys = list(table.columns)
            batch_key = parent_dir("file_path")
        accepted_df, report = _validate_batches(
            validate_records(raw_df, table, json_keys), table, batch_key
        )
        reports.append(report)
        return accepted_df

    append_in_order(
        warehouse, STAGING_TABLES, get_accepted_records, WritePolicy(strict=True)
    )
    return union_all(reports)


def _validate_batches(
    validated_df: DataFrame, table: Table, batch_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the records from fully valid batches, and a report with one row per batch."""
    is_record = ~is_blank("raw_text")
    status_cols = (
        batch_key.alias("batch"),
        is_record.alias("is_record"),
        (is_record & F.isnotnull(ERROR_COLUMN)).alias("is_bad"),
    )
    parsed_df = materialize(validated_df.select(*table.columns, *status_cols))
    rejected_batches = parsed_df.filter("is_bad").select("batch").distinct()
    accepted_df = join_broadcast_or_salted(
        parsed_df.filter("is_record"), rejected_batches, ["batch"], "left_anti"
    )
    counts = parsed_df.groupBy("batch").agg(
        F.count_if("is_record").alias("records"),
        F.count_if("is_bad").alias("bad_records"),
    )
    report = counts.selectExpr(
        f"'{table.name}' AS target",
        "*",
        "IF(bad_records = 0, 'loaded', 'refused') AS status",
        "IF(bad_records = 0, records, 0) AS stored_rows",
    )
    return accepted_df, report
