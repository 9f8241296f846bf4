"""Erase users who closed their accounts from every warehouse table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.operators.concurrency import map_concurrently
from starflow.operators.constraints import ERROR_COLUMN
from starflow.operators.joins import MAX_BROADCAST_KEYS, join_broadcast_or_salted
from starflow.plans.star import build_time
from starflow.storage.scratch import CheckpointScope
from starflow.storage.upkeep import delete_rows
from starflow.storage.warehouse import Warehouse
from starflow.tables import STAGING_EVENTS, TIME, Table

CLOSING_PAGE = "CloseAccount"

_USER_COLUMNS = ("userid", "user_id")
_USER_IN_RAW_TEXT = r'(?i)"userId"\s*:\s*"?\s*(-?\d+)'


def erase_closed_accounts(warehouse: Warehouse) -> None:
    """Erase every user with a staged ``CloseAccount`` event, including rows from before and after the event."""
    closure_events = warehouse.read(STAGING_EVENTS).filter(
        F.col("page") == CLOSING_PAGE
    )
    erase_users(warehouse, closure_events.select("userid"))


def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> None:
    """Delete the given users' stored and quarantined rows, and time dimension rows used only by their plays.

    All other rows keep their values and ids. Each table is updated atomically, and event staging is
    updated last, so a failed run can be retried. Files from earlier runs are no longer referenced but stay
    on disk: erasure is complete only once the warehouse's ``retired_folders`` are deleted.
    """
    with CheckpointScope() as checkpoint:
        ids_to_erase = checkpoint(user_ids.toDF("userid").dropna().distinct())
        can_broadcast = ids_to_erase.count() <= MAX_BROADCAST_KEYS
        flag_events = _make_deletion_flagger(
            F.col("userid"), ids_to_erase, if_listed=True, broadcast=can_broadcast
        )
        retained_events = flag_events(warehouse.read(STAGING_EVENTS)).filter(
            "NOT doomed"
        )

        def erase_from_table(table: Table) -> None:
            if table.name == TIME.name:
                retained_time_keys = checkpoint(
                    build_time(retained_events).select(TIME.key)
                )
                delete_rows(
                    warehouse,
                    table,
                    _make_deletion_flagger(
                        F.col(TIME.key), retained_time_keys, if_listed=False
                    ),
                )
            for column in table.columns.keys() & _USER_COLUMNS:
                flag_rows = _make_deletion_flagger(
                    _extract_user_id(column),
                    ids_to_erase,
                    if_listed=True,
                    broadcast=can_broadcast,
                )
                delete_rows(warehouse, table, flag_rows, in_place=can_broadcast)

        map_concurrently(
            warehouse.spark,
            erase_from_table,
            [table for table in warehouse.tables() if table != STAGING_EVENTS],
        )
        erase_from_table(STAGING_EVENTS)


def _extract_user_id(column: str) -> Column:
    """Return the user id from ``column``, falling back to the raw text for malformed records."""
    return F.coalesce(
        column,
        F.regexp_extract(F.col(ERROR_COLUMN).raw_text, _USER_IN_RAW_TEXT, 1).try_cast(
            "bigint"
        ),
    )


def _make_deletion_flagger(
    join_key: Column, keys_df: DataFrame, if_listed: bool, broadcast: bool = False
) -> Callable[[DataFrame], DataFrame]:
    lookup_df = keys_df.toDF("_value").withColumn("_listed", F.lit(True))

    def flag_rows(df: DataFrame) -> DataFrame:
        df = df.withColumn("_value", join_key)
        join_cols = ["_value"]
        joined_df = (
            df.join(F.broadcast(lookup_df), join_cols, "left")
            if broadcast
            else join_broadcast_or_salted(df, lookup_df, join_cols, "left")
        )
        return joined_df.withColumn("doomed", F.isnotnull("_listed") == if_listed)

    return flag_rows
