"""Tests for SQL views, compaction and erasure, verified against the files on disk."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starflow.plans import etl
from starflow.plans.erasure import erase_closed_accounts
from starflow.plans.star import build_valid_rows, build_songplays
from starflow.storage.warehouse import Warehouse
from starflow.tables import ALL_TABLES, SONGPLAYS, Table
from tests.support import (
    row_multiset,
    event,
    make_events_df,
    epoch_millis,
    get_physical_plan,
    song,
    make_songs_df,
    corrupt_data_files,
)

SAMPLE_TABLE = Table(
    "noise", {"n": "bigint", "text": "string"}, required=("text",), partition_by="n % 3"
)


def build_songplays_for_dates(spark, *dates: str):
    return build_songplays(
        make_events_df(spark, [event(ts=epoch_millis(date)) for date in dates]),
        make_songs_df(spark, [song()]),
    )


def test_sql_views_reflect_changes_from_other_warehouse_instances(spark, warehouse):
    def count_songplays() -> int:
        return spark.sql("SELECT count(*) FROM songplays").first()[0]

    warehouse.register_views()
    other_warehouse = Warehouse(spark, warehouse.location)
    etl.reset_warehouse(other_warehouse)
    assert (
        dict(spark.table("songplays").dtypes) == SONGPLAYS.columns
        and count_songplays() == 0
    )
    for expected in (1, 2):
        other_warehouse.append(
            SONGPLAYS, build_songplays_for_dates(spark, "2021-01-04")
        )
        assert count_songplays() == expected
    etl.reset_warehouse(other_warehouse)
    assert count_songplays() == spark.table("songplays_by_play_date").count() == 0
    other_warehouse.drop(*ALL_TABLES)
    assert not spark.catalog.tableExists("songplays")


def test_date_filter_prunes_to_single_partition(spark, warehouse):
    warehouse.create(SONGPLAYS)
    warehouse.register_views()
    warehouse.append(
        SONGPLAYS,
        build_songplays_for_dates(
            spark, "2021-01-04 23:59:59", "2021-01-05", "2021-01-06"
        ),
    )
    warehouse.append(
        SONGPLAYS, build_songplays_for_dates(spark, "2021-01-05 23:59:59", "2021-02-01")
    )
    assert corrupt_data_files(warehouse, sparing="play_date=2021-01-05") == 3
    single_day_df = spark.sql(
        "SELECT hour(start_time) FROM songplays_by_play_date WHERE play_date = '2021-01-05'"
    )
    assert re.search(
        r"PartitionFilters: \[.*play_date#\d+ = 2021-01-05",
        get_physical_plan(single_day_df),
    )
    assert row_multiset(single_day_df) == Counter([(0,), (23,)])
