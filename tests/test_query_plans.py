"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

from starflow.analytics import jobs as analytics
from starflow.operators.constraints import filter_valid_rows
from starflow.operators.relational import ensure_parallelism
from starflow.plans import star
from starflow.sources.delivery import Delivery
from starflow.sources.staged import read_staging_tables
from tests.support import get_physical_plan, settings


def test_songplays_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(
        star.build_songplays(*read_staging_tables(spark, data_dir))
    )
    assert "EqualTo(page,NextSong)" in plan
    assert sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [4, 9]


def test_large_catalog_uses_salted_join(spark, data_dir, large_data_plans):
    plan = get_physical_plan(
        star.build_songplays(*read_staging_tables(spark, data_dir))
    )
    assert "Broadcast" not in plan and "SinglePartition" not in plan
    assert len(re.findall(r"hashpartitioning\(artist#\d+, song#\d+, _salt", plan)) == 2


def test_records_are_parsed_once_without_python_udfs(spark, data_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        plan = get_physical_plan(
            star.filter_plays(
                filter_valid_rows(Delivery.archived_in(spark, data_dir).checked_events)
            )
        )
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert ensure_parallelism(
        spark.range(0, 99, 1, 1), "id"
    ).rdd.getNumPartitions() == min(cores, 8)
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(0, 99, 1, cores), "id")
    )


def test_rank_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(analytics.top_artists_by_location(spark, data_dir)),
    )


def test_session_sort_is_partitioned_by_time_slice(spark, data_dir):
    assert re.search(
        r"hashpartitioning\(sessionid#\d+L, _slice",
        get_physical_plan(analytics.song_skip_rates(spark, data_dir)),
    )
