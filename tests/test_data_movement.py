"""Tests for the shuffle and write volume of warehouse jobs."""

from __future__ import annotations

import pytest

from starflow.operators import joins
from starflow.plans import erasure, etl, incremental, jobs
from starflow.sources.staged import read_staging_tables
from starflow.tables import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)
from tests.support import (
    row_multiset,
    event,
    make_events_df,
    count_shuffled_rows,
    song,
    make_songs_df,
    write_data_folder,
    count_written_rows,
)

NUM_PLAYS = 3000


@pytest.fixture
def folder(tmp_path) -> str:
    """Write many plays by three users at one timestamp, so that only the event log and the fact table are large."""
    events = [event(sessionid=i, userid=i % 3) for i in range(NUM_PLAYS)]
    return write_data_folder(tmp_path, staging_events=events, staging_songs=[song()])


def test_facts_are_deduplicated_and_partitioned_by_day_in_one_shuffle(
    spark, warehouse, folder
):
    warehouse.create(*STAR_TABLES)
    assert (
        count_shuffled_rows(
            spark,
            lambda: etl.populate_star(warehouse, *read_staging_tables(spark, folder)),
        )
        // NUM_PLAYS
        == 1
    )
    assert warehouse.read(SONGPLAYS).count() == NUM_PLAYS


def test_facts_shuffle_once_for_id_assignment_and_once_for_compaction(spark, folder):
    rows = []
    assert (
        count_shuffled_rows(
            spark, lambda: rows.extend(jobs.compact_table(spark, folder, 3).collect())
        )
        // NUM_PLAYS
        == 2
    )
    sessions_by_user = sorted(range(NUM_PLAYS), key=lambda session_id: session_id % 3)
    assert sorted((row.songplay_id, row.session_id) for row in rows) == list(
        enumerate(sessions_by_user)
    )
    assert len({(row.songplay_id % 3, row.file_before) for row in rows}) == 3
    assert (
        len({row.file_before for row in rows}) == 3
        and len({row.file_after for row in rows}) == 1
    )


def test_prefilter_prunes_stored_rows_when_batch_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 200)
    stored_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    batch_df = stored_df.filter("key IS NULL OR key < 1000")
    filtered_rows = row_multiset(
        joins.prefilter_by_keys(stored_df, batch_df, ["key"], 1000)
    )
    assert row_multiset(batch_df) <= filtered_rows and filtered_rows.total() < 2000


def test_new_songs_shuffle_only_matching_historical_plays(
    spark, large_data_plans, warehouse, folder
):
    events = read_staging_tables(spark, folder)[0]
    new_songs = make_songs_df(spark, [song(title=f"New {n}") for n in range(250)])
    warehouse.create(*ALL_TABLES)
    warehouse.append(
        STAGING_EVENTS, events.union(make_events_df(spark, [event(song="New 7")]))
    )
    warehouse.append(STAGING_SONGS, new_songs)
    incremental.index_staged_plays(warehouse)
    num_shuffled = count_shuffled_rows(
        spark,
        lambda: incremental.update_star(
            warehouse, events.limit(0), new_songs, [SONGPLAYS]
        ),
    )
    assert 0 < num_shuffled < NUM_PLAYS and warehouse.read(SONGPLAYS).count() == 1


def test_facts_and_unmatched_plays_share_one_join(
    spark, large_data_plans, warehouse, folder
):
    warehouse.create(SONGPLAYS, incremental.WAITING_PLAYS)
    num_shuffled = count_shuffled_rows(
        spark,
        lambda: incremental.store_facts_and_waiting_plays(
            warehouse, *read_staging_tables(spark, folder)
        ),
    )
    assert (
        num_shuffled // NUM_PLAYS == 2
        and warehouse.read(SONGPLAYS).count() == NUM_PLAYS
    )


def test_backfill_shuffles_still_unmatched_plays_once(
    spark, large_data_plans, warehouse, folder
):
    warehouse.create(SONGPLAYS, incremental.WAITING_PLAYS)
    warehouse.append(incremental.WAITING_PLAYS, read_staging_tables(spark, folder)[0])
    new_songs = make_songs_df(spark, [song(title="Other")])
    assert (
        count_shuffled_rows(
            spark, lambda: incremental.backfill_late_songs(warehouse, new_songs)
        )
        // NUM_PLAYS
        == 1
    )
    assert warehouse.read(incremental.WAITING_PLAYS).count() == NUM_PLAYS


def test_strict_and_quarantine_inserts_compute_facts_once(spark, folder):
    rows = []
    assert (
        count_shuffled_rows(
            spark, lambda: rows.extend(jobs.enforce_varchar(spark, folder).collect())
        )
        // NUM_PLAYS
        == 1
    )
    assert [row.stored_rows for row in rows if row.table_name == SONGPLAYS.name] == [
        NUM_PLAYS,
        NUM_PLAYS,
    ]


def test_strict_and_quarantine_inserts_share_one_write(spark, tmp_path):
    edge_case_events = [
        event(useragent="x" * 257),
        event(sessionid=None),
        event(userid=None),
        event(song=None),
    ] * 2
    events = [event(sessionid=i) for i in range(NUM_PLAYS)] + edge_case_events
    folder = write_data_folder(
        tmp_path, staging_events=events, staging_songs=[song()] * 2
    )
    rows = []
    # Events are written once. Facts are written twice: as an intermediate copy and to the target table.
    num_written = count_written_rows(
        spark, lambda: rows.extend(jobs.enforce_varchar(spark, folder).collect())
    )
    outcomes = {row[:2]: row[2:] for row in rows}
    assert outcomes["staging_events", "strict"] == (NUM_PLAYS + 8, 4, "refused", 0)
    assert outcomes["staging_events", "quarantine"] == (
        NUM_PLAYS + 8,
        4,
        "stored",
        NUM_PLAYS + 4,
    )
    assert outcomes["songplays", "strict"] == (NUM_PLAYS + 1, 1, "refused", 0)
    assert outcomes["songplays", "quarantine"] == (
        NUM_PLAYS + 1,
        1,
        "stored",
        NUM_PLAYS,
    )
    assert (
        outcomes["staging_songs", "strict"]
        == outcomes["staging_songs", "quarantine"]
        == (2, 0, "stored", 2)
    )
    assert num_written // NUM_PLAYS == 3


@pytest.mark.parametrize("broadcast", [True, False])
def test_erasure_shuffles_retained_rows_only_above_broadcast_limit(
    spark, large_data_plans, warehouse, folder, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(erasure, "MAX_BROADCAST_KEYS", 0)
    events, songs = read_staging_tables(spark, folder)
    warehouse.create(STAGING_EVENTS, SONGPLAYS)
    warehouse.append(STAGING_EVENTS, events)
    incremental.append_new_facts(warehouse, events, songs)
    assert (
        count_shuffled_rows(
            spark, lambda: erasure.erase_users(warehouse, spark.range(1))
        )
        < 100
    ) == broadcast
    expected_counts = {(1,): NUM_PLAYS // 3, (2,): NUM_PLAYS // 3}
    assert (
        row_multiset(warehouse.read(STAGING_EVENTS), "userid")
        == row_multiset(warehouse.read(SONGPLAYS), "user_id")
        == expected_counts
    )
