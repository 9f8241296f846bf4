"""Tests that incremental updates are idempotent and modify only the affected data."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from starflow.plans import dimensions, incremental
from starflow.plans.sampling import sample_listeners
from starflow.storage.warehouse import get_affected_partitions
from starflow.tables import (
    PLAYS_BY_SONG,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
)
from tests.support import (
    row_multiset,
    data_files,
    event,
    make_events_df,
    epoch_millis,
    song,
    make_songs_df,
    corrupt_data_files,
)


def test_only_new_facts_are_appended(spark, warehouse):
    warehouse.create(SONGPLAYS)
    catalog = make_songs_df(spark, [song()])
    incremental.append_new_facts(warehouse, make_events_df(spark, [event()]), catalog)
    before = row_multiset(warehouse.read(SONGPLAYS))
    batch = [
        event(ts=event()["ts"] + 999),
        event(location=""),
        event(ts=epoch_millis("2020-06-01")),
    ]
    for _ in range(2):
        incremental.append_new_facts(warehouse, make_events_df(spark, batch), catalog)
        assert before <= row_multiset(warehouse.read(SONGPLAYS))
        assert list(
            row_multiset(warehouse.read(SONGPLAYS), "songplay_id").values()
        ) == [1, 1, 1]


def test_small_batch_reads_only_affected_day_partitions_and_song_buckets(
    spark, warehouse
):
    def ingest_batch(events, songs) -> None:
        events = make_events_df(spark, events)
        songs = make_songs_df(spark, songs)
        warehouse.append(STAGING_EVENTS, events)
        warehouse.append(STAGING_SONGS, songs)
        incremental.update_star(warehouse, events, songs, [SONGPLAYS])

    warehouse.create(*STAGING_TABLES, SONGPLAYS)
    ingest_batch(
        [
            event(song=f"Song {day}", ts=epoch_millis(f"2021-01-0{day}"))
            for day in range(1, 10)
        ],
        [song(title="Song 1")],
    )
    (bucket,) = get_affected_partitions(
        PLAYS_BY_SONG, make_events_df(spark, [event(song="Song 2")])
    )
    assert corrupt_data_files(warehouse, f"bucket={bucket}/", PLAYS_BY_SONG.name) > 4
    assert corrupt_data_files(
        warehouse, "no file", STAGING_EVENTS.name
    ) and corrupt_data_files(warehouse, "no file", SONGPLAYS.name)
    files_before = data_files(warehouse)

    ingest_batch(
        [event(song="Song 1", ts=epoch_millis("2021-01-09"))],
        [song(song_id="SO2", title="Song 2"), song(title="Song 1")],
    )
    assert row_multiset(
        warehouse.read(SONGPLAYS, ["2021-01-02", "2021-01-09"]), "song_id"
    ) == Counter([("SO1",), ("SO2",)])
    assert files_before <= data_files(warehouse) and not warehouse.retired_folders()


def test_play_index_is_rebuilt_after_staging_overwrite(spark, warehouse):
    warehouse.create(STAGING_EVENTS)
    steps = (
        (warehouse.append, "A", "A"),
        (warehouse.append, "B", "AB"),
        (warehouse.replace, "C", "C"),
    )
    for write, title, expected in steps:
        write(
            STAGING_EVENTS,
            make_events_df(
                spark, [event(song=title), event(page="Like"), event(song=None)]
            ),
        )
        incremental.index_staged_plays(warehouse)
        assert row_multiset(warehouse.read(PLAYS_BY_SONG), "song") == Counter(
            zip(expected)
        )


def test_unmatched_plays_are_backfilled_for_late_arriving_songs(spark, warehouse):
    warehouse.create(SONGPLAYS, incremental.WAITING_PLAYS)
    plays = make_events_df(
        spark,
        [
            event(),
            event(song="Late"),
            event(song="Never"),
            event(song="Late", page="Like"),
        ],
    )
    incremental.store_facts_and_waiting_plays(
        warehouse, plays, make_songs_df(spark, [song()])
    )
    new_songs = make_songs_df(
        spark, [song(song_id="SO2"), song(song_id="SO3", title="Late")]
    )
    assert row_multiset(
        incremental.backfill_late_songs(warehouse, new_songs), "song_id"
    ) == Counter([("SO3",)])
    assert incremental.backfill_late_songs(warehouse, new_songs).isEmpty()
    assert row_multiset(warehouse.read(incremental.WAITING_PLAYS), "song") == Counter(
        [("Never",)]
    )
    assert len(row_multiset(warehouse.read(SONGPLAYS), "songplay_id")) == 2


def test_backfill_handles_nulls_and_duplicates(spark, large_data_plans, warehouse):
    warehouse.create(SONGPLAYS, incremental.WAITING_PLAYS)
    plays = [event(song=title) for title in ("First", "No ids", "Late", "Never", None)]
    plays += [event(artist=None), event(song="Late", userid=None)]
    catalog = [
        song(),
        song(song_id="SO2"),
        song(title="No ids", song_id=None, artist_id=None),
        song(title=None),
    ]
    incremental.store_facts_and_waiting_plays(
        warehouse, make_events_df(spark, plays * 2), make_songs_df(spark, catalog * 2)
    )
    assert row_multiset(warehouse.read(SONGPLAYS), "song_id") == Counter(
        [("SO1",), ("SO2",)]
    )
    unmatched = Counter([("Alpha", "Never"), ("Alpha", None), (None, "First")] * 2)
    assert incremental.backfill_late_songs(
        warehouse, make_songs_df(spark, [])
    ).isEmpty()
    assert row_multiset(
        warehouse.read(incremental.WAITING_PLAYS), "artist", "song"
    ) == {**unmatched, ("Alpha", "Late"): 4}

    new_songs = make_songs_df(
        spark,
        [song(song_id="SO3", title="Late"), song(song_id="SO4", title="No ids")] * 2,
    )
    assert row_multiset(
        incremental.backfill_late_songs(warehouse, new_songs), "song_id"
    ) == Counter([("SO3",)])
    assert (
        row_multiset(warehouse.read(incremental.WAITING_PLAYS), "artist", "song")
        == unmatched
    )
    assert row_multiset(
        warehouse.quarantined(SONGPLAYS), "song_id", "user_id"
    ) == Counter([(None, 1), ("SO3", None)])


def test_unaffected_day_partitions_are_not_rewritten(spark, warehouse):
    totals = incremental.DAILY_TOTALS
    warehouse.create(totals)
    staged = make_events_df(
        spark, [event(ts=epoch_millis(f"2021-01-0{day}")) for day in (1, 2, 3)]
    )
    batch = make_events_df(
        spark,
        [
            event(ts=epoch_millis("2021-01-01")),
            event(ts=epoch_millis("2021-01-03"), userid=2, length=None),
        ],
    )
    incremental.store_daily_totals(warehouse, staged)
    unaffected_files = warehouse.read(totals, ["2021-01-02"]).inputFiles()
    for _ in range(2):
        incremental.refresh_daily_totals(warehouse, staged, batch)
    assert (
        unaffected_files
        and warehouse.read(totals, ["2021-01-02"]).inputFiles() == unaffected_files
    )
    assert sorted(row_multiset(warehouse.read(totals)).elements()) == [
        (datetime.date(2021, 1, 1), 1, 1, 200, True),
        (datetime.date(2021, 1, 2), 1, 1, 200, False),
        (datetime.date(2021, 1, 3), 2, 2, 200, True),
    ]


def test_upsert_users_ignores_stale_events(spark, warehouse):
    warehouse.create(dimensions.CURRENT_USERS)

    def upsert(*rows) -> list:
        dimensions.upsert_users(warehouse, make_events_df(spark, list(rows)))
        return sorted(
            row_multiset(
                warehouse.read(dimensions.CURRENT_USERS),
                "user_id",
                "level",
                "last_ts",
                "action",
            )
        )

    upsert(event(ts=5), event(userid=2, ts=5), event(userid=3, ts=5))
    batch = [
        event(ts=4, level="paid"),
        event(userid=2, ts=6, level=None),
        event(userid=3, ts=6),
        event(userid=4, ts=1),
    ]
    expected = [
        (1, "free", 5, "unchanged"),
        (2, None, 6, "updated"),
        (3, "free", 6, "unchanged"),
        (4, "free", 1, "inserted"),
    ]
    assert upsert(*batch) == expected
    assert upsert(*batch) == [(*row[:3], "unchanged") for row in expected]


def test_merge_uses_latest_song_file_including_nulls(spark, warehouse):
    warehouse.create(dimensions.CURRENT_SONGS)
    dimensions.merge_staged_songs(
        warehouse, make_songs_df(spark, [song(year=1999), song(year=None)])
    )
    files = make_songs_df(
        spark, [song(year=2005, num_songs=1), song(year=None, num_songs=2)]
    )
    files = files.withColumns(
        {"modified_at": F.col("num_songs"), "file_path": F.lit("same")}
    )
    for action in ("updated", "unchanged"):
        dimensions.merge_song_files(warehouse, files)
        assert row_multiset(
            warehouse.read(dimensions.CURRENT_SONGS), "year", "action"
        ) == Counter([(None, action)])


def test_sample_keeps_full_history_for_deterministic_ten_percent_of_users(
    spark, warehouse
):
    warehouse.create(*STAGING_TABLES)
    rows = [event(userid=user, song=f"Song {user}") for user in [None, *range(2500)]]
    songs = make_songs_df(spark, [song(title=row["song"]) for row in rows])

    def sample_user_ids(events) -> set[int]:
        report = sample_listeners(
            warehouse, make_events_df(spark, events), songs
        ).collect()
        assert all(row.stored_events == row.events * row.chosen for row in report)
        return {row.user_id for row in report if row.chosen}

    sampled_users = sample_user_ids(rows * 2)
    assert abs(len(sampled_users) - 250) <= 60
    assert row_multiset(warehouse.read(STAGING_EVENTS), "userid") == {
        (user,): 2 for user in sampled_users
    }
    assert row_multiset(warehouse.read(STAGING_SONGS), "title") == {
        (f"Song {user}",): 1 for user in sampled_users
    }
    assert sample_user_ids(rows[:1001][::-1]) == {
        user for user in sampled_users if user < 1000
    }
