"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import itertools
from collections import Counter
from functools import partial

import pytest
from starflow.storage.warehouse import Warehouse
from starflow.streaming import live, loads
from starflow.streaming.runner import Runner
from starflow.streaming.sources import stream_parquet
from starflow.tables import STAGING_EVENTS
from tests.support import (
    at,
    row_multiset,
    data_files,
    event,
    make_events_df,
    epoch_millis,
    count_shuffled_rows,
    song,
)


class FailingWarehouse(Warehouse):
    """Warehouse that fails once, after its first write commits but before the stream checkpoints the batch."""

    def __init__(self, *args):
        super().__init__(*args)
        self.writes = itertools.count()

    def publish(self, *args, **kwargs) -> None:
        super().publish(*args, **kwargs)
        if next(self.writes) == 0:
            raise ConnectionError("lost the connection")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes a batch of events and runs a streaming query until it has processed them."""

    def run_batch(start_query, *events) -> None:
        make_events_df(spark, list(events)).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        start_query(
            stream_parquet(spark, f"{tmp_path}/inbox", STAGING_EVENTS.ddl),
            Runner(f"{tmp_path}/progress"),
        ).awaitTermination()

    return run_batch


def test_late_play_merges_sessions_across_week_boundary(warehouse, feed):
    start_query = partial(live.listening_spells, warehouse)
    timestamps = [
        "2020-12-01",
        "2021-01-03 23:40",
        "2021-01-04 00:40",
        "2021-01-04 01:10:00.001",
    ]
    feed(start_query, *(event(ts=epoch_millis(ts)) for ts in timestamps))
    assert warehouse.read(live.LISTENING_SPELLS).count() == 4
    old_files = warehouse.read(live.LISTENING_SPELLS, ["2020-11-30"]).inputFiles()

    feed(
        start_query,
        event(ts=epoch_millis("2021-01-04 00:10")),
        event(ts=epoch_millis(timestamps[0])),
    )
    old_ts, merged_start_ts, merged_end_ts, after_gap_ts = map(at, timestamps)
    assert row_multiset(warehouse.read(live.LISTENING_SPELLS)) == Counter(
        [
            (1, old_ts, old_ts, 1),
            (1, merged_start_ts, merged_end_ts, 3),
            (1, after_gap_ts, after_gap_ts, 1),
        ]
    )
    assert (
        warehouse.read(live.LISTENING_SPELLS, ["2020-11-30"]).inputFiles() == old_files
    )


def test_very_late_play_does_not_read_or_rewrite_unaffected_partitions(warehouse, feed):
    start_query = partial(live.listening_spells, warehouse)
    long_session_plays = [
        event(userid=2, ts=epoch_millis("2020-12-01 12:00") + i * live.SESSION_GAP_MS)
        for i in range(1000)
    ]
    feed(
        start_query,
        *long_session_plays,
        *(
            event(ts=epoch_millis(day))
            for day in ("2020-12-01 12:00", "2021-01-05", "2021-02-02")
        ),
    )
    unaffected_files = {
        file for file in data_files(warehouse) if "part=2021" in str(file)
    }
    for file in unaffected_files:
        file.write_bytes(b"unreadable")

    feed(
        start_query,
        *(
            event(userid=user_id, ts=epoch_millis("2020-12-01 11:45"))
            for user_id in (1, 2)
        ),
    )
    sessions_df = warehouse.read(live.LISTENING_SPELLS, ["2020-11-30", "long"])
    assert row_multiset(sessions_df, "user_id", "plays") == Counter([(1, 2), (2, 1001)])
    assert len(unaffected_files) == 2 and unaffected_files == {
        file for file in data_files(warehouse) if "part=2021" in str(file)
    }


def test_very_late_event_is_counted_exactly_once(warehouse, feed):
    start_query = partial(live.hourly_plays, warehouse)
    feed(start_query, event(), event(ts=epoch_millis("2021-03-01")))
    feed(start_query, event(), event(userid=2), event(ts=epoch_millis("2021-03-01")))
    plays_by_hour = dict(
        row_multiset(warehouse.read(live.HOURLY_PLAYS), "hour_start", "plays").keys()
    )
    assert plays_by_hour == {at("2021-01-04"): 2, at("2021-03-01"): 1}


def test_trending_songs_shuffles_only_top_updated_counts_for_ranking(
    spark, large_data_plans, warehouse, feed
):
    start_query = partial(live.trending_songs, warehouse)
    num_listens = 2000
    feed(start_query, event(), event(sessionid=2))
    num_shuffled_rows = count_shuffled_rows(
        spark,
        lambda: feed(
            start_query, *(event(song=f"Song {i}") for i in range(num_listens))
        ),
    )
    # Each listen is shuffled once for deduplication and once for each of its four time windows.
    assert num_shuffled_rows // num_listens == 5
    assert row_multiset(warehouse.read(live.TRENDING_SONGS), "listens") == {
        (2,): 4,
        (1,): 36,
    }


def test_outranked_song_reenters_chart_with_full_listen_count(warehouse, feed):
    def update_chart(**sessions_by_title: range) -> Counter:
        plays = [
            event(song=title, sessionid=session_id)
            for title, session_ids in sessions_by_title.items()
            for session_id in session_ids
        ]
        ignored_events = (
            event(song=None),
            event(artist=None),
            event(ts=None),
            event(page=None),
        )
        feed(
            partial(live.trending_songs, warehouse, size=2),
            *plays,
            *plays,
            *ignored_events,
        )
        return row_multiset(
            warehouse.read(live.TRENDING_SONGS), "rank", "song", "listens"
        )

    assert not update_chart()
    assert update_chart(C=range(2), D=range(1)) == {(1, "C", 2): 4, (2, "D", 1): 4}
    assert update_chart(A=range(3), B=range(3), C=range(3)) == {
        (1, "A", 3): 4,
        (2, "B", 3): 4,
    }
    assert update_chart(C=range(3, 4)) == {(1, "C", 4): 4, (2, "A", 3): 4}
    assert update_chart(C=range(4, 5)) == {(1, "C", 5): 4, (2, "A", 3): 4}
