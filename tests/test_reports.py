"""Report tests on small inputs with hand-computed expected results."""

from __future__ import annotations

import datetime
from collections import Counter

from starflow.analytics import audience, sessions
from starflow.plans.dimensions import user_level_history
from starflow.plans.star import build_legacy_time
from starflow.quality.catalog import match_songs_normalized
from tests.support import (
    at,
    row_multiset,
    event,
    make_events_df,
    epoch_millis,
    song,
    make_songs_df,
)


def test_retention_includes_inactive_weeks_and_ignores_out_of_range_timestamps(spark):
    plays = [
        event(),
        event(userid=2),
        event(ts=epoch_millis("2021-01-24 23:59")),
        event(ts=2**62),
    ]
    monday = datetime.date(2021, 1, 4)
    expected = [(monday, 0, 2, 2, 1.0), (monday, 1, 2, 0, 0.0), (monday, 2, 2, 1, 0.5)]
    assert row_multiset(
        audience.cohort_retention(make_events_df(spark, plays))
    ) == Counter(expected)


def test_funnel_steps_count_only_in_order(spark):
    steps = [
        ("Upgrade", 1),
        ("NextSong", 2),
        ("ConfirmUpgrade", 3),
        ("Upgrade", 4),
        ("ConfirmUpgrade", 4),
    ]
    events = [event(page=page, ts=ts) for page, ts in steps] + [
        event(level="paid", ts=3)
    ]
    assert row_multiset(
        audience.upgrade_funnel(make_events_df(spark, events))
    ) == Counter([(1, 2, 4, 4, None, 3)])


def test_play_spanning_hour_boundary_counts_in_both_hours(spark):
    plays = [
        event(ts=epoch_millis("2021-01-04 00:59:50.9"), length=20),
        event(ts=epoch_millis("2021-01-04 01:00:09"), length=5),
    ]
    expected = [
        (at("2021-01-04"), 1, at("2021-01-04 00:59:50"), 10),
        (at("2021-01-04 01:00"), 2, at("2021-01-04 01:00:09"), 15),
    ]
    assert row_multiset(
        sessions.peak_concurrent_plays(make_events_df(spark, plays * 2))
    ) == Counter(expected)


def test_song_played_exactly_halfway_is_not_counted_as_skipped(spark):
    plays = [
        event(ts=0),
        event(ts=100_000),
        event(ts=199_999, song=None),
        event(ts=500_000),
    ]
    assert row_multiset(
        sessions.song_skip_rates(make_events_df(spark, plays))
    ) == Counter([("Alpha", "First", 3, 2, 1, 0.5)])


def test_reverting_to_previous_level_starts_new_validity_period(spark):
    days = [f"2021-01-0{day}" for day in range(1, 5)]
    levels = [
        (days[0], "free"),
        (days[1], "free"),
        (days[1], "paid"),
        (days[2], "paid"),
        (days[3], "free"),
    ]
    history_df = user_level_history(
        make_events_df(
            spark, [event(ts=epoch_millis(day), level=level) for day, level in levels]
        )
    )
    assert sorted(row_multiset(history_df).elements()) == [
        (1, 1, "free", at(days[0]), at(days[1]), False),
        (1, 2, "paid", at(days[1]), at(days[3]), False),
        (1, 3, "free", at(days[3]), None, True),
    ]


def test_song_matching_prefers_exact_name_over_closer_duration(spark):
    songs_df = make_songs_df(
        spark, [song(duration=300), song(song_id="SO2", title="FIRST", duration=201)]
    )
    plays_df = make_events_df(
        spark, [event(), event(song=" first"), event(song="Firs")]
    )
    expected = [
        ("First", "SO1", "exact"),
        (" first", "SO2", "normalized"),
        ("Firs", None, "none"),
    ]
    assert row_multiset(
        match_songs_normalized(plays_df, songs_df), "song", "song_id", "match_kind"
    ) == Counter(expected)


def test_legacy_time_dimension_interprets_epoch_millis_as_seconds(spark):
    legacy_time_df = build_legacy_time(
        make_events_df(spark, [event(ts=1541121934796), event(ts=9_000_000_000_001)])
    )
    assert row_multiset(legacy_time_df) == Counter(
        [(1541121934796, 10, 18, 11, 3, 50806, 11)]
    )
