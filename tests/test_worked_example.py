"""Report and audit tests on a small synthetic dataset with hand-computed expected rows.

Ann (user 1) plays Alpha's "First" twice and then "Second" on Monday, 4 January 2021, and "First" again a
week later on the paid tier. Bob (user 2) plays "First" on Tuesday, 5 January, followed by a title and an
artist that are missing from the catalog. The catalog has two song IDs for "Second" and two locations for
Alpha. This produces six fact rows.
"""

from __future__ import annotations

import datetime
from collections import Counter
from functools import partial

import pytest

from starflow.registry import all_jobs
from tests.support import at, event, log_line, epoch_millis, song, write_data_folder

MONDAY, TUESDAY, NEXT_MONDAY, JANUARY = (
    datetime.date(2021, 1, day) for day in (4, 5, 11, 1)
)
A1 = "2021-01-04 10:00"
A2 = "2021-01-04 10:04"
A3 = "2021-01-04 10:08"
A4 = "2021-01-11 10:00"
B1 = "2021-01-05 20:00"
B2 = "2021-01-05 20:04"
B3 = "2021-01-05 20:08"
GUEST = "2021-01-05 21:00"

ann_event = partial(
    event, firstname="Ann", gender="F", useragent="App (Linux; x64)", status=200
)
bob_event = partial(event, userid=2, sessionid=2, firstname="Bob", gender="M")

EVENTS = [
    ann_event(
        ts=epoch_millis("2021-01-04 09:59"),
        iteminsession=0,
        page="Home",
        artist=None,
        song=None,
        length=None,
        status=404,
    ),
    ann_event(ts=epoch_millis(A1), iteminsession=1),
    ann_event(ts=epoch_millis(A1), iteminsession=1),
    ann_event(ts=epoch_millis(A2), iteminsession=2),
    ann_event(ts=epoch_millis(A3), iteminsession=5, song="Second", length=100),
    ann_event(ts=epoch_millis(A4), iteminsession=0, sessionid=3, level="paid"),
    bob_event(ts=epoch_millis(B1), iteminsession=0),
    bob_event(ts=epoch_millis(B2), iteminsession=1, song="Lost"),
    bob_event(ts=epoch_millis(B3), iteminsession=2, artist="Nobody"),
    event(ts=epoch_millis(GUEST), sessionid=4, userid=None),
]
SONGS = [
    song(year=1999, artist_location="Oslo"),
    song(year=1999, artist_location="Oslo"),
    song(
        song_id="SO2",
        title="Second",
        year=1991,
        artist_location="Rome",
        artist_latitude=42,
        artist_longitude=12,
    ),
    song(song_id="SO3", title="Second", year=0, artist_id="AR2"),
    song(
        song_id="SO4",
        title="Unplayed",
        year=1990,
        artist_location="Rome",
        artist_latitude=42,
        artist_longitude=12,
    ),
]
LOG_FILE = "log_data/2021-01-07-events.json"
# A duplicate event, a new on-time event, and an intentionally malformed line.
LOG_LINES = [
    log_line(**EVENTS[6]),
    log_line(ts=epoch_millis("2021-01-07 23:59"), userid="3"),
    '{"userId": 4',
]

EXPECTED = {
    "audit_primary_keys": [
        ("staging_events", "1", 5),
        ("staging_events", "2", 3),
        ("staging_songs", "SO1", 2),
        ("users", "1", 2),
        ("artists", "AR1", 2),
    ],
    "audit_session_items": [(1, 5, 0, 2, 1, 1), (4, 1, 1, 0, 0, 0)],
    "audit_star_references": [
        ("users", 3, 2, 0, 6, 0, 5, 11),
        ("songs", 4, 4, 1, 6, 0, 0, 6),
        ("artists", 3, 2, 0, 6, 0, 5, 11),
        ("time", 8, 8, 3, 6, 0, 0, 6),
    ],
    "reconcile_plays_to_facts": [
        (MONDAY, 5, 4, 0, 8, 4, 0, 4),
        (TUESDAY, 4, 4, 2, 4, 2, 1, 1),
        (NEXT_MONDAY, 1, 1, 0, 2, 1, 0, 1),
    ],
    "profile_staging": [
        ("staging_events", "song", 10, 1, 3, 0, 6, None, None),
        ("staging_songs", "year", 5, 0, 4, None, None, 0, 1999),
        ("staging_events", "auth", 10, 10, 0, 0, None, None, None),
    ],
    "json_key_drift": [
        ("log", "userId", "number", 1, 1, LOG_FILE, True),
        ("log", "userId", "string", 1, 1, LOG_FILE, True),
        ("song", "song_id", "string", 2, 2, "song_data/a.json", True),
        ("song", "Title", "array", 1, 1, "song_data/b.json", False),
    ],
    "late_log_records": [
        (datetime.date(2021, 1, 7), 2, 1, 1),
        (datetime.date(2021, 1, 7), 0, 1, 0),
    ],
    "unmatched_plays": [
        ("Alpha", "Lost", "unknown_title", 1, 1, epoch_millis(B2), epoch_millis(B2)),
        ("Nobody", "First", "unknown_artist", 1, 1, epoch_millis(B3), epoch_millis(B3)),
    ],
    "ambiguous_song_names": [("Alpha", "Second", ("SO2", "SO3"), 2, 1)],
    "join_star": [
        (
            at(B1),
            2,
            "free",
            "SO1",
            "AR1",
            2,
            "Bob",
            None,
            "M",
            "free",
            "First",
            1999,
            200,
            "Alpha",
            *location,
            20,
            1,
            2,
        )
        for location in (("Oslo", None, None), ("Rome", 42, 12))
    ],
    "consolidate_artists": [
        ("AR1", "Alpha", "Rome", 42, 12, 3),
        ("AR2", "Alpha", None, None, None, 1),
    ],
    "weekly_song_chart": [
        (MONDAY, 1, "SO1", 3, None, 1),
        (MONDAY, 2, "SO2", 1, None, 1),
        (MONDAY, 3, "SO3", 1, None, 1),
        (NEXT_MONDAY, 1, "SO1", 1, 1, 2),
    ],
    "artist_play_share": [
        (JANUARY, "AR1", 5, 5 / 6, 0.9, 5 / 6),
        (JANUARY, "AR2", 1, 1 / 6, 0.1, 1.0),
    ],
    "catalog_reach_by_decade": [(1990, 3, 2, 5, 2 / 3), (None, 1, 1, 1, 1.0)],
    "plays_by_weekday_hour": [
        (1, 10, 5, 1, 1, 5 / 6),
        (2, 20, 1, 0, 1, 1 / 6),
        (0, 0, 0, 0, 0, 0.0),
    ],
    "audience_cube": [
        (7, None, None, None, 8, 2, 4, 1500),
        (1, JANUARY, "free", None, 7, 2, 3, 1300),
        (1, JANUARY, "paid", None, 1, 1, 1, 200),
        (6, None, None, "F", 4, 1, 2, 700),
        (6, None, None, "M", 3, 1, 1, 600),
        (6, None, None, None, 1, 0, 1, 200),
    ],
    "listener_profiles": [
        (1, 5, 3, 2, 2, at(A1), at(A4), 2, 1, "AR1"),
        (2, 1, 1, 1, 1, at(B1), at(B1), 1, 1, "AR1"),
    ],
    "active_listeners": [
        (MONDAY, 1, 1, 1, 1, 1.0),
        (TUESDAY, 1, 2, 2, 1, 0.5),
        (NEXT_MONDAY, 1, 2, 2, 0, 0.5),
    ],
    "platform_usage": [
        (MONDAY, "linux", 4, 3, 1, 1, 0.25),
        (MONDAY, "unknown", 4, 4, 1, 0, 0.0),
        (NEXT_MONDAY, "linux", 1, 1, 1, 0, 0.0),
    ],
    "session_summary": [
        (1, 1, at("2021-01-04 09:59"), 540_000, 4, 3, "Home", "NextSong"),
        (2, 2, at(B1), 480_000, 3, 3, "NextSong", "NextSong"),
        (3, 1, at(A4), 0, 1, 1, "NextSong", "NextSong"),
        (4, None, at(GUEST), 0, 1, 1, "NextSong", "NextSong"),
    ],
    "song_transitions": [
        *(
            ("Alpha", "First", "Alpha", title, 1, 1 / 3)
            for title in ("First", "Second", "Lost")
        ),
        ("Alpha", "Lost", "Nobody", "First", 1, 1.0),
    ],
}

# For large reports, EXPECTED lists only the rows that match these filters.
ROW_FILTERS = {
    "profile_staging": "column_name IN ('song', 'year', 'auth')",
    "json_key_drift": "source = 'song' OR json_key = 'userId'",
    "join_star": "user_id = 2",
    "plays_by_weekday_hour": "plays > 0 OR weekday + hour = 0",
    "audience_cube": "rolled_up IN (1, 6, 7)",
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    files = {
        "song_data/a.json": '{"song_id": "SO5"}',
        "song_data/b.json": '{"song_id": "6", "Title": [{"x": 1}]}',
    }
    return write_data_folder(
        tmp_path_factory.mktemp("example"),
        staging_events=EVENTS,
        staging_songs=SONGS,
        log_lines=[
            {"file_path": LOG_FILE, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(LOG_LINES, 1)
        ],
        song_files=[
            {"file_path": path, "modified_at": at(A1), "file_text": text}
            for path, text in files.items()
        ],
    )


def comparable(rows) -> Counter:
    def normalize_value(value):
        return (
            round(value, 9)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(tuple(map(normalize_value, row)) for row in rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, example, name):
    rows = (
        all_jobs()[name](spark, example).filter(ROW_FILTERS.get(name, "true")).collect()
    )
    assert comparable(rows) == comparable(EXPECTED[name])
