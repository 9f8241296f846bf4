"""Generate a small synthetic test dataset with a high proportion of edge cases.

It includes nulls in nullable columns, duplicates, ties, timestamps around the Unix epoch and year boundaries,
mixed Unicode forms, malformed JSON, and skewed keys (one user, session and song each get a third of all events).
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from starflow.tables import STAGING_EVENTS
from tests.support import LOG_KEYS, at, epoch_millis, write_data_folder

ARTISTS = [
    "Alpha",
    "alpha ",
    "Béta",
    "Be\u0301ta",
    "ГАММА",
    "гамма",
    "🎵 Delta",
    "ｚ",
    "",
]
TITLES = [
    "First",
    "Firts",
    "Fist",
    " first",
    "Second  Wind",
    "Second Wind",
    "🎵",
    "ｚ",
    "a",
    "",
    "[Intro]",
    'Say "Hi" \\',
]
PAGES = ["NextSong"] * 12 + [
    "Home",
    "nextsong",
    "Upgrade",
    "ConfirmUpgrade",
    "CloseAccount",
]
USER_AGENTS = ['"App/1 (Desk 2) (Other)"', "App (9) (Pad)", "App/2 (PHONE;)", "App", ""]
START_TIMES = [
    "1969-12-31 23:59:58",
    "2020-12-31 23:30",
    "2021-01-03 23:59:59",
    "2021-01-04 06:00",
    "2021-01-20",
    "2021-02-09",
]
DELAYS_MS = [
    0,
    0,
    1,
    999,
    1000,
    1500,
    99_999,
    100_000,
    1_800_000,
    1_800_001,
    3_600_001,
    86_400_000,
]
MALFORMED_RECORDS = [
    "",
    " \t",
    "timed out",
    "{}",
    "null",
    '{"ts": 1, "sessionId"',
    '{"ts": 1, "ts": 2, "sessionId": 3}',
]


def write_edge_case_data(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def sample_value(values, hot_key=None):
        if hot_key is not None and rng.random() < 1 / 3:
            return hot_key
        return None if rng.random() < 0.08 else rng.choice(values)

    def make_event() -> dict:
        return {
            "artist": sample_value([*ARTISTS, "Unlisted"], hot_key="Alpha"),
            "firstname": sample_value(["Kit", "Ren", ""]),
            "gender": sample_value("FM"),
            "iteminsession": sample_value([-1, 0, 1, 2, 5, 2**31 - 1]),
            "lastname": sample_value(["Oak", "Öak"]),
            "length": sample_value([-5, 0, 1, 199, 200, 203, 7300, 86_401]),
            "level": sample_value(["free", "paid", "free", "paid", ""]),
            "location": sample_value(["Northport, AA", "Southport, BB", ""]),
            "page": sample_value(PAGES),
            "registration": sample_value([-1, 1_590_000_000_123, 999_999_999_999_999]),
            "sessionid": sample_value([*range(40), 2**40], hot_key=7) or 0,
            "song": sample_value(
                [*TITLES, "Secnd Wnd", "Frst", "🎵🎵"], hot_key="First"
            ),
            "status": sample_value([200, 307, 400, 404]),
            "ts": epoch_millis(rng.choice(START_TIMES)) + rng.choice(DELAYS_MS),
            "useragent": sample_value(USER_AGENTS),
            "userid": sample_value([-3, *range(12), 2**40], hot_key=1),
        }

    def make_song() -> dict:
        return {
            "num_songs": sample_value([1]),
            "artist_id": sample_value(
                [f"AR{i}" for i in range(30)] + [""], hot_key="AR1"
            ),
            "artist_longitude": sample_value([-73, 0, 12]),
            "artist_latitude": sample_value([-1, 40]),
            "artist_location": sample_value(["Northport", "northport", ""]),
            "artist_name": sample_value(ARTISTS, hot_key="Alpha"),
            "song_id": f"SO{rng.randrange(70)}",
            "title": sample_value(TITLES),
            "duration": sample_value([0, 198, 200, 206]),
            "year": sample_value([-4, 0, 0, 1999, 2000, 2009]),
        }

    def to_fuzzed_json(record: dict) -> str:
        key = rng.choice(list(record))
        corrupt_values = [
            f" {record[key]} ",
            "",
            "soon",
            2.75,
            3_000_000_000,
            "é" * 129,
            True,
        ]
        text = json.dumps(
            {**record, key: rng.choice(corrupt_values)}
            if rng.random() < 0.2
            else record
        )
        variants = [
            text + text,
            f"[{text}]",
            text[:-1] + ', "Extra": {"ts": [1]}}',
            f"\n{text} ",
        ]
        return (
            rng.choice([*MALFORMED_RECORDS, *variants]) if rng.random() < 0.1 else text
        )

    events = [make_event() for _ in range(700)]
    songs = [make_song() for _ in range(90)]
    json_keys = dict(zip(STAGING_EVENTS.columns, LOG_KEYS))
    log_paths = [
        "log_data/2021/01/2021-01-04-events.json",
        "log_data/2021-02-30-events.json",
        "log_data2.json",
        "x/y.json",
    ]
    log_lines = [
        {
            "file_path": rng.choice(
                [*log_paths, f"log_data/2021/02/2021-02-{rng.randrange(1, 29):02}.json"]
            ),
            "line_no": line_no,
            "line_text": to_fuzzed_json(
                {json_keys[name]: value for name, value in record.items()}
            ),
        }
        for line_no, record in enumerate(
            [make_event() for _ in range(200)] + events[:30], start=1
        )
    ]
    song_files = [
        {
            "file_path": rng.choice(
                [
                    "song_data/A/B/",
                    "song_data/é %/",
                    "song_data/",
                    "",
                    f"song_data//{i}/",
                ]
            )
            + f"TR{i}.json",
            "modified_at": at(rng.choice(START_TIMES)),
            "file_text": to_fuzzed_json(record),
        }
        for i, record in enumerate([make_song() for _ in range(70)] + songs[:10])
    ]
    return write_data_folder(
        output_dir,
        staging_events=events + events[:40],
        staging_songs=songs + songs[:8],
        log_lines=log_lines,
        song_files=song_files,
    )
