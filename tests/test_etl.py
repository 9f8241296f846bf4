"""End-to-end ETL tests from JSON files. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from starflow.cli import main
from starflow.plans import etl, jobs
from starflow.plans.incremental import load_increment
from starflow.sources.delivery import Delivery
from starflow.storage.warehouse import Warehouse
from starflow.tables import ALL_TABLES, ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from tests.support import at, row_multiset, log_line, epoch_millis, song, write_delivery

ARTIST_LOCATION = {
    "artist_location": "Northport",
    "artist_latitude": 40.71,
    "artist_longitude": -73.95,
}

SONG_FILES = {
    "A/A/A/1.json": song(**ARTIST_LOCATION, duration=218.93, year=2004),
    "A/A/A/2.json": song(**ARTIST_LOCATION, duration=218.10, year=2004),
    "A/B/C/3.json": song(song_id="SO2", artist_location="", duration=305.5, year=0),
    "B/4.json": song(
        song_id="SO3",
        artist_id="AR2",
        artist_name="Béta",
        title="Second",
        artist_latitude=-0.5,
    ),
    "5.json": song(
        song_id="SO4",
        artist_id="AR3",
        artist_name="Gamma",
        title="Unplayed",
        duration=None,
    ),
}

LOG_FILES = {
    "2018/11/a.json": [
        log_line(
            ts=epoch_millis("2018-11-02 01:25:34.796"), userid="1", firstname="Kit"
        ),
        log_line(ts=epoch_millis("2018-11-02 01:25:34.999"), firstname="Kit"),
        "",
        log_line(
            ts=epoch_millis("2018-12-31"),
            artist="Béta",
            song="Second",
            firstname="Kit",
            level="paid",
            sessionid=2,
        ),
    ],
    "2021/01/b.json": [
        log_line(ts=epoch_millis("2021-01-03"), artist="alpha", userid=2),
        log_line(ts=epoch_millis("2021-01-03"), artist=None, userid=2),
        log_line(page="Home", userid=""),
        log_line(page="Like", artist="Gamma", song="Unplayed", userid=3),
    ],
}

EXPECTED_ROW_COUNTS = {
    "staging_events": 7,
    "staging_songs": 5,
    "songplays": 3,
    "users": 3,
    "songs": 4,
    "artists": 4,
    "time": 3,
}


@pytest.fixture
def locations(tmp_path) -> tuple[str, str, str]:
    return write_delivery(tmp_path, LOG_FILES, SONG_FILES)


def expected_counts_after(num_steps: int) -> dict[str, int]:
    return {
        name: row_count * (step < num_steps)
        for step, (name, row_count) in enumerate(EXPECTED_ROW_COUNTS.items())
    }


def test_full_load_builds_expected_star_schema(spark, warehouse, locations):
    etl.run_etl(warehouse, Delivery(spark, *locations), strict=True)
    first_ts = at("2018-11-02 01:25:34")
    second_ts = at("2018-12-31")
    expected = {
        SONGPLAYS.name: [
            (first_ts, 1, "free", "SO1", "AR1", 1, None, None),
            (first_ts, 1, "free", "SO2", "AR1", 1, None, None),
            (second_ts, 1, "paid", "SO3", "AR2", 2, None, None),
        ],
        USERS.name: [
            (1, "Kit", None, None, "free"),
            (1, "Kit", None, None, "paid"),
            (2, None, None, None, "free"),
        ],
        SONGS.name: [
            ("SO1", "First", "AR1", 2004, 218),
            ("SO2", "First", "AR1", 0, 305),
            ("SO3", "Second", "AR2", None, 200),
            ("SO4", "Unplayed", "AR3", None, None),
        ],
        ARTISTS.name: [
            ("AR1", "Alpha", "Northport", 40, -73),
            ("AR1", "Alpha", "", None, None),
            ("AR2", "Béta", None, 0, None),
            ("AR3", "Gamma", None, None, None),
        ],
        TIME.name: [
            (first_ts, 1, 2, 44, 11, 2018, 5),
            (second_ts, 0, 31, 1, 12, 2018, 1),
            (at("2021-01-03"), 0, 3, 53, 1, 2021, 0),
        ],
    }
    for table in ALL_TABLES[2:]:
        assert row_multiset(warehouse.read(table), *table.supplied) == Counter(
            expected[table.name]
        )


def test_incremental_loads_match_full_load(spark, warehouse, locations, tmp_path):
    full_load_warehouse = Warehouse(spark, f"{tmp_path}/rebuilt")
    etl.run_etl(full_load_warehouse, Delivery(spark, *locations))
    logs = list(LOG_FILES.items())
    songs = list(SONG_FILES.items())
    batches = {"first": (logs[:1], songs[:1]), "second": (logs[1:], songs[1:])}
    for load_id in ("first", "second", "second"):
        load_increment(
            warehouse,
            Delivery(
                spark, *write_delivery(tmp_path / load_id, *map(dict, batches[load_id]))
            ),
            load_id,
        )
    for table in ALL_TABLES:
        assert row_multiset(warehouse.read(table), *table.supplied) == row_multiset(
            full_load_warehouse.read(table), *table.supplied
        )


def test_reset_creates_seven_empty_tables_with_declared_schemas(spark, data_dir):
    columns = jobs.reset_warehouse(spark, data_dir).orderBy("position").collect()
    assert {(row.table_name, row.row_count) for row in columns} == {
        (name, 0) for name in EXPECTED_ROW_COUNTS
    }
    for name in ("staging_events", "staging_songs"):
        declared_dtypes = [
            (row.column_name, row.data_type)
            for row in columns
            if row.table_name == name
        ]
        assert (
            declared_dtypes == spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes
        )
    required_column_counts = Counter(row.table_name for row in columns if row.required)
    assert required_column_counts == dict.fromkeys(EXPECTED_ROW_COUNTS, 1) | {
        "staging_events": 2,
        "songplays": 7,
    }


def test_clustered_dimension_files_have_disjoint_key_ranges(
    spark, data_dir, large_data_plans
):
    layout = (
        jobs.cluster_by_sortkey(spark, data_dir)
        .orderBy("table_name", "file_no", "row_no")
        .collect()
    )
    for name, rows in itertools.groupby(layout, key=lambda row: row.table_name):
        key_file_pairs = [
            (int(row.key_value) if name == "users" else row.key_value, row.file_no)
            for row in rows
        ]
        assert key_file_pairs == sorted(key_file_pairs) and key_file_pairs[-1][1] > 0
        assert len(set(key_file_pairs)) == len(dict(key_file_pairs))


def test_cli_runs_reset_load_compact_and_query(spark, locations, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    source_args = [
        f"--{option}={location}"
        for option, location in zip(("logs", "mapping", "songs"), locations)
    ]
    assert main(["status", warehouse_dir]) == 1
    assert "no tables" in capsys.readouterr().err
    for command in (
        ["reset", warehouse_dir],
        ["load", warehouse_dir, *source_args, "--strict", "--load-id=1"],
        ["compact", warehouse_dir],
    ):
        assert main(command) == 0
    query = "SELECT title, weekday FROM songplays JOIN songs USING (song_id) JOIN time USING (start_time)"
    assert main(["sql", warehouse_dir, query, f"--output={tmp_path}/result"]) == 0
    assert row_multiset(spark.read.parquet(f"{tmp_path}/result")) == Counter(
        [("First", 5), ("First", 5), ("Second", 1)]
    )


def test_cli_runs_job_by_name(spark, data_dir, tmp_path):
    assert main(["run", "top_songs", data_dir, f"--output={tmp_path}/chart"]) == 0
    assert spark.read.parquet(f"{tmp_path}/chart").count() == 100
