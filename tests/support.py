"""Helpers for building small inputs and comparing results. All names in the test data are fictional."""

from __future__ import annotations

import datetime
import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starflow.storage.warehouse import Warehouse
from starflow.tables import STAGING_EVENTS, STAGING_SONGS

INPUT_TABLES = {
    "staging_events": STAGING_EVENTS.columns,
    "staging_songs": STAGING_SONGS.columns,
    "log_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "song_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
    "log_jsonpaths": {"column_no": "bigint", "json_path": "string"},
}

_CAMEL_CASE = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)
LOG_KEYS = [
    {key.lower(): key for key in _CAMEL_CASE}.get(name, name)
    for name in STAGING_EVENTS.columns
]
JSON_PATHS = [f"$['{key}']" for key in LOG_KEYS]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,0)": pa.decimal128(18, 0),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(time)


def epoch_millis(time: str) -> int:
    """Convert an ISO-format UTC timestamp to epoch milliseconds."""
    return (at(time) - at("1970-01-01")) // datetime.timedelta(milliseconds=1)


def event(**values) -> dict:
    """Build a staging event for a play of the default song, with the given field overrides."""
    defaults = {
        "page": "NextSong",
        "artist": "Alpha",
        "song": "First",
        "length": 200,
        "level": "free",
    }
    return {
        **defaults,
        "userid": 1,
        "sessionid": 1,
        "ts": epoch_millis("2021-01-04"),
        **values,
    }


def song(**values) -> dict:
    """Build a staging record for the default song, with the given field overrides."""
    return {
        "song_id": "SO1",
        "artist_id": "AR1",
        "artist_name": "Alpha",
        "title": "First",
        "duration": 200,
        **values,
    }


def log_line(**values) -> str:
    """Serialize an ``event`` as a JSON line in the app's log format."""
    json_keys = dict(zip(STAGING_EVENTS.columns, LOG_KEYS))
    return json.dumps(
        {json_keys[name]: value for name, value in event(**values).items()}
    )


def arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    def coerce_value(value, data_type):
        return (
            Decimal(value)
            if value is not None and data_type.startswith("decimal")
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [coerce_value(row.get(name), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for name, data_type in schema.items()
        }
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string such as ``"name string, n bigint"``."""
    column_types = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        arrow_table(column_types, [dict(zip(column_types, row)) for row in rows]),
        schema,
    )


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(STAGING_EVENTS.columns, rows))


def make_songs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(STAGING_SONGS.columns, rows))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the five input tables. Omitted tables are empty, except the JSONPaths mapping, which has a default."""
    mapping = [
        {"column_no": column_no, "json_path": path}
        for column_no, path in enumerate(JSON_PATHS, start=1)
    ]
    tables = {"log_jsonpaths": mapping, **tables}
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, file_contents: dict[str, str]) -> None:
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def write_delivery(
    folder: Path, logs: dict[str, list[str]], songs: dict[str, dict | str]
) -> tuple[str, str, str]:
    """Write log files, the default JSONPaths mapping and song files, and return their locations in that order."""
    file_contents = {
        f"log_data/{name}": "".join(f"{line}\n" for line in lines)
        for name, lines in logs.items()
    }
    file_contents |= {
        f"song_data/{name}": record if isinstance(record, str) else json.dumps(record)
        for name, record in songs.items()
    }
    write_files(
        folder, {**file_contents, "mapping.json": json.dumps({"jsonpaths": JSON_PATHS})}
    )
    return f"{folder}/log_data", f"{folder}/mapping.json", f"{folder}/song_data"


def warehouse_path(warehouse: Warehouse) -> Path:
    return Path(warehouse.location.removeprefix("file:"))


def data_files(warehouse: Warehouse, table_name: str = "") -> set[Path]:
    return set((warehouse_path(warehouse) / table_name).rglob("*.parquet"))


def corrupt_data_files(warehouse: Warehouse, sparing: str, table_name: str = "") -> int:
    """Corrupt data files without ``sparing`` in their path so that reading them fails, and return their count."""
    files = [
        file for file in data_files(warehouse, table_name) if sparing not in str(file)
    ]
    for file in files:
        file.write_bytes(b"unreadable")
    return len(files)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records its stages wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_written_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its stages wrote to output files."""
    return sum(stage.outputRecords() for stage in _collect_stage_metrics(spark, action))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    def sort_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(a, b) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override the Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
"""Disables automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
