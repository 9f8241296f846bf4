"""Read a delivery, which consists of activity logs, their JSONPaths mapping and song files.

Each input is either JSON files under a prefix or an archive of such files. Both formats are read as
raw records and loaded the same way.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starflow.sources.archive import (
    LOG_ARCHIVE,
    MAPPING_ARCHIVE,
    SONG_ARCHIVE,
    song_archive_to_records,
    log_archive_to_records,
    read_archive,
)
from starflow.sources.files import read_files, read_lines
from starflow.sources.records import load_json_auto, load_json_paths
from starflow.storage.filesystem import FileSystem
from starflow.tables import STAGING_EVENTS, STAGING_SONGS, Table


def read_json_paths(spark: SparkSession, location: str) -> list[str]:
    """Read the log mapping from a file like ``{"jsonpaths": ["$['artist']", ...]}``, or from its archive."""
    archive_df = read_archive(spark, location, MAPPING_ARCHIVE)
    if archive_df is None:
        document = json.loads(FileSystem(spark, location).read_text(location))
        if not isinstance(document, dict) or not isinstance(
            document.get("jsonpaths"), list
        ):
            raise ValueError(f'{location} holds no "jsonpaths" list')
        return document["jsonpaths"]
    rows = sorted(archive_df.collect())
    if [row.column_no for row in rows] != list(range(1, len(rows) + 1)):
        raise ValueError(
            f"the columns in {location} are not numbered 1, 2, 3 and so on"
        )
    return [row.json_path for row in rows]


@dataclass
class Delivery:
    """The three input locations of a load.

    With ``line_numbers``, invalid log records are reported with their line number, at the cost of
    materializing the logs to scratch storage. Archives always include line numbers.
    """

    spark: SparkSession
    logs: str
    mapping: str
    songs: str
    line_numbers: bool = False

    @classmethod
    def archived_in(cls, spark: SparkSession, data_dir: str) -> Delivery:
        """Create a delivery from the three archives in ``data_dir``."""
        return cls(
            spark,
            *(
                f"{data_dir}/{name}.parquet"
                for name in ("log_lines", "log_jsonpaths", "song_files")
            ),
        )

    @cached_property
    def json_paths(self) -> list[str]:
        return read_json_paths(self.spark, self.mapping)

    @cached_property
    def raw_logs(self) -> DataFrame:
        """One raw record per log line, including blank lines."""
        archive_df = read_archive(self.spark, self.logs, LOG_ARCHIVE)
        if archive_df is None:
            return read_lines(self.spark, self.logs, numbered=self.line_numbers)
        return log_archive_to_records(archive_df)

    @cached_property
    def raw_songs(self) -> DataFrame:
        """One raw record per song file."""
        archive_df = read_archive(self.spark, self.songs, SONG_ARCHIVE)
        return (
            read_files(self.spark, self.songs)
            if archive_df is None
            else song_archive_to_records(archive_df)
        )

    @cached_property
    def checked_events(self) -> DataFrame:
        """Log records parsed to the ``staging_events`` schema, with any validation error in ``fault``."""
        return load_json_paths(self.raw_logs, STAGING_EVENTS, self.json_paths)

    @cached_property
    def checked_songs(self) -> DataFrame:
        """Song files parsed to the ``staging_songs`` schema, with any validation error in ``fault``."""
        return load_json_auto(self.raw_songs, STAGING_SONGS)

    def checked(self, table: Table) -> DataFrame:
        """Return the validated records for either staging table. Raises if the source files are missing."""
        return self.checked_events if table == STAGING_EVENTS else self.checked_songs
