"""Table definitions for the two staging tables and the star schema built from them."""

from __future__ import annotations

from dataclasses import dataclass

MAX_TEXT_BYTES = 256


@dataclass(frozen=True)
class Table:
    """Schema, constraints and file layout of a warehouse table.

    Attributes:
        name: Name of the table and of its directory in the warehouse.
        columns: Mapping of column name to Spark SQL type, in schema order.
        key: Primary key. It is audited but not enforced, so duplicates are possible.
        required: Non-nullable columns. Rows with a null in any of them are not written.
        identity: Identity column, populated with unique IDs by the warehouse on write.
        sort_key: Column used to sort each write into files with non-overlapping ranges.
        partition_by: SQL expression that partitions the table into directories that can be read or
            overwritten independently. If ``sort_key`` is also set, files are sorted but their ranges overlap.
        partition_column, partition_type: Name and type of the partition column exposed to readers.
        max_text_bytes: Maximum size of a string value in UTF-8 bytes. Rows that exceed it are not written.
    """

    name: str
    columns: dict[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    identity: str | None = None
    sort_key: str | None = None
    partition_by: str | None = None
    partition_column: str = "part"
    partition_type: str = "string"
    max_text_bytes: int | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string accepted by Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def supplied(self) -> list[str]:
        """The columns a writer must supply: all except the identity column."""
        return [name for name in self.columns if name != self.identity]


def weekly_partition_expr(column: str) -> str:
    """Return a partition expression that truncates a ``timestamp_ntz`` column to the Monday of its week."""
    return f"trunc(CAST({column} AS date), 'week')"


STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": "decimal(18,0)",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "decimal(18,0)",
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
    key="sessionid",
    required=("sessionid", "ts"),
    max_text_bytes=MAX_TEXT_BYTES,
)

STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_longitude": "decimal(18,0)",
        "artist_latitude": "decimal(18,0)",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "decimal(18,0)",
        "year": "int",
    },
    key="song_id",
    required=("song_id",),
    max_text_bytes=MAX_TEXT_BYTES,
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key="songplay_id",
    required=(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
    ),
    identity="songplay_id",
    partition_by="CAST(start_time AS date)",
    partition_column="play_date",
    partition_type="date",
    max_text_bytes=MAX_TEXT_BYTES,
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="user_id",
    required=("user_id",),
    sort_key="user_id",
    max_text_bytes=MAX_TEXT_BYTES,
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "decimal(18,0)",
    },
    key="song_id",
    required=("song_id",),
    max_text_bytes=MAX_TEXT_BYTES,
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "decimal(18,0)",
        "longitude": "decimal(18,0)",
    },
    key="artist_id",
    required=("artist_id",),
    sort_key="artist_id",
    max_text_bytes=MAX_TEXT_BYTES,
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
    required=("start_time",),
    sort_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)

PLAY_COLUMNS = (
    "artist",
    "song",
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
)
"""Play event columns needed to build the fact table."""

PLAYS_BY_SONG = Table(
    "plays_by_song",
    {name: STAGING_EVENTS.columns[name] for name in PLAY_COLUMNS},
    sort_key="song",
    partition_by="pmod(xxhash64(artist, song), 32)",
    partition_column="bucket",
    partition_type="int",
)
"""Index of staged plays, used by incremental loads to look up earlier plays of a late-arriving song."""
