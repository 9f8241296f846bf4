"""Archives: many small source files compacted into the rows of a few large Parquet files.

Opening one file per song dominates the cost of loading the catalog, and an archive incurs that cost once.
The JSON compresses so well that only a task or two would parse a small archive, so those are repartitioned first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.relational import ensure_parallelism
from starflow.storage.warehouse import Warehouse
from starflow.tables import Table

LOG_ARCHIVE = Table(
    "log_archive", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)
MAPPING_ARCHIVE = Table(
    "mapping_archive", {"column_no": "bigint", "json_path": "string"}
)
SONG_ARCHIVE = Table(
    "song_archive",
    {
        "file_path": "string",
        "shelf": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
    key="file_path",
    partition_by="url_encode(shelf)",
)


def read_archive(spark: SparkSession, location: str, table: Table) -> DataFrame | None:
    """Read an archive from a ``.parquet`` path or a warehouse table. Return None if ``location`` is neither."""
    parent, _, name = location.rstrip("/").rpartition("/")
    if name.endswith(".parquet"):
        return spark.read.schema(table.ddl).parquet(location)
    if name == table.name and (warehouse := Warehouse(spark, parent or ".")).exists(
        name
    ):
        return warehouse.read(table)
    return None


def log_archive_to_records(archive_df: DataFrame) -> DataFrame:
    """Convert log archive rows to raw records."""
    return ensure_parallelism(
        archive_df.selectExpr("file_path", "line_no", "line_text AS raw_text"),
        "file_path",
        "line_no",
    )


def song_archive_to_records(archive_df: DataFrame) -> DataFrame:
    """Convert song archive rows to raw records."""
    return ensure_parallelism(
        archive_df.selectExpr(
            "file_path", "1L AS line_no", "file_text AS raw_text", "modified_at"
        ),
        "file_path",
    )


def archive_song_files(warehouse: Warehouse, raw_songs: DataFrame) -> None:
    """Overwrite the warehouse's song archive with the unparsed files, partitioned by ``shelf``.

    ``shelf`` is the file's first directory below the prefix, or ``other`` if there is none.
    """
    first_subdir = F.regexp_extract("file_path", "^[^/]*/([^/]*)/", 1)
    partition_value = F.coalesce(F.nullif(first_subdir, F.lit("")), F.lit("other"))
    warehouse.create(SONG_ARCHIVE)
    warehouse.replace(
        SONG_ARCHIVE,
        raw_songs.withColumns(
            {"shelf": partition_value, "file_text": F.col("raw_text")}
        ),
    )


def archived_sizes(raw_df: DataFrame, *, lines: bool) -> DataFrame:
    """Compute each archived file's size in bytes. With ``lines``, sum its lines plus one line feed each."""
    size_bytes = F.octet_length("raw_text").cast("bigint")
    if lines:
        return raw_df.groupBy("file_path").agg(
            F.sum(size_bytes + 1).alias("size_bytes")
        )
    return raw_df.select("file_path", size_bytes.alias("size_bytes"))
