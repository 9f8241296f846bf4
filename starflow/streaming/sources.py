"""Streaming sources that read new files from a directory or path prefix.

Spark ignores files whose name or directory starts with ``_`` or ``.``, so upload each file under such a
name and rename it once it is complete. Spark also lists the entire prefix for every micro-batch. With
millions of files, use a separate prefix per time period or switch to incremental loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starflow.sources.files import files_as_records, lines_as_records
from starflow.storage.filesystem import escape_glob

# Approximate maximum micro-batch size, in bytes, when processing a backlog.
BATCH_BYTES = 64 * 2**30


def _stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream rows from the Parquet files in a directory and its subdirectories."""
    return _stream_reader(spark, batch_bytes).schema(schema).parquet(escape_glob(path))


def stream_log_files(
    spark: SparkSession, prefix: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from the log files under a prefix as raw records."""
    return lines_as_records(
        _stream_reader(spark, batch_bytes).text(
            escape_glob(prefix) + "*", lineSep="\n"
        ),
        prefix,
    )


def stream_song_files(
    spark: SparkSession, prefix: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the song files under a prefix as raw records."""
    return files_as_records(
        _stream_reader(spark, batch_bytes).text(
            escape_glob(prefix) + "*", wholetext=True
        ),
        prefix,
    )
