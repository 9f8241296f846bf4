"""Read and list the files under a prefix.

Prefixes follow object store semantics: ``/data/log_data`` matches every file whose path starts with
that string, at any depth, and ``/data/log_data/`` matches only that directory. Paths are relative to
the prefix's parent directory, as in ``log_data/2021/02/events.json``.

All files are included regardless of name or size, except the checksums Hadoop writes next to local files.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starflow.functions.text import parent_dir
from starflow.functions.time import from_epoch_millis_exact
from starflow.operators.relational import create_summary_df, union_all
from starflow.storage.filesystem import FileSystem
from starflow.storage.scratch import materialize

_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]*\.crc$"
# Target bytes per task when reading small files, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 128 << 20, 32 << 10
# Concurrent file reads per task, to hide object store latency, and files per batch.
_OPEN_FILES, _BATCH_FILES = 8, 256
# Maximum number of subdirectories a task lists in addition to its input directories.
_MAX_SUBFOLDERS_PER_TASK = 256


def _split_prefix(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Split a prefix into its fully qualified parent directory and the remainder."""
    parent, _, name = FileSystem(spark, prefix).qualify(prefix).rpartition("/")
    return parent, name + "/" * prefix.endswith("/")


def _relative_path(spark: SparkSession, prefix: str) -> Column:
    """Return each row's source file path, relative to the prefix's parent directory."""
    parent, _ = _split_prefix(spark, prefix)
    decoded = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(
        F.regexp_replace(decoded, "^file:/+", "file:/"), F.lit(len(parent) + 2)
    )


def lines_as_records(lines_df: DataFrame, prefix: str) -> DataFrame:
    """Convert the rows of a text file source to raw records without line numbers."""
    return lines_df.select(
        _relative_path(lines_df.sparkSession, prefix).alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("raw_text"),
    )


def files_as_records(files_df: DataFrame, prefix: str) -> DataFrame:
    """Convert the rows of a whole-text file source to raw records."""
    return files_df.select(
        _relative_path(files_df.sparkSession, prefix).alias("file_path"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("value").alias("raw_text"),
        from_epoch_millis_exact(
            F.unix_millis("_metadata.file_modification_time")
        ).alias("modified_at"),
    )


def read_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Read one raw record per file: ``file_path``, ``line_no`` (1), ``raw_text`` and ``modified_at``.

    Listing and reading run on executors, so this scales to any number of files. Raises if there are none.
    """
    open_filesystem = _filesystem_factory(spark, prefix)
    listing = _files_to_read(spark, prefix)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem()

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(base_path + path) as stream:
                return stream.read()

        with ThreadPoolExecutor(_OPEN_FILES) as pool:
            for batch in batches:
                for file_batch in pa.table(batch).to_batches(_BATCH_FILES):
                    contents = pa.array(
                        pool.map(read_bytes, file_batch["file_path"].to_pylist()),
                        pa.binary(),
                    )
                    yield file_batch.append_column("content", contents)

    files_df = _repartition_by_file(listing).mapInArrow(
        read_partition,
        "file_path string, size_bytes long, modified_ms long, content binary",
    )
    return files_df.select(
        "file_path",
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("content").cast("string").alias("raw_text"),
        from_epoch_millis_exact("modified_ms").alias("modified_at"),
    )


def read_lines(
    spark: SparkSession, prefix: str, *, numbered: bool = False
) -> DataFrame:
    """Read one raw record per line: ``file_path``, ``line_no`` and ``raw_text``. Raises if there are no files.

    Large files are split across tasks, and no task knows how many lines precede its split.
    ``line_no`` may therefore be null unless ``numbered`` is set, which materializes the lines.
    """
    listing = _files_to_read(spark, prefix)
    pattern = FileSystem(spark, prefix).pattern_for(prefix)
    lines_df = spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True)
    records = (
        _add_line_numbers(lines_df, prefix)
        if numbered
        else lines_as_records(lines_df, prefix)
    )

    # Spark's file sources skip names that start with "_" or ".", so read those files separately.
    visible_files = spark.read.load(
        pattern, "binaryFile", recursiveFileLookup=True
    ).select(_relative_path(spark, prefix))
    hidden_files = materialize(
        listing.where("size_bytes > 0").join(
            visible_files.toDF("file_path"), "file_path", "left_anti"
        )
    )
    return (
        records
        if hidden_files.isEmpty()
        else records.union(_stream_lines(hidden_files, prefix))
    )


def _stream_lines(listing: DataFrame, prefix: str) -> DataFrame:
    open_filesystem = _filesystem_factory(listing.sparkSession, prefix)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem()
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with io.BufferedReader(
                filesystem.open_input_stream(base_path + path)
            ) as stream:
                lines_read = 0
                while lines := [
                    line.removesuffix(b"\n") for line in stream.readlines(4 << 20)
                ]:
                    line_numbers = range(
                        lines_read + 1, (lines_read := lines_read + len(lines)) + 1
                    )
                    yield pa.record_batch(
                        {
                            "file_path": [path] * len(lines),
                            "line_no": line_numbers,
                            "line": lines,
                        }
                    )

    lines_df = _repartition_by_file(listing).mapInArrow(
        read_partition, "file_path string, line_no long, line binary"
    )
    return lines_df.selectExpr("file_path", "line_no", "string(line) AS raw_text")


def _files_to_read(spark: SparkSession, prefix: str) -> DataFrame:
    listing = _list_files_recursively(spark, prefix).where(
        ~F.col("file_path").rlike(_CHECKSUM_FILE_PATTERN)
    )
    if listing.isEmpty():
        raise FileNotFoundError(f"no files under {prefix}")
    return listing


def _repartition_by_file(listing: DataFrame) -> DataFrame:
    cost_bytes = listing.agg(F.sum(F.col("size_bytes") + _OPEN_BYTES)).first()[0]
    num_partitions = max(
        cost_bytes // _TASK_BYTES, listing.sparkSession.sparkContext.defaultParallelism
    )
    return listing.repartition(num_partitions, "file_path")


def _filesystem_factory(
    spark: SparkSession, prefix: str
) -> Callable[[], tuple[fs.FileSystem, str]]:
    """Return a factory that tasks call to get the prefix's Arrow file system and the base for relative paths."""
    parent, _ = _split_prefix(spark, prefix)
    filesystem_uri, base = FileSystem(spark, prefix).arrow_location(f"{parent}/")

    def open_filesystem() -> tuple[fs.FileSystem, str]:
        filesystem, root = fs.FileSystem.from_uri(filesystem_uri)
        return filesystem, f"{root.rstrip('/')}{base}/"

    return open_filesystem


def _add_line_numbers(lines_df: DataFrame, prefix: str) -> DataFrame:
    # Materialize rather than scan twice: Spark may split files differently after executors are added or removed.
    indexed_lines = materialize(
        lines_df.select(
            _relative_path(lines_df.sparkSession, prefix).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_text"),
        )
    )
    blocks = indexed_lines.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"), F.min("position").alias("first")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("lines")
    offsets = blocks.select(
        "file_path", "block", (lines_before - F.col("first") + 1).alias("offset")
    )
    return indexed_lines.join(offsets, ["file_path", "block"]).selectExpr(
        "file_path", "position + offset AS line_no", "raw_text"
    )


def list_source_files(spark: SparkSession, prefix: str) -> DataFrame:
    """List every file under a prefix with its size, including empty files. No file is opened."""
    return describe_listing(
        _list_files_recursively(spark, prefix), _split_prefix(spark, prefix)[1]
    )


def _list_files_recursively(spark: SparkSession, prefix: str) -> DataFrame:
    """List files on the executors, so the full listing is never collected on one node.

    Each task traverses subdirectories up to a limit. The rest are repartitioned for the next pass.
    """
    open_filesystem, (_, relative_prefix) = _filesystem_factory(
        spark, prefix
    ), _split_prefix(spark, prefix)
    schema = pa.schema(
        {"file_path": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
    )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem()
        for batch in batches:
            queue = deque(batch["file_path"].to_pylist())
            remaining_calls = len(queue) + _MAX_SUBFOLDERS_PER_TASK
            while queue and remaining_calls:
                directory, files, remaining_calls = (
                    queue.popleft(),
                    [],
                    remaining_calls - 1,
                )
                for entry in filesystem.get_file_info(
                    fs.FileSelector(base_path + directory, allow_not_found=True)
                ):
                    path = f"{directory}/{entry.base_name}".lstrip("/")
                    if not f"{path}/".startswith(relative_prefix):
                        continue
                    if entry.is_file:
                        files.append(
                            dict(
                                zip(
                                    schema.names,
                                    (path, entry.size, (entry.mtime_ns or 0) // 10**6),
                                )
                            )
                        )
                    else:
                        queue.append(path)
                yield pa.RecordBatch.from_pylist(files, schema)
            yield pa.RecordBatch.from_pylist(
                [{"file_path": directory} for directory in queue], schema
            )

    listings = []
    directories = create_summary_df(spark, [("",)], "file_path string")
    while True:
        listings.append(
            materialize(
                directories.mapInArrow(list_directories, from_arrow_schema(schema))
            )
        )
        pending_dirs = listings[-1].where(F.isnull("size_bytes")).select("file_path")
        if pending_dirs.isEmpty():
            return union_all(listings).where(F.isnotnull("size_bytes"))
        directories = pending_dirs.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )


def describe_listing(file_sizes: DataFrame, prefix: str) -> DataFrame:
    """Filter a (``file_path``, ``size_bytes``) listing by prefix, and add ``prefix`` and ``folder`` columns."""
    listing = file_sizes.where(F.col("file_path").startswith(prefix))
    return listing.select(
        F.lit(prefix).alias("prefix"),
        "file_path",
        parent_dir("file_path").alias("folder"),
        "size_bytes",
    )
