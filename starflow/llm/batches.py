"""Helpers for converting columns between Spark, Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured. Each task holds several off-heap copies of a batch."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2 << 20)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused Arrow memory to the OS on exit. Reused Python workers would otherwise hold it indefinitely."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.default_memory_pool().release_unused()


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""

    def map_partition(batches: Batches) -> Batches:
        with returning_memory():
            yield from func(batches)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def rowwise_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar function as an Arrow UDF that converts one row at a time to Python objects."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply_rowwise, spark_type)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_lists(list_column: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a single NumPy array."""
    return np.concatenate([chunk.flatten().to_numpy() for chunk in list_column.chunks])
