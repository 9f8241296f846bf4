"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss. Each scratch folder
has a unique name and is removed when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starflow.storage.filesystem import FileSystem, ManagedFolder, escape_glob


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master == "local" or spark.sparkContext.master.startswith(
        "local["
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starflow-"))
    return sc.getCheckpointDir()


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    checkpoint_dir = _get_checkpoint_dir(spark)
    folder = ManagedFolder(FileSystem(spark, checkpoint_dir), checkpoint_dir, label)
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    return _create_managed_folder(spark, label).path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back to truncate their lineage.

    Unlike a Spark checkpoint, the result has size statistics and supports column pruning.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


class CheckpointScope:
    """Context manager that materializes intermediate results and deletes them on exit.

    A DataFrame used after the block must not depend on them: pass it through ``materialize`` first.
    """

    def __init__(self) -> None:
        self._copies: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release_all_but()

    def __call__(self, rows: DataFrame) -> DataFrame:
        folder = _create_managed_folder(rows.sparkSession, "state")
        checkpoint_df = _write_and_read(rows, folder.path)
        self._copies.append((checkpoint_df, folder))
        return checkpoint_df

    def release(self, *checkpoints: DataFrame) -> None:
        """Delete checkpoints that are no longer needed without waiting for the scope to exit."""
        released_ids = set(map(id, checkpoints))
        for df, folder in self._copies:
            if id(df) in released_ids:
                folder.remove()
        self._copies = [
            (df, folder) for df, folder in self._copies if id(df) not in released_ids
        ]

    def release_all_but(self, *retained: DataFrame) -> None:
        retained_ids = set(map(id, retained))
        self.release(*(df for df, _ in self._copies if id(df) not in retained_ids))


class RollingCheckpoint(CheckpointScope):
    """Checkpoint scope for iterative algorithms that retains only the two most recent checkpoints."""

    def __call__(self, rows: DataFrame) -> DataFrame:
        latest = super().__call__(rows)
        self.release(*(df for df, _ in self._copies[:-2]))
        return latest


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
