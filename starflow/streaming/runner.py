"""Start streaming queries that pass each micro-batch to a table writer via ``foreachBatch``."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starflow.storage.filesystem import FileSystem
from starflow.storage.scratch import is_local
from starflow.storage.warehouse import CommitMarker

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_CLUSTER_PARTITIONS = 200
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a query starts and copies them.

    State is stored in RocksDB because it can outgrow memory. Its partition count is fixed at the first
    start, so clusters get at least Spark's default to leave room for scaling out. Local mode gets one
    partition per core, because every partition is committed in every micro-batch.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
        "spark.sql.shuffle.partitions": (
            cores if is_local(spark) else max(cores, _CLUSTER_PARTITIONS)
        ),
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query with the given checkpoint location and trigger interval.

    Attributes:
        checkpoint: Checkpoint location on shared storage. Must be unique to this query.
        interval: Trigger interval, e.g. ``"1 minute"``. If unset, the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, CommitMarker], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its commit marker. A retried batch gets the same marker."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = FileSystem(batch_df.sparkSession, self.checkpoint).read_text(
                f"{self.checkpoint}/metadata"
            )
            write_batch(batch_df, (json.loads(metadata)["id"], batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _state_store_defaults(df.sparkSession):
            return writer.start(checkpointLocation=self.checkpoint)
