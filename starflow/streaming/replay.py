"""Replay historical data through a streaming query to backfill its tables and state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starflow.operators.concurrency import map_concurrently
from starflow.storage.filesystem import FileSystem
from starflow.storage.scratch import create_scratch_folder
from starflow.streaming.runner import Runner
from starflow.streaming.sources import stream_parquet


def replay(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    num_batches: int = 3,
) -> None:
    """Replay each table as a stream of ``num_batches`` micro-batches, in stored order.

    After each batch is delivered, ``start_query(*streams, runner=...)`` runs until it has processed all
    available input. Every run after the first resumes from the query's checkpoint.
    """
    spark = tables[0].sparkSession
    runner = Runner(create_scratch_folder(spark, "checkpoint"))
    fs = FileSystem(spark, runner.checkpoint)
    folders = map_concurrently(
        spark, lambda df: _write_micro_batches(df, num_batches), tables
    )
    streams = [
        stream_parquet(spark, f"{folder}/arrived", df.schema)
        for folder, df in zip(folders, tables)
    ]
    for batch_index in range(num_batches):
        for folder in folders:
            if fs.exists(f"{folder}/waiting/wave={batch_index}"):
                fs.move(
                    f"{folder}/waiting/wave={batch_index}",
                    f"{folder}/arrived/{batch_index}",
                )
        start_query(*streams, runner=runner).awaitTermination()


def _write_micro_batches(df: DataFrame, num_batches: int) -> str:
    folder = create_scratch_folder(df.sparkSession, "replay")
    FileSystem(df.sparkSession, folder).make_folder(f"{folder}/arrived")
    indexed_df = df.withColumn("wave", F.monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "wave", [i / num_batches for i in range(1, num_batches + 1)], 0.01
    )[:-1]
    batch_index = sum(
        ((F.col("wave") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    indexed_df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
        f"{folder}/waiting"
    )
    return folder
