"""Row numbers, running totals and lead/lag for arbitrarily large groups.

A standard window sorts each group in a single task. These operators split a group into partitions,
process the partitions in parallel, and then combine them using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starflow.functions.time import HOUR_MS, floor_divide
from starflow.operators.joins import join_null_safe
from starflow.storage.scratch import materialize

Order = Sequence[Column | str]

_SAMPLED_PER_BURST, _LARGEST_BURSTS = 100, 1000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark pushes the limit below the shuffle, so a skewed group is never sent to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= limit)


def distinct_range_partitioned(df: DataFrame) -> DataFrame:
    """Deduplicate rows and range-partition them by all columns, using one shuffle and one sort."""
    partitioned_df = df.repartitionByRange(*df.columns)
    return top_per_group(partitioned_df, df.columns, df.columns[:1], 1, "_copy").drop(
        "_copy"
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, arranged: bool = False
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id ``_range`` and an increasing ``_position``.

    The result is materialized because Spark resamples the range boundaries on every recomputation.
    """
    sorted_df = (
        df if arranged else df.repartitionByRange(*group_cols, *order_by)
    ).sortWithinPartitions(*group_cols, *order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _range_offset(subtotal_col: str, group_cols: Sequence[str]) -> Column:
    """Sum the subtotals of a group's preceding partitions. The window input has one row per partition."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(subtotal_col).over(preceding_window), F.lit(0))


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    arranged: bool = False,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``. Numbering is global if ``group_cols`` is empty.

    Set ``arranged`` to skip repartitioning when the input is already range-partitioned in this order,
    e.g. by ``distinct_range_partitioned``.
    """
    partitioned_df = _range_partition(df, group_cols, order_by, arranged)
    partition_stats = partitioned_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets = partition_stats.select(
        *group_cols,
        "_range",
        (_range_offset("_rows", group_cols) - F.col("_first") + 1).alias("_offset"),
    )
    # Without groups there is one offset per partition. Broadcast explicitly, as Spark estimates their size from the input.
    joined_df = join_null_safe(
        partitioned_df,
        offsets if group_cols else F.broadcast(offsets),
        [*group_cols, "_range"],
        "inner",
    )
    return joined_df.select(
        *df.columns, (F.col("_position") + F.col("_offset")).alias(output_col)
    )


def assign_identity(
    df: DataFrame,
    id_col: str,
    order_by: Order,
    seed: int = 0,
    step: int = 1,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Prepend a dense surrogate key column. The ids are deterministic if ``order_by`` has no ties."""
    numbered_df = number_rows(df, [], order_by, id_col, arranged)
    return numbered_df.select(
        ((F.col(id_col) - 1) * step + seed).alias(id_col), *df.columns
    )


def zip_with_index(
    df: DataFrame, index_col: str, start_index: int
) -> tuple[DataFrame, int]:
    """Add a consecutive index from ``start_index`` without a shuffle, and also return the next unused index.

    The first pass counts the rows per partition, and the second offsets each partition by the preceding
    counts. The plan is pinned beforehand, so both passes run the same tasks over the same shuffle files.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    pinned_df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )
    counts = dict(
        pinned_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(internal_rdd.getNumPartitions())
            ),
            initial=start_index,
        )
    )
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.spark_partition_id()]
    return (
        pinned_df.withColumn(
            index_col, offset + F.monotonically_increasing_id() % 2**33
        ),
        offsets[-1],
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned_df = _range_partition(df, group_cols, order_by)
    subtotals = partitioned_df.groupBy(*group_cols, "_range").agg(
        F.sum(value_col).alias("_subtotal")
    )
    offsets = subtotals.select(
        *group_cols, "_range", _range_offset("_subtotal", group_cols).alias("_offset")
    )
    local_cumsum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_range").orderBy("_position")
    )
    joined_df = join_null_safe(
        partitioned_df, offsets, [*group_cols, "_range"], "inner"
    )
    return joined_df.select(
        *df.columns, (local_cumsum + F.col("_offset")).alias(output_col)
    )


def with_adjacent_row(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    *,
    previous: bool = False,
    slice_ms: int = HOUR_MS,
    burst_rows: int = 1_000_000,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a struct with the ``order_by`` columns of the group's next row, like ``lead``.

    Args:
        order_by: Sort columns, the first in epoch milliseconds. With a single column, ties are allowed and
            the adjacent row has the next distinct timestamp. With several, rows must be distinct.
        previous: Use the previous row instead, like ``lag``.
        slice_ms: Width of the time buckets that each group is split into. Buckets are sorted independently.
        burst_rows: Approximate row count at which a bucket is split further by millisecond.
        keys_from: Detecting hot buckets requires a scan of ``df``. Pass a DataFrame with the same groups
            and timestamps here if it is cheaper to scan.
    """
    reverse_sort = F.asc if previous else F.desc
    time_bucket = floor_divide(order_by[0], slice_ms)
    is_hot_bucket = _is_hot_key(
        F.xxhash64(group_col, time_bucket),
        df if keys_from is None else keys_from,
        burst_rows,
    )
    bucketed_df = df.withColumns(
        {"_slice": time_bucket, "_moment": F.when(is_hot_bucket, F.col(order_by[0]))}
    )

    def build_row_struct(
        window_fn: Callable[[Column], Column], window: WindowSpec
    ) -> Column:
        # A struct passed to a window function would be built before the shuffle and shuffled along with its columns.
        columns = (
            window_fn(F.col(column)).over(window).alias(column) for column in order_by
        )
        return F.when(window_fn(F.lit(True)).over(window), F.struct(*columns))

    # Sorting in reverse makes the adjacent row the last preceding row, which is cheap to compute.
    bucket_window = Window.partitionBy(group_col, "_slice", "_moment").orderBy(
        *map(reverse_sort, order_by)
    )
    if len(order_by) == 1:
        adjacent_row = build_row_struct(
            F.last, bucket_window.rangeBetween(Window.unboundedPreceding, -1)
        )
    else:
        adjacent_row = build_row_struct(F.lag, bucket_window)
    bucket_head = build_row_struct(
        F.last,
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    adjacent_df = bucketed_df.withColumns(
        {output_col: adjacent_row, "_opening": bucket_head}
    )

    cross_bucket_window = (
        Window.partitionBy(group_col)
        .orderBy(reverse_sort(order_by[0]))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    boundary_df = adjacent_df.filter(F.isnull(output_col)).withColumn(
        output_col, F.last("_opening").over(cross_bucket_window)
    )
    return (
        adjacent_df.filter(F.isnotnull(output_col))
        .unionByName(boundary_df)
        .drop("_slice", "_moment", "_opening")
    )


def _is_hot_key(key: Column, df: DataFrame, min_rows: int) -> Column:
    """Flag keys estimated to have at least ``min_rows`` rows. Sampling error affects load balance, never results."""
    fraction = min(_SAMPLED_PER_BURST / min_rows, 1.0)
    counts = (
        df.sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= min_rows * fraction)
    )
    return key.isin(
        [value for value, _ in counts.orderBy(F.desc("count")).take(_LARGEST_BURSTS)]
    )
