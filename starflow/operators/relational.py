"""Small relational helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_rename(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select each source column or expression in ``columns``, in order, aliased to its key."""
    return df.select(*columns.values()).toDF(*columns)


def distinct_rows(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Project ``columns`` and deduplicate on all of them. Nulls compare equal, and keys may still repeat."""
    return project_rename(df, columns).distinct()


def max_per_key(
    df: DataFrame, key: str, order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order`` columns of each key's maximum row (nulls sort lowest), plus any ``aggregates``.

    Uses an aggregate rather than a window, so a hot key is partially aggregated before the shuffle.
    """
    aggregated_df = df.groupBy(key).agg(
        F.max(F.struct(*order)).alias("_greatest"), *aggregates
    )
    return aggregated_df.select("*", "_greatest.*").drop("_greatest")


def preview(
    df: DataFrame, num_rows: int = 5, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order) if order else df).limit(num_rows)


def ensure_parallelism(
    df: DataFrame, *keys: str, max_split_factor: int = 8
) -> DataFrame:
    """Repartition a scan that would use at most half the cluster's cores, ahead of expensive per-row work."""
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_partitions * max_split_factor), *keys)
        if 0 < 2 * num_partitions <= num_cores
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job summary rows. ``schema`` is a DDL string like ``"name string, n bigint"``."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
