"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.storage.scratch import CheckpointScope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum size of the Bloom filter in ``prefilter_by_id``, in 64-bit words (one per row).
_FILTER_WORDS = 1 << 20


@contextmanager
def workspace(spark: SparkSession) -> Iterator[CheckpointScope]:
    """Open a checkpoint scope for a multi-step job, deleting shuffle files as soon as each step is checkpointed.

    Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with CheckpointScope() as checkpoint:
            yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    struct_col = unique_column_name(df, "fields")
    return flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Mapping[str, Column], how: str
) -> tuple[DataFrame, str]:
    """Join ``lookup`` as a single struct column to avoid column name collisions with ``df``.

    ``join_keys`` maps lookup columns to expressions over ``df``, compared with null-safe equality.
    Returns the joined DataFrame and the name of the struct column.
    """
    struct_col = unique_column_name(df, "match")
    condition = [
        expr.eqNullSafe(F.col(struct_col)[key]) for key, expr in join_keys.items()
    ]
    return (
        df.join(lookup.select(F.struct("*").alias(struct_col)), condition, how),
        struct_col,
    )


def prefilter_by_id(docs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidates whose ``doc_id`` may be in ``lookup`` and definite non-matches.

    Only the candidates need to be joined, so most text is never shuffled. Membership is tested with a
    size-capped Bloom filter. An oversized lookup only sends more false positives to the join.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    word_index = F.pmod(id_hash, F.lit(_FILTER_WORDS))
    shifts = (F.shiftright(id_hash, num_bits).cast("int") for num_bits in (40, 50))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    bitmask = first_bit.bitwiseOR(second_bit)

    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    joined = docs.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    is_candidate = F.col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(is_candidate).drop(word_col, bits_col), joined.filter(
        ~is_candidate
    ).drop(word_col, bits_col)


def anti_join_docs(
    docs: DataFrame, lookup: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the documents with no match in ``lookup`` on ``doc_id`` and any extra join keys."""
    candidates, unmatched = prefilter_by_id(docs, lookup)
    return unmatched.union(
        join_lookup(
            candidates, lookup, {"doc_id": F.col("doc_id"), **extra_keys}, "left_anti"
        )[0]
    )


def merge_intervals(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping or adjacent ``start``, ``end`` intervals into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > max_previous_end, F.lit(True))
    spans = (
        intervals.withColumn("opens", is_new_span.cast("long"))
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy(*group_cols, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def approx_sample(df: DataFrame, size: int, key: Column) -> DataFrame:
    """Deterministically sample about ``size`` rows by hashing ``key``. Keep all rows if there are at most ``size``."""
    return df.filter(F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1))) < size)
