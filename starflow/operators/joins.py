"""Join operators that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.storage.scratch import materialize

# Target number of salt buckets per shuffle task, and the fraction of rows sampled to detect hot keys.
_SALTS_PER_TASK = 4
_PROBE_FRACTION = 0.02
# Maximum number of keys or Bloom filter words to broadcast, at eight bytes each.
MAX_BROADCAST_KEYS = 2_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_broadcast_or_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table without sending all rows of a hot key to one task.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling ``rows``.
    Otherwise hot keys are salted, and only their lookup rows are replicated, once per salt.
    Exact duplicates get the same salt, so a large group of them is left to adaptive query
    execution, which can always split this join's skewed partitions because both sides are
    shuffled solely for this join.

    Args:
        on: Join key columns, present on both sides. Nulls never match.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_from: Detecting hot keys requires a scan of ``rows``. Pass a DataFrame with the same
            keys here if it is cheaper to scan.
        sized_like: Spark estimates a join's size as the product of its inputs. If the lookup is
            derived from a join, pass a DataFrame of the same size to use for the estimate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if fits_broadcast(lookup if sized_like is None else sized_like):
        return rows.join(F.broadcast(lookup), list(on), how)

    num_salts = _salts_per_key(rows if keys_from is None else keys_from, on)
    # Derive the salt from the row's values so partitioning is deterministic across task retries.
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_skewed(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with hot keys on either side. Each side is salted and replicated across the other's salts."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on))
    salts = {
        "_left_salt": _salts_per_key(left, on),
        "_right_salt": _salts_per_key(right, on),
    }

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = rows.withColumn(
            salt_col, F.pmod(F.hash(*rows.columns), salts[salt_col])
        )
        return salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), salts[other_salt_col] - 1))
        )

    return (
        salt_and_replicate(left, *salts)
        .join(salt_and_replicate(right, *reversed(salts)), [*on, *salts])
        .drop(*salts)
    )


def _salts_per_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Estimate the number of salt buckets for each key. This affects partition balance, never the join result."""
    num_buckets = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    counts = (
        rows.select(*on)
        .sample(_PROBE_FRACTION, seed=0)
        .selectExpr(f"{key_hash} AS key")
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count"), "key").take(num_buckets + 1))
    bucket_size = max(top_counts.pop(None, 0) / num_buckets, 1)
    hot_key_salts = {
        value: math.ceil(count / bucket_size)
        for value, count in top_counts.items()
        if count > bucket_size
    }
    if not hot_key_salts:
        return F.lit(1)
    key_literals = ", ".join(f"{value}L" for value in hot_key_salts)
    map_entries = ", ".join(
        f"{value}L, {num_salts}" for value, num_salts in hot_key_salts.items()
    )
    return F.expr(
        f"IF({key_hash} IN ({key_literals}), map({map_entries})[{key_hash}], 1)"
    )


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, on: Sequence[str], batch_size: int
) -> DataFrame:
    """Drop nearly all ``rows`` whose key is not in ``batch``, without shuffling ``rows``.

    ``batch_size`` is an upper bound on the batch's row count. Matching rows are always kept, with nulls
    treated as equal. A batch too large to broadcast is reduced to a fixed-size Bloom filter, whose false
    positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    if batch_size <= MAX_BROADCAST_KEYS:
        return rows.join(
            F.broadcast(batch.select(key_hash.alias("_key"))),
            key_hash == F.col("_key"),
            "left_semi",
        )
    word_index = F.expr(f"pmod(_key >> 18, {MAX_BROADCAST_KEYS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_key >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = (
        batch.select(key_hash.alias("_key"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return (
        rows.withColumn("_key", key_hash)
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_key")
    )


def build_id_lookup(
    lookup: DataFrame, step: int = 1, block_size: int = 4096
) -> Callable[[DataFrame], DataFrame]:
    """Materialize a range-encoded copy of ``lookup`` and return a function that inner joins rows to it.

    The first column must be a unique integer ID. Within each block, IDs with the same values are stored
    as one range if they increase by ``step`` without gaps, and as an explicit list otherwise. The result
    is usually small enough to broadcast, which avoids shuffling the joined rows.
    """
    id_col, *value_cols = lookup.columns
    block_cols = {
        "_lane": F.pmod(id_col, F.lit(step)),
        "_block": F.expr(f"`{id_col}` div {step * block_size}"),
    }
    groups = (
        lookup.withColumns(block_cols)
        .groupBy(*block_cols, *value_cols)
        .agg(F.collect_list(id_col).alias("_ids"))
    )
    min_id = F.array_min("_ids")
    max_id = F.array_max("_ids")
    has_gaps = max_id - min_id > (F.size("_ids") - 1) * step
    ranges = materialize(
        groups.withColumns(
            {"_first": min_id, "_last": max_id, "_ids": F.when(has_gaps, F.col("_ids"))}
        )
    )
    contains_id = f"`{id_col}` BETWEEN _first AND _last AND (_ids IS NULL OR array_contains(_ids, `{id_col}`))"

    def join_lookup(rows: DataFrame) -> DataFrame:
        joined = join_broadcast_or_salted(
            rows.withColumns(block_cols), ranges, list(block_cols)
        )
        return joined.filter(contains_id).select(*rows.columns, *value_cols)

    return join_lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from the left side."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
