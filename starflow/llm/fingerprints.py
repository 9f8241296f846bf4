"""Rabin-Karp hashing of word windows and corpus-wide counting of duplicate hashes.

A corpus has about as many windows as words, so this count is the largest shuffle in deduplication.
Tasks therefore pack the hashes for each bucket into a single row of arrays (a packet). The bucket
count scales with the corpus so that each bucket fits in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import (
    flatten_lists,
    map_arrow_batches,
    returning_memory,
    find_runs,
)

# Odd multipliers for two independent polynomial hashes modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
# Bytes of text whose hashes are held in memory at once: per chunk before the shuffle, and per bucket after it.
_CHUNK_BYTES, _BUCKET_BYTES = 2 << 20, 4 << 20
# Hashes with more occurrences than this in one chunk are pre-aggregated map-side instead of in their bucket.
_HOT_HASH_THRESHOLD = 8

_PACKET_SCHEMA = "bucket long, hash array<long>, doc_id array<long>, place array<int>, weight array<int>"
_REPEAT_SCHEMA = "doc_id long, place int, hash long, later boolean, occurrences long, crowded boolean"

Fingerprinter = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]
"""Maps a text to its hashes, the corresponding secondary hashes used for bucketing, and their positions."""


def word_hashes(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and hash each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` words. Runtime is independent of ``width``."""
    num_windows = max(len(words) - width + 1, 0)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(np.full(len(words), base, np.uint64)), out=sums[1:])
    return (sums[width:] - sums[:num_windows]) * np.cumprod(
        np.full(num_windows, pow(base, -1, 1 << 64), np.uint64)
    )


def repeated_hashes(docs: DataFrame, fingerprinter: Fingerprinter) -> DataFrame:
    """Return one row per occurrence of each hash shared by documents with different IDs.

    Output columns: ``doc_id``, ``place``, ``hash``, ``later`` (the hash also occurs under a lower ID) and
    ``occurrences`` (corpus-wide count). Rows with a null ID or text are ignored.

    To avoid skew, hot hashes (flagged ``crowded``) are pre-aggregated per chunk, where their later
    occurrences are already known to be duplicates. Only their count goes to the hash's bucket; the rows
    are bucketed by ``doc_id`` and returned with null ``occurrences``. The hash's other rows hold the total.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    num_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Hashes are several times larger than their text, so allow a similar multiple of the configured shuffle partitions.
    configured = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = num_bytes // _BUCKET_BYTES
    num_tasks = min(max(target, configured), 5 * configured)
    pack = partial(
        _pack_by_bucket,
        fingerprinter=fingerprinter,
        buckets=num_tasks * max(round(target / num_tasks), 1),
    )
    # Sort for determinism, so a retried task builds the same chunks and emits the same packets.
    packets = map_arrow_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack, _PACKET_SCHEMA
    )
    shuffled = packets.withColumn(
        "task", (F.col("bucket") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return shuffled.groupBy("task", "bucket").applyInArrow(
        _find_repeats, _REPEAT_SCHEMA
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, bytes]]]:
    chunk, chunk_bytes = [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns):
            chunk.append((doc_id.as_py(), text.as_py()))
            chunk_bytes += len(chunk[-1][1]) + 64
            if chunk_bytes >= _CHUNK_BYTES:
                yield chunk
                chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _pack_by_bucket(
    batches: Iterator[pa.RecordBatch], fingerprinter: Fingerprinter, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        fingerprints = [fingerprinter(text) for _, text in chunk]
        ids = np.repeat(
            [doc_id for doc_id, _ in chunk],
            [len(hashes) for hashes, _, _ in fingerprints],
        )
        hashes, bucket_hashes, positions = map(np.concatenate, zip(*fingerprints))
        if not len(hashes):
            continue
        weights = _occurrence_weights(hashes, ids)
        bucket_ids = (
            np.where(weights > 0, (bucket_hashes >> 24).view(np.int64), ids) % buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        starts, _ = find_runs(bucket_ids[order])
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        columns = {
            "hash": hashes.view(np.int64),
            "doc_id": ids,
            "place": positions,
            "weight": weights,
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch({"bucket": bucket_ids[order[starts]], **list_columns})


def _occurrence_weights(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return each occurrence's weight: 1 by default, 0 if pre-aggregated, or more if it holds the aggregated count."""
    order = np.argsort(hashes)
    _, counts = find_runs(hashes[order])
    hot_indices = order[np.repeat(counts > _HOT_HASH_THRESHOLD, counts)]
    hot_indices = hot_indices[np.lexsort((ids[hot_indices], hashes[hot_indices]))]
    weights = np.ones(len(hashes), np.int32)
    if len(hot_indices):
        starts, counts = find_runs(hashes[hot_indices])
        is_preaggregated = ids[hot_indices] > np.repeat(
            ids[hot_indices[starts]], counts
        )
        weights[hot_indices[is_preaggregated]] = 0
        weights[hot_indices[starts]] += np.add.reduceat(
            is_preaggregated, starts, dtype=np.int32
        )
    return weights


def _find_repeats(packets: pa.Table) -> pa.Table:
    with returning_memory():
        return _repeats_in_bucket(packets)


def _repeats_in_bucket(packets: pa.Table) -> pa.Table:
    order = _repeated_hash_indices(
        flatten_lists(packets["hash"]), flatten_lists(packets["weight"])
    )
    hashes, ids, positions, weights = (
        flatten_lists(packets[name])[order]
        for name in ("hash", "doc_id", "place", "weight")
    )
    starts, counts = find_runs(hashes)

    def aggregate_by_hash(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, starts), counts)

    is_preaggregated = weights == 0
    is_hot = is_preaggregated | aggregate_by_hash(np.logical_or, weights > 1)
    is_duplicate = is_preaggregated | (ids > aggregate_by_hash(np.minimum, ids))
    is_shared = is_hot | aggregate_by_hash(np.logical_or, is_duplicate)
    occurrences = pa.array(
        aggregate_by_hash(np.add, weights.astype(np.int64)), mask=is_preaggregated
    )
    columns = {
        "doc_id": ids,
        "place": positions,
        "hash": hashes,
        "later": is_duplicate,
        "occurrences": occurrences,
    }
    return pa.table({**columns, "crowded": is_hot}).filter(is_shared)


def _repeated_hash_indices(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once, including pre-aggregated ones, sorted by hash."""
    order = np.argsort(hashes)
    _, counts = find_runs(hashes[order])
    return order[np.repeat(counts > 1, counts) | (weights[order] != 1)]
