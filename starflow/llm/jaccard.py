"""Exact Jaccard self-join over word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two sufficiently similar sets must share one shingle within
short prefixes, two if the prefixes are one longer, and so on (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). Each document uses the prefix length that minimises its estimated cost.

The join has six steps, none of which materialises a row per document pair:

1. Deduplicate documents with identical shingle sets into equivalence classes.
2. Count shingle frequencies across the corpus, and prune classes with too few shared shingles to match.
3. Group classes of equal size that differ only in corpus-unique shingles, such as templated pages, into
   families. They overlap every other class equally, so the class with the smallest id represents them.
4. Sort families to co-locate similar ones, and partition them into blocks of bounded size.
5. Replicate each family only to the tiles (block pairs) in which it shares a prefix shingle.
6. Filter and verify each tile's candidates in one task, which returns a spanning forest and link counts.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.batches import (
    Batches,
    flatten_lists,
    map_arrow_batches,
    rowwise_arrow_udf,
    concat_ranges,
    find_runs,
)
from starflow.llm.fingerprints import repeated_hashes, rolling_hashes, word_hashes
from starflow.llm.frames import (
    anti_join_docs,
    join_lookup,
    prefilter_by_id,
    unique_column_name,
    workspace,
)
from starflow.operators.components import connected_components
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import running_total
from starflow.storage.scratch import CheckpointScope, materialize

# Maximum number of prefix matches that a document can require.
_MAX_MATCHES = 8
# Target number of shingles per block. Block size is also limited by ``block_families``.
_BLOCK_SHINGLES = 1 << 18
# Maximum number of hot shingles whose frequencies are sent to every task.
_LISTED_SHINGLES = 100_000
# High and low halves of a shingle set's 128-bit digest.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_FAMILY_KEY = ["size", "anchor", "length", "shared_digest"]
_ORDERED_SCHEMA = "doc_id long, size long, copies long, anchor long, length int, prefix int, shingles array<long>"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_families: int = 1024,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows``.

    Each document is represented by its set of word shingles, after splitting on ASCII whitespace and
    lowercasing A to Z. A text shorter than ``shingle_words`` is a single shingle. Two documents are linked
    if their Jaccard similarity is at least ``threshold``, evaluated in integer arithmetic. The component
    id is the smallest id in the connected component. Shingles are compared by 64-bit hash.

    Null or blank text has an empty set and no links. Rows with a null id are dropped. The ``n_rows``
    rows that share an id count as one document; if their sets differ, the id is ambiguous, so it has no
    links and reports the largest set size. Text is never truncated, and empty input gives empty output.
    ``block_families`` limits the work per task and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    with workspace(docs.sparkSession) as checkpoint:
        set_summaries = checkpoint(_summarize_shingle_sets(docs, shingle_words))
        by_digest = set_summaries.filter("comparable").groupBy(*_DIGEST_COLUMNS, "size")
        classes = checkpoint(
            by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )

        repeated_shingles = checkpoint(
            repeated_hashes(docs, partial(_fingerprints, width=shingle_words)).drop(
                "place", "later"
            )
        )
        order_fn = partial(
            _order_shingles,
            ratio=ratio,
            hottest=_hot_shingle_frequencies(repeated_shingles),
        )
        candidates = map_arrow_batches(
            _shared_shingles(repeated_shingles, classes, ratio),
            order_fn,
            _ORDERED_SCHEMA,
        )
        ordered_sets = checkpoint(
            candidates.withColumn("shared_digest", F.xxhash64("shingles"))
        )
        checkpoint.release(repeated_shingles)
        families = checkpoint(_build_families(ordered_sets, block_families))

        tiles = _replicate_to_tiles(ordered_sets, families, checkpoint).groupBy(
            "low_block", "high_block"
        )
        tile_links = checkpoint(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, ratio),
                "doc_id long, root long, links long",
            )
        )
        components = checkpoint(
            _class_components(
                classes,
                ordered_sets,
                checkpoint(_family_components(families, tile_links, ratio)),
            )
        )
        return materialize(
            join_broadcast_or_salted(
                set_summaries, components, _DIGEST_COLUMNS, "left"
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce(
                    F.when(F.col("comparable"), F.col("component")), "doc_id"
                ).alias("component_id"),
                F.coalesce(F.when(F.col("comparable"), F.col("links")), F.lit(0)).alias(
                    "n_links"
                ),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are not treated as
    near-duplicates and are kept.
    """
    components = jaccard_join(docs, shingle_words, threshold)
    affected_ids = materialize(
        components.filter("component_id != doc_id OR n_rows > 1").select("doc_id")
    )
    unaffected_docs = anti_join_docs(docs, affected_ids)

    duplicate_ids = components.filter("component_id = doc_id AND n_rows > 1").select(
        "doc_id"
    )
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates, _ = join_lookup(
        prefilter_by_id(docs, duplicate_ids)[0],
        duplicate_ids,
        {"doc_id": F.col("doc_id")},
        "left_semi",
    )
    # Spark applies the window group limit per task before the shuffle, so heavy duplication does not cause skew.
    row_num_col = unique_column_name(docs, "copy")
    row_num = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(F.to_json(F.struct("*")))
    )
    return unaffected_docs.union(
        duplicates.withColumn(row_num_col, row_num)
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    words = word_hashes(text.lower())
    hashes = np.sort(rolling_hashes(words, min(width, len(words)) or 1))
    return hashes[find_runs(hashes)[0]]


def _fingerprints(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = _shingle_set(text, width)
    return shingles, shingles, np.zeros(len(shingles), np.int32)


def _summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def summarize(text: bytes | None) -> tuple[int, int, int]:
        shingles = _shingle_set(text or b"", width)
        return (
            len(shingles),
            *np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist(),
        )

    summary = rowwise_arrow_udf(
        summarize, "size long, digest_high long, digest_low long"
    )(F.col("text").cast("binary"))
    row_summaries = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), summary.alias("set")
    )
    return row_summaries.groupBy("doc_id").agg(
        *(F.max(F.col("set")[name]).alias(name) for name in ("size", *_DIGEST_COLUMNS)),
        F.expr(
            "max(set.size) > 0 AND min(set.digest_high) = max(set.digest_high) AS comparable"
        ),
        F.count("*").alias("n_rows"),
    )


def _hot_shingle_frequencies(repeated_shingles: DataFrame) -> dict[int, int]:
    """Collect the frequencies of the top hot (``crowded``) shingles, since not all of their rows carry a count."""
    hot_shingles = (
        repeated_shingles.filter("crowded AND occurrences IS NOT NULL")
        .select("hash", "occurrences")
        .distinct()
    )
    return dict(
        hot_shingles.orderBy(F.desc("occurrences"), "hash").take(_LISTED_SHINGLES)
    )


def _shared_shingles(
    repeated_shingles: DataFrame, classes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the classes with enough shared shingles to match, along with those shingles and their frequencies.

    Hot shingles get a placeholder frequency of 0. The ``anchor`` is a MinHash value, so most classes in a
    group of near-duplicates share it.
    """
    return (
        repeated_shingles.selectExpr(
            "doc_id", "hash", "IF(crowded, 0, occurrences) AS occurrences"
        )
        .repartition("doc_id")
        .join(classes, "doc_id")
        .groupBy("doc_id", "size", "copies")
        .agg(
            F.collect_list(F.struct("hash", "occurrences")).alias("shared"),
            F.min("hash").alias("anchor"),
        )
        .filter(
            F.size("shared").cast("long") * ratio.denominator
            >= F.col("size") * ratio.numerator
        )
    )


def choose_prefix_length(frequencies: np.ndarray, size: int, ratio: Fraction) -> int:
    """Return the lowest-cost prefix length, given a set's shared shingle frequencies in ascending order.

    Probing costs one step for every other set that contains a prefix shingle. At most one in m probes
    yields a candidate with m matches, and verifying a candidate costs one step per shingle.
    """
    min_overlap = -(-size * ratio.numerator // ratio.denominator)
    if len(frequencies) < min_overlap:
        return 0
    required_matches = np.arange(1, min(_MAX_MATCHES, min_overlap) + 1)
    prefix_lengths = len(frequencies) - min_overlap + required_matches
    probe_costs = np.cumsum(frequencies - 1)[prefix_lengths - 1]
    return int(
        prefix_lengths[
            np.argmin(probe_costs + size * (probe_costs // required_matches))
        ]
    )


def _order_shingles(
    batches: Batches, ratio: Fraction, hottest: dict[int, int]
) -> Batches:
    """Sort each class's shared shingles by ascending frequency and choose its prefix length.

    Hot shingles missing from ``hottest`` default to its lowest frequency. The join remains exact as long
    as all classes use the same ordering.
    """
    default_frequency = min(hottest.values(), default=0)
    for batch in batches:
        prefix_lengths, ordered_sets = [], []
        for size, shared in zip(batch["size"].to_pylist(), batch["shared"]):
            hashes, frequencies = map(np.array, shared.values.flatten())
            is_hot = frequencies == 0
            frequencies[is_hot] = [
                hottest.get(shingle, default_frequency)
                for shingle in hashes[is_hot].tolist()
            ]
            order = np.lexsort((hashes, frequencies))
            order = order[find_runs(hashes[order])[0]]
            prefix_lengths.append(choose_prefix_length(frequencies[order], size, ratio))
            ordered_sets.append(hashes[order])
        yield pa.record_batch(
            {
                **{
                    name: batch[name] for name in ("doc_id", "size", "copies", "anchor")
                },
                "length": pa.array(map(len, ordered_sets), pa.int32()),
                "prefix": pa.array(prefix_lengths, pa.int32()),
                "shingles": pa.array(ordered_sets, pa.list_(pa.int64())),
            }
        )


def _build_families(ordered_sets: DataFrame, block_families: int) -> DataFrame:
    """Return each family's smallest ``doc_id``, number of ``documents`` and assigned ``block``.

    Blocks are filled in anchor order and can span partition boundaries.
    """
    families = ordered_sets.groupBy(*_FAMILY_KEY).agg(
        F.min("doc_id").alias("doc_id"), F.sum("copies").alias("documents")
    )
    weighted = families.withColumn(
        "weight", F.greatest("length", F.lit(_BLOCK_SHINGLES // block_families))
    )
    totals = running_total(weighted, [], ["anchor", "doc_id"], "weight", "total")
    return totals.selectExpr(
        *families.columns, f"(total - weight) div {_BLOCK_SHINGLES} AS block"
    )


def _replicate_to_tiles(
    ordered_sets: DataFrame, families: DataFrame, checkpoint: CheckpointScope
) -> DataFrame:
    """Replicate each family to the tiles in which it shares a prefix shingle with another family."""
    prefixes = ordered_sets.select(
        "doc_id", F.slice("shingles", 1, F.col("prefix")).alias("head")
    ).join(families, "doc_id")
    prefix_shingles = checkpoint(
        prefixes.select("doc_id", "documents", "block", F.explode("head").alias("hash"))
    )
    block_counts = prefix_shingles.groupBy(
        "hash", F.col("block").alias("other")
    ).count()
    block_matches = join_broadcast_or_salted(
        prefix_shingles, block_counts, ["hash"]
    ).filter("other != block OR count > 1")
    tile_key = F.least("block", "other").alias("low_block"), F.greatest(
        "block", "other"
    ).alias("high_block")
    shingle_sets = ordered_sets.select("doc_id", "size", "length", "prefix", "shingles")
    return shingle_sets.join(
        block_matches.select("doc_id", "documents", "block", *tile_key).distinct(),
        "doc_id",
    )


def _join_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Run the similarity join on one tile's families, either within one block or between two blocks."""
    ids, sizes, doc_counts, blocks, lengths, prefix_lengths = (
        tile[name].to_numpy()
        for name in ("doc_id", "size", "documents", "block", "length", "prefix")
    )
    starts = np.cumsum(lengths) - lengths
    suffix_lengths = lengths - prefix_lengths
    vocabulary, shingles = np.unique(
        flatten_lists(tile["shingles"]), return_inverse=True
    )

    build_rows = np.flatnonzero(blocks == tile["high_block"][0].as_py())
    build_keys = shingles[concat_ranges(starts[build_rows], prefix_lengths[build_rows])]
    postings = np.repeat(build_rows, prefix_lengths[build_rows])[np.argsort(build_keys)]
    posting_counts = np.bincount(build_keys, minlength=len(vocabulary))
    posting_starts = np.cumsum(posting_counts) - posting_counts

    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    in_probe_set = np.zeros(len(vocabulary), bool)
    for row in np.flatnonzero(blocks == tile["low_block"][0].as_py()):
        probe_set = shingles[starts[row] : starts[row] + lengths[row]]
        probe_keys = probe_set[: prefix_lengths[row]]
        matches = np.bincount(
            postings[
                concat_ranges(posting_starts[probe_keys], posting_counts[probe_keys])
            ],
            minlength=len(ids),
        )
        min_overlap = -(
            -(sizes + sizes[row])
            * ratio.numerator
            // (ratio.numerator + ratio.denominator)
        )
        # Any overlap beyond the prefix matches must be in the suffix of the set whose prefix ends first.
        max_overlap = np.minimum(
            matches + np.maximum(suffix_lengths, suffix_lengths[row]),
            np.minimum(lengths, lengths[row]),
        )
        candidates = np.flatnonzero(
            (max_overlap >= min_overlap) & ((blocks != blocks[row]) | (ids > ids[row]))
        )
        if not len(candidates):
            continue

        in_probe_set[probe_set] = True
        hits = in_probe_set[
            shingles[concat_ranges(starts[candidates], lengths[candidates])]
        ]
        in_probe_set[probe_set] = False
        overlap = np.add.reduceat(
            hits, np.cumsum(lengths[candidates]) - lengths[candidates], dtype=np.int64
        )
        matched_rows = candidates[overlap >= min_overlap[candidates]]
        link_counts[row] += doc_counts[matched_rows].sum()
        link_counts[matched_rows] += doc_counts[row]
        roots_to_merge = np.append(roots[matched_rows], roots[row])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"doc_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _family_components(
    families: DataFrame, tile_links: DataFrame, ratio: Fraction
) -> DataFrame:
    """Assign components to families whose classes match each other (``close``) or other families (``across``)."""
    components = connected_components(
        tile_links.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    cross_family_links = tile_links.groupBy("doc_id").agg(
        F.sum("links").alias("across")
    )
    close_expr = f"bigint(length) * {ratio.denominator} >= (2 * size - length) * {ratio.numerator} AS close"
    return (
        families.join(cross_family_links, "doc_id", "left")
        .join(components, "doc_id", "left")
        .selectExpr(
            *_FAMILY_KEY,
            "documents",
            "across",
            close_expr,
            "coalesce(component, doc_id) AS component",
        )
        .filter("close OR across > 0")
    )


def _class_components(
    classes: DataFrame, ordered_sets: DataFrame, family_components: DataFrame
) -> DataFrame:
    """Return the component and per-document link count of each class that has at least one link."""
    near_duplicates = join_broadcast_or_salted(
        ordered_sets.drop("prefix", "shingles"), family_components, _FAMILY_KEY
    ).selectExpr(
        "doc_id",
        "component",
        "zeroifnull(across) + IF(close, documents - copies, 0) AS near",
    )
    return (
        classes.join(near_duplicates, "doc_id", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(component, doc_id) AS component",
            "zeroifnull(near) + copies - 1 AS links",
        )
        .filter("links > 0")
    )
