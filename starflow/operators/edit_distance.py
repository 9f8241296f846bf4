"""Find all pairs of strings within a small edit distance, without comparing every pair.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and near its
original position (Li et al., "Pass-Join", 2011), so only strings that share such a segment are compared.
Strings that share a very frequent segment are matched on their deletion neighbourhoods
instead (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).

These join keys replicate each string many times, so groups with few strings on either side are compared directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import join_skewed, join_broadcast_or_salted
from starflow.storage.scratch import materialize

# Groups with at most this many pairs per string are compared directly.
_DIRECT_PAIRS_PER_TEXT = 128


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    group_col: str,
    probe_col: str,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with the same ``group_col`` value whose strings are at most ``max_distance`` edits apart.

    ``probe_col`` and ``target_col`` name the string columns. The result has the columns of both sides and
    their edit ``distance``.
    """
    pair_counts = _pairs_per_text(probes, targets, group_col)
    large_groups = materialize(
        pair_counts.filter(F.col("pairs") > _DIRECT_PAIRS_PER_TEXT).select(group_col)
    )

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            join_broadcast_or_salted(df, large_groups, [group_col], how)
            for df in (probes, targets)
        ]

    candidates = join_skewed(*filter_inputs("left_anti"), [group_col])
    if not large_groups.isEmpty():
        candidates = candidates.unionByName(
            _candidate_pairs(
                *filter_inputs("left_semi"),
                group_col,
                probe_col,
                target_col,
                max_distance,
            )
        )
    with_distance = candidates.withColumn(
        "distance", F.levenshtein(probe_col, target_col)
    )
    has_similar_length = (
        F.abs(F.length(probe_col) - F.length(target_col)) <= max_distance
    )
    return with_distance.filter(
        has_similar_length & (F.col("distance") <= max_distance)
    ).distinct()


def _pairs_per_text(probes: DataFrame, targets: DataFrame, *key_cols: str) -> DataFrame:
    """Compute ``pairs`` for each key: the number of probe-target pairs divided by the number of strings."""
    combined = probes.selectExpr(*key_cols, "1 AS probes").union(
        targets.selectExpr(*key_cols, "0")
    )
    return combined.groupBy(*key_cols).agg(
        (F.sum("probes") * (1 - F.sum("probes") / F.count("*"))).alias("pairs")
    )


def _candidate_pairs(
    probes: DataFrame,
    targets: DataFrame,
    group_col: str,
    probe_col: str,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Return pairs that share a segment or deletion variant: a superset of the matches, possibly with duplicates."""
    segments = range(max_distance + 1)
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    probe_keys = materialize(_segment_keys(probes, group_col, probe_col, alignments))
    target_keys = materialize(
        _segment_keys(
            targets, group_col, target_col, [(segment, 0, 0) for segment in segments]
        )
    )

    pair_counts = _pairs_per_text(probe_keys, target_keys, "_key", "_length")
    deletions_per_text = F.pow(F.col("_length") + 1, max_distance) / F.factorial(
        F.lit(max_distance)
    )
    hot_keys = materialize(
        pair_counts.filter(F.col("pairs") > deletions_per_text).select("_key")
    )

    def replace_hot_keys(keys: DataFrame, text_col: str) -> DataFrame:
        keys = keys.drop("_length")
        hot_key_rows = (
            join_broadcast_or_salted(keys, hot_keys, ["_key"], "left_semi")
            .drop("_key")
            .distinct()
        )
        deletion_keys = _deletion_keys(hot_key_rows, group_col, text_col, max_distance)
        return join_broadcast_or_salted(
            keys, hot_keys, ["_key"], "left_anti"
        ).unionByName(deletion_keys)

    # Each remaining segment key has few strings on one side, but the skew can be on either side.
    probe_side = materialize(replace_hot_keys(probe_keys, probe_col))
    target_side = materialize(replace_hot_keys(target_keys, target_col))
    return join_skewed(probe_side, target_side, [group_col, "_key"]).drop("_key")


def _segment_keys(
    df: DataFrame, group_col: str, text_col: str, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """Generate a join key for each position where ``text_col`` could match a segment of a ``_length``-character target."""
    num_segments = 1 + max(segment for segment, _, _ in alignments)
    alignment_structs = ", ".join(f"struct{alignment}" for alignment in alignments)
    return (
        df.selectExpr(
            "*", f"inline(array({alignment_structs})) AS (_segment, _longer_by, _shift)"
        )
        .selectExpr(
            "*",
            f"length({text_col}) - _longer_by AS _length",
            f"_segment * _length div {num_segments} + _shift AS _start",
            f"(_segment + 1) * _length div {num_segments} + _shift AS _end",
        )
        .filter(f"_length >= 0 AND _start >= 0 AND _end <= length({text_col})")
        .selectExpr(
            *df.columns,
            "_length",
            f"xxhash64({group_col}, _length, _segment, substr({text_col}, _start + 1, _end - _start)) AS _key",
        )
    )


def _deletion_keys(
    df: DataFrame, group_col: str, text_col: str, max_deletions: int
) -> DataFrame:
    """Generate a join key for each variant of ``text_col`` with up to ``max_deletions`` characters deleted, right to left."""
    variants = df.selectExpr(
        "*", f"{text_col} AS _rest", f"length({text_col}) AS _last"
    )
    for _ in range(max_deletions):
        variants = variants.selectExpr(
            "*", "explode(sequence(0, _last)) AS _at"
        ).selectExpr(
            *df.columns,
            "IF(_at = 0, _rest, overlay(_rest, '', _at, 1)) AS _rest",
            "greatest(_at - 1, 0) AS _last",
        )
    return variants.selectExpr(
        *df.columns, f"xxhash64({group_col}, _rest) AS _key"
    ).distinct()
