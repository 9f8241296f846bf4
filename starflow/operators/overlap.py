"""Set similarity joins.

Sets are represented as distinct (``owner``, ``member``) rows and are never collected in one place.
Similarity is the Jaccard index: the size of the intersection divided by the size of the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import join_skewed, join_broadcast_or_salted
from starflow.operators.ordering import assign_identity, number_rows, top_per_group
from starflow.storage.scratch import materialize

_PAIR_COLUMNS = ("owner", "size", "other_owner", "other_size")
_JACCARD_EXPR = "shared / (size + other_size - shared) AS similarity"

# An order-independent 128-bit hash aggregate that identifies a set of members.
_SET_HASH_EXPR = (
    "concat(bit_xor(xxhash64(1, member)), '/', bit_xor(xxhash64(2, member)))"
)

# The number of 64-bit words per bitmap sketch, and the number of set members per extra prefix member.
_SKETCH_WORDS = 2
_MEMBERS_PER_SPARE = 24


def top_k_similar_sets(sets: DataFrame, k: int, crowd: int = 256) -> DataFrame:
    """Find each owner's exact top ``k`` most similar owners among those sharing at least two members.

    Only members with at most ``crowd`` owners are expanded into owner pairs, which bounds the work per
    input row. More frequent members are handled exactly, without enumerating all their pairs, by
    ``_add_frequent_member_overlaps``.

    Returns ``owner``, ``rank``, ``other_owner``, ``shared`` and ``similarity``.
    """
    sets = materialize(sets)
    # Pairs far outnumber the input rows, so encode owners as compact, order-preserving integer ids.
    sizes = (
        sets.groupBy(F.col("owner").alias("name"))
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    owners = materialize(assign_identity(sizes, "owner", ["name"]))
    sized_sets = materialize(
        join_broadcast_or_salted(
            sets.selectExpr("owner AS name", "member"), owners, ["name"]
        ).drop("name")
    )
    shared_members = materialize(_filter_repeated_keys(sized_sets, "member", "holders"))

    rare_members = shared_members.filter(F.col("holders") <= crowd)
    frequent_members = shared_members.filter(F.col("holders") > crowd)
    overlaps = (
        _symmetrize_pairs(_count_cooccurrences(rare_members))
        if frequent_members.isEmpty()
        else _add_frequent_member_overlaps(rare_members, frequent_members, k)
    )
    top_overlaps = materialize(_top_k_overlaps(overlaps, k))
    owner_names = owners.select("owner", "name")
    decoded_df = join_broadcast_or_salted(
        top_overlaps, owner_names.toDF("other_owner", "other_name"), ["other_owner"]
    ).join(owner_names, "owner")
    return decoded_df.selectExpr(
        "name AS owner", "rank", "other_name AS other_owner", "shared", _JACCARD_EXPR
    )


def _top_k_overlaps(overlaps: DataFrame, k: int) -> DataFrame:
    """Return each owner's ``k`` most similar pairs sharing at least two members, with their ``rank``."""
    scored_df = overlaps.filter("shared >= 2").selectExpr("*", _JACCARD_EXPR)
    return top_per_group(
        scored_df, ["owner"], [F.desc("similarity"), "other_owner"], k
    ).drop("similarity")


def _symmetrize_pairs(overlaps: DataFrame) -> DataFrame:
    pair_cols = ", ".join(_PAIR_COLUMNS)
    swapped_cols = ", ".join(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2])
    return overlaps.selectExpr(
        f"stack(2, {pair_cols}, {swapped_cols}) AS ({pair_cols})", "shared"
    )


def _add_frequent_member_overlaps(
    rare_members: DataFrame, frequent_members: DataFrame, k: int
) -> DataFrame:
    """Combine rare and frequent member overlaps, and add the top pairs that share only frequent members.

    Owners with identical frequent members form a group (``circle``), and ``width`` is the number of those
    members. Overlaps are then counted between groups instead of between owners. This can only increase a
    pair's overlap if both owners are in groups, so other pairs are pruned to each owner's top ``k``.
    """
    owner_groups = materialize(
        frequent_members.groupBy("owner", "size").agg(
            F.expr(_SET_HASH_EXPR).alias("circle"), F.count("*").alias("width")
        )
    )
    flagged_df = join_broadcast_or_salted(
        rare_members,
        owner_groups.selectExpr("owner", "true AS circled"),
        ["owner"],
        "left",
    )
    both_grouped = F.col("circled") & F.col("other_circled")
    rare_overlaps = _count_cooccurrences(
        flagged_df, F.bool_and(both_grouped).alias("can_gain")
    )
    rare_overlaps = materialize(rare_overlaps.filter("shared >= 2 OR can_gain"))
    top_overlaps = materialize(
        _top_k_overlaps(_symmetrize_pairs(rare_overlaps), k).drop("rank")
    )
    partial_overlaps = _symmetrize_pairs(rare_overlaps.filter("can_gain"))

    left_groups = owner_groups.drop("size")
    right_groups = left_groups.toDF("other_owner", "other_circle", "other_width")
    known_pairs = join_broadcast_or_salted(partial_overlaps, left_groups, ["owner"])
    known_pairs = materialize(
        join_broadcast_or_salted(
            known_pairs, right_groups, ["other_owner"], keys_from=partial_overlaps
        )
    )

    group_overlaps = materialize(
        _group_overlaps(
            frequent_members,
            owner_groups,
            known_pairs,
            _pruning_bounds(owner_groups, top_overlaps, k),
        )
    )
    combined_df = join_broadcast_or_salted(
        known_pairs, group_overlaps, ["circle", "other_circle"], "left"
    )
    return (
        combined_df.selectExpr(
            *_PAIR_COLUMNS, "shared + zeroifnull(in_crowds) AS shared"
        )
        .union(top_overlaps)
        .union(_top_frequent_member_candidates(owner_groups, group_overlaps, k))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )


def _pruning_bounds(owner_groups: DataFrame, overlaps: DataFrame, k: int) -> DataFrame:
    """Compute per-group pruning bounds for candidates that share only frequent members.

    To enter the top ``k`` of any owner in a group, a candidate must reach that owner's k-th best known
    similarity (``bar``), counting neighbours in the same group. This requires at least ``least_shared``
    shared members and a set size of at most ``largest``.
    """
    self_overlaps = owner_groups.selectExpr(
        "circle", "circle AS other_circle", "width AS in_crowds"
    ).distinct()
    candidates = overlaps.join(owner_groups, "owner", "left_semi").union(
        _top_frequent_member_candidates(owner_groups, self_overlaps, k)
    )
    known_overlaps = (
        candidates.groupBy(*_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
        .filter("shared >= 2")
    )
    ranked_df = top_per_group(
        known_overlaps.selectExpr("owner", _JACCARD_EXPR),
        ["owner"],
        [F.desc("similarity")],
        k,
    )
    thresholds = ranked_df.filter(F.col("rank") == k).selectExpr(
        "owner", "similarity * (1 - 1e-9) AS bar"
    )
    return (
        owner_groups.join(thresholds, "owner", "left")
        .groupBy(F.col("circle").alias("owner"))
        .agg(
            F.expr("min(greatest(ceil(bar * size), 2)) AS least_shared"),
            F.expr(
                "max(coalesce(width / bar + width - size, double('inf'))) AS largest"
            ),
            F.expr("min(size) AS smallest"),
        )
    )


def _group_overlaps(
    frequent_members: DataFrame,
    owner_groups: DataFrame,
    known_pairs: DataFrame,
    bounds: DataFrame,
) -> DataFrame:
    """Count the overlap (``in_crowds``) of group pairs that are in ``known_pairs`` or may satisfy ``bounds``."""
    members = join_broadcast_or_salted(
        frequent_members.select("owner", "member"), owner_groups, ["owner"]
    )
    group_sets = materialize(
        members.selectExpr("circle AS owner", "width AS size", "member").distinct()
    )
    ranked_df = number_rows(
        _filter_repeated_keys(group_sets, "member", "holders"),
        ["owner"],
        [F.desc("holders"), "member"],
        "rest",
    )
    ranked_df = materialize(
        join_broadcast_or_salted(
            ranked_df, materialize(bounds), ["owner"], keys_from=group_sets
        )
    )
    # Prefix filter: groups that share n members share one outside the n - 1 most frequent of either.
    other_cols = (
        f"{name} AS other_{name}" for name in ("owner", "size", "rest", "smallest")
    )
    other_prefixes = ranked_df.filter("rest >= 2").selectExpr("member", *other_cols)
    candidates = join_skewed(
        ranked_df.filter("rest >= least_shared"), other_prefixes, ["member"]
    )
    candidates = candidates.filter(
        "other_rest >= least_shared AND other_smallest <= largest"
    ).select(*_PAIR_COLUMNS)
    group_pairs = candidates.union(
        known_pairs.select("circle", "width", "other_circle", "other_width")
    ).distinct()
    overlaps = _count_shared_members(materialize(group_pairs), group_sets)
    return overlaps.selectExpr(
        "owner AS circle", "other_owner AS other_circle", "shared AS in_crowds"
    )


def _top_frequent_member_candidates(
    owner_groups: DataFrame, group_overlaps: DataFrame, k: int
) -> DataFrame:
    """Return the candidates that could reach each owner's top ``k`` on frequent members alone.

    For a given overlap, smaller sets are more similar, so only the smallest are needed.
    ``k + 1`` are kept because the owner itself may be among them.
    """
    size_order = ["other_size", "other_owner"]
    other_owners = owner_groups.selectExpr(
        "circle AS other_circle", "owner AS other_owner", "size AS other_size"
    )
    smallest_per_group = top_per_group(
        other_owners, ["other_circle"], size_order, k + 1
    ).drop("rank")
    candidates = join_broadcast_or_salted(
        group_overlaps.filter("in_crowds >= 2"), smallest_per_group, ["other_circle"]
    )
    top_candidates = top_per_group(
        candidates, ["circle", "in_crowds"], size_order, k + 1
    )
    return (
        join_broadcast_or_salted(owner_groups, top_candidates, ["circle"])
        .filter("owner != other_owner")
        .select(*_PAIR_COLUMNS, "in_crowds")
    )


def similar_set_pairs(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of owners with a similarity of at least ``threshold``.

    Identical sets are deduplicated and compared once, through a representative owner (``delegate``).
    Returns ``owner`` (the smaller), ``other_owner``, ``shared`` and ``similarity``.
    """
    sets = materialize(sets)
    set_hashes = sets.groupBy("owner").agg(
        F.count("*").alias("size"), F.expr(_SET_HASH_EXPR).alias("content")
    )
    set_hashes = materialize(set_hashes.filter(F.col("size") >= min_size))
    representatives = set_hashes.groupBy("content", "size").agg(
        F.min("owner").alias("delegate")
    )
    sized_sets = materialize(
        join_broadcast_or_salted(
            sets, representatives.selectExpr("delegate AS owner", "size"), ["owner"]
        )
    )

    candidates = materialize(generate_candidate_pairs(sized_sets, threshold))
    scored_df = _count_shared_members(candidates, sized_sets).selectExpr(
        "owner", "other_owner", "shared", _JACCARD_EXPR
    )
    matches = scored_df.filter(F.col("similarity") >= threshold).union(
        representatives.selectExpr("delegate", "delegate", "size", "1D")
    )
    return _expand_representative_matches(
        matches,
        join_broadcast_or_salted(set_hashes, representatives, ["content"]).select(
            "delegate", "owner"
        ),
    )


def generate_candidate_pairs(sized_sets: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the pairs that reach ``threshold``. The input must have a ``size`` column.

    Members are ordered from rare to frequent. Two similar sets must share a member of their prefixes, so
    only prefixes are joined and very frequent members generate no pairs. The position of the last match bounds
    the remaining overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

    False positives grow quadratically with the number of owners, so two more exact filters prune them. For
    small sets, the Hamming distance between sketches is a lower bound on the symmetric difference. Large
    sets use an extended prefix and need one more match for each extra member.
    """
    shared_members = materialize(_filter_repeated_keys(sized_sets, "member", "holders"))
    # ``rest`` is the suffix length: this member plus all more frequent members of its set.
    ranked_df = number_rows(
        shared_members, ["owner"], [F.desc("holders"), "member"], "rest"
    ).drop("holders")
    min_similarity = threshold - 1e-9
    prefix_extension = F.expr(f"size div {_MEMBERS_PER_SPARE}")
    sketches = materialize(_build_bitmap_sketches(sized_sets))
    prefixes = ranked_df.filter(
        F.col("rest") + prefix_extension >= F.col("size") * min_similarity
    )
    prefixes = materialize(
        join_broadcast_or_salted(
            prefixes, sketches, ["owner"], keys_from=shared_members
        )
    )
    # Matching a set of equal or greater size requires a larger overlap, so a shorter prefix is enough.
    smaller_sets = prefixes.filter(
        F.col("rest") + prefix_extension
        >= F.col("size") * 2 * min_similarity / (1 + min_similarity)
    )
    larger_sets = prefixes.withColumnsRenamed(
        {name: f"other_{name}" for name in prefixes.columns if name != "member"}
    )

    total_size = F.expr("size + other_size")
    suffix_length = F.least("rest", "other_rest")
    min_overlap = total_size * min_similarity / (1 + min_similarity)
    hamming_distance = sum(
        F.expr(f"bit_count({word} ^ other_{word})") for word in sketches.columns[1:]
    )
    prefix_matches = (
        join_skewed(larger_sets, smaller_sets, ["member"])
        .filter(
            f"(size < other_size OR size = other_size AND owner < other_owner) AND size >= other_size * {min_similarity!r}D"
        )
        .filter(
            (suffix_length + prefix_extension >= min_overlap)
            & (total_size - hamming_distance >= 2 * min_overlap)
        )
    )
    pair_stats = prefix_matches.groupBy(*_PAIR_COLUMNS).agg(
        F.count("*").alias("matches"), (F.min(suffix_length) - 1).alias("beyond")
    )
    is_candidate = (F.col("matches") >= F.least(prefix_extension + 1, min_overlap)) & (
        F.expr("matches + beyond") >= min_overlap
    )
    return pair_stats.filter(is_candidate).select(*_PAIR_COLUMNS)


def _build_bitmap_sketches(sets: DataFrame) -> DataFrame:
    """Build a bitmap sketch for each owner by XOR-ing one hashed bit per member."""
    bit_index = f"int(pmod(xxhash64(member), {64 * _SKETCH_WORDS}))"
    masks = (
        f"IF({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)"
        for word in range(_SKETCH_WORDS)
    )
    return sets.groupBy("owner").agg(
        *(F.expr(f"bit_xor({mask}) AS sketch_{i}") for i, mask in enumerate(masks))
    )


def _expand_representative_matches(
    matches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Expand matches between representatives into matches between the owners they represent."""
    representatives = materialize(representatives)
    pairs = matches.toDF("delegate", "other_delegate", "shared", "similarity").join(
        representatives, "delegate"
    )
    other_owners = representatives.toDF("other_delegate", "other_owner")
    pairs = join_broadcast_or_salted(
        pairs.repartition("owner"),
        other_owners,
        ["other_delegate"],
        keys_from=other_owners,
    )
    return pairs.filter("delegate != other_delegate OR owner < other_owner").select(
        F.least("owner", "other_owner").alias("owner"),
        F.greatest("owner", "other_owner").alias("other_owner"),
        "shared",
        "similarity",
    )


def _filter_repeated_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding the occurrence count as ``count_col``."""
    counts = (
        df.groupBy(key).agg(F.count("*").alias(count_col)).filter(F.col(count_col) > 1)
    )
    return join_broadcast_or_salted(df, counts, [key])


def _count_cooccurrences(
    df: DataFrame, *aggregates: Column, tile_size: int = 512
) -> DataFrame:
    """Count the shared members of every overlapping pair of owners, given each member's frequency in ``holders``.

    Each member's self-join is split into tiles of about ``tile_size`` by ``tile_size`` owners to limit skew.
    Additional ``aggregates`` can reference the second owner's columns with the ``other_`` prefix.
    """
    num_tiles = f"int(ceil(holders / {tile_size}))"
    owner_tile = f"pmod(hash(owner), {num_tiles})"
    all_tiles = f"explode(sequence(0, {num_tiles} - 1))"
    owner_cols = df.drop("member", "holders").columns
    left = df.selectExpr(
        "member",
        *owner_cols,
        f"{owner_tile} AS tile_row",
        f"{all_tiles} AS tile_column",
    )
    right = left.toDF(
        "member", *(f"other_{name}" for name in owner_cols), "tile_column", "tile_row"
    )
    cooccurrences = left.join(right, ["member", "tile_row", "tile_column"]).filter(
        "owner < other_owner"
    )
    return cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
        F.count("*").alias("shared"), *aggregates
    )


def _count_shared_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each pair's exact overlap, omitting disjoint pairs. Only the smaller set is expanded."""
    oriented_pairs = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "IF(size <= other_size, owner, other_owner) AS smaller",
        "IF(size <= other_size, other_owner, owner) AS larger",
    )
    probe_members = join_skewed(
        oriented_pairs, sets.selectExpr("owner AS smaller", "member"), ["smaller"]
    )
    shared_members = probe_members.join(
        sets.selectExpr("owner AS larger", "member"), ["larger", "member"], "left_semi"
    )
    return shared_members.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))
