"""Tests comparing skew-resistant operators with plain Python on inputs where one key has a third of the rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.operators.communities import modularity_communities
from starflow.operators.components import connected_components
from starflow.operators.edit_distance import edit_distance_join
from starflow.operators.joins import (
    join_skewed,
    join_broadcast_or_salted,
    build_id_lookup,
)
from starflow.operators.ordering import (
    assign_identity,
    number_rows,
    running_total,
    with_adjacent_row,
)
from starflow.operators.overlap import (
    generate_candidate_pairs,
    top_k_similar_sets,
    similar_set_pairs,
)
from starflow.operators.pagerank import pagerank
from tests.support import (
    row_multiset,
    make_df,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_data_plans, how):
    df = make_skewed_df(spark, 300)
    lookup = make_df(
        spark,
        "key bigint, value string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (2, "e")],
    )
    assert row_multiset(
        join_broadcast_or_salted(df, lookup, ["key"], how)
    ) == row_multiset(df.join(lookup, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(spark, large_data_plans):
    joined = join_broadcast_or_salted(
        make_skewed_df(spark, 30_000), spark.range(30_000).toDF("key"), ["key"], "left"
    )
    assert "Broadcast" not in get_physical_plan(joined)
    partition_sizes = Counter(
        partition_id
        for _, partition_id in row_multiset(joined.select("id", F.spark_partition_id()))
    )
    assert (
        sum(partition_sizes.values()) == 30_000
        and max(partition_sizes.values()) < 10_000
    )


def test_aqe_splits_skewed_partition_of_duplicates_between_aggregations(
    spark, large_data_plans
):
    duplicates = (
        make_skewed_df(spark, 300_000)
        .filter("key IS NOT NULL")
        .selectExpr("IF(id % 50 = 1, key, 0) AS key")
    )
    counts = (
        join_broadcast_or_salted(
            duplicates,
            spark.range(1000).selectExpr("id % 500 AS key").distinct(),
            ["key"],
        )
        .groupBy("key")
        .count()
    )
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": 1,
        "skewJoin.skewedPartitionFactor": 2,
        "advisoryPartitionSizeInBytes": 1000,
    }
    with settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        assert len(counts.collect()) == 5
    assert "skew=true" in get_physical_plan(counts)


def test_skewed_join_handles_hot_keys_on_either_side(spark, large_data_plans):
    left = (
        spark.range(9000)
        .selectExpr("IF(id < 8000, 0, id % 100) AS key", "id AS a")
        .filter("key != 1 OR a = 8001")
    )
    right = (
        spark.range(9000)
        .selectExpr("IF(id < 8000, 1, id % 100) AS key", "id AS b")
        .filter("key != 0 OR b = 8000")
    )
    joined = join_skewed(left, right, ["key"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert row_multiset(joined.drop("task")) == row_multiset(left.join(right, "key"))
    assert len(row_multiset(joined.filter("key < 2"), "key", "task")) == 8


def test_only_small_lookups_are_broadcast(spark):
    df = make_skewed_df(spark, 10**7)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_broadcast_or_salted(df, spark.range(10).toDF("key"), ["key"])
    )
    large_join = join_broadcast_or_salted(
        df, spark.range(10**9).toDF("key"), ["key"], keys_from=make_skewed_df(spark, 9)
    )
    assert "Broadcast" not in get_physical_plan(large_join)


@pytest.mark.parametrize("step", [1, 3])
def test_id_lookup_matches_join_with_or_without_contiguous_ranges(spark, step):
    value_expr = (
        "CASE WHEN id < 100 THEN id div 40 WHEN id < 200 THEN hash(id) % 2 END AS value"
    )
    lookup = spark.range(-50, 300).filter("id % 71 != 0").selectExpr("id", value_expr)
    df = spark.range(-60, 310)
    assert row_multiset(
        build_id_lookup(lookup, step, block_size=16)(df)
    ) == row_multiset(df.join(lookup, "id"))


def test_row_numbers_and_running_totals_span_range_partitions(spark, large_data_plans):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "b", "c", None]), position, rng.randint(-5, 9))
        for position in range(400)
    ]
    df = make_df(spark, "g string, x bigint, v bigint", rows)

    def get_window_values(group, position):
        return [value for g, x, value in rows if g == group and x >= position]

    assert row_multiset(number_rows(df, ["g"], [F.desc("x")], "n")) == Counter(
        (g, x, v, len(get_window_values(g, x))) for g, x, v in rows
    )
    assert row_multiset(running_total(df, ["g"], [F.desc("x")], "v", "t")) == Counter(
        (g, x, v, sum(get_window_values(g, x))) for g, x, v in rows
    )
    assert row_multiset(
        assign_identity(df, "id", ["x"], seed=10, step=5), "id", "x"
    ) == Counter((10 + 5 * x, x) for _, x, _ in rows)


@pytest.mark.parametrize(
    ("previous", "burst_rows"), [(False, 5), (True, 5), (False, 10**6)]
)
@pytest.mark.parametrize("order", [["ts"], ["ts", "name"]])
def test_adjacent_rows_are_found_across_time_slices(
    spark, large_data_plans, order, previous, burst_rows
):
    rng = random.Random(1)
    rows = list(
        {
            (rng.choice([0, 0, 1, 2, 3, None]), rng.randint(-60, 60), rng.choice("abc"))
            for _ in range(300)
        }
    )

    def find_adjacent_key(group, *values):
        sort_keys = [tuple(fields[: len(order)]) for g, *fields in rows if g == group]
        current_key = values[: len(order)]
        if previous:
            return max((key for key in sort_keys if key < current_key), default=None)
        return min((key for key in sort_keys if key > current_key), default=None)

    df = make_df(spark, "g bigint, ts bigint, name string", rows)
    actual = with_adjacent_row(
        df, "g", order, "other", previous=previous, slice_ms=5, burst_rows=burst_rows
    )
    assert row_multiset(actual) == Counter(
        (*row, find_adjacent_key(*row)) for row in rows
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_returns_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_strings() -> set[tuple[str, str]]:
        varied = {
            (rng.choice("gh"), "".join(rng.choices("abé🎵", k=rng.randrange(9))))
            for _ in range(150)
        }
        same_prefix = {
            ("g", f"No. {rng.randrange(10 ** rng.choice([3, 4, 4, 4, 5]))}")
            for _ in range(300)
        }
        return varied | same_prefix

    probes = generate_strings()
    targets = generate_strings()
    distances = [
        (g, a, b, edit_distance(a, b))
        for (g, a), (h, b) in itertools.product(probes, targets)
        if g == h
    ]
    input_dfs = make_df(spark, "g string, a string", list(probes)), make_df(
        spark, "g string, b string", list(targets)
    )
    actual = edit_distance_join(*input_dfs, "g", "a", "b", max_distance)
    assert row_multiset(actual, "g", "a", "b", "distance") == Counter(
        pair for pair in distances if pair[3] <= max_distance
    )


def test_edit_distance_join_does_not_replicate_small_groups_per_segment(
    spark, large_data_plans
):
    targets = spark.range(2000).selectExpr("id div 5 AS g", "md5(string(id)) AS b")
    probes = targets.selectExpr("g", "substr(b, 2) AS a")
    actual = Counter()
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.update(
            row_multiset(
                edit_distance_join(probes, targets, "g", "a", "b", 2), "distance"
            )
        ),
    )
    assert actual == {(1,): 2000} and shuffled_rows < 5 * (2000 + 2000)


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    chain = nodes[:250]
    hub = nodes[250:380]
    cycle = nodes[380:]
    edges = [
        *itertools.pairwise(chain),
        *((hub[0], node) for node in hub),
        *itertools.pairwise(cycle + cycle),
        (-1, -1),
    ]
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
        if node != min(component)
    ]
    assert row_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == Counter(expected)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    weights = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(2, 35)): rng.randint(1, 4)
        for _ in range(90)
    }
    adjacency = np.zeros((40, 40))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(40, 1 / 40)
    for _ in range(8):
        scores = 0.15 / 40 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, w) for edge, w in weights.items()],
    )
    actual = (
        pagerank(spark.range(40).toDF("node"), edges, 8, 0.85, shard_size=4)
        .orderBy("node")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-12)


def test_communities_recover_ring_of_cliques_regardless_of_partitioning(spark):
    cliques = [[f"{letter}{i}" for i in range(5)] for letter in "abcd"]
    edges = [
        (a, b, 2) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [
        (clique[0], next_clique[1], 1)
        for clique, next_clique in zip(cliques, cliques[1:] + cliques)
    ] + [("x", "y", 9)]
    edges_df = make_df(spark, "a string, b string, weight bigint", edges)
    expected = Counter(
        (node, community[0])
        for community in [*cliques, ["x", "y"]]
        for node in community
    )
    for num_partitions in (1, 3):
        assert (
            row_multiset(
                modularity_communities(edges_df.repartition(num_partitions)),
                "node",
                "community",
            )
            == expected
        )


def brute_force_overlaps(pairs) -> list[tuple]:
    sets = defaultdict(set)
    for owner, member in pairs:
        sets[owner].add(member)
    return [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.permutations(sets.items(), 2)
    ]


@pytest.mark.parametrize("crowd", [3, 12, 1000])
def test_top_k_similar_sets_is_exact_for_any_frequent_member_threshold(spark, crowd):
    rng = random.Random(4)
    frequencies = [120, 90, 60, 25, 25, *(rng.randint(1, 9) for _ in range(50))]
    pairs = [
        (owner, member)
        for member, frequency in enumerate(frequencies)
        for owner in rng.sample(range(130), frequency)
    ]
    ranked = sorted(
        (row for row in brute_force_overlaps(pairs) if row[2] >= 2),
        key=lambda row: (row[0], -row[3], row[1]),
    )
    expected = [
        (owner, rank, *row[1:])
        for owner, rows in itertools.groupby(ranked, key=lambda row: row[0])
        for rank, row in zip(range(1, 5), rows)
    ]
    assert row_multiset(
        top_k_similar_sets(
            make_df(spark, "owner bigint, member bigint", pairs), 4, crowd
        )
    ) == Counter(expected)


def test_frequent_member_does_not_reshuffle_pairs_of_unrelated_owners(
    spark, large_data_plans
):
    # The members are the rows and columns of a grid of owners, so no two owners share more than one.
    grid = spark.range(60 * 60).selectExpr(
        "id AS owner", "explode(array(id div 60, 60 + id % 60)) AS member"
    )
    sets = grid.union(spark.range(70).selectExpr("id", "-1"))
    actual = Counter()
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.update(
            row_multiset(top_k_similar_sets(sets, 1, crowd=60), "owner", "shared")
        ),
    )
    assert actual == Counter((owner, 2) for owner in range(70))
    assert shuffled_rows < 2 * 60 * 60 * 59


def test_similar_set_pairs_matches_brute_force(spark, large_data_plans):
    rng = random.Random(5)
    pairs = {
        (owner, member)
        for owner in range(300)
        for member in rng.sample(range(owner // 5 * 18, owner // 5 * 18 + 18), 12)
    }
    pairs |= {(owner, member) for owner in (-1, -2) for member in range(2000 + owner)}
    pairs |= {
        (owner, member) for owner in range(400, 420) for member in range(5000, 5012)
    }
    below_min_size = {(owner, 9000) for owner in (-3, -4)}
    expected = Counter(
        row for row in brute_force_overlaps(pairs) if row[0] < row[1] and row[3] >= 0.5
    )
    actual = row_multiset(
        similar_set_pairs(
            make_df(spark, "owner bigint, member bigint", list(pairs | below_min_size)),
            0.5,
            min_size=10,
        )
    )
    assert actual == expected and len(actual) > 500


@pytest.mark.parametrize("owners", [2000, 8000])
def test_members_common_to_all_sets_generate_no_candidates(spark, owners):
    # Each set has three members common to all sets and seven of its own. Every hundredth set is duplicated.
    offset_expr = "IF(id % 100 = 1, id - 1, id) * 10"
    members_expr = f"explode(array(-1, -2, -3) || sequence({offset_expr}, {offset_expr} + 6)) AS member"
    sets = spark.range(owners).selectExpr("id AS owner", "10L AS size", members_expr)
    assert generate_candidate_pairs(sets, 0.5).count() == owners // 100


@pytest.mark.parametrize("size", [20, 240])
def test_random_overlaps_generate_few_candidates(spark, size):
    rng = random.Random(6)
    rows = [
        (owner, size, member)
        for owner in range(400)
        for member in rng.sample(range(size * size), size)
    ]
    assert (
        generate_candidate_pairs(
            make_df(spark, "owner bigint, size bigint, member bigint", rows), 0.5
        ).count()
        < 40
    )


@pytest.mark.parametrize("threshold", [0.01, 0.5])
def test_finds_large_sets_at_threshold_sharing_only_most_frequent_members(
    spark, threshold
):
    pairs = [
        (2 * offset + side, 1000 * offset + member)
        for offset in range(4, 120, 3)
        for side in (0, 1)
        for member in range(side * offset, (3 + side) * offset)
    ]
    pairs += [
        (-1 - side, -1 - member)
        for side in (0, 1)
        for member in range(99 * side, 99 * side + 101)
    ]
    expected = Counter(
        row
        for row in brute_force_overlaps(pairs)
        if row[0] < row[1] and row[3] >= threshold
    )
    assert (
        row_multiset(
            similar_set_pairs(
                make_df(spark, "owner bigint, member bigint", pairs), threshold
            )
        )
        == expected
    )
