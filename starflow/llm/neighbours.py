"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are built from a bounded sample and are small enough to ship to every task. All vectors are
assigned to leaves, and adjacent leaves are partitioned into cells of bounded size. Each query selects
leaves from all trees using a single priority queue and is routed only to their cells, where the leaves'
vectors are scored exactly. The number of leaves to probe is calibrated against brute-force search.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import flatten_lists, rowwise_arrow_udf, find_runs
from starflow.llm.forest import ProjectionForest, build_forest
from starflow.llm.frames import approx_sample, workspace
from starflow.operators.joins import join_broadcast_or_salted
from starflow.operators.ordering import top_per_group
from starflow.storage.scratch import CheckpointScope, materialize

# Minimum number of sampled vectors needed to choose a split.
_MIN_LEAF_SAMPLE = 8
# Maximum number of scores a task computes at once.
_MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the forest.

    Attributes:
        recall: Target fraction of true neighbours to find. More leaves are probed until it is reached.
        trees: Number of trees. More trees reach the recall with fewer candidates, but each replicates the vectors.
        leaf_rows: Target vectors per leaf, as far as the sample allows. Larger leaves are scored in full.
        sample_rows: Maximum number of vectors sampled to build the trees.
        trial_queries: Maximum number of queries also answered by brute force to measure recall.
        cell_values: Approximate number of vector components held per task, with an equal budget for queries.
    """

    recall: float = 0.95
    trees: int = 8
    leaf_rows: int = 64
    sample_rows: int = 32_768
    trial_queries: int = 200
    cell_values: int = 1 << 21
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours.

    Both inputs have ``vec_id`` and ``embedding`` columns. The output has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. The score is the exact inner product in double precision, and ties go to the
    smaller id. A query never matches its own id, and returns all other rows if there are at most ``k``.

    Rows are excluded if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated, and an id with multiple
    vectors is ranked by its best score. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < settings.recall <= 1:
        raise ValueError("k is at least 1, and the recall lies in (0, 1]")
    with workspace(vectors.sparkSession) as checkpoint:
        # Identical vectors tie, so only their k + 1 smallest ids can be returned, however many duplicates exist.
        corpus = checkpoint(
            top_per_group(_valid_vectors(vectors), ["vector"], ["id"], k + 1).drop(
                "rank"
            )
        )
        valid_queries = checkpoint(_valid_vectors(queries))
        width = corpus.union(valid_queries).agg(F.max(F.size("vector"))).first()[0] or 1

        num_rows = corpus.count()
        sample = _to_matrix(
            _collect_sample(corpus, settings.sample_rows)["vector"], width
        )
        leaf_size = max(
            settings.leaf_rows * len(sample) // max(num_rows, 1), _MIN_LEAF_SAMPLE
        )
        forest = build_forest(sample, settings.trees, leaf_size, settings.seed)
        indexed = checkpoint(_assign_leaves(corpus, forest, width))

        num_probes = _probes_for_recall(
            _collect_sample(valid_queries, settings.trial_queries),
            indexed,
            forest,
            width,
            k,
            settings.recall,
        )
        capacity = max(settings.cell_values // width, 1)
        layout = _CellLayout(
            _leaf_sizes(indexed, forest), min(capacity, num_rows // 4 + 1)
        )
        routed_queries = checkpoint(
            _route_queries(valid_queries, forest, layout, width, num_probes, k)
        )
        return materialize(
            _rank_neighbours(
                _score_cells(
                    routed_queries,
                    layout.cells_of_rows(indexed),
                    width,
                    k,
                    capacity,
                    checkpoint,
                ),
                k,
            )
        )


def _valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    ).distinct()


def _collect_sample(rows: DataFrame, size: int) -> pa.Table:
    return (
        approx_sample(rows, size, F.col("id"))
        .orderBy(F.hash("id"), "id")
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        np.asarray(pc.list_flatten(vectors))
    )
    return matrix


def _assign_leaves(
    corpus: DataFrame, forest: ProjectionForest, width: int
) -> DataFrame:
    """Add a ``leaves`` column with each vector's leaf in every tree."""

    def find_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = forest.leaves_of(_to_matrix(vectors, width))
        return pa.FixedSizeListArray.from_arrays(
            leaf_ids.ravel(), len(forest.roots)
        ).cast(pa.list_(pa.int32()))

    return corpus.withColumn("leaves", F.arrow_udf(find_leaves, "array<int>")("vector"))


def _leaf_sizes(indexed: DataFrame, forest: ProjectionForest) -> np.ndarray:
    leaf_ids, counts = map(
        np.asarray,
        indexed.select(F.explode("leaves")).groupBy("col").count().toArrow().columns,
    )
    return np.bincount(leaf_ids, counts, len(forest.leaf_trees)).astype(np.int64)


class _TopKAccumulator:
    """Accumulates the top ``k`` rows per query across any number of exact comparisons."""

    def __init__(
        self, queries: pa.Table, rows: pa.Table | pa.RecordBatch, width: int, k: int
    ):
        self._query_ids = np.asarray(queries["id"])
        self._queries = _to_matrix(queries["vector"], width)
        self._row_ids = np.asarray(rows["id"])
        self._rows = _to_matrix(rows["vector"], width)
        self._leading = np.full((len(queries), k), -np.inf)
        self._found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        k = self._leading.shape[1]
        for chunk in np.array_split(
            queries, len(queries) * len(rows) // _MAX_SCORES_PER_BATCH + 1
        ):
            # Unlike matmul, einsum sums every pair in the same order, so identical vectors tie exactly.
            scores = np.einsum("qd,rd->qr", self._queries[chunk], self._rows[rows])
            not_self = self._query_ids[chunk, None] != self._row_ids[rows]
            merged_scores = np.hstack(
                [self._leading[chunk], np.where(not_self, scores, -np.inf)]
            )
            self._leading[chunk] = np.partition(merged_scores, -k, axis=1)[:, -k:]
            query_idx, row_idx = np.nonzero(
                not_self & (scores >= self._leading[chunk, :1])
            )
            self._found.append(
                (chunk[query_idx], rows[row_idx], scores[query_idx, row_idx])
            )

    def result(self) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the top-k pairs as columns, along with their row indices."""
        query_idx, row_idx, scores = map(np.concatenate, zip(*self._found))
        order = np.flatnonzero(scores >= self._leading[query_idx, 0])
        order = order[
            np.lexsort(
                (self._row_ids[row_idx[order]], -scores[order], query_idx[order])
            )
        ]
        starts, sizes = find_runs(query_idx[order])
        top_k = order[
            np.arange(len(order)) - np.repeat(starts, sizes) < self._leading.shape[1]
        ]
        query_idx = query_idx[top_k]
        row_idx = row_idx[top_k]
        return {
            "query_id": self._query_ids[query_idx],
            "vec_id": self._row_ids[row_idx],
            "score": scores[top_k],
        }, row_idx


def _probes_for_recall(
    trial_queries: pa.Table,
    indexed: DataFrame,
    forest: ProjectionForest,
    width: int,
    k: int,
    recall: float,
) -> int:
    """Return the number of leaves the trial queries must probe to reach the target ``recall``."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(trial_queries, batch, width, k)
            top_k.compare(np.arange(len(trial_queries)), np.arange(len(batch)))
            pairs, row_idx = top_k.result()
            yield pa.record_batch({**pairs, "leaves": batch["leaves"].take(row_idx)})

    scored = indexed.mapInArrow(
        search_brute_force,
        "query_id long, vec_id long, score double, leaves array<int>",
    )
    ground_truth = defaultdict(list)
    for row in top_per_group(
        scored, ["query_id"], [F.desc("score"), "vec_id"], k
    ).collect():
        ground_truth[row.query_id].append(row.leaves)

    probes_needed = []
    for query_id, query in zip(
        trial_queries["id"].to_pylist(), _to_matrix(trial_queries["vector"], width)
    ):
        neighbours_by_leaf = defaultdict(set)
        missing = set(range(len(ground_truth[query_id])))
        for neighbour, leaves in enumerate(ground_truth[query_id]):
            for leaf in leaves:
                neighbours_by_leaf[leaf].add(neighbour)
        for leaves_probed, leaf in enumerate(forest.ranked_leaves(query), start=1):
            probes_needed += [leaves_probed] * len(missing & neighbours_by_leaf[leaf])
            missing -= neighbours_by_leaf[leaf]
            if not missing:
                break
    return int(np.quantile(probes_needed or [1], recall, method="higher"))


class _CellLayout:
    """Range-partitions rows into cells in leaf order. Large leaves span multiple cells."""

    def __init__(self, leaf_sizes: np.ndarray, cell_rows: int):
        self.sizes = leaf_sizes
        self._starts = np.cumsum(leaf_sizes) - leaf_sizes
        self._cell_rows = cell_rows

    def cells_of_leaf(self, leaf: int) -> range:
        start = self._starts.item(leaf)
        size = self.sizes.item(leaf)
        return (
            range(start // self._cell_rows, (start + size - 1) // self._cell_rows + 1)
            if size
            else range(0)
        )

    def cells_of_rows(self, indexed: DataFrame) -> DataFrame:
        table = pa.table(
            {
                "leaf": np.arange(len(self.sizes), dtype="i4"),
                "start": self._starts,
                "size": self.sizes,
            }
        )
        # Safe to broadcast: the leaf count is at most the number of trees times the sample size.
        leaves = F.broadcast(indexed.sparkSession.createDataFrame(table))
        leaf_vectors = indexed.select(
            "id", "vector", F.explode("leaves").alias("leaf")
        ).join(leaves, "leaf")
        cell_expr = f"(start + pmod(xxhash64(id), size)) div {self._cell_rows} AS cell"
        return leaf_vectors.selectExpr(cell_expr, "leaf", "id", "vector")


def _route_queries(
    queries: DataFrame,
    forest: ProjectionForest,
    layout: _CellLayout,
    width: int,
    num_probes: int,
    k: int,
) -> DataFrame:
    """Return one row per query and target ``cell``, with the ``leaves`` to probe in that cell."""

    def route(vector: list[float]) -> list[tuple[int, list[int]]]:
        leaves_by_cell = defaultdict(list)
        rows_per_tree = Counter()
        for leaves_probed, leaf in enumerate(
            forest.ranked_leaves(np.pad(vector, (0, width - len(vector)))), start=1
        ):
            for cell in layout.cells_of_leaf(leaf):
                leaves_by_cell[cell].append(leaf)
            # Leaves within a tree are disjoint, so counting per tree guarantees k rows other than the query itself.
            rows_per_tree[forest.leaf_trees[leaf]] += layout.sizes.item(leaf)
            if leaves_probed >= num_probes and max(rows_per_tree.values()) > k:
                break
        return list(leaves_by_cell.items())

    route_udf = rowwise_arrow_udf(
        route, "array<struct<cell: long, leaves: array<int>>>"
    )
    return queries.select("id", "vector", F.inline(route_udf("vector")))


def _score_cells(
    routed_queries: DataFrame,
    cells: DataFrame,
    width: int,
    k: int,
    capacity: int,
    checkpoint: CheckpointScope,
) -> DataFrame:
    """Return each query's top ``k`` rows per cell. Hot cells are replicated and their queries salted to limit skew."""

    def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        top_k = _TopKAccumulator(queries, rows, width, k)
        if len(queries):
            leaf_ids = flatten_lists(queries["leaves"])
            order = np.argsort(leaf_ids)
            query_idx = np.repeat(
                np.arange(len(queries)),
                np.asarray(pc.list_value_length(queries["leaves"])),
            )[order]
            starts, sizes = find_runs(leaf_ids[order])
            bounds = (
                np.searchsorted(rows["leaf"], leaf_ids[order[starts]], side)
                for side in ("left", "right")
            )
            for start, size, row_start, row_end in zip(starts, sizes, *bounds):
                top_k.compare(
                    query_idx[start : start + size], np.arange(row_start, row_end)
                )
        return pa.table(top_k.result()[0])

    replica_counts = checkpoint(
        routed_queries.groupBy("cell").agg(
            F.ceil(F.count("*") / capacity).alias("copies")
        )
    )
    salted_queries = join_broadcast_or_salted(
        routed_queries, replica_counts, ["cell"]
    ).withColumn("copy", F.expr("pmod(xxhash64(id), copies)"))
    cell_replicas = join_broadcast_or_salted(
        cells, replica_counts, ["cell"]
    ).withColumn("copy", F.expr("explode(sequence(0L, copies - 1))"))
    cogrouped = (
        salted_queries.drop("copies")
        .groupBy("cell", "copy")
        .cogroup(cell_replicas.drop("copies").groupBy("cell", "copy"))
    )
    return cogrouped.applyInArrow(rerank, "query_id long, vec_id long, score double")


def _rank_neighbours(scored: DataFrame, k: int) -> DataFrame:
    pairs = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
