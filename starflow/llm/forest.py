"""A random projection forest that assigns vectors to leaves and ranks the leaves for a query."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Random projection trees stored as arrays. Split nodes are indexed from 0, and leaf n is encoded as ``~n``.

    Attributes:
        radius: The maximum vector norm in the training sample.
        planes: Each split's normal and offset, scaled so that margins are in standard deviations.
        children: The child nodes below and above each split plane.
        roots: The root node of each tree.
        leaf_trees: The tree index of each leaf. Adjacent leaves have consecutive IDs.
    """

    radius: float
    planes: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaf_trees: list[int]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in each tree."""
        points = _project_to_sphere(vectors, self.radius)
        nodes = np.tile(np.array(self.roots, np.int32)[:, None], len(points))
        for tree_nodes in nodes:
            while len(active_indices := np.flatnonzero(tree_nodes >= 0)):
                is_above = (
                    np.einsum(
                        "nd,nd->n",
                        points[active_indices],
                        self.planes[tree_nodes[active_indices]],
                    )
                    > 0
                )
                tree_nodes[active_indices] = self.children[
                    tree_nodes[active_indices], is_above.astype(int)
                ]
        return ~nodes.T

    def ranked_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order for the query.

        The trees share one priority queue of unvisited branches. A branch's penalty is the sum of the
        absolute margins at the ancestor splits where the query falls on the opposite side.
        """
        point = np.append(query / np.linalg.norm(query), (0, 1)).astype(np.float32)
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            penalty, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.planes[node].dot(point))
                below, above = self.children[node].tolist()
                node, sibling = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (penalty + abs(margin), sibling))
            yield ~node


def build_forest(
    sample: np.ndarray, trees: int, leaf_size: int, seed: int
) -> ProjectionForest:
    """Recursively bisect the sample along random directions until each leaf has at most ``leaf_size`` vectors."""
    radius = float(np.linalg.norm(sample, axis=1).max(initial=0)) or 1.0
    points = _project_to_sphere(sample, radius)
    rng = np.random.default_rng(seed)
    planes, children, leaf_trees = [], [], []

    def build_subtree(node_points: np.ndarray, tree_id: int) -> int:
        plane = (
            _find_split_plane(node_points, rng)
            if len(node_points) > leaf_size
            else None
        )
        if plane is None:
            leaf_trees.append(tree_id)
            return ~(len(leaf_trees) - 1)
        is_above = node_points @ plane > 0
        child_nodes = [
            build_subtree(node_points[~is_above], tree_id),
            build_subtree(node_points[is_above], tree_id),
        ]
        planes.append(plane)
        children.append(child_nodes)
        return len(planes) - 1

    roots = [build_subtree(points, tree_id) for tree_id in range(trees)]
    return ProjectionForest(
        radius,
        np.array(planes, np.float32),
        np.array(children, np.int32),
        roots,
        leaf_trees,
    )


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Project vectors onto a sphere, where maximum inner product means minimum angle, and append a bias term of 1."""
    scaled = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), radius
    )
    extra_dim = np.sqrt(np.maximum(1 - np.einsum("nd,nd->n", scaled, scaled), 0))
    return np.column_stack([scaled, extra_dim, np.ones(len(scaled))]).astype(np.float32)


def _find_split_plane(
    points: np.ndarray, rng: np.random.Generator
) -> np.ndarray | None:
    """Find a median split plane, initialized from two random points and refined using each half's centroid."""
    pivot = points[rng.integers(len(points))]
    candidate_indices = np.flatnonzero((points != pivot).any(axis=1))
    if not len(candidate_indices):
        return None
    plane = pivot - points[rng.choice(candidate_indices)]
    for _ in range(2):
        projections = points @ plane
        signs = np.sign(projections - np.median(projections))
        plane = (signs - signs.mean()) @ points
    projections = points @ plane
    plane[-1] -= np.median(projections)
    plane /= projections.std() or 1
    return plane if 0 < np.count_nonzero(points @ plane > 0) < len(points) else None
