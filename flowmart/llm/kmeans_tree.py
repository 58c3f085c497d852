"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_ITERATIONS = 10
# The best leaf in a subtree typically scores this many standard deviations above the subtree's centroid.
_SPREAD_FACTOR = 2.0


@dataclass(frozen=True)
class _Node:
    """An internal node storing each child's centroid, RMS spread of leaf centroids, and subtree or leaf id."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[_Node | int]


class KMeansTree:
    """Recursively splits a sample into at most `branching` clusters until each leaf has about `leaf_rows` rows.

    Leaf ids are assigned depth-first, so leaves with adjacent ids are close in the vector space.
    """

    def __init__(
        self, sample: np.ndarray, leaf_rows: int, branching: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_subtree(points: np.ndarray) -> tuple[_Node, np.ndarray]:
            n_clusters = min(branching, -(-len(points) // leaf_rows))
            centroids, labels = _kmeans(points, n_clusters, rng)
            children, leaf_centroids = [], []
            for cluster, centroid in enumerate(centroids):
                cluster_points = points[labels == cluster]
                is_leaf = len(cluster_points) <= 2 * leaf_rows or len(
                    cluster_points
                ) == len(points)
                child, subtree_centroids = (
                    (next(leaf_ids), centroid[None])
                    if is_leaf
                    else build_subtree(cluster_points)
                )
                children.append(child)
                leaf_centroids.append(subtree_centroids)
            spreads = [
                np.sqrt(np.mean((subtree_centroids - centroid) ** 2))
                for subtree_centroids, centroid in zip(leaf_centroids, centroids)
            ]
            return _Node(centroids, np.array(spreads), children), np.vstack(
                leaf_centroids
            )

        self._root, centroids = build_subtree(sample)
        self.leaves = len(centroids)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            elif len(rows):
                labels = _nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (child, rows[labels == cluster])
                    for cluster, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, always expanding the unvisited branch with the highest estimated inner product."""
        spread_weight = _SPREAD_FACTOR * np.linalg.norm(query)
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            scores = node.centres @ query + spread_weight * node.spreads
            for score, child in zip(scores.tolist(), node.children):
                heapq.heappush(queue, (-score, next(tiebreaker), child))


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from random initial points and return centroids and labels. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_ITERATIONS):
        nonempty_clusters, labels = np.unique(
            _nearest_centroids(points, centroids), return_inverse=True
        )
        centroids = np.array(
            [
                points[labels == cluster].mean(axis=0)
                for cluster in range(len(nonempty_clusters))
            ]
        )
    return centroids, labels


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
