"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner-product search."""

import heapq
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import run_offsets

_LLOYD_ITERATIONS = 12
# A node's best leaf is estimated to score this many standard deviations above the node itself.
_SPREAD_MULTIPLIER = 2.5


class KMeansTree(NamedTuple):
    """A k-means tree stored in breadth-first order.

    The children of node ``i`` are ``first_child[i] : first_child[i + 1]``. ``spreads`` holds the
    per-dimension standard deviation of the leaf centroids under each node.
    """

    centres: np.ndarray
    spreads: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, rows_per_leaf: float, branching_factor: int
    ) -> Self:
        """Recursively cluster a sample until each leaf has about ``rows_per_leaf`` rows or only identical vectors."""
        rng = np.random.default_rng(0)
        centroids = [sample.mean(axis=0)]
        sizes = [len(sample)]
        first_child = []
        pending = deque([sample])
        while pending:
            vectors = pending.popleft()
            first_child.append(len(centroids))
            for centroid, members in _kmeans_split(
                vectors, min(branching_factor, round(len(vectors) / rows_per_leaf)), rng
            ):
                centroids.append(centroid)
                sizes.append(len(members))
                pending.append(members)
        tree = cls(
            np.array(centroids),
            np.zeros(len(centroids)),
            np.array([*first_child, len(centroids)]),
        )
        for node in np.flatnonzero(np.diff(tree.first_child))[::-1]:
            children = tree.children(node)
            variances = ((tree.centres[children] - tree.centres[node]) ** 2).mean(
                axis=1
            ) + tree.spreads[children] ** 2
            tree.spreads[node] = np.sqrt(np.average(variances, weights=sizes[children]))
        return tree

    def children(self, node: int) -> slice:
        return slice(self.first_child[node], self.first_child[node + 1])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(vectors), np.int64)
        is_internal = np.diff(self.first_child) > 0
        while len(rows := np.flatnonzero(is_internal[nodes])):
            rows = rows[np.argsort(nodes[rows])]
            for group in np.split(rows, run_offsets(nodes[rows])[1:-1]):
                children = self.children(nodes[group[0]])
                nodes[group] = children.start + _nearest_centroids(
                    vectors[group], self.centres[children]
                )
        return nodes

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, keeping unexplored branches in a single priority queue."""
        spread_weight = _SPREAD_MULTIPLIER * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            children = self.children(node)
            if children.start == children.stop:
                yield node
                continue
            estimated_scores = (
                self.centres[children] @ query + spread_weight * self.spreads[children]
            )
            for child, priority in enumerate(
                (-estimated_scores).tolist(), int(children.start)
            ):
                heapq.heappush(queue, (priority, child))


def _kmeans_split(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cluster vectors using k-means++ seeding and Lloyd's algorithm.

    Returns up to ``max_clusters`` (centroid, members) pairs, or an empty list if there is only one cluster.
    """
    if max_clusters < 2:
        return []
    seed_indices = [rng.integers(len(vectors))]
    distances = np.inf
    while len(seed_indices) < max_clusters:
        distances = np.minimum(
            distances, ((vectors - vectors[seed_indices[-1]]) ** 2).sum(axis=1)
        )
        if not distances.any():
            break
        seed_indices.append(rng.choice(len(vectors), p=distances / distances.sum()))
    centroids = vectors[seed_indices]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroids(vectors, centroids)
        centroids = np.array(
            [
                vectors[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    assignments = _nearest_centroids(vectors, centroids)
    nonempty_clusters = np.unique(assignments)
    return (
        [
            (centroids[cluster], vectors[assignments == cluster])
            for cluster in nonempty_clusters
        ]
        if len(nonempty_clusters) > 1
        else []
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
