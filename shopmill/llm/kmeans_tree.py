"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 10


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A k-means tree stored as arrays, with nodes in breadth-first order and the root at index 0.

    Attributes:
        centres: the centroid of each node's vectors.
        first_child: child offsets; node ``i`` has children ``first_child[i]:first_child[i + 1]``.
        promise: the expected score gain of a node's best leaf over the node's centroid, for a
            unit-norm query. Without this bonus, the search would favour leaves over internal nodes.
    """

    centres: np.ndarray
    first_child: np.ndarray
    promise: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Split nodes until each leaf has at most ``leaf_size`` samples, or only identical ones."""
        rng = np.random.default_rng(seed)
        centroids, first_child = [sample.mean(axis=0)], []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            first_child.append(len(centroids))
            if len(vectors) > leaf_size:
                child_centroids = _fit_kmeans(
                    vectors, min(branching, -(-len(vectors) // leaf_size)), rng
                )
                assignments = _nearest_centroid(vectors, child_centroids)
                if len(non_empty := np.unique(assignments)) > 1:
                    centroids.extend(child_centroids[non_empty])
                    queue.extend(vectors[assignments == child] for child in non_empty)
        centroids, first_child = np.array(centroids), np.array(
            [*first_child, len(centroids)]
        )
        return cls(centroids, first_child, _expected_max_scores(centroids, first_child))

    @property
    def leaf_count(self) -> int:
        return int(np.count_nonzero(np.diff(self.first_child) == 0))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaves[rows] = node
                continue
            assignments = _nearest_centroid(vectors[rows], self.centres[start:end])
            stack += [
                (start + child, rows[assignments == child])
                for child in np.unique(assignments)
            ]
        return leaves

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, by estimated inner product with the query."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0, 1, int(self.first_child[1]))]
        while heap:
            _, node, start, end = heapq.heappop(heap)
            if start == end:
                yield node
                continue
            scores = (
                self.centres[start:end] @ query + self.promise[start:end] * query_norm
            )
            bounds = self.first_child[start : end + 1].tolist()
            for child in zip((-scores).tolist(), range(start, end), bounds, bounds[1:]):
                heapq.heappush(heap, child)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm, using k-means++ so that duplicate vectors cannot dominate the seeds."""
    centroids = [vectors[rng.integers(len(vectors))]]
    min_sq_dist = np.full(len(vectors), np.inf)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    while len(centroids) < k:
        sq_dist = (
            sq_norms - 2 * (vectors @ centroids[-1]) + centroids[-1] @ centroids[-1]
        )
        min_sq_dist = np.minimum(min_sq_dist, np.maximum(sq_dist, 0))
        if not 0 < min_sq_dist.sum() < np.inf:
            break
        centroids.append(
            vectors[rng.choice(len(vectors), p=min_sq_dist / min_sq_dist.sum())]
        )
    centroids = np.array(centroids)
    for _ in range(_MAX_ITERATIONS):
        membership = (
            _nearest_centroid(vectors, centroids) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _expected_max_scores(centroids: np.ndarray, first_child: np.ndarray) -> np.ndarray:
    """Estimate each node's maximum leaf score relative to its own, assuming Gaussian scores."""
    leaf_counts = np.ones(len(centroids))
    variance = np.zeros(len(centroids))
    for node in np.flatnonzero(np.diff(first_child))[::-1]:
        children = slice(first_child[node], first_child[node + 1])
        mean_sq_diff = np.square(centroids[children] - centroids[node]).mean(axis=1)
        leaf_counts[node] = leaf_counts[children].sum()
        variance[node] = np.average(
            mean_sq_diff + variance[children], weights=leaf_counts[children]
        )
    return np.sqrt(2 * np.log(leaf_counts) * variance)
