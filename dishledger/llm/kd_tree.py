"""A KD-tree over one shard of vectors, with batched best-first nearest-neighbour search."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np


class InnerProduct:
    """Scores points by their inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per query and one column per point."""
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the bounding box."""
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class Euclidean:
    """Scores points by negative squared Euclidean distance, so higher is nearer."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per query and one column per point."""
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1)[:, None]
            - (points**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the bounding box."""
        return -((queries - queries.clip(low, high)) ** 2).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


@dataclass(frozen=True)
class Node:
    """A tree node with a tight bounding box and either two children (`halves`) or leaf points."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    halves: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None


def build_kd_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Node:
    """Build a tree by splitting at the median of the widest dimension, even for equal points."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_size:
        return Node(low, high, ids.min(), ids=ids, points=points)
    order = np.lexsort((ids, points[:, np.argmax(high - low)]))
    children = tuple(
        build_kd_tree(ids[half], points[half], leaf_size)
        for half in np.array_split(order, 2)
    )
    return Node(low, high, ids.min(), children)


def search(
    root: Node,
    metric: Metric,
    queries: np.ndarray,
    exclude_ids: np.ndarray | None,
    best_scores: np.ndarray,
    best_ids: np.ndarray,
) -> None:
    """Update each query's ranked top-k results in `best_scores` and `best_ids` in place.

    The node with the highest upper bound is visited next, and only for queries whose k-th result
    it could still beat. Ties go to the smaller id. Each query skips its entry in `exclude_ids`.
    """

    def can_improve_top_k(
        active: np.ndarray, scores: np.ndarray, min_id: int
    ) -> np.ndarray:
        kth_scores = best_scores[active, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            min_id < best_ids[active, -1]
        )

    frontier, tie_breaker = [], count()

    def enqueue(node: Node, active: np.ndarray) -> None:
        bounds = metric.bounds(queries[active], node.low, node.high)
        heapq.heappush(
            frontier, (-bounds.max(), next(tie_breaker), node, active, bounds)
        )

    enqueue(root, np.arange(len(queries)))
    while frontier:
        *_, node, active, bounds = heapq.heappop(frontier)
        active = active[can_improve_top_k(active, bounds, node.least_id)]
        if not len(active):
            continue
        if node.halves:
            for child in node.halves:
                enqueue(child, active)
            continue
        scores = metric.scores(queries[active], node.points)
        if exclude_ids is not None:
            scores[exclude_ids[active, None] == node.ids] = -np.inf
        needs_update = can_improve_top_k(active, scores.max(axis=1), node.least_id)
        active, scores = active[needs_update], scores[needs_update]
        ids = np.hstack([best_ids[active], np.broadcast_to(node.ids, scores.shape)])
        scores = np.hstack([best_scores[active], scores])
        top_k_indices = np.lexsort((ids, -scores))[:, : best_ids.shape[1]]
        best_scores[active] = np.take_along_axis(scores, top_k_indices, axis=1)
        best_ids[active] = np.take_along_axis(ids, top_k_indices, axis=1)
