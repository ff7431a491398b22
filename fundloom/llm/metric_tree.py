"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit sphere with
one extra coordinate, which is 0 for queries. The nearest neighbour is then the vector with the highest inner product.
"""

from __future__ import annotations

import heapq
from collections import deque
from dataclasses import dataclass
from itertools import count

import numpy as np

# ``child`` is the index of a routing entry's child page. ``radius`` is the covering radius of that subtree.
ENTRY_DTYPE = np.dtype(
    [("vec_id", "<i8"), ("child", "<i8"), ("radius", "<f8"), ("parent_distance", "<f8")]
)
SCORE_LIMIT = (1 << 63) - 2
NO_SCORE = -SCORE_LIMIT - 1

_LEAF = -1
_FANOUT = 16
# Distances have rounding error, so prune only when a bound is exceeded by more than this.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    entries: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class Neighbours:
    """Each query's top-k ``scores`` and ``ids``, best first, and the number of inner products ``computed``."""

    scores: np.ndarray
    ids: np.ndarray
    computed: np.ndarray

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices, scores = query_indices[can_improve], scores[can_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = (
            np.take_along_axis(values, top_k, axis=1) for values in (scores, ids)
        )


@dataclass(frozen=True)
class MetricTree:
    """An M-tree with its root at ``pages[0]``. ``scale`` is an upper bound on the vector norms."""

    pages: list[Page]
    scale: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MetricTree:
        """Bulk load the tree, recursively assigning vectors to the nearest sampled pivot until they fit in a page."""
        norms = np.linalg.norm(vectors, axis=1)
        scale = max(float(norms.max()), 1.0)
        points = np.column_stack(
            [vectors / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
        )

        pages: list[Page] = []
        queue = deque([(np.argsort(ids, kind="stable"), np.zeros(len(ids)))])
        while queue:
            members, parent_distances = queue.popleft()
            selected = np.arange(len(members))
            children = _LEAF
            radii = 0.0
            if len(members) > page_size:
                selected, clusters = _partition_points(
                    points[members], min(_FANOUT, 2 * len(members) // page_size)
                )
                children = len(pages) + len(queue) + 1 + np.arange(len(selected))
                radii = [distances.max() for _, distances in clusters]
                queue.extend(
                    (members[indices], distances) for indices, distances in clusters
                )
            entries = np.zeros(len(selected), ENTRY_DTYPE)
            entries["vec_id"], entries["parent_distance"] = (
                ids[members[selected]],
                parent_distances[selected],
            )
            entries["child"], entries["radius"] = children, radii
            pages.append(Page(entries, vectors[members[selected]]))
        return cls(pages, scale)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Neighbours:
        """Run a best-first top-k search for a batch of queries. Queries that need the same page visit it together."""
        scaled_norms = np.maximum(np.linalg.norm(queries, axis=1), 1) * self.scale
        dim = min(queries.shape[1], self.pages[0].vectors.shape[1])
        queries = queries[:, :dim].astype(_select_exact_dtype(scaled_norms.max()))
        shape = (len(queries), k)
        neighbours = Neighbours(
            np.full(shape, NO_SCORE),
            np.zeros(shape, np.int64),
            np.zeros(len(queries), np.int64),
        )

        def scores_to_distances(
            query_indices: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(
                    2 - 2 * (scores.astype(float) / scaled_norms[query_indices, None]),
                    0,
                )
            )

        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                0,
                np.arange(len(queries)),
                np.zeros(len(queries)),
                0.0,
            )
        ]
        while heap:
            *_, page_index, query_indices, parent_distances, radius = heapq.heappop(
                heap
            )
            page = self.pages[page_index]
            search_radius = (
                scores_to_distances(
                    query_indices, neighbours.scores[query_indices, -1:]
                )
                + _TOLERANCE
            )
            # Prune entries by the triangle inequality on stored distances before computing any inner product.
            min_distances = (
                np.abs(parent_distances[:, None] - page.entries["parent_distance"])
                - page.entries["radius"]
            )
            is_candidate = (min_distances <= search_radius) & (
                parent_distances[:, None] - radius <= search_radius
            )
            query_mask = is_candidate.any(axis=1)
            entry_mask = is_candidate.any(axis=0)
            query_indices, search_radius, entries = (
                query_indices[query_mask],
                search_radius[query_mask],
                page.entries[entry_mask],
            )
            if not len(query_indices):
                continue

            scores = queries[query_indices] @ page.vectors[entry_mask, :dim].T.astype(
                queries.dtype
            )
            neighbours.computed[query_indices] += len(entries)
            if entries["child"][0] == _LEAF:
                scores = np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
                if skip_own:
                    scores[query_ids[query_indices, None] == entries["vec_id"]] = (
                        NO_SCORE
                    )
                neighbours.offer(query_indices, scores, entries["vec_id"])
                continue

            entry_distances = scores_to_distances(query_indices, scores)
            lower_bounds = entry_distances - entries["radius"]
            is_nearest = entry_distances.argmin(axis=1)[:, None] == np.arange(
                len(entries)
            )
            # Enqueue queries separately for their nearest child, so other queries' bounds don't send them elsewhere first.
            for column, entry in enumerate(entries):
                for penalty, active in (
                    (0, is_nearest[:, column]),
                    (4, ~is_nearest[:, column]),
                ):
                    active = active & (lower_bounds[:, column] <= search_radius[:, 0])
                    if active.any():
                        child_visit = (
                            entry["child"],
                            query_indices[active],
                            entry_distances[active, column],
                            entry["radius"],
                        )
                        heapq.heappush(
                            heap,
                            (
                                penalty + lower_bounds[active, column].min(),
                                next(tiebreaker),
                                *child_visit,
                            ),
                        )
        return neighbours


def _select_exact_dtype(max_product: float) -> type:
    """Return the fastest dtype that computes integer products up to ``max_product`` exactly."""
    return (
        np.float64
        if max_product < 2**52
        else np.int64 if max_product < 2**62 else object
    )


def _partition_points(
    points: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the pivots (routing objects) and, for each, the indices and distances of the points assigned to it."""
    num_clusters = min(num_clusters, len(points))
    pivots = np.arange(num_clusters) * len(points) // num_clusters
    assignments = (points @ points[pivots].T).argmax(axis=1)
    if np.bincount(assignments).max() > 0.9 * len(points):
        # Duplicate vectors cannot be separated by distance, so fall back to an even split.
        assignments = np.arange(len(points)) * num_clusters // len(points)
    distances = np.linalg.norm(points - points[pivots[assignments]], axis=1)
    non_empty = np.unique(assignments)
    return pivots[non_empty], [
        (np.flatnonzero(assignments == cluster), distances[assignments == cluster])
        for cluster in non_empty
    ]
