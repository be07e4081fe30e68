"""A bulk-loaded M-tree over one shard of points (Ciaccia, Patella and Zezula, 1997)."""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
FAN_OUT = 16
# Queries traverse the tree in batches of this size, with one matrix product per page visit.
QUERIES_PER_TRAVERSAL = 256
# Distance tolerance relative to the points' norms, well above any rounding error.
_TOLERANCE = 1e-5
# Priority of a query's descent to its first leaf, which sets an initial search radius for pruning.
_HIGHEST_PRIORITY = -np.inf


class _Page(NamedTuple):
    """A tree node. Entries are data points in a leaf, and the children's routing points otherwise."""

    rows: np.ndarray
    points: np.ndarray
    squares: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: list["_Page"]


class _PageVisit(NamedTuple):
    """A pending page visit by the queries in `asking`, with their distances to its routing point."""

    page: _Page
    covering_radius: float
    asking: np.ndarray
    to_parent: np.ndarray


class _NearestNeighbours:
    """Tracks each query's candidate neighbours and search radius (`reach`) during a traversal."""

    def __init__(self, tolerances: np.ndarray, k: int):
        self._slack, self._k = tolerances, k
        self._least = np.full((len(tolerances), k), np.inf)
        self._found = []
        self.reach = np.full(len(tolerances), np.inf)

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, sq_distances: np.ndarray
    ) -> None:
        """Update the candidates and search radii from squared query-to-point distances."""
        has_candidate = sq_distances.min(axis=1) <= self.reach[query_ids] ** 2
        query_ids = query_ids[has_candidate]
        distances = np.sqrt(np.maximum(sq_distances[has_candidate], 0))
        partitioned = np.partition(
            np.hstack([self._least[query_ids], distances]), self._k - 1
        )
        self._least[query_ids] = partitioned[:, : self._k]
        self.reach[query_ids] = partitioned[:, self._k - 1] + self._slack[query_ids]
        hit_queries, hit_entries = np.nonzero(distances <= self.reach[query_ids, None])
        self._found.append(
            (
                query_ids[hit_queries],
                rows[hit_entries],
                distances[hit_queries, hit_entries],
            )
        )

    def rows(self, point_count: int) -> Iterator[np.ndarray]:
        """Return the row indices of the points within each query's final search radius."""
        in_radius = np.zeros((len(self.reach), point_count), bool)
        for query_ids, rows, distances in self._found:
            in_radius[query_ids, rows] = distances <= self.reach[query_ids]
        return map(np.flatnonzero, in_radius)


class MTree:
    """Euclidean nearest-neighbour index. `measured` counts the distances computed by searches."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self._points, self._leaf_size = points, leaf_size
        self._squares = np.einsum("ij,ij->i", points, points)
        self._longest = np.sqrt(self._squares.max())
        self._root = self._page(
            np.arange(len(points), dtype=np.int32), np.zeros(points.shape[1])
        )
        self.measured = 0

    def nearest(self, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Yield the row indices of each query's `k` nearest neighbours, including possible ties.

        Each query first descends greedily to a leaf via its nearest routing points. The remaining
        pages are visited in order of their distance lower bound, and only by queries whose search
        radius still overlaps them.
        """
        for start in range(0, len(queries), QUERIES_PER_TRAVERSAL):
            yield from self._walk(queries[start : start + QUERIES_PER_TRAVERSAL], k)

    def _walk(self, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
        sq_norms = np.einsum("ij,ij->i", queries, queries)
        neighbours = _NearestNeighbours(
            _TOLERANCE * (self._longest + np.sqrt(sq_norms)), k
        )
        tiebreaker = count()
        all_query_ids = np.arange(len(queries), dtype=np.int16)
        # The root uses the origin as its routing point.
        queue = [
            (
                _HIGHEST_PRIORITY,
                next(tiebreaker),
                _PageVisit(self._root, np.inf, all_query_ids, np.sqrt(sq_norms)),
            )
        ]
        while queue:
            priority, _, visit = heappop(queue)
            page, (query_ids, entries) = visit.page, _prune_candidates(
                visit, neighbours.reach
            )
            if not len(entries):
                continue
            sq_distances = -2 * queries[query_ids] @ page.points[entries].T
            sq_distances += page.squares[entries]
            sq_distances += sq_norms[query_ids, None]
            self.measured += sq_distances.size
            if not page.children:
                neighbours.offer(query_ids, page.rows[entries], sq_distances)
                continue
            distances = np.sqrt(np.maximum(sq_distances, 0))
            for lower_bound, child_visit in _child_visits(
                page, entries, query_ids, distances, priority == _HIGHEST_PRIORITY
            ):
                heappush(queue, (lower_bound, next(tiebreaker), child_visit))
        return neighbours.rows(len(self._points))

    def _page(self, rows: np.ndarray, parent_point: np.ndarray) -> _Page:
        radii, children = np.zeros(len(rows)), []
        if len(rows) > self._leaf_size:
            groups = [rows]
            while len(groups) < FAN_OUT and len(groups[0]) > self._leaf_size:
                groups = [
                    half
                    for group in groups
                    for half in self._halves(group)
                    if len(half)
                ]
            centroids = (self._points[group].mean(axis=0) for group in groups)
            rows = np.array(
                [g[self._distances(g, c).argmin()] for g, c in zip(groups, centroids)]
            )
            subtrees = list(zip(groups, self._points[rows]))
            radii = np.array(
                [
                    self._distances(group, routing_point).max()
                    for group, routing_point in subtrees
                ]
            )
            children = [
                self._page(group, routing_point) for group, routing_point in subtrees
            ]
        parent_distances = self._distances(rows, parent_point)
        return _Page(
            rows,
            self._points[rows],
            self._squares[rows],
            parent_distances,
            radii,
            children,
        )

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split rows at the median of their projection onto the line between two distant pivots.

        The split is balanced even if all points are identical.
        """
        pivot_a = self._points[
            rows[self._distances(rows, self._points[rows[0]]).argmax()]
        ]
        pivot_b = self._points[rows[self._distances(rows, pivot_a).argmax()]]
        return np.array_split(
            rows[np.argsort(self._points[rows] @ (pivot_a - pivot_b))], 2
        )

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - point, axis=1)


def _prune_candidates(
    visit: _PageVisit, search_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries and entries left after triangle-inequality pruning on stored distances."""
    page = visit.page
    query_radii = search_radii[visit.asking]
    is_active = visit.to_parent - visit.covering_radius <= query_radii
    lower_bound = np.min(visit.to_parent - query_radii, where=is_active, initial=np.inf)
    upper_bound = np.max(
        visit.to_parent + query_radii, where=is_active, initial=-np.inf
    )
    meets_lower_bound = page.parent_distances + page.covering_radii >= lower_bound
    meets_upper_bound = page.parent_distances - page.covering_radii <= upper_bound
    return visit.asking[is_active], np.flatnonzero(
        meets_lower_bound & meets_upper_bound
    )


def _child_visits(
    page: _Page,
    entries: np.ndarray,
    query_ids: np.ndarray,
    distances: np.ndarray,
    is_initial_descent: bool,
) -> Iterator[tuple[float, _PageVisit]]:
    """Yield (priority, visit) pairs for the children of the given page entries."""
    descent_masks = (
        distances.argmin(axis=1) == np.arange(len(entries))[:, None]
    ) & is_initial_descent
    for entry, routing_distances, descent_mask in zip(
        entries.tolist(), distances.T, descent_masks
    ):
        child = page.children[entry]
        radius = page.covering_radii[entry]
        if descent_mask.any():
            yield _HIGHEST_PRIORITY, _PageVisit(
                child, radius, query_ids[descent_mask], routing_distances[descent_mask]
            )
        if not descent_mask.all():
            deferred_visit = _PageVisit(
                child,
                radius,
                query_ids[~descent_mask],
                routing_distances[~descent_mask],
            )
            yield deferred_visit.to_parent.min() - radius, deferred_visit
