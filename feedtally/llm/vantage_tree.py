"""Per-shard vantage-point tree (Yianilos, SODA 1993) with batched nearest-neighbour search.

The tree is stored implicitly as a permutation of its points. Each subtree is a range holding its
vantage point, then the inner half of the remaining points, then the outer half. The `radius` stored
with the vantage point separates the halves. A range whose first point has no radius is a leaf.

Inner product is not a metric, so vectors are mapped onto a sphere using one extra dimension, where
a larger inner product means a smaller distance (Bachrach et al., RecSys 2014).
"""

import numpy as np

# Floating-point tolerances for similarities and for the distances derived from them by square root.
_SIMILARITY_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-5


def build_tree(
    vectors: np.ndarray, leaf_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices in tree order and the radius at each position (NaN in leaves)."""
    points = _lift_to_unit_sphere(vectors)
    rng = np.random.default_rng(seed)
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    ranges = [(0, len(points))]
    while ranges:
        start, end = ranges.pop()
        if end - start <= max(leaf_size, 2):
            continue
        pivot = rng.integers(start, end)
        order[[start, pivot]] = order[[pivot, start]]
        descendants = order[start + 1 : end]
        distances = _distances(points[descendants] @ points[order[start]])
        distance_order = np.argsort(distances, kind="stable")
        middle = _split_index(start, end)
        radii[start] = distances[distance_order[middle - start - 1]]
        order[start + 1 : end] = descendants[distance_order]
        ranges += [(start + 1, middle), (middle, end)]
    return order, radii


class VantageTree:
    """A shard's `ids`, `vectors` and `radii`, in the order returned by `build_tree`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.radii = radii
        self.points = np.ascontiguousarray(_lift_to_unit_sphere(vectors)[:, :-1])


class TreeSearch:
    """Batched top-`k` maximum inner product search, excluding points with the query's own id.

    By the triangle inequality, a query's distance to a subtree's boundary is a lower bound on its
    distance to that subtree's points. The subtree is pruned if `relaxation` times this bound
    exceeds the k-th best distance.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._vectors = vectors
        self._k, self._relaxation = k, relaxation
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self._directions = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._kth_best = np.full(len(ids), -np.inf)
        self._homes = np.full(len(ids), -1)
        self._found, self._unsettled = [], 0
        self.comparisons = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and inner products, ranked per query (ties by point id)."""
        all_queries = np.arange(len(self._ids))
        num_points = len(self._tree.ids)
        # Descend to each query's own leaf first to get a pruning bound for the full traversal.
        for is_first_pass in (True, False):
            self._visit(0, num_points, all_queries, is_first_pass)
            queries, positions, scores = self._settle()
        return self._ids[queries], self._tree.ids[positions], scores

    def _visit(
        self, start: int, end: int, queries: np.ndarray, is_first_pass: bool
    ) -> None:
        if not len(queries):
            return
        radius = self._tree.radii[start]
        initial_leaves = self._homes[queries]
        is_leaf = np.isnan(radius)
        is_unvisited = (initial_leaves < start) | (initial_leaves >= end)
        node_points = self._tree.points[start : end if is_leaf else start + 1]
        similarities = self._directions[queries] @ node_points.T
        self._offer(queries[is_unvisited], start, similarities[is_unvisited])
        if is_leaf:
            if is_first_pass:
                self._homes[queries] = start
            return
        margin = _distances(similarities[:, 0]) - radius
        middle = _split_index(start, end)
        for low, high, should_visit in (
            (start + 1, middle, margin < 0),
            (middle, end, margin >= 0),
        ):
            if not is_first_pass:
                search_radius = (
                    _distances(self._kth_best[queries]) / self._relaxation
                    + _DISTANCE_TOLERANCE
                )
                should_visit |= np.abs(margin) <= search_radius
            self._visit(low, high, queries[should_visit], is_first_pass)

    def _offer(self, queries: np.ndarray, start: int, similarities: np.ndarray) -> None:
        self.comparisons += similarities.size
        thresholds = self._kth_best[queries, None] - _SIMILARITY_TOLERANCE
        rows, columns = np.nonzero(similarities >= thresholds)
        is_not_self = self._ids[queries[rows]] != self._tree.ids[start + columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        self._found.append(
            (queries[rows], start + columns, similarities[rows, columns])
        )
        self._unsettled += len(rows)
        if self._unsettled > 4 * self._k * len(self._ids):
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep each query's top `k` candidates, reranking by exact score to resolve near ties."""
        queries, positions, similarities = map(np.concatenate, zip(*self._found))
        order = np.lexsort((-similarities, queries))
        kth = order[_ranks(queries[order]) == self._k - 1]
        self._kth_best[queries[kth]] = similarities[kth]
        is_candidate = similarities >= self._kth_best[queries] - _SIMILARITY_TOLERANCE
        queries = queries[is_candidate]
        positions = positions[is_candidate]
        similarities = similarities[is_candidate]

        # Sum the components in a fixed order so that identical vectors get identical scores.
        scores = np.zeros(len(queries))
        for query_coords, point_coords in zip(self._vectors.T, self._tree.vectors.T):
            scores += query_coords[queries] * point_coords[positions]
        order = np.lexsort((self._tree.ids[positions], -scores, queries))
        top_k = order[_ranks(queries[order]) < self._k]
        self._found, self._unsettled = [
            (queries[top_k], positions[top_k], similarities[top_k])
        ], 0
        return queries[top_k], positions[top_k], scores[top_k]


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _distances(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _ranks(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. `groups` must be sorted."""
    sizes = np.bincount(groups)
    return np.arange(len(groups)) - (sizes.cumsum() - sizes)[groups]
