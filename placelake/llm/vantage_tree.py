"""Per-shard vantage-point tree (Yianilos, 1993) with batched top-k search.

The inner product is not a metric, so vectors are scaled into the unit ball and projected onto the unit sphere with one
extra coordinate, which is 0 for queries. A larger inner product then corresponds to a smaller Euclidean distance.

The tree is stored implicitly as a permutation of the vectors. Each subtree is a contiguous range: its vantage point,
then the near child, then the far child. At a subtree's start index, ``shells`` holds its minimum and maximum distance
from the parent's vantage point.
"""

import numpy as np

# Tolerances that keep floating-point error from pruning or missing a true neighbour.
_DISTANCE_SLACK, _SCORE_SLACK = 1e-6, 1e-11
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def build_tree(vectors: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts ``vectors`` in tree order, and the distance bounds (shells) of each subtree.

    Nodes are split by rank, so duplicate vectors cannot increase the depth.
    """
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    augmented = np.column_stack(
        [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(min=0))]
    )
    order = np.arange(len(vectors))
    shells = np.zeros((len(vectors), 2))
    rng = np.random.default_rng(0)
    stack = [(0, len(vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_size:
            vantage_idx = rng.integers(start, stop)
            order[[start, vantage_idx]] = order[[vantage_idx, start]]
            distances = _cosine_to_chord_distance(
                augmented[order[start + 1 : stop]] @ augmented[order[start]]
            )
            distance_order = np.argsort(distances, kind="stable")
            order[start + 1 : stop] = order[start + 1 : stop][distance_order]
            for low, high in _child_ranges(start, stop):
                shells[low] = distances[
                    distance_order[[low - start - 1, high - start - 2]]
                ]
                stack.append((low, high))
    return order, shells


class TreeSearch:
    """Top-k search over one tree. Results are stored per query in ``scores`` and ``ids``; empty slots score -inf.

    A subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th best distance.
    ``n_compared`` counts the vectors compared with each query.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, shells: np.ndarray, leaf_size: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._shells = shells
        self._leaf_size = leaf_size

    def run(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> "TreeSearch":
        """Descend greedily to one leaf per query, then visit every subtree that cannot be pruned."""
        self._query_ids, self._queries = query_ids, queries
        self._scale = (
            np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self._vectors, axis=1).max()
        )
        self.scores, self.ids = np.full((len(queries), k), -np.inf), np.full(
            (len(queries), k), _NULL_ID_SENTINEL
        )
        self.n_compared = np.zeros(len(queries), np.int64)
        all_queries = np.arange(len(queries))
        initial_leaf = np.zeros(len(queries), np.int64)
        self._descend(0, len(self._ids), all_queries, initial_leaf)
        self._explore(0, len(self._ids), all_queries, initial_leaf, relaxation)
        return self

    def _descend(
        self, start: int, stop: int, active: np.ndarray, initial_leaf: np.ndarray
    ) -> None:
        if stop - start <= self._leaf_size:
            initial_leaf[active] = start
            self._offer(start, stop, active)
        elif len(active):
            self._offer(start, start + 1, active)
            nearest_child = self._gaps(start, stop, active).argmin(axis=0)
            for child_idx, child_range in enumerate(_child_ranges(start, stop)):
                self._descend(
                    *child_range, active[nearest_child == child_idx], initial_leaf
                )

    def _explore(
        self,
        start: int,
        stop: int,
        active: np.ndarray,
        initial_leaf: np.ndarray,
        relaxation: float,
    ) -> None:
        unscored_queries = active[
            (initial_leaf[active] < start) | (initial_leaf[active] >= stop)
        ]
        if stop - start <= self._leaf_size:
            self._offer(start, stop, unscored_queries)
        elif len(active):
            self._offer(start, start + 1, unscored_queries)
            for lower_bound, (low, high) in zip(
                self._gaps(start, stop, active), _child_ranges(start, stop)
            ):
                radius = (
                    _cosine_to_chord_distance(
                        self.scores[active, -1] / self._scale[active]
                    )
                    + _DISTANCE_SLACK
                )
                has_initial_leaf = (low <= initial_leaf[active]) & (
                    initial_leaf[active] < high
                )
                may_improve = relaxation * (lower_bound - _DISTANCE_SLACK) <= radius
                self._explore(
                    low,
                    high,
                    active[may_improve | has_initial_leaf],
                    initial_leaf,
                    relaxation,
                )

    def _gaps(self, start: int, stop: int, active: np.ndarray) -> np.ndarray:
        """Return the triangle-inequality lower bound on the distance for each child and query."""
        distance = _cosine_to_chord_distance(
            self._queries[active] @ self._vectors[start] / self._scale[active]
        )
        shells = self._shells[[low for low, _ in _child_ranges(start, stop)]]
        return np.maximum(shells[:, :1] - distance, distance - shells[:, 1:])

    def _offer(self, start: int, stop: int, active: np.ndarray) -> None:
        """Update the top-k from a range of vectors: select candidates by matrix product, then rescore them exactly."""
        k = self.scores.shape[1]
        self.n_compared[active] += stop - start
        approx_scores = self._queries[active] @ self._vectors[start:stop].T
        approx_scores[self._query_ids[active, None] == self._ids[start:stop]] = -np.inf
        thresholds = self.scores[active, -1]
        if stop - start > k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        row, column = np.nonzero(
            approx_scores > (thresholds - _SCORE_SLACK * self._scale[active])[:, None]
        )
        query_idx = active[row]
        vector_idx = start + column
        # Sum in a fixed component order so that identical vectors get identical scores regardless of position.
        exact_scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(self._queries.T, self._vectors.T):
            exact_scores += query_component[query_idx] * vector_component[vector_idx]
        updated_queries = np.unique(query_idx)
        merged_query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
        scores = np.concatenate([self.scores[updated_queries].ravel(), exact_scores])
        ids = np.concatenate([self.ids[updated_queries].ravel(), self._ids[vector_idx]])
        order = np.lexsort((ids, -scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )


def _child_ranges(start: int, stop: int) -> list[tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return [(start + 1, middle), (middle, stop)]


def _cosine_to_chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosines).clip(min=0))
