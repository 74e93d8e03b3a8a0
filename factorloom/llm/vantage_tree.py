"""A vantage-point tree (Yianilos, 1993) for nearest-neighbour search over integer centroids."""

from typing import NamedTuple, Self

import numpy as np

from factorloom.llm.vectors import upcast_if_overflow

# Bounds use square roots. This relative tolerance keeps rounding from pruning the nearest centroid.
_FLOAT_TOLERANCE = 1e-12


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid and squared distance, plus the total distances computed."""

    clusters: np.ndarray
    squares: np.ndarray
    n_measured: int


class VantageTree(NamedTuple):
    """A vantage-point tree with one node per centroid, identified by the centroid's index.

    A node splits its descendants into a nearer and a farther half. For each of its two `children`
    it stores the range of distances, from `inner` to `outer`, that contains the child's subtree. A
    missing child has an infinite inner radius, so the search never descends past a leaf.
    """

    centroids: np.ndarray
    root: int
    children: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        """Build a tree from one or more centroids. Duplicates are allowed."""
        (upcast_centroids,), shape = upcast_if_overflow(centroids), (len(centroids), 2)
        children = np.zeros(shape, int)
        inner = np.full(shape, np.inf)
        outer = np.zeros(shape)

        def build_subtree(members: np.ndarray) -> int:
            # Pick the point farthest from the mean, as distances vary most from the edge of a set.
            offsets = centroids[members] - centroids[members].mean(axis=0)
            vantage = members[np.linalg.norm(offsets, axis=1).argmax()]
            others = members[members != vantage]
            distances = np.sqrt(
                _squared_distances(
                    upcast_centroids[others], upcast_centroids[vantage]
                ).astype(float)
            )
            for side, half in enumerate(
                np.array_split(np.argsort(distances, stable=True), 2)
            ):
                if len(half):
                    inner[vantage, side] = distances[half[0]] * (1 - _FLOAT_TOLERANCE)
                    outer[vantage, side] = distances[half[-1]] * (1 + _FLOAT_TOLERANCE)
                    children[vantage, side] = build_subtree(others[half])
            return int(vantage)

        return cls(
            centroids, build_subtree(np.arange(len(centroids))), children, inner, outer
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each vector, breaking ties by lowest index.

        Uses best-first search: each vector keeps a frontier of subtrees and expands the one with
        the smallest lower bound, stopping once that bound exceeds its best distance. An equal bound
        is still expanded, as it may contain a tie. Each step is vectorized across all vectors.
        """
        vectors, centroids = upcast_if_overflow(vectors, self.centroids)
        active, n_distances = np.arange(len(vectors)), 0
        best_nodes = np.zeros(len(active), int)
        best_sq_dists = np.zeros(len(active), vectors.dtype)
        radii = np.full(len(active), np.inf)
        frontier = np.full((len(active), 1), self.root)
        bounds = np.zeros((len(active), 1))
        while len(active):
            expand_idx = (np.arange(len(active)), bounds.argmin(axis=1))
            nodes = frontier[expand_idx]
            sq_dists = _squared_distances(vectors[active], centroids[nodes])
            distances = np.sqrt(sq_dists.astype(float))
            n_distances += len(active)

            wins_tie = (sq_dists == best_sq_dists[active]) & (
                nodes < best_nodes[active]
            )
            is_better = (
                np.isinf(radii[active]) | (sq_dists < best_sq_dists[active]) | wins_tie
            )
            best_nodes[active[is_better]], best_sq_dists[active[is_better]] = (
                nodes[is_better],
                sq_dists[is_better],
            )
            radii[active[is_better]] = distances[is_better] * (1 + _FLOAT_TOLERANCE)

            child_bounds = np.maximum(
                self.inner[nodes] - distances[:, None],
                distances[:, None] - self.outer[nodes],
            )
            child_bounds = np.maximum(child_bounds, bounds[expand_idx][:, None])
            frontier[expand_idx], bounds[expand_idx] = (
                self.children[nodes, 0],
                child_bounds[:, 0],
            )
            frontier = np.column_stack([frontier, self.children[nodes, 1]])
            bounds = np.column_stack([bounds, child_bounds[:, 1]])
            is_active = bounds.min(axis=1) <= radii[active]
            active = active[is_active]
            frontier = frontier[is_active]
            bounds = bounds[is_active]
        return NearestCentroids(best_nodes, best_sq_dists, n_distances)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return (diffs * diffs).sum(axis=1)
