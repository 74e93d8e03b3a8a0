"""Pruning bounds for a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012), from cell statistics.

Every vector is assigned to the cell of its nearest pivot. By the triangle inequality, a few
statistics per cell bound the distance from a query to its top-k candidates, and hence which shell
of which cell can contain them. Memory use is at most quadratic in the number of pivots.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances on the unit sphere have a rounding error below 1e-7, and a bound sums five of them.
_FLOAT_TOLERANCE = 1e-6


class SphereProjection(NamedTuple):
    """Projects vectors onto a unit sphere where a higher inner product means a smaller distance.

    Candidates are divided by `radius`, their maximum norm, and lifted onto the sphere along an
    extra dimension. Queries are normalized to unit length and not lifted (Neyshabur and Srebro,
    2015). A zero query stays at the origin, equidistant from all candidates.
    """

    width: int
    radius: float

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Project candidate vectors."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Project query vectors."""
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        return np.column_stack([vectors / norms, np.zeros(len(vectors))])


class CellStats(NamedTuple):
    """Per-cell vector count, maximum distance to the pivot, and k smallest distances to the pivot.

    `nearest` has one row per pivot, padded with infinity.
    """

    sizes: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray


class QueryGroup(NamedTuple):
    """Query cells that are processed together, with bounds on the candidates they may need.

    In each candidate cell, only vectors between `inner` and `outer` from the pivot are needed.
    """

    cells: list[int]
    inner: np.ndarray
    outer: np.ndarray

    @property
    def needed_cells(self) -> np.ndarray:
        """Indices of the candidate cells with a non-empty distance range."""
        return np.flatnonzero(self.inner <= self.outer)


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every point to every pivot."""
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def build_query_groups(
    pivots: np.ndarray,
    query_stats: CellStats,
    candidate_stats: CellStats,
    group_size: int,
) -> Iterator[QueryGroup]:
    """Pack neighbouring query cells into groups; a cell above `group_size` gets its own group.

    The bounds hold for the top k candidates, where k is the width of `candidate_stats.nearest`.
    """
    pivot_distances = pairwise_distances(pivots, pivots)
    k = candidate_stats.nearest.shape[1]
    upper_bounds = (
        (row[:, None] + candidate_stats.nearest).ravel() for row in pivot_distances
    )
    kth_bound = np.array(
        [np.partition(bounds, k - 1)[k - 1] for bounds in upper_bounds]
    )
    # At least k candidates lie within radius + kth_bound of each query, which is itself within
    # radius of its pivot. A candidate is no closer to that pivot than to its own.
    search_radii = (2 * query_stats.radii + kth_bound + _FLOAT_TOLERANCE)[:, None]
    inner = np.maximum(pivot_distances - search_radii, candidate_stats.nearest[:, 0])
    outer = np.minimum(search_radii, candidate_stats.radii)
    is_empty = inner > outer
    inner[is_empty], outer[is_empty] = np.inf, -np.inf
    for cells in _pack_cells(pivot_distances, query_stats.sizes, group_size):
        yield QueryGroup(cells, inner[cells].min(axis=0), outer[cells].max(axis=0))


def _pack_cells(
    pivot_distances: np.ndarray, sizes: np.ndarray, group_size: int
) -> Iterator[list[int]]:
    """Greedily group the largest remaining cell with its nearest neighbours, up to `group_size`."""
    remaining = np.argsort(-sizes, stable=True)[: np.count_nonzero(sizes)]
    while len(remaining):
        neighbours = remaining[1:][
            np.argsort(pivot_distances[remaining[0], remaining[1:]], stable=True)
        ]
        selected = neighbours[
            sizes[remaining[0]] + np.cumsum(sizes[neighbours]) <= group_size
        ]
        yield [int(remaining[0]), *selected.tolist()]
        remaining = remaining[1:][~np.isin(remaining[1:], selected)]
