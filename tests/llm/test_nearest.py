"""Tests that the Voronoi join matches a brute-force top-k search while replicating fewer rows."""

import operator

import numpy as np
import pytest

from factorloom.llm.nearest import SearchConfig, VoronoiJoin, top_inner_products
from factorloom.llm.vectors import LONG_MAX, LONG_MIN, quantize_embeddings
from factorloom.llm.voronoi import (
    CellStats,
    SphereProjection,
    pairwise_distances,
    build_query_groups,
)
from tests.llm.embeddings import (
    make_blobs,
    make_embeddings_df,
    integers,
    make_invalid_rows,
)
from tests.support import collect_sorted_tuples

SMALL_TASK_SETTINGS = SearchConfig(
    k=4, n_pivots=64, block_queries=6, slice_candidates=100
)


def brute_force_top_k(queries, candidates, k):
    def index_by_id(rows):
        return dict(
            sorted((row for row in integers(rows) if row[0] is not None), reverse=True)
        )

    def score(left, right):
        return max(LONG_MIN, min(sum(map(operator.mul, left, right)), LONG_MAX))

    candidates_by_id = index_by_id(candidates)
    expected = []
    for query_id, query in sorted(index_by_id(queries).items()):
        ranked = sorted(
            (-score(query, vector), n)
            for n, vector in candidates_by_id.items()
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return expected


def assert_matches_brute_force(spark, queries, candidates, config):
    result_df = top_inner_products(
        make_embeddings_df(spark, queries),
        make_embeddings_df(spark, candidates),
        config,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        queries, candidates, config.k
    )


def test_handles_clusters_and_skew_across_many_tasks(spark, as_if_large):
    rows = make_blobs(900, 6, 20, 0.02)
    rows += [(n, rows[0][1]) for n in range(1000, 1500)]
    assert_matches_brute_force(spark, rows[::10], rows, SMALL_TASK_SETTINGS)


def test_handles_ties_duplicates_mixed_dimensions_and_large_values(spark):
    rows = [(n, [n % 3 / 1024, -(n % 2) / 2048]) for n in range(40)]
    rows += [
        (41, []),
        (42, [0.0, 0.0]),
        (43, [1.0] * 5000),
        (-(2**63), [-1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (44, [1e6 + 0.001, 3.0]),
        (45, [1e6 + 0.002, 1.0]),
        (46, [-1e15]),
        (47, [2e15]),
    ]
    rows += [rows[5], (7, [-5.0, 1.0]), *make_invalid_rows(2)]
    assert_matches_brute_force(spark, rows, rows, SMALL_TASK_SETTINGS)


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 3), (3, 0), (3, 2)])
def test_handles_empty_inputs_and_fewer_than_k_candidates(
    spark, n_queries, n_candidates
):
    rows = make_blobs(3, 4, 3, 0.1)
    assert_matches_brute_force(
        spark, rows[:n_queries], rows[:n_candidates], SearchConfig()
    )


def test_prunes_most_candidates_per_group_on_clustered_data(spark):
    rows = [
        (n, (np.array(v) / np.linalg.norm(v)).tolist())
        for n, v in make_blobs(2000, 16, 12, 0.01)
    ]
    vectors_df = quantize_embeddings(make_embeddings_df(spark, rows))
    join = VoronoiJoin(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        SearchConfig(4, 1024, 128, 20, 100),
    )
    n_blocks = join.queries.select("group", "block").distinct().count()
    assert join.candidates.count() < 0.25 * n_blocks * len(rows)
    task_sizes_df = join.candidates.groupBy("group", "block", "slice").count()
    assert max(size for (size,) in collect_sorted_tuples(task_sizes_df, "count")) < 140


@pytest.mark.parametrize("seed", range(30))
def test_distance_bounds_include_all_top_k_candidates_and_ties(seed):
    rng = np.random.default_rng(seed)
    k = 3
    dim = 1 + seed % 3
    queries, candidates = (rng.integers(-9, 10, (n, dim)) for n in (60, 300))
    projection = SphereProjection(dim, np.linalg.norm(candidates, axis=1).max())
    points = projection.of_queries(queries), projection.of_candidates(candidates)
    pivots = np.unique(np.concatenate([point_set[:50] for point_set in points]), axis=0)
    cells, distances = zip(
        *(
            (d.argmin(1), d.min(1))
            for d in (pairwise_distances(p, pivots) for p in points)
        )
    )

    def compute_cell_stats(cell_ids, pivot_distances):
        distances_by_cell = [
            np.sort(pivot_distances[cell_ids == n]) for n in range(len(pivots))
        ]
        nearest = [[*dists, *[np.inf] * k][:k] for dists in distances_by_cell]
        sizes, radii = zip(
            *((len(dists), dists.max(initial=0)) for dists in distances_by_cell)
        )
        return CellStats(np.array(sizes), np.array(radii), np.array(nearest))

    scores, n_checked = queries @ candidates.T, 0
    for group in build_query_groups(
        pivots, *map(compute_cell_stats, cells, distances), group_size=4
    ):
        in_bounds = (group.inner[cells[1]] <= distances[1]) & (
            distances[1] <= group.outer[cells[1]]
        )
        for query_scores in scores[np.isin(cells[0], group.cells)]:
            assert in_bounds[query_scores >= np.sort(query_scores)[-k]].all()
            n_checked += 1
    assert n_checked == len(queries)
