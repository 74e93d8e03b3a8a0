"""Test vantage-point tree search and k-means iterations against brute force."""

import numpy as np
import pytest

from factorloom.llm.clustering import KMeansConfig, cluster_vectors
from factorloom.llm.vantage_tree import VantageTree
from factorloom.llm.vectors import LONG_MAX
from tests.llm.corpus import sha256_hex
from tests.llm.embeddings import (
    make_blobs,
    make_embeddings_df,
    integers,
    make_invalid_rows,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def brute_force_clusters(rows, config):
    """Return (vec_id, cluster, distance) for each valid row, and the final centroids."""
    valid_rows = [row for row in integers(rows) if len(row[1]) == config.n_dimensions]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda r: (r[0] is None, sha256_hex(f"{config.seed}:{r[0]}"), r[1]),
    )
    centroids = [vector for _, vector in shuffled_rows[: config.n_clusters]]

    def find_nearest(vector):
        sq_distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return sq_distances.index(min(sq_distances)), min(*sq_distances, LONG_MAX)

    for _ in range(config.n_rounds):
        labels = [find_nearest(vector)[0] for _, vector in valid_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [(vec_id, *find_nearest(vector)) for vec_id, vector in valid_rows], centroids


def assert_matches_brute_force(spark, rows, config):
    result = cluster_vectors(make_embeddings_df(spark, rows), config)
    members, centroids = brute_force_clusters(rows, config)
    assert_same_rows(result.members.collect(), members)
    cluster_distances = [
        [distance for _, label, distance in members if label == n]
        for n in range(len(centroids))
    ]
    assert collect_sorted_tuples(result.clusters) == [
        (n, centroids[n], len(distances), min(sum(distances), LONG_MAX))
        for n, distances in enumerate(cluster_distances)
    ]
    assert result.inertia == min(sum(map(sum, cluster_distances)), LONG_MAX)


@pytest.mark.parametrize("n_centroids", [1, 2, 8, 60])
@pytest.mark.parametrize("step", [1, 2**55 + 1])
def test_tree_breaks_ties_by_lowest_index_on_dense_grid(n_centroids, step):
    rng = np.random.default_rng(n_centroids)
    centroids, vectors = (rng.integers(-3, 4, (n, 2)) for n in (n_centroids, 500))
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    result = VantageTree.over(centroids * step).nearest(vectors * step)
    assert result.clusters.tolist() == sq_distances.argmin(axis=1).tolist()
    assert result.squares.tolist() == [
        minimum * step**2 for minimum in sq_distances.min(axis=1).tolist()
    ]


def test_tree_prunes_most_distance_computations():
    rng = np.random.default_rng(1)
    centroids, vectors = (rng.integers(-999, 999, (n, 3)) for n in (1000, 300))
    result = VantageTree.over(centroids).nearest(vectors)
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert result.clusters.tolist() == sq_distances.argmin(axis=1).tolist()
    assert result.n_measured < 0.05 * sq_distances.size


def test_kmeans_handles_skew_duplicates_and_invalid_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = make_blobs(300, 3, 5, 0.3)
    rows += [
        *[(n, rows[0][1]) for n in range(400, 700)],
        rows[1],
        (None, [0.1, 0.2, 0.3]),
    ]
    rows += [(800, []), (801, [0.1, 0.2]), (802, [0.5] * 5000), *make_invalid_rows(3)]
    assert_matches_brute_force(spark, rows, KMeansConfig(n_rounds=4, n_dimensions=3))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [0.5]), (2, [0.5])], [(n, [8e15 - 1e14 * n**2]) for n in range(12)]],
    ids=["empty", "an empty cluster", "beyond 64 bits"],
)
def test_kmeans_handles_edge_cases(spark, rows):
    assert_matches_brute_force(
        spark, rows, KMeansConfig(n_clusters=3, n_rounds=2, n_dimensions=1)
    )
