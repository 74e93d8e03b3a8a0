"""K-means on integer vectors, with results independent of the Spark cluster and partitioning.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks look up the
nearest centroid of every vector and pre-aggregate the components per cluster, so only partial sums
are shuffled and a cluster that contains most of the vectors causes no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, count, lit, sha2

from factorloom.llm.tables import materialize
from factorloom.llm.vantage_tree import VantageTree
from factorloom.llm.vectors import (
    LONG_MAX,
    QUANTIZATION_SCALE,
    as_matrix,
    quantize_embeddings,
    upcast_if_overflow,
)
from factorloom.sources.tables import Table

_ASSIGNMENTS_TABLE = Table(
    "members", {"vec_id": "long", "cluster": "int", "distance": "long"}
)
_CLUSTERS_TABLE = Table(
    "clusters",
    {
        "cluster": "int",
        "centroid": "array<long>",
        "n_vectors": "long",
        "cluster_inertia": "long",
    },
)


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters.

    The initial centroids are the vectors with the smallest SHA-256 of "<seed>:<vec_id>".
    """

    n_clusters: int = 8
    n_rounds: int = 10
    n_dimensions: int = 64
    scale: int = QUANTIZATION_SCALE
    seed: int = 3


class ClusteringResult(NamedTuple):
    """Per-vector `cluster` and squared `distance`, per-cluster statistics, and total inertia."""

    members: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_vectors(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on quantized embeddings. Only the `vec_id` and `embedding` columns are read.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id,
    and updates each centroid to the floor of its vectors' mean. Empty clusters keep their centroid.
    A final assignment runs after the last iteration, or as soon as the centroids converge.

    Only embeddings with exactly `n_dimensions` finite components are clustered; null, empty and
    wrong-length embeddings are dropped. Duplicate rows are each counted and returned. Rows with a
    null id are clustered too, but sort last when choosing the initial centroids. An input with
    fewer than `n_clusters` vectors yields fewer clusters, and an empty input yields none. Reported
    distances and their sums saturate at the 64-bit limit, but assignments remain exact beyond it.
    """
    spark = embeddings.sparkSession
    n_dimensions = config.n_dimensions
    valid_embeddings = embeddings.where(array_size("embedding") == n_dimensions)
    vectors = materialize(
        quantize_embeddings(valid_embeddings, config.scale), "vectors"
    )
    sort_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        vectors.orderBy(sort_key.asc_nulls_last(), "vector")
        .limit(config.n_clusters)
        .collect()
    )
    if not initial_rows:
        return ClusteringResult(
            _ASSIGNMENTS_TABLE.empty(spark), _CLUSTERS_TABLE.empty(spark), 0
        )

    centroids = np.array([row.vector for row in initial_rows], np.int64)
    for _ in range(config.n_rounds):
        previous_centroids, centroids = centroids, _update_centroids(vectors, centroids)
        if np.array_equal(previous_centroids, centroids):
            break

    assignments = materialize(_assign_clusters(vectors, centroids), "cluster-members")
    distance = col("distance").cast("decimal(28)")
    stats_rows = (
        assignments.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
    )
    stats = {
        cluster: (size, min(int(total), LONG_MAX))
        for cluster, size, total in stats_rows
    }
    cluster_rows = [
        (i, centroid, *stats.get(i, (0, 0)))
        for i, centroid in enumerate(centroids.tolist())
    ]
    inertia = min(sum(total for _, total in stats.values()), LONG_MAX)
    return ClusteringResult(
        assignments, _CLUSTERS_TABLE.holding(spark, cluster_rows), inertia
    )


def _broadcast_tree(vectors: DataFrame, centroids: np.ndarray) -> Broadcast:
    """Broadcast a vantage-point tree with one node per centroid.

    The tree is sent as plain arrays so that executors can deserialize it without this package.
    """
    return vectors.sparkSession.sparkContext.broadcast(
        tuple(VantageTree.over(centroids))
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    tree_broadcast, (n_clusters, n_dimensions) = (
        _broadcast_tree(vectors, centroids),
        centroids.shape,
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row of component sums per cluster, with the vector count in the last column.
        tree = VantageTree(*tree_broadcast.value)
        totals = np.zeros((n_clusters, n_dimensions + 1), object)
        for batch in batches:
            matrix = as_matrix(batch["vector"], n_dimensions)
            labels = tree.nearest(matrix).clusters
            sort_order = np.argsort(labels)
            unique_labels, starts = np.unique(labels[sort_order], return_index=True)
            (augmented,) = upcast_if_overflow(
                np.column_stack([matrix, np.ones(len(matrix), np.int64)])
            )
            totals[unique_labels] += np.add.reduceat(
                augmented[sort_order], starts
            ).astype(object)
        nonzero_indices = np.flatnonzero(totals)
        sums = pa.array(totals.ravel()[nonzero_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": nonzero_indices, "total": sums})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell long, total decimal(38)"
    )
    totals = np.zeros((n_clusters, n_dimensions + 1), object)
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = int(total)
    tree_broadcast.destroy()
    new_centroids = centroids.copy()
    has_vectors = totals[:, -1] > 0
    new_centroids[has_vectors] = totals[has_vectors, :-1] // totals[has_vectors, -1:]
    return new_centroids


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    tree_broadcast = _broadcast_tree(vectors, centroids)
    n_dimensions = centroids.shape[1]

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*tree_broadcast.value)
        for batch in batches:
            labels, squared_distances, _ = tree.nearest(
                as_matrix(batch["vector"], n_dimensions)
            )
            columns = [
                labels.astype(np.int32),
                np.minimum(squared_distances, LONG_MAX).astype(np.int64),
            ]
            yield pa.record_batch(
                [batch["vec_id"], *columns], list(_ASSIGNMENTS_TABLE.columns)
            )

    return vectors.mapInArrow(assign_partition, _ASSIGNMENTS_TABLE.schema)
