"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

1. Assign queries and candidates to the cell of their nearest pivot.
2. Use per-cell statistics to prune the candidates for each group of query cells (`voronoi.py`).
3. Replicate only the remaining candidates to each group and compute exact scores.

Pivots are sampled, but they affect only the amount of replication, never the result. Each group is
split into query blocks and candidate slices, so task size stays bounded regardless of data volume
or skew. On unclustered vectors the bounds prune little, and the join degrades to a brute-force
comparison of every query block with all candidates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bitwise_not,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from factorloom.llm.tables import keeping_only_the_result, materialize
from factorloom.llm.vectors import (
    QUANTIZATION_SCALE,
    as_matrix,
    inner_products,
    quantize_embeddings,
)
from factorloom.llm.voronoi import (
    CellStats,
    SphereProjection,
    pairwise_distances,
    build_query_groups,
)
from factorloom.operators.ordering import top_k_per_group
from factorloom.session import get_task_count
from factorloom.sources.tables import Table

_QUERIES_PER_BATCH = 64
_TASK_KEY = ("group", "block", "slice")
_GRID_COLUMNS = {"cell": "int", "group": "int", "n_blocks": "long", "n_slices": "long"}
_QUERY_ROUTES_TABLE = Table("query routes", _GRID_COLUMNS)
_CANDIDATE_ROUTES_TABLE = Table(
    "candidate routes", {**_GRID_COLUMNS, "inner": "double", "outer": "double"}
)
_MATCHES_TABLE = Table(
    "matches", dict.fromkeys(["query_id", "vec_id", "score"], "long")
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a search that returns the top `k` candidates per query.

    Each task holds about `block_queries` queries and `slice_candidates` candidates.
    """

    k: int = 10
    scale: int = QUANTIZATION_SCALE
    n_pivots: int = 256
    block_queries: int = 8192
    slice_candidates: int = 32768

    def __post_init__(self) -> None:
        if min(self.k, self.n_pivots, self.block_queries, self.slice_candidates) < 1:
            raise ValueError(f"All sizes must be positive: {self}")


@keeping_only_the_result
def top_inner_products(
    queries: DataFrame, candidates: DataFrame, settings: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return query_id, `rank`, vec_id and `score` for up to k best candidates per query.

    Both inputs need vec_id and `embedding`; extra columns are ignored and cannot cause name
    collisions. The score is the inner product of the quantized vectors, clamped to the int64 range.
    Ties are broken by ascending vec_id, and a query never matches its own vec_id.

    Rows with a null ID, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by ID, keeping the smallest vector. Shorter vectors, including empty ones, are
    zero-padded, so memory usage depends on the longest vector. The result is empty if either input
    is empty.
    """
    queries = materialize(_deduplicate_vectors(queries, settings), "queries")
    # Among identical vectors only the k smallest IDs can rank; keep one extra for the self-match.
    candidates = _deduplicate_vectors(candidates, settings)
    capped_candidates = top_k_per_group(
        candidates, ["vector"], ["vec_id"], settings.k + 1, "n"
    )
    candidates = materialize(capped_candidates.drop("n"), "candidates")
    if queries.isEmpty() or candidates.isEmpty():
        matches = _MATCHES_TABLE.empty(queries.sparkSession)
    else:
        matches = VoronoiJoin(queries, candidates, settings).local_matches()
    top_matches = top_k_per_group(
        matches, ["query_id"], [bitwise_not("score"), "vec_id"], settings.k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class VoronoiJoin:
    """Partition queries and candidates across the tasks that score them.

    Both inputs must be materialized, non-empty DataFrames with vec_id and `vector` columns.
    """

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, settings: SearchConfig
    ):
        self.k = settings.k
        self.sphere = _fit_sphere_projection(queries, candidates)
        sides = (
            (queries, self.sphere.of_queries),
            (candidates, self.sphere.of_candidates),
        )
        pivots_per_side = -(-settings.n_pivots // 2)
        sampled_points = [
            project(self._sample(df, pivots_per_side)) for df, project in sides
        ]
        pivots = np.unique(np.concatenate(sampled_points), axis=0)
        queries, candidates = (self._in_cells(*side, pivots) for side in sides)

        query_stats = _compute_cell_stats(queries, len(pivots), 0)
        candidate_stats = _compute_cell_stats(candidates, len(pivots), settings.k + 1)
        spark = queries.sparkSession
        query_routes = []
        candidate_routes = []
        groups = list(
            build_query_groups(
                pivots, query_stats, candidate_stats, settings.block_queries
            )
        )
        for group_id, group in enumerate(groups):
            n_blocks = math.ceil(
                query_stats.sizes[group.cells].sum() / settings.block_queries
            )
            n_slices = (
                candidate_stats.sizes[group.needed_cells].sum()
                / settings.slice_candidates
            )
            grid = (
                group_id,
                n_blocks,
                math.ceil(max(n_slices, get_task_count(spark) / len(groups))),
            )
            query_routes += [(cell, *grid) for cell in group.cells]
            candidate_routes += [
                (cell, *grid, group.inner[cell], group.outer[cell])
                for cell in group.needed_cells
            ]

        # Safe to broadcast: one query route per pivot, at most one candidate route per pivot pair.
        queries = queries.join(
            broadcast(_QUERY_ROUTES_TABLE.holding(spark, query_routes)), "cell"
        )
        routes_df = broadcast(_CANDIDATE_ROUTES_TABLE.holding(spark, candidate_routes))
        is_in_bounds = col("distance").between(col("inner"), col("outer"))
        self.queries = _replicate_across_grid(queries, "block", "slice")
        self.candidates = _replicate_across_grid(
            candidates.join(routes_df, "cell").where(is_in_bounds), "slice", "block"
        )

    def local_matches(self) -> DataFrame:
        """Return each query's top k candidates within each candidate slice of its group."""
        k, n_dims = self.k, self.sphere.width

        def find_local_top_k(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _find_top_k(queries, candidates, k, n_dims)

        cogrouped = self.queries.groupBy(*_TASK_KEY).cogroup(
            self.candidates.groupBy(*_TASK_KEY)
        )
        return cogrouped.applyInArrow(find_local_top_k, _MATCHES_TABLE.schema)

    def _sample(self, df: DataFrame, n_rows: int) -> np.ndarray:
        sampled = df.orderBy(xxhash64("vec_id")).limit(n_rows).toArrow()
        return as_matrix(sampled["vector"].combine_chunks(), self.sphere.width)

    def _in_cells(
        self,
        df: DataFrame,
        project: Callable[[np.ndarray], np.ndarray],
        pivots: np.ndarray,
    ) -> DataFrame:
        """Add the `cell` of each vector's nearest pivot and the `distance` to that pivot."""
        n_dims = self.sphere.width

        @arrow_udf("struct<cell: int, distance: double>")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            distances = pairwise_distances(project(as_matrix(vectors, n_dims)), pivots)
            fields = {
                "cell": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        assigned = df.withColumn("place", assign_cell("vector"))
        return materialize(assigned.select("vec_id", "vector", "place.*"), "cells")


def _deduplicate_vectors(embeddings: DataFrame, settings: SearchConfig) -> DataFrame:
    valid_vectors = quantize_embeddings(embeddings, settings.scale).dropna()
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _fit_sphere_projection(
    queries: DataFrame, candidates: DataFrame
) -> SphereProjection:
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    all_vectors = candidates.withColumn("squares", squared_norm).unionByName(
        queries, allowMissingColumns=True
    )
    n_dims, radius = all_vectors.agg(
        F.max(F.size("vector")), sqrt(F.max("squares"))
    ).first()
    return SphereProjection(n_dims, max(radius, 1.0))


def _compute_cell_stats(df: DataFrame, n_pivots: int, n_nearest: int) -> CellStats:
    sizes = np.zeros(n_pivots, np.int64)
    radii = np.zeros(n_pivots)
    for cell, size, radius in (
        df.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    nearest_distances = np.full((n_pivots, n_nearest), np.inf)
    if n_nearest:
        nearest_df = top_k_per_group(
            df.drop("vector"), ["cell"], ["distance", "vec_id"], n_nearest, "n"
        )
        for cell, rank, distance in nearest_df.select(
            "cell", "n", "distance"
        ).collect():
            nearest_distances[cell, rank - 1] = distance
    return CellStats(sizes, radii, nearest_distances)


def _replicate_across_grid(
    df: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash-partition rows on `hash_axis` of their group's grid and replicate along `replica_axis`."""
    bucketed = df.withColumn(
        hash_axis, pmod(xxhash64("vec_id"), col(f"n_{hash_axis}s"))
    )
    replica_index = explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1))
    return bucketed.withColumn(replica_axis, replica_index).select(
        *_TASK_KEY, "vec_id", "vector"
    )


def _find_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, n_dims: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        matrices = (
            as_matrix(table["vector"].combine_chunks(), n_dims)
            for table in (queries, candidates)
        )
        kth = -min(k + 1, len(candidate_ids))
        for batch_idx, scores in enumerate(
            inner_products(*matrices, _QUERIES_PER_BATCH)
        ):
            batch_ids = query_ids[batch_idx * _QUERIES_PER_BATCH :][: len(scores)]
            cutoffs = np.partition(scores, kth, axis=1)[:, kth]
            rows, columns = np.nonzero(
                (scores >= cutoffs[:, None]) & (batch_ids[:, None] != candidate_ids)
            )
            matches = np.stack(
                [batch_ids[rows], candidate_ids[columns], scores[rows, columns]]
            )
            sort_order = np.lexsort((matches[1], ~matches[2], rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            results.append(matches[:, sort_order[ranks < k]])
    return pa.table(dict(zip(_MATCHES_TABLE.columns, np.concatenate(results, axis=1))))
