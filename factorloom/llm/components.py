"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from factorloom.llm.tables import materialize
from factorloom.operators.joins import lookup_join

_NODES_PER_TASK = 200_000


def find_connected_components(input_edges: DataFrame, n_nodes: int) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges (a, b).

    Root nodes have no row of their own. `n_nodes` determines the number of partitions, each of
    which is first reduced to stars with a local union-find. The number of subsequent iterations
    grows with the logarithm of the component size, and none of them collects a node's adjacency
    list.
    """
    partitioned_edges = input_edges.select("a", "b").repartition(
        n_nodes // _NODES_PER_TASK + 1
    )
    edges = materialize(
        partitioned_edges.mapInArrow(_local_union_find, "node long, root long"), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _local_union_find(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over one partition's edges, flushing the state whenever it grows too large."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def build_star_edges() -> pa.RecordBatch:
        columns = {"node": list(parents), "root": list(map(find_root, parents))}
        return pa.record_batch(columns, pa.schema(dict.fromkeys(columns, pa.int64())))

    for batch in stream:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) > _NODES_PER_TASK:
            yield build_star_edges()
            parents.clear()
    yield build_star_edges()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.where("is_leaf = 1 and n > 1").isEmpty()
