"""Subtree aggregation over a trie, using depth bands.

Propagating each node's values to all of its ancestors is quadratic in the depth, and aggregating
level by level takes one round per level. Instead, depths are split into fixed-height bands, and a
node propagates its values only to the ancestors within its band. The nodes at the top of the bands,
the band roots, form a trie that is shallower by that factor, and their totals are computed
recursively. Each band root then propagates its total to the band above it.

A node is replicated at most `band_height` times, and a trie of depth d takes log(d) / log(height)
recursion levels: with bands of 8, seven levels for a conversation of a million turns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    when,
)

from factorloom.llm.tables import materialize


def compute_subtree_totals(
    paths: DataFrame,
    node_values: DataFrame,
    value_cols: Sequence[str],
    max_depth: int,
    band_height: int,
) -> DataFrame:
    """Return `node` and the sum of each value column over the node and all its descendants.

    `node_values` has one row per node with its `value_cols`. `paths` has the conv_id, depth, node
    and parent of every step, starting at depth 0, of paths that together cover all nodes.
    """
    parent_band_window = Window.partitionBy(
        "conv_id", expr(f"(depth - 1) div {band_height}")
    )
    # Collect the ancestors within the parent's band, from that band's root down to the parent.
    paths = paths.withColumn(
        "above", collect_list("parent").over(parent_band_window.orderBy("depth"))
    )
    node_ancestors = paths.select("node", "depth", "above").distinct()
    nodes = materialize(
        node_values.select("node", *value_cols).join(node_ancestors, "node"),
        "band-nodes",
    )

    def propagate(df: DataFrame, target_nodes: Column) -> DataFrame:
        return df.select(explode(target_nodes).alias("node"), *value_cols)

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(*[F.sum(name).alias(name) for name in value_cols])

    is_band_root = col("depth") % band_height == 0
    self_array = array("node")
    band_path = when(is_band_root, self_array).otherwise(concat("above", self_array))
    if max_depth < band_height:
        return sum_by_node(propagate(nodes, band_path))

    root_paths = paths.where(is_band_root).select(
        "conv_id",
        expr(f"depth div {band_height}").alias("depth"),
        "node",
        get("above", 0).alias("parent"),
    )
    root_totals = compute_subtree_totals(
        materialize(root_paths, "band-root-visits"),
        sum_by_node(propagate(nodes, F.slice(band_path, 1, 1))),
        value_cols,
        max_depth // band_height,
        band_height,
    )
    band_roots = root_totals.join(
        nodes.where(is_band_root).select("node", "above"), "node"
    )
    return sum_by_node(
        propagate(nodes, band_path).union(propagate(band_roots, col("above")))
    )
