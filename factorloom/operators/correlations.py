"""Pairwise correlations, for finding redundant features that mask each other's importance."""

import json
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    from_json,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from factorloom.columns import PANEL_KEY
from factorloom.errors import SchemaError
from factorloom.functions.numbers import finite
from factorloom.operators.ordering import with_running_totals
from factorloom.operators.spreading import (
    repartition_by_group,
    repartition_for_dedup,
    estimate_num_tasks,
)
from factorloom.sources.scratch import materialize

# Blocks are hash-partitioned, so the load is only balanced with many blocks per task.
_BLOCKS_PER_TASK = 32


def compute_feature_correlations(
    panel: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the Pearson and rank correlation of every pair of features.

    `n_rows` counts the distinct rows in which both features are finite. Percentile ranks are
    computed over all finite values of a feature, with ties given their average rank. A correlation
    is null unless both features vary within the pair's rows. The exploded pairs are partially
    aggregated before the shuffle.
    """
    if not features:
        raise SchemaError("There are no features to correlate")
    feature_names = sorted(features)
    spark = panel.sparkSession
    pairs_json = json.dumps(
        [{"a": a, "b": b} for a, b in combinations(range(len(feature_names)), 2)]
    )
    exploded_pairs = inline(from_json(lit(pairs_json), "array<struct<a: int, b: int>>"))
    pair_cols = {
        f"{kind}_{side}": get(f"{kind}s", col(side))
        for kind in ("value", "percentile")
        for side in "ab"
    }
    pairs_df = (
        _with_percentiles(panel, feature_names)
        .select("*", exploded_pairs)
        .withColumns(pair_cols)
    )
    pairs_df = pairs_df.select("a", "b", *pair_cols).dropna()
    # Null placeholder rows keep pairs without any data in the result.
    placeholders_df = spark.range(1, numPartitions=1).select(exploded_pairs)
    grouped = pairs_df.unionByName(placeholders_df, allowMissingColumns=True).groupBy(
        "a", "b"
    )
    metrics = {
        "n_rows": count("value_a"),
        "correlation": _correlation("value_a", "value_b"),
        "rank_correlation": _correlation("percentile_a", "percentile_b"),
    }
    return grouped.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).select(
        *[get(lit(feature_names), col(side)).alias(f"feature_{side}") for side in "ab"],
        *metrics,
    )


def _with_percentiles(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return `values` and `percentiles` arrays for each distinct row, with null for missing values.

    Rows are kept intact and hashed into blocks by ticker. Only each block's distinct values are
    shuffled for ranking, so even a constant column adds just one row per block.
    """
    n_rows = panel.count()
    n_blocks = _BLOCKS_PER_TASK * estimate_num_tasks(panel.sparkSession, n_rows)
    block = pmod(xxhash64("ticker"), lit(n_blocks)).alias("block")
    values = array(*map(finite, features)).cast("array<double>").alias("values")
    deduped_df = repartition_for_dedup(panel, ["ticker"]).dropDuplicates(
        list(PANEL_KEY)
    )
    blocks_df = repartition_by_group(
        materialize(deduped_df.select(block, values)), ["block"], n_rows
    )

    value_key = ["place", "value"]
    exploded_df = blocks_df.select(
        "block", posexplode("values").alias(*value_key)
    ).dropna()
    counts_df = exploded_df.groupBy("block", *value_key).agg(count("*").alias("n"))
    totals_df = with_running_totals(counts_df, ["place"], ["value", "block"], ["n"])
    tie_window = Window.partitionBy("_tie", *value_key)
    percentile = (
        F.min("n_before").over(tie_window) + (F.sum("n").over(tie_window) + 1) / 2
    ) / col("n_total")
    # Partition by a hash: a window keyed on a double would reshuffle, as Spark first normalizes -0.0.
    ties_df = repartition_by_group(
        totals_df.withColumn("_tie", xxhash64(*value_key)), ["_tie"], n_rows
    )
    ranked_df = ties_df.select(
        col("block").alias("owner"), *value_key, percentile.alias("percentile")
    )

    cogrouped = blocks_df.groupBy("block").cogroup(
        repartition_by_group(ranked_df, ["owner"], n_rows).groupBy("owner")
    )
    return cogrouped.applyInArrow(
        _look_up, "values array<double>, percentiles array<double>"
    )


def _look_up(block: pa.Table, ranked: pa.Table) -> pa.Table:
    """Look up the percentile of every value in `block` from its distinct values in `ranked`."""
    rows = block["values"].combine_chunks()
    value_matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    feature_indices, values, pct_ranks = (
        ranked[name].to_numpy() for name in ("place", "value", "percentile")
    )
    percentile_matrix = np.empty_like(value_matrix)
    for feature_idx, column in enumerate(value_matrix.T):
        lookup_idx = np.flatnonzero(feature_indices == feature_idx)
        lookup_idx = lookup_idx[values[lookup_idx].argsort()]
        # Missing values (NaN) sort last, so they map to the appended NaN.
        percentile_matrix[:, feature_idx] = np.r_[pct_ranks[lookup_idx], np.nan][
            np.searchsorted(values[lookup_idx], column)
        ]
    percentiles = pa.array(percentile_matrix.ravel(), from_pandas=True)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * value_matrix.shape[1]
    return pa.table(
        {"values": rows, "percentiles": pa.ListArray.from_arrays(offsets, percentiles)}
    )


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Constants are detected by min and max, since rounding can give them a nonzero standard deviation.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(both_vary, finite(try_divide(covar_pop(x, y), stddev_product)))
