"""Single-pass approximate quantiles for many columns, with bounded rank error."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
)

from factorloom.functions.numbers import constant_array, finite

_N_SHARDS = 256


def sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return one row per column (`feature`): exact `n_values`, `min`, `max` and approximate `quantiles`.

    Non-finite values are ignored. A global aggregation would merge all sketches in a single task.
    Instead, they are merged per shard, each shard is reduced to a grid of evenly spaced quantiles,
    and the grids are combined, weighted by count. The sketch and the grid each contribute up to
    half of `rank_error`.
    """
    n_points = math.ceil(1 / rank_error)
    grid = constant_array(midpoints(n_points))
    summaries = []
    for name in columns:
        value = finite(name).cast("double")
        summaries.append(
            struct(
                lit(name).alias("feature"),
                count(value).alias("n"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
                percentile_approx(value, grid, 2 * n_points).alias("points"),
            )
        )
    # Add an all-null row so that every column appears in the result even if the input is empty.
    placeholder = df.sparkSession.range(1, numPartitions=1).select()
    shard_quantiles = (
        df.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("_shard", spark_partition_id() % _N_SHARDS)
        .groupBy("_shard")
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "feature",
            "n",
            "min",
            "max",
            posexplode_outer("points").alias("place", "point"),
        )
    )
    return shard_quantiles.groupBy("feature").agg(
        F.sum(when(col("place") == 0, col("n")).otherwise(0)).alias("n_values"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        percentile("point", constant_array(probabilities), col("n")).alias("quantiles"),
    )


def midpoints(n: int) -> list[float]:
    """Return the midpoints of n equal-width bins on [0, 1]."""
    return [(i + 0.5) / n for i in range(n)]
