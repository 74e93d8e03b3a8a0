"""Repartitioning helpers that size shuffles by row count.

Spark sizes tasks by compressed bytes. A panel row takes a few bytes in a file or shuffle, but a
hundred or more in a hash table or sort, so a default-sized task can need gigabytes of memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# A hash table of this many narrow rows takes about 64 MB.
ROWS_PER_TASK = 400_000

_SAMPLES_PER_TASK = 100


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for `n_rows`, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / (n_cores * ROWS_PER_TASK)), 1)


def repartition_by_group(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by `keys`, with the number of partitions derived from `n_rows`.

    Subsequent aggregations and windows on these keys reuse the partitioning, which avoids a map-side
    hash table holding all the keys of an input file.
    """
    return df.repartition(estimate_num_tasks(df.sparkSession, n_rows), *keys)


def repartition_for_dedup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` ahead of deduplication. Some duplicate rows may be dropped.

    A first pass samples the keys to detect skew. If one key would fill over half a task, rows are
    deduplicated per input partition before the final shuffle. Sampling affects only partition
    balance, never the set of distinct rows.
    """
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    key_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    sample_stats = key_counts.agg(F.sum("count"), F.max("count")).first()
    n_rows, max_group_size = (round((size or 0) / fraction) for size in sample_stats)
    if 2 * max_group_size > ROWS_PER_TASK:
        salted = repartition_by_group(
            df.withColumn("_from", spark_partition_id()), [*keys, "_from"], n_rows
        )
        df = salted.drop("_from").distinct()
    return repartition_by_group(df, keys, n_rows)
