"""Skew-resistant joins and the as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from factorloom.operators.spreading import estimate_num_tasks
from factorloom.session import get_task_count

# Only the most frequent keys are salted; any key past this limit holds under 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on keys that may be skewed in `df`.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions. It can only split a join that shares its partitioning with neither
    the upstream nor the downstream aggregation. Null-safe equality guarantees this because it hashes
    differently from a plain key, so a hot key never forces an adjacent step into one task either.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def shuffle_hash_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a null-safe shuffle hash join against a lookup of any size with one row per key.

    Each task builds a hash table from a bounded partition of the lookup and streams `df` through it
    without sorting. All rows of a key go to one task, so use `lookup_join` for heavily skewed keys.
    `lookup_df` is counted first, so it should be materialized.
    """
    n_tasks = estimate_num_tasks(df.sparkSession, lookup_df.count())
    # Structs with null fields compare equal, unlike bare nulls.
    join_key = struct(*on)
    build_df = (
        lookup_df.withColumn("_key", join_key).drop(*on).repartition(n_tasks, "_key")
    )
    probe_df = df.repartition(n_tasks, join_key)
    return probe_df.join(build_df.hint("shuffle_hash"), join_key == col("_key")).drop(
        "_key"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    rows_per_salt: int = 500,
    min_tasks: int = 1,
) -> DataFrame:
    """Left-join a lookup with one row per key, salting hot keys ahead of expensive per-row work.

    AQE detects skew by size in bytes, so it would leave such work in one long-running task. Here
    the rows of each hot key are split into salt buckets of about `rows_per_salt`, and only those
    keys' lookup rows are replicated. `df` is evaluated twice, so it should be materialized.
    """
    hot_keys_df = (
        df.groupBy(join_key)
        .agg(ceil(count("*") / rows_per_salt).alias("_n_salts"))
        .where(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"), join_key)
        .limit(_MAX_SALTED_KEYS)
    )
    n_tasks = max(get_task_count(df.sparkSession), min_tasks)
    n_salts = least(coalesce("_n_salts", lit(1)), lit(8 * n_tasks))
    salted_df = (
        df.join(broadcast(hot_keys_df), join_key, "left")
        .select(*df.columns, pmod(xxhash64(*df.columns), n_salts).alias("_salt"))
        .repartition(n_tasks, join_key, "_salt")
    )
    replicated_lookup_df = lookup_df.join(
        broadcast(hot_keys_df), join_key, "left"
    ).select(*lookup_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt"))
    return salted_df.join(replicated_lookup_df, [join_key, "_salt"], "left").drop(
        "_salt"
    )


def asof_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same `by` key dated on or before it.

    Unmatched rows get nulls. Both sides are unioned and sorted together, so there is no row fan-out
    and later windows over the same key need no further shuffle. The right row is forward-filled as
    a whole: a null in it is never filled from an older row. `right` must have at most one row per
    key and date.
    """
    value_cols = [name for name in right.columns if name not in by]
    updates_df = right.where(col(right_on).isNotNull()).select(
        *by, col(right_on).alias(left_on), struct(*value_cols).alias("_update")
    )
    is_left = col("_update").isNull()
    asof_window = (
        Window.partitionBy(*by)
        .orderBy(left_on, is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.unionByName(updates_df, allowMissingColumns=True)
        .withColumn("_latest", last("_update", ignorenulls=True).over(asof_window))
        .where(is_left)
        .select(*left.columns, "_latest.*")
    )
