"""Exact running totals and row numbers over groups of any size.

A window function processes each group in a single task. This module range-partitions the rows into
slices of similar size instead, so a large group spans many slices and small groups share one. Each
slice is summed or numbered independently, then offset by its group's total in earlier slices.

Sort keys are columns or expressions, each sorted ascending with nulls first; see `descending_key`.
"""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from factorloom.functions.numbers import ColumnOrName, as_column, constant_array
from factorloom.operators.joins import lookup_join
from factorloom.operators.spreading import repartition_by_group, estimate_num_tasks
from factorloom.session import get_task_count
from factorloom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 100


def descending_key(numeric_col: ColumnOrName) -> Column:
    """Return an ascending sort key that orders a numeric column descending, with nulls last."""
    column = as_column(numeric_col)
    return struct(column.isNull().alias("is_null"), (-column).alias("negated"))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before` (sum over the group's preceding rows) and `<col>_total` for each sum column.

    `sort_keys` must be unique within a group; aggregate ties first. The input is materialized,
    sampled for slice bounds and shuffled once. The bounds affect load balance, never the result.
    """
    materialized = materialize(df)
    spark = df.sparkSession
    n_rows = materialized.count()
    n_tasks = max(get_task_count(spark), estimate_num_tasks(spark, n_rows))
    sort_fields = [
        as_column(sort_key).alias(f"place{i}") for i, sort_key in enumerate(sort_keys)
    ]
    range_key = struct(
        struct(lit(0).alias("_any"), *group_cols).alias("group"), *sort_fields
    )
    bounds = _sample_slice_bounds(materialized, range_key, max(n_rows, 1), n_tasks)
    if all(lower["group"] != upper["group"] for lower, upper in pairwise(bounds)):
        # No group spans a full slice, so each fits in a single task and a plain window suffices.
        partitioned = (
            repartition_by_group(materialized, group_cols, n_rows)
            if group_cols
            else materialized
        )
        return partitioned.withColumns(_window_totals(group_cols, sort_keys, sum_cols))

    sliced = _with_slice_id(materialized, range_key, bounds)
    slice_key = [*group_cols, _SLICE_COLUMN]
    subtotals = sliced.groupBy(*slice_key).agg(
        *[F.sum(name).alias(f"_{name}") for name in sum_cols]
    )
    offset_cols = _window_totals(
        group_cols, [_SLICE_COLUMN], [*(f"_{name}" for name in sum_cols), "_pieces"]
    )
    # Only a slice's first and last groups can span other slices, so this has at most two rows per slice.
    offsets = (
        subtotals.withColumn("_pieces", lit(1))
        .withColumns(offset_cols)
        .where("_pieces_total > 1")
    )
    adjusted_totals = {}
    for name in sum_cols:
        adjusted_totals[f"{name}_before"] = zeroifnull(f"_{name}_before") + col(
            f"{name}_before"
        )
        adjusted_totals[f"{name}_total"] = coalesce(f"_{name}_total", f"{name}_total")

    # Hash partitioning would assign several slices to one task and leave other tasks idle.
    repartitioned = sliced.repartitionById(n_tasks, _SLICE_COLUMN)
    local_totals = repartitioned.withColumns(
        _window_totals(slice_key, sort_keys, sum_cols)
    )
    with_offsets = lookup_join(
        local_totals,
        broadcast(offsets.select(*slice_key, *offset_cols)),
        slice_key,
        "left",
    )
    return with_offsets.withColumns(adjusted_totals).drop(_SLICE_COLUMN, *offset_cols)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`. `sort_keys` must be unique within a group."""
    with_counts = with_running_totals(
        df.withColumn("_one", lit(1)), group_cols, sort_keys, ["_one"]
    )
    return with_counts.select(*df.columns, (col("_one_before") + 1).alias(output_col))


def with_global_row_number(
    df: DataFrame,
    sort_keys: Sequence[ColumnOrName],
    output_col: str,
    row_count_col: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add a 1-based global row number in one shuffle, and optionally the row count as `row_count_col`.

    Spark may pick different range bounds on re-evaluation, so the sorted rows are checkpointed.
    If `n_tasks` is omitted, Spark chooses the partition count from the data's compressed size.
    """
    partitioned = (
        df.repartitionByRange(n_tasks, *sort_keys)
        if n_tasks
        else df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned.withColumn(
        _SLICE_COLUMN, spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    sliced = materialize(sorted_df.withColumn("_serial", monotonically_increasing_id()))
    # Safe to collect: one row per slice.
    slice_stats = (
        sliced.groupBy(_SLICE_COLUMN).agg(count("*"), F.min("_serial")).collect()
    )
    offsets, n_rows = {}, 0
    for slice_id, slice_size, first_row_id in sorted(slice_stats):
        offsets[slice_id] = n_rows + 1 - first_row_id
        n_rows += slice_size
    offset_list = [
        offsets.get(slice_id) for slice_id in range(max(offsets, default=0) + 1)
    ]
    new_cols = {
        output_col: col("_serial")
        + get(constant_array(offset_list, "bigint"), col(_SLICE_COLUMN))
    }
    if row_count_col:
        new_cols[row_count_col] = lit(n_rows).cast("bigint")
    return sliced.withColumns(new_cols).drop(_SLICE_COLUMN, "_serial")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first k rows of each group, with a 1-based row number as `output_col`."""
    limit_conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k <= int(df.sparkSession.conf.get(limit_conf_key)):
        # Up to this threshold, Spark limits each group to k rows per task before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*sort_keys)
        )
        return df.withColumn(output_col, row_number).where(col(output_col) <= k)
    top_k = with_row_number(df, group_cols, sort_keys, output_col).where(
        col(output_col) <= k
    )
    return top_k.withColumn(output_col, col(output_col).cast("int"))


def _window_totals(
    group_cols: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*sort_keys)
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    totals = {}
    for name in sum_cols:
        totals[f"{name}_before"] = coalesce(F.sum(name).over(preceding_window), lit(0))
        totals[f"{name}_total"] = F.sum(name).over(full_window)
    return totals


def _sample_slice_bounds(
    df: DataFrame, range_key: Column, n_rows: int, n_tasks: int
) -> list[dict]:
    """Return evenly spaced keys from a sample whose target size is bounded by the task count."""
    n_slices = _SLICES_PER_TASK * n_tasks
    stride = min(-(-n_rows // n_slices), _SAMPLES_PER_SLICE)
    sample = df.sample(min(stride * n_slices / n_rows, 1.0), seed=0)
    bounds = F.filter(
        sort_array(collect_list(range_key)), lambda _, i: (i + 1) % stride == 0
    )
    return json.loads(sample.agg(to_json(bounds)).first()[0])


def _with_slice_id(df: DataFrame, range_key: Column, bounds: list[dict]) -> DataFrame:
    """Add the slice ID (number of bounds below the row's key) via a codegen-friendly binary search."""
    keyed = df.withColumns({"_sort_key": range_key, _SLICE_COLUMN: lit(0)})
    bounds_array = from_json(
        lit(json.dumps(bounds)), ArrayType(keyed.schema["_sort_key"].dataType)
    )
    for bit in reversed(range(len(bounds).bit_length())):
        current_id = col(_SLICE_COLUMN)
        candidate_id = col(_SLICE_COLUMN) + 2**bit
        exceeds_bound = get(bounds_array, candidate_id - 1) < col("_sort_key")
        keyed = keyed.withColumn(
            _SLICE_COLUMN, when(exceeds_bound, candidate_id).otherwise(current_id)
        )
    return keyed.drop("_sort_key")
