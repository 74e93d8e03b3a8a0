"""Probability calibration by isotonic regression on each run's earlier folds.

The fit uses the pool adjacent violators algorithm (PAVA), which merges neighbouring scores whose
positive rate does not increase. The result is independent of merge order, so each task first pools
its own score range, for all later folds at once. Only the resulting steps, a few per thousands of
scores, are shuffled to the task that completes the fit for a (run_id, fold) group. MLlib's isotonic
regression fits one model per job and interpolates; this module fits all groups at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from factorloom.operators.joins import lookup_join
from factorloom.sources.scratch import materialize

_FOLD_KEY = ["run_id", "fold"]
_BLOCK_COLUMNS = ("after_fold", "up_to_fold", "positives", "negatives")


def calibrate_scores(scores: DataFrame) -> DataFrame:
    """Add `calibrated_proba` to valid scores: the positive rate of similar scores in earlier folds.

    Each score maps to the last step starting at or below it, falling back to the lowest step. A
    run's first fold has no earlier data and gets null. `scores` is read three times, so materialize
    it first if it is expensive to compute.
    """
    step = struct("threshold", (col("positives") / col("n_rows")).alias("share"))
    sorted_steps = sort_array(collect_list(step))
    fits = fit_isotonic_steps(pool_prior_fold_counts(scores)).groupBy(*_FOLD_KEY)
    fits = materialize(
        fits.agg(
            sorted_steps.threshold.alias("_from"), sorted_steps.share.alias("_shares")
        )
    )
    max_steps = fits.agg(F.max(array_size("_from"))).first()[0] or 0
    indexed_df = _with_step_index(
        lookup_join(scores, fits, _FOLD_KEY, "left"), max_steps
    )
    calibrated_proba = get("_shares", col("_step"))
    return indexed_df.select(
        *scores.columns, calibrated_proba.alias("calibrated_proba")
    )


def pool_prior_fold_counts(scores: DataFrame) -> DataFrame:
    """Return, for each run and fold, the partially pooled score counts of the run's earlier folds.

    Each score is shuffled once, regardless of how many folds follow its own.
    """
    sort_cols = ["run_id", "threshold"]
    points_df = scores.where(col("fold").isNotNull()).selectExpr(
        "run_id",
        "prediction_proba as threshold",
        "bigint(fold)",
        "nvl(target, -1) as target",
    )
    schema = points_df.select(
        *sort_cols, *[lit(0).cast("long").alias(name) for name in _BLOCK_COLUMNS]
    ).schema
    sorted_df = points_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    blocks_df = materialize(sorted_df.mapInArrow(_pool_batches, schema))
    folds_df = blocks_df.select("run_id", col("after_fold").alias("fold")).distinct()
    return (
        lookup_join(blocks_df, folds_df, ["run_id"])
        .where("after_fold < fold and fold <= up_to_fold")
        .groupBy(*_FOLD_KEY, "threshold")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )


def fit_isotonic_steps(counts: DataFrame) -> DataFrame:
    """Pool score counts into isotonic steps with `positives`, `n_rows` and a starting `threshold`."""
    n_rows = (col("positives") + col("negatives")).alias("n_rows")
    points_df = counts.select(*_FOLD_KEY, "threshold", "positives", n_rows)
    sort_cols = [*_FOLD_KEY, "threshold"]

    def pool_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*sort_cols).mapInArrow(
            _pool_across_batches, points_df.schema
        )

    return pool_partitions(
        pool_partitions(points_df.repartitionByRange(*sort_cols)).repartition(
            *_FOLD_KEY
        )
    )


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool each batch of sorted scores once for every (run_id, fold) pair it contains.

    Blocks built from a fold and its predecessors apply to the folds in (`after_fold`, `up_to_fold`],
    where `up_to_fold` is the run's next fold in the batch. Tied scores must be pooled together, so
    the batch's first and last scores, whose ties may span batches, are kept as separate blocks.
    """
    for batch in filter(len, batches):
        run_codes = (
            batch["run_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        scores, folds, targets = (column.to_numpy() for column in batch.columns[1:])
        tie_ids = np.cumsum(_change_mask(run_codes) | _change_mask(scores))
        segment_ids = run_codes + (tie_ids > 1) + (tie_ids == tie_ids[-1])

        unique_folds, fold_idx = np.unique(folds, return_inverse=True)
        pair_keys, pair_idx = np.unique(
            run_codes.astype(np.int64) * len(unique_folds) + fold_idx,
            return_inverse=True,
        )
        pair_folds = unique_folds[pair_keys % len(unique_folds)]
        n_folds = np.bincount(pair_keys // len(unique_folds))
        run_offsets = n_folds.cumsum() - n_folds
        next_folds = np.roll(pair_folds, -1)
        next_folds[run_offsets + n_folds - 1] = np.iinfo(np.int64).max

        is_labelled = (targets == 0) | (targets == 1)
        for fold_rank in range(n_folds.max()):
            max_pair_idx = run_offsets[run_codes] + fold_rank
            row_idx = np.flatnonzero(
                is_labelled
                & (pair_idx <= max_pair_idx)
                & (fold_rank < n_folds[run_codes])
            )
            if not len(row_idx):
                continue
            tie_starts = np.flatnonzero(_change_mask(tie_ids[row_idx]))
            counts = np.add.reduceat(targets[row_idx] == 1, tie_starts), np.diff(
                tie_starts, append=len(row_idx)
            )
            step_starts, positives, sizes = _pool_adjacent_violators(
                _change_mask(segment_ids[row_idx[tie_starts]]), *counts
            )
            first_rows = row_idx[tie_starts[step_starts]]
            fold_bounds = (
                pair_folds[max_pair_idx[first_rows]],
                next_folds[max_pair_idx[first_rows]],
            )
            columns = [
                *batch.take(first_rows).columns[:2],
                *fold_bounds,
                positives,
                sizes - positives,
            ]
            yield pa.record_batch(columns, ["run_id", "threshold", *_BLOCK_COLUMNS])


def _pool_across_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool sorted batches, buffering only the last group's steps, as the next batch may continue it."""
    pending_batches = []
    for batch in batches:
        steps, last_group_start = _pool_sorted_points(
            pa.Table.from_batches([*pending_batches, batch])
        )
        yield from steps.slice(0, last_group_start).to_batches()
        pending_batches = steps.slice(last_group_start).to_batches()
    yield from pending_batches


def _pool_sorted_points(points: pa.Table) -> tuple[pa.Table, int]:
    """Return the pooled steps and the index at which the last (run_id, fold) group starts."""
    run_ids, folds, _, positives, sizes = (
        column.to_numpy() for column in points.columns
    )
    is_group_start = _change_mask(run_ids) | _change_mask(folds)
    step_starts, positives, sizes = _pool_adjacent_violators(
        is_group_start, positives, sizes
    )
    steps = pa.table(
        [*points.take(step_starts).columns[:3], positives, sizes], schema=points.schema
    )
    return steps, int(np.flatnonzero(is_group_start[step_starts])[-1])


def _pool_adjacent_violators(
    is_boundary: np.ndarray, positives: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each step's start index, positive count and size. A boundary always starts a new step."""
    step_starts = np.arange(len(sizes))
    while True:
        positive_rates = positives / sizes
        merge_starts = np.flatnonzero(
            is_boundary[step_starts]
            | np.r_[True, positive_rates[1:] > positive_rates[:-1]]
        )
        if len(merge_starts) == len(step_starts):
            return step_starts, positives, sizes
        step_starts = step_starts[merge_starts]
        positives = np.add.reduceat(positives, merge_starts)
        sizes = np.add.reduceat(sizes, merge_starts)


def _change_mask(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _with_step_index(df: DataFrame, max_steps: int) -> DataFrame:
    """Add `_step`, the index of the last step that starts at or below the score.

    Spark compiles this binary search together with the join, so the step arrays are not copied per row.
    """
    df = df.withColumn("_step", lit(0))
    step_idx = col("_step")
    for power in reversed(range(max_steps.bit_length())):
        can_advance = get("_from", step_idx + 2**power) <= col("prediction_proba")
        df = df.withColumn(
            "_step", when(can_advance, step_idx + 2**power).otherwise(step_idx)
        )
    return df
