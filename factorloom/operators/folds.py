"""Training examples and expanding-window walk-forward folds."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    expr,
    first,
    lead,
    lit,
    nullifzero,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from factorloom.columns import PANEL_KEY
from factorloom.functions.series import ascending_sequence
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.ordering import with_global_row_number
from factorloom.operators.rolling import series_window
from factorloom.operators.spreading import repartition_for_dedup, estimate_num_tasks
from factorloom.settings import BoostingConfig, TrainingConfig

# Number of bits of the 64-bit hash resolved by each pass of the holdout cutoff search.
_BITS_PER_PASS = 10


def shift_labels(
    factors: DataFrame,
    features: Sequence[str] = (),
    gap_days: int = TrainingConfig.label_gap_days,
) -> DataFrame:
    """Pair each row's features with its ticker's target exactly `gap_days` later.

    Rows without a matching later row are dropped. The gap only shifts the label; it does not add an
    embargo between training and test rows. For that, see `with_horizon_end` and `assign_fold_roles`.
    """
    key_cols = list(PANEL_KEY)
    repartitioned_df = repartition_for_dedup(
        factors.select(*key_cols, "target", *features), ["ticker"]
    )
    deduped_df = nullify_non_finite(
        repartitioned_df.dropna(subset=key_cols)
    ).dropDuplicates(key_cols)
    date_window = Window.partitionBy("ticker").orderBy(unix_date("trade_date"))
    # Wrap the target in a struct to distinguish a null target from a missing row.
    future_target = first(struct("target")).over(
        date_window.rangeBetween(gap_days, gap_days)
    )
    label_date = date_add("trade_date", gap_days).alias("label_date")
    labelled_df = deduped_df.withColumn("_later", future_target).where(
        col("_later").isNotNull()
    )
    return labelled_df.select(*key_cols, label_date, "_later.target", *features)


def assign_walk_forward_folds(
    examples: DataFrame,
    n_folds: int = TrainingConfig.n_folds,
    n_rows: int | None = None,
) -> DataFrame:
    """Add `row_idx`, the zero-based chronological index, and `test_fold`, null in the first block.

    The last `n_folds` equal-sized blocks are test sets, each for a model trained on all earlier rows.
    The first block takes the remainder. Blocks are split by row, so a date can span two of them.

    The examples are counted to choose the number of sort tasks. Pass an estimate as `n_rows`, such as
    the factor table's row count, to skip that pass. It affects load balancing, never the result.
    """
    n_tasks = estimate_num_tasks(
        examples.sparkSession, examples.count() if n_rows is None else n_rows
    )
    numbered_df = with_global_row_number(
        examples, ["trade_date", "ticker"], "_place", "_size", n_tasks
    )
    block_size = expr(f"_size div {n_folds + 1}")
    blocks_from_end = call_function(
        "div", col("_size") - col("_place"), nullifzero(block_size)
    )
    test_fold = when(blocks_from_end < n_folds, n_folds - blocks_from_end).cast("int")
    return numbered_df.select(
        *examples.columns,
        (col("_place") - 1).alias("row_idx"),
        test_fold.alias("test_fold"),
    )


def with_horizon_end(
    examples: DataFrame, factors: DataFrame, horizon: int
) -> DataFrame:
    """Add `horizon_end`, the last date that the example's label can depend on.

    This is the date of the ticker's `horizon`-th row after the label date, or of its last row if
    fewer follow.
    """
    window = series_window(on="label_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    horizon_end = coalesce(
        lead("label_date", horizon).over(window),
        F.max("label_date").over(unbounded_window),
    )
    dates_df = factors.select(
        "ticker", col("trade_date").alias("label_date")
    ).distinct()
    return examples.join(
        dates_df.withColumn("horizon_end", horizon_end), ["ticker", "label_date"]
    )


def assign_fold_roles(
    folds_df: DataFrame, n_folds: int = TrainingConfig.n_folds
) -> DataFrame:
    """Explode each example into one row for its own and every later `fold`, and add its `role`.

    The role is "test" within the fold's block and "train" before it. If `horizon_end` is present,
    training examples whose horizon ends on or after the block's first date are "embargoed" instead.
    """
    fold_starts_df = (
        filter_test_rows(folds_df)
        .groupBy("fold")
        .agg(F.min("trade_date").alias("_start"))
    )
    fold_ids = ascending_sequence(coalesce("test_fold", lit(1)), lit(n_folds))
    role = when(col("fold") == col("test_fold"), "test")
    if "horizon_end" in folds_df.columns:
        role = role.when(col("horizon_end") >= col("_start"), "embargoed")
    # Safe to broadcast: one row per fold.
    exploded_df = folds_df.withColumn("fold", explode(fold_ids)).join(
        broadcast(fold_starts_df), "fold"
    )
    return exploded_df.withColumn("role", role.otherwise("train")).drop(
        "_start", "test_fold"
    )


def summarize_fold_roles(roles_df: DataFrame) -> DataFrame:
    """Return each fold's row count per role and its training and test date ranges."""
    role = col("role")
    role_names = ("train", "embargoed", "test")
    counts = [count_if(role == name).alias(f"n_{name}") for name in role_names]
    date_bounds = [
        agg_func(when(role == name, col("trade_date"))).alias(f"{name}_{bound}")
        for name in ("train", "test")
        for bound, agg_func in (("start", F.min), ("end", F.max))
    ]
    return roles_df.groupBy("fold").agg(*counts, *date_bounds)


def explode_training_rows(
    folds_df: DataFrame, n_folds: int = TrainingConfig.n_folds
) -> DataFrame:
    """Repeat each row for every `fold` that trains on it. Intended as input to an aggregation."""
    later_folds = ascending_sequence(zeroifnull("test_fold") + 1, lit(n_folds))
    return folds_df.withColumn("fold", explode(later_folds)).drop("test_fold")


def filter_test_rows(folds_df: DataFrame) -> DataFrame:
    """Return the rows that belong to a test set, with `test_fold` renamed to `fold`."""
    return folds_df.where(col("test_fold").isNotNull()).withColumnRenamed(
        "test_fold", "fold"
    )


def summarize_folds(
    folds_df: DataFrame, n_folds: int = TrainingConfig.n_folds
) -> DataFrame:
    """Return the row counts, date ranges and test class counts of each fold."""
    block_counts_df = _count_classes_by_block(folds_df)
    train_summary = explode_training_rows(block_counts_df, n_folds).groupBy("fold")
    train_summary = train_summary.agg(
        F.sum("n_rows").alias("n_train"),
        F.min("first_date").alias("train_start"),
        F.max("last_date").alias("train_end"),
    )
    test_summary = filter_test_rows(block_counts_df).groupBy("fold")
    test_summary = test_summary.agg(
        F.sum("n_rows").alias("n_test"),
        F.min("first_date").alias("test_start"),
        F.max("last_date").alias("fold_end_date"),
        F.sum(when(col("target") == 1, col("n_rows")).otherwise(0)).alias(
            "n_test_positive"
        ),
        count("*").cast("int").alias("n_test_classes"),
    )
    return train_summary.join(test_summary, "fold").select(
        "fold",
        "n_train",
        "n_test",
        "train_start",
        "train_end",
        "test_start",
        "fold_end_date",
        "n_test_positive",
        "n_test_classes",
    )


def balanced_weight(
    n_rows: Column | int, n_classes: Column | int, class_size: Column
) -> Column:
    """Return the sample weight that gives every class the same total weight, with a mean of 1 per row."""
    return n_rows / (n_classes * class_size.cast("double"))


def compute_fold_weights(
    folds_df: DataFrame, n_folds: int = TrainingConfig.n_folds
) -> DataFrame:
    """Compute balanced class weights for each fold's training set."""
    block_counts_df = folds_df.groupBy("test_fold", "target").agg(
        count("*").alias("n_rows")
    )
    class_counts_df = (
        explode_training_rows(block_counts_df, n_folds)
        .join(filter_test_rows(block_counts_df), "fold", "left_semi")
        .groupBy("fold", "target")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    fold_window = Window.partitionBy("fold")
    weight = balanced_weight(
        F.sum("n_rows").over(fold_window), count("*").over(fold_window), col("n_rows")
    )
    return class_counts_df.withColumn("weight", weight)


def assign_validation_split(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Add `is_validation`, marking an exact stratified holdout that is empty if examples are too few.

    `examples` is read several times, so materialize it first if it is expensive to compute.
    """
    # Safe to collect: one row per class.
    class_sizes = dict(
        examples.dropna(subset="target").groupBy("target").count().collect()
    )
    return examples.withColumn(
        "is_validation", is_held_out(examples, class_sizes, config)
    )


def is_held_out(
    examples: DataFrame, class_sizes: Mapping[int, int], config: BoostingConfig
) -> Column:
    """Return whether an example is in the fraction of its class with the lowest seeded key hashes.

    The selection is independent of input order and partitioning, and deterministic across task
    retries. Each class's cutoff hash is found by radix selection instead of a sort: a histogram of
    the leading bits locates the bin containing the cutoff, and the next pass refines only that bin.
    Each pass shuffles only the bin counts, and five passes are enough for a trillion examples.
    """
    if sum(class_sizes.values()) <= config.min_rows_for_holdout:
        return lit(False)
    key_hash = xxhash64(lit(config.seed), *PANEL_KEY)
    examples = examples.dropna(subset="target")
    cutoffs = dict.fromkeys(class_sizes, -(2**63))
    remaining_counts = {
        target: min(math.floor(size * config.holdout_fraction + 0.5), size - 1)
        for target, size in class_sizes.items()
    }
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        histogram = sorted(
            examples.groupBy("target", shiftright(key_hash, shift)).count().collect()
        )
        resolved_targets = set()
        for target, prefix, n_rows in histogram:
            if target in resolved_targets:
                continue
            if n_rows <= remaining_counts[target]:
                remaining_counts[target] -= n_rows
            else:
                cutoffs[target] = prefix << shift
                resolved_targets.add(target)
        cutoff = create_map(*[lit(n) for pair in cutoffs.items() for n in pair])[
            col("target")
        ]
        if not any(remaining_counts.values()):
            break
        examples = examples.where(
            shiftright(key_hash, shift) == shiftright(cutoff.cast("long"), shift)
        )
    return coalesce(key_hash < cutoff, lit(False))


def _count_classes_by_block(folds_df: DataFrame) -> DataFrame:
    return folds_df.groupBy("test_fold", "target").agg(
        count("*").alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
