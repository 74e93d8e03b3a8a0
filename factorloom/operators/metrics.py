"""Exact classification metrics per run, fold or any other group.

Rows are first counted per distinct score, which collapses ties before any shuffle. The counts are
then accumulated in descending score order with `with_running_totals`, so groups can be any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    max_by,
    struct,
    try_divide,
    when,
)

from factorloom.columns import SCORE_KEY
from factorloom.functions.numbers import finite, share
from factorloom.operators.joins import lookup_join
from factorloom.operators.ordering import with_global_row_number, with_running_totals
from factorloom.operators.spreading import repartition_by_group, repartition_for_dedup
from factorloom.sources.scratch import materialize

# A score above this predicts the positive class.
DECISION_CUTOFF = 0.5
# Avoids division by zero in F1 when precision and recall are both 0.
F1_EPSILON = 1e-8
# Means are rounded before ranking so that floating-point summation order does not affect ranks.
RANKING_DECIMALS = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a finite score, deduplicated by `SCORE_KEY`."""
    finite_scores = scores.where(finite("prediction_proba").isNotNull())
    return repartition_for_dedup(finite_scores, SCORE_KEY).dropDuplicates(
        list(SCORE_KEY)
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count a group's `positives` and `negatives`."""
    return [
        count_if(col("target") == 1).alias("positives"),
        count_if(col("target") == 0).alias("negatives"),
    ]


def count_classes_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score, aliased as `threshold`."""
    return scores.groupBy(*group_cols, col("prediction_proba").alias("threshold")).agg(
        *class_counts()
    )


def with_cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add class counts summed over all higher scores (`_before`) and the whole group (`_total`)."""
    return with_running_totals(
        counts, group_cols, [-col("threshold")], ["positives", "negatives"]
    )


def compute_auc_from_steps(
    roc_steps: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ROC AUC from cumulative class counts, for groups that contain both classes."""
    concordant_pairs = col("negatives") * (
        col("positives_before") + col("positives") / 2
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    aucs = roc_steps.groupBy(*group_cols).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(F.sum(concordant_pairs), n_pairs).alias("auc"),
        *extra_aggs,
    )
    return aucs.where(col("auc").isNotNull())


def compute_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC: the fraction of concordant positive-negative pairs, counting ties as half."""
    return compute_auc_from_steps(
        with_cumulative_counts(count_classes_by_score(scores, group_cols), group_cols),
        group_cols,
    )


def compute_classification_metrics(
    scores: DataFrame, group_cols: Sequence[str], cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for groups that contain both classes."""
    predicted = col("prediction_proba") > cutoff
    actual = col("target") == 1
    confusion_matrix = scores.groupBy(*group_cols).agg(
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return confusion_matrix.where((tp + fn > 0) & (fp + tn > 0)).withColumns(
        {
            "precision": share(tp, tp + fp),
            "recall": share(tp, tp + fn),
            "f1": share(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_mean_auc(fold_aucs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the number of valid folds and their unweighted mean and minimum AUC per group."""
    return fold_aucs.groupBy(*group_cols).agg(
        count("*").alias("n_folds"),
        avg("auc").alias("mean_auc"),
        F.min("auc").alias("worst_auc"),
    )


def build_leaderboard(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank runs by mean AUC. Runs missing from `runs` get a null `run_name`."""
    mean_aucs = compute_mean_auc(
        compute_roc_auc(scores, ["run_id", "fold"]), ["run_id"]
    )
    named_runs = runs.select("run_id", "run_name").join(mean_aucs, "run_id", "right")
    sort_keys = [-F.round("mean_auc", RANKING_DECIMALS), "run_id"]
    return with_global_row_number(named_runs, sort_keys, "run_rank")


def compute_precision_recall_curve(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision and recall at or above each distinct score, plus the curve's endpoint."""
    point = expr("struct(threshold, false as is_end, precision, recall)")
    endpoint = expr(
        "struct(1d as threshold, true as is_end, 1d as precision, 0d as recall)"
    )
    is_max_score = col("positives_before") + col("negatives_before") == 0
    points = when(is_max_score, array(point, endpoint)).otherwise(array(point))
    return _compute_pr_curve(
        count_classes_by_score(scores, group_cols), group_cols
    ).select(*group_cols, inline(points))


def find_best_threshold(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the inclusive threshold that maximizes F1 (the lowest on ties), with its metrics."""
    return _find_best_f1_point(count_classes_by_score(scores, group_cols), group_cols)


def sum_prior_fold_counts(counts: DataFrame) -> DataFrame:
    """For each run and fold, sum the per-score class counts of the run's earlier folds.

    `counts` should be materialized. Rows are exploded across later folds only after the shuffle,
    in the task that aggregates them.
    """
    run_folds = counts.groupBy("run_id").agg(collect_set("fold").alias("folds"))
    # Partition by a hash: Spark normalizes signed zeros in double grouping keys, forcing a reshuffle.
    keyed_counts = lookup_join(counts, run_folds, ["run_id"]).withColumn(
        "_tie", F.hash("run_id", "threshold")
    )
    return (
        repartition_by_group(keyed_counts, ["_tie"], counts.count())
        .withColumn("later_fold", explode("folds"))
        .where(col("fold") < col("later_fold"))
        .groupBy("_tie", "run_id", col("later_fold").alias("fold"), "threshold")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .drop("_tie")
    )


def tune_walk_forward_threshold(scores: DataFrame) -> DataFrame:
    """Tune each fold's threshold on the run's earlier folds and evaluate it on the fold itself."""
    fold_key = ["run_id", "fold"]
    counts = materialize(count_classes_by_score(scores, fold_key))
    prior_counts = sum_prior_fold_counts(counts)
    # F1 can only exceed 0 if the earlier folds contain a positive.
    thresholds = (
        _find_best_f1_point(prior_counts, fold_key)
        .where(col("f1") > 0)
        .select(*fold_key, "threshold")
    )

    is_signal = (col("score") > col("threshold")).cast("int")
    true_positives = F.sum(is_signal * col("positives"))
    n_signals = true_positives + F.sum(is_signal * col("negatives"))
    return (
        lookup_join(
            counts.withColumnRenamed("threshold", "score"), thresholds, fold_key
        )
        .groupBy(*fold_key, "threshold")
        .agg(
            n_signals.alias("n_signals"),
            share(true_positives, n_signals).alias("precision"),
            share(true_positives, F.sum("positives")).alias("recall"),
        )
    )


def _compute_pr_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    true_positives = col("positives_before") + col("positives")
    predicted_positives = true_positives + col("negatives_before") + col("negatives")
    return with_cumulative_counts(counts, group_cols).withColumns(
        {
            "precision": true_positives / predicted_positives,
            "recall": share(true_positives, "positives_total", if_empty=1.0),
        }
    )


def _find_best_f1_point(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    precision = col("precision")
    recall = col("recall")
    f1 = 2 * (precision * recall) / (precision + recall + F1_EPSILON)
    point = struct("threshold", precision, recall, "f1")
    best_point = max_by(point, struct("f1", -col("threshold"))).alias("best")
    return (
        _compute_pr_curve(counts, group_cols)
        .withColumn("f1", f1)
        .groupBy(*group_cols)
        .agg(best_point)
        .select(*group_cols, "best.*")
    )
