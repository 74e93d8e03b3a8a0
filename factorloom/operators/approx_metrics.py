"""Approximate classification metrics from small histograms, with a guaranteed error bound.

Scores are counted in a fixed number of bins per group, which avoids sorting them. The histogram
also bounds the error, because only bins with multiple distinct scores lose information. Groups
whose bound is too wide, such as those with tightly clustered scores, fall back to exact metrics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from factorloom.operators.joins import lookup_join
from factorloom.operators.metrics import (
    compute_auc_from_steps,
    class_counts,
    count_classes_by_score,
    with_cumulative_counts,
)
from factorloom.sources.scratch import materialize

N_BINS = 1024

MetricFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Return the AUC within `max_error` and exact class counts, for groups with both classes."""
    return _estimate_within_error(max_error, _estimate_auc, scores, by)


def approx_best_threshold(
    scores: DataFrame, by: Sequence[str], max_error: float = 0.01
) -> DataFrame:
    """Return a threshold and its exact F1, which is within `max_error` of the optimal F1."""
    return _estimate_within_error(max_error, _estimate_best_f1, scores, by)


def _estimate_within_error(
    max_error: float, metric_fn: MetricFn, scores: DataFrame, by: Sequence[str]
) -> DataFrame:
    estimates = materialize(metric_fn(_histogram_steps(scores, by), by))
    is_within_tolerance = col("error") < max_error
    fallback_groups = estimates.where(~is_within_tolerance).select(*by)
    if not fallback_groups.isEmpty():
        counts = count_classes_by_score(
            lookup_join(scores, fallback_groups, by, "left_semi"), by
        )
        exact_metrics = metric_fn(
            with_cumulative_counts(counts, by).withColumn("is_mixed", lit(False)), by
        )
        estimates = estimates.where(is_within_tolerance).unionByName(exact_metrics)
    return estimates.drop("error")


def _histogram_steps(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like `with_cumulative_counts`, but one row per bin, thresholded at its minimum score."""
    score = col("prediction_proba")
    bin_index = floor(greatest(lit(0.0), least(score, lit(1.0))) * N_BINS)
    bins = scores.groupBy(*by, bin_index.alias("bin")).agg(
        F.min(score).alias("threshold"),
        (F.min(score) < F.max(score)).alias("is_mixed"),
        *class_counts(),
    )
    desc_window = Window.partitionBy(*by).orderBy(desc("bin"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "positives_before": coalesce(
                F.sum("positives").over(preceding_window), lit(0)
            ),
            "negatives_before": coalesce(
                F.sum("negatives").over(preceding_window), lit(0)
            ),
            "positives_total": F.sum("positives").over(full_window),
        }
    )


def _estimate_auc(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    # A positive-negative pair within a mixed bin counts as a tie (0.5), so it is off by at most 0.5.
    bin_error = when(
        col("is_mixed"), col("positives") / 2 * col("negatives")
    ).otherwise(0.0)
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return compute_auc_from_steps(
        steps, by, try_divide(F.sum(bin_error), n_pairs).alias("error")
    )


def _estimate_best_f1(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    true_positives = col("positives_before") + col("positives")
    min_denominator = true_positives + col("negatives_before") + col("positives_total")
    f1 = try_divide(2 * true_positives, min_denominator + col("negatives"))
    # At best, a threshold inside a mixed bin includes all its positives and none of its negatives.
    f1_upper_bound = when(
        col("is_mixed"), try_divide(2 * true_positives, min_denominator)
    ).otherwise(f1)
    return (
        steps.where(col("positives_total") > 0)
        .groupBy(*by)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_scores"),
            max_by("threshold", struct(f1, -col("threshold"))).alias("threshold"),
            F.max(f1).alias("f1"),
            (F.max(f1_upper_bound) - F.max(f1)).alias("error"),
        )
    )
