"""Evaluation metrics for each model run's stored scores."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import approx_metrics, calibration, metrics
from factorloom.plans.model_folder import ModelFolder
from factorloom.sources.scratch import new_scratch_path
from factorloom.sources.tables import MODEL_RUNS, MODEL_SCORES, write_table


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and fold."""
    return metrics.compute_roc_auc(_load_scores(spark, data_dir), ["run_id", "fold"])


def fold_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at a 0.5 threshold for each run and fold."""
    return metrics.compute_classification_metrics(
        _load_scores(spark, data_dir), ["run_id", "fold"]
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by mean AUC over the folds that contain both classes."""
    return metrics.build_leaderboard(
        _load_scores(spark, data_dir), MODEL_RUNS.load(spark, data_dir)
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full precision-recall curve, pooled across folds."""
    return metrics.compute_precision_recall_curve(
        _load_scores(spark, data_dir), ["run_id"]
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buy threshold that maximizes each run's F1 and store it for the backtest."""
    folder = ModelFolder(spark, new_scratch_path(spark, "model"))
    return folder.write_thresholds(
        metrics.find_best_threshold(_load_scores(spark, data_dir), ["run_id"])
    )


def walk_forward_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a threshold on earlier folds and evaluate it on the next fold."""
    return metrics.tune_walk_forward_threshold(_load_scores(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each score to a probability using the labels of its run's earlier folds."""
    stored_scores = write_table(
        _load_scores(spark, data_dir), new_scratch_path(spark, "scores")
    )
    return calibration.calibrate_scores(stored_scores)


def approx_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's pooled AUC to within 0.005 using a histogram."""
    return approx_metrics.approx_roc_auc(_load_scores(spark, data_dir), ["run_id"])


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a histogram to find a threshold per run whose F1 is within 0.01 of the optimum."""
    return approx_metrics.approx_best_threshold(
        _load_scores(spark, data_dir), ["run_id"]
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(MODEL_SCORES.load(spark, data_dir))
