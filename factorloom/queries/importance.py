"""Feature importance queries across model runs and folds."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import importance
from factorloom.plans.model_folder import ModelFolder
from factorloom.plans.reporting import report_importance
from factorloom.sources.scratch import new_scratch_path
from factorloom.sources.tables import FOLD_IMPORTANCE


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's features by mean importance, using the history in a model folder."""
    folder = ModelFolder(spark, new_scratch_path(spark, "model"))
    folder.write_importance(FOLD_IMPORTANCE.load(spark, data_dir))
    return report_importance(spark, folder.path, new_scratch_path(spark, "importance"))


def importance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's importance over time, with its error band and rank within the fold."""
    return importance.with_fold_rank(
        importance.importance_bands(_load_history(spark, data_dir))
    )


def importance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot importance to one row per run and fold end date, with the 14 standard features as columns."""
    return importance.importance_matrix(FOLD_IMPORTANCE.load(spark, data_dir))


def top_features_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold importance of each run's top seven features."""
    return importance.top_features_history(_load_history(spark, data_dir))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct features across all runs, with usage counts and importance statistics."""
    return importance.feature_catalog(_load_history(spark, data_dir))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance.clean_history(FOLD_IMPORTANCE.load(spark, data_dir))
