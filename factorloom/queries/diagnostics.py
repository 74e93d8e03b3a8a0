"""Diagnostic queries on input data quality and the predictive power of features and signals."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import RATIO_NAMES, select_feature_columns
from factorloom.operators import audits, correlations
from factorloom.operators.drift import compute_feature_drift
from factorloom.operators.folds import shift_labels, assign_walk_forward_folds
from factorloom.operators.signals import get_registered_thresholds
from factorloom.operators.universe import select_universe
from factorloom.plans import diagnostics, ingest
from factorloom.plans.factor_table import Feeds
from factorloom.sources import tables
from factorloom.sources.scratch import new_scratch_path

# The standard mapping, plus the alternative path that some API responses use for the current ratio.
AUDITED_RATIO_NAMES = {**RATIO_NAMES, "liquidityratio_currentratio": "currentratio"}


def ratio_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of every ratio path in the raw API responses or the rename mapping."""
    path = tables.RATIO_RESPONSES.path(data_dir)
    output_dir = new_scratch_path(spark, "ratio-audit")
    return ingest.audit_ratio_map(spark, path, AUDITED_RATIO_NAMES, output_dir)


def bar_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's gaps, corrections and invalid closes, which distort row-based windows."""
    bars_path = tables.DAILY_BARS.path(data_dir)
    index_path = tables.INDEX_BARS.path(data_dir)
    return diagnostics.audit_bar_feed(
        spark, bars_path, index_path, new_scratch_path(spark, "audit")
    )


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's row count after each factor build filter, and its all-null features."""
    feeds = Feeds.in_folder(data_dir)
    universe = select_universe(tables.LISTINGS.load(spark, data_dir))
    return audits.build_screening_funnel(
        universe, feeds.bars(spark), feeds.reports(spark)
    )


def factor_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature alone ranks the daily cross-section by forward return."""
    path = tables.FACTOR_HISTORY.path(data_dir)
    output_dir = new_scratch_path(spark, "returns")
    return diagnostics.report_factor_returns(spark, path, output_dir)


def signal_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's hit rate and time to hit, where a hit is a 50% gain within two years."""
    return diagnostics.report_signal_hits(
        tables.PRICES.load(spark, data_dir),
        tables.MODEL_SCORES.load(spark, data_dir),
        get_registered_thresholds(tables.MODEL_RUNS.load(spark, data_dir)),
        new_scratch_path(spark, "hits"),
    )


def embargoed_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build walk-forward folds, embargoing training rows whose label overlaps the test period."""
    path = tables.FACTOR_HISTORY.path(data_dir)
    output_dir = new_scratch_path(spark, "folds")
    return diagnostics.plan_embargoed_folds(spark, path, output_dir)


def fold_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between a fold's training and test periods."""
    factors = tables.load_factors(spark, data_dir)
    feature_cols = select_feature_columns(factors.columns)
    examples = shift_labels(factors, feature_cols).drop("label_date", "target")
    return compute_feature_drift(
        assign_walk_forward_folds(examples, n_rows=factors.count()), feature_cols
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and rank correlation of each pair of features."""
    factors = tables.load_factors(spark, data_dir)
    return correlations.compute_feature_correlations(
        factors, select_feature_columns(factors.columns)
    )
