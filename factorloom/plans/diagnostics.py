"""Diagnostic jobs for a study's data feed, features, cross-validation folds and signals."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import PANEL_KEY, select_feature_columns
from factorloom.errors import SchemaError
from factorloom.operators import audits, folds, outcomes
from factorloom.settings import LabelRule, TrainingConfig
from factorloom.sources.csv import write_csv
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import DAILY_BARS, INDEX_BARS, read_factors, write_table


def audit_bar_feed(
    spark: SparkSession, bars_path: str, index_path: str | None, output_dir: str
) -> DataFrame:
    """Write each stock's `gaps`, and a `report` of its gaps, corrections and invalid close prices."""
    daily_summary = materialize(
        audits.summarize_daily_deliveries(DAILY_BARS.read(spark, bars_path))
    )
    index_bars = (
        INDEX_BARS.read(spark, index_path) if index_path else INDEX_BARS.empty(spark)
    )
    gaps = write_table(
        audits.find_feed_gaps(daily_summary, index_bars), f"{output_dir}/gaps"
    )
    return write_table(audits.audit_feed(daily_summary, gaps), f"{output_dir}/report")


def report_factor_returns(
    spark: SparkSession, factors_path: str, output_dir: str
) -> DataFrame:
    """Write a `report` on how well each individual feature ranks stocks by forward return."""
    factors = read_factors(spark, factors_path)
    features = select_feature_columns(factors.columns)
    if not features:
        raise SchemaError(f"The factor table at {factors_path} has no features")
    return write_table(
        outcomes.compute_factor_returns(factors, features), f"{output_dir}/report"
    )


def report_signal_hits(
    prices: DataFrame,
    predictions: DataFrame,
    thresholds: DataFrame,
    output_dir: str,
    rule: LabelRule = LabelRule(),
) -> DataFrame:
    """Write a `report` on how often and how quickly each run's signals hit the rule's target gain."""
    hit_rates = outcomes.compute_signal_hit_rates(predictions, thresholds, prices, rule)
    return write_table(hit_rates, f"{output_dir}/report")


def plan_embargoed_folds(
    spark: SparkSession,
    factors_path: str,
    output_dir: str,
    n_folds: int = TrainingConfig.n_folds,
    gap_days: int = TrainingConfig.label_gap_days,
    horizon: int = LabelRule.horizon,
) -> DataFrame:
    """Return each example's role in every embargoed fold, and write fold sizes and dates to `folds`."""
    factors = read_factors(spark, factors_path)
    examples = folds.shift_labels(factors, gap_days=gap_days).drop("target")
    examples = folds.with_horizon_end(examples, factors, horizon)
    fold_assignments = folds.assign_walk_forward_folds(
        examples, n_folds, factors.count()
    )
    roles = folds.assign_fold_roles(fold_assignments, n_folds)
    write_csv(folds.summarize_fold_roles(roles).orderBy("fold"), f"{output_dir}/folds")
    return roles.select("fold", *PANEL_KEY, "label_date", "horizon_end", "role")
