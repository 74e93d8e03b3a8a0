"""Queries that compute features from bars and reports and build the labelled factor table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import (
    FEATURES,
    HISTORY_FEATURES,
    PANEL_KEY,
    PRICE_FEATURES,
    RATIOS,
)
from factorloom.operators import factors, performance
from factorloom.operators.bars import get_current_bars
from factorloom.operators.reports import (
    deduplicate_reports,
    with_dated_report,
    with_known_report,
    with_published_report,
)
from factorloom.plans import factor_table
from factorloom.plans.factor_table import Feeds
from factorloom.settings import LabelRule
from factorloom.sources.scratch import new_scratch_path
from factorloom.sources.tables import DAILY_BARS, FACTOR_HISTORY, RATIO_REPORTS

# Records fetched on or after this date are treated as arriving after the baseline build.
CHANGES_SINCE = date(2025, 1, 1)


def liquidity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-days that pass the liquidity filter."""
    liquid_bars = factors.with_avg_turnover(_load_bars(spark, data_dir)).where(
        factors.is_liquid()
    )
    return liquid_bars.select(*PANEL_KEY, "close_price", "turnover", "avg_turnover")


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 120-day momentum and 60-day volatility per ticker and trade date."""
    return factors.with_price_factors(_load_bars(spark, data_dir)).select(
        *PANEL_KEY, *PRICE_FEATURES
    )


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold return, drawdown and Sharpe ratio per ticker as a strategy baseline."""
    return performance.ticker_risk_summary(_load_bars(spark, data_dir))


def quarterly_growth_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year EPS growth and three-year ROE stability for each report."""
    reports = factors.with_growth_and_stability(
        _load_reports(spark, data_dir), on="report_date"
    )
    return reports.select("ticker", "report_date", *HISTORY_FEATURES)


def bars_with_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the latest report whose quarter has started."""
    joined = with_dated_report(
        _load_bars(spark, data_dir), _load_reports(spark, data_dir)
    )
    return joined.select(*PANEL_KEY, "close_price", "report_date", *RATIOS)


def bars_with_known_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join each bar to the latest report fetched before its trade date."""
    joined = with_known_report(
        _load_bars(spark, data_dir), _load_reports(spark, data_dir)
    )
    return joined.select(*PANEL_KEY, "report_date", "known_from", *RATIOS)


def bars_with_published_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the latest report whose quarter ended at least 45 days earlier."""
    joined = with_published_report(
        _load_bars(spark, data_dir), _load_reports(spark, data_dir)
    )
    return joined.select(*PANEL_KEY, "report_date", "published_on", *RATIOS)


def factor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve features for the tradable universe, before screening and labelling."""
    bars = with_dated_report(
        Feeds.in_folder(data_dir).bars(spark), _load_reports(spark, data_dir)
    )
    features_df = factors.build_factor_features(bars)
    return features_df.select(*PANEL_KEY, "close_price", "avg_turnover", *FEATURES)


def build_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the factor table, labelled by the max close of the next two trading years."""
    output_path = new_scratch_path(spark, "factors")
    return factor_table.build_factor_table(
        spark, Feeds.in_folder(data_dir), output_path
    )


def build_factor_table_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the factor table with the trailing-window label, for comparison."""
    feeds = Feeds.in_folder(data_dir)
    output_path = new_scratch_path(spark, "factors")
    return factor_table.build_factor_table(
        spark, feeds, output_path, LabelRule("trailing")
    )


def build_factor_table_fewer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the factor table without the price-to-sales and current ratios."""
    feeds = Feeds.in_folder(data_dir)
    output_path = new_scratch_path(spark, "factors")
    excluded_ratios = ("ps", "currentratio")
    return factor_table.build_factor_table(
        spark, feeds, output_path, without_ratios=excluded_ratios
    )


def factor_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report factor table rows added, removed, revised or relabelled since the baseline build."""
    feeds = Feeds.in_folder(data_dir)
    output_dir = new_scratch_path(spark, "factor-changes")
    return factor_table.report_factor_changes(spark, feeds, CHANGES_SINCE, output_dir)


def store_complete_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived factor rows with no missing features, for use in training."""
    output_path = new_scratch_path(spark, "factors")
    return factor_table.store_complete_factors(
        spark, FACTOR_HISTORY.path(data_dir), output_path
    )


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_bars(DAILY_BARS.load(spark, data_dir))


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_reports(RATIO_REPORTS.load(spark, data_dir))
