"""Data-quality profiles of the feeds and the factor table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from factorloom.columns import RATIOS, select_feature_columns
from factorloom.operators import profiling
from factorloom.operators.bars import get_current_bars
from factorloom.operators.reports import flatten_ratios
from factorloom.plans.reporting import report_quality
from factorloom.sources.scratch import new_scratch_path
from factorloom.sources.tables import (
    DAILY_BARS,
    FACTOR_HISTORY,
    RATIO_REPORTS,
    load_factors,
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-value rates, percentiles and warnings for each factor table column."""
    return report_quality(
        spark, FACTOR_HISTORY.path(data_dir), new_scratch_path(spark, "quality")
    )


def ticker_quality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker and feature pairs that trigger data-quality warnings."""
    factors = load_factors(spark, data_dir)
    return profiling.find_flagged_features(
        factors, select_feature_columns(factors.columns), ["ticker"]
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's distribution with quantile sketches."""
    factors = load_factors(spark, data_dir)
    return profiling.profile_approx_quantiles(
        factors, select_feature_columns(factors.columns)
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the vendor's raw ratios by fiscal year."""
    raw_ratios = flatten_ratios(RATIO_REPORTS.load(spark, data_dir))
    profile = profiling.profile_missing_values(raw_ratios, RATIOS, ["fiscal_year"])
    return profile.withColumnRenamed("feature", "ratio_name").drop("min", "max")


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact yearly price and volume percentiles to detect outliers and drift in the bars."""
    bars = get_current_bars(DAILY_BARS.load(spark, data_dir))
    columns = ["open_price", "high_price", "low_price", "close_price", "volume"]
    bars_with_year = bars.withColumn("trade_year", year("trade_date"))
    return profiling.profile_quantiles(bars_with_year, columns, ["trade_year"])
