"""Queries for composite ranks, forward returns and the target label derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, when

from factorloom.columns import PANEL_KEY, RANKS
from factorloom.functions.numbers import is_valid_price
from factorloom.operators import labels, ranks
from factorloom.operators.bars import get_current_bars
from factorloom.operators.factors import is_liquid, filter_usable_bars
from factorloom.operators.reports import with_dated_report, with_known_report
from factorloom.operators.spreading import repartition_for_dedup
from factorloom.plans.factor_table import Feeds
from factorloom.settings import LabelRule
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import DAILY_BARS, load_factors


def forward_max_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum return over the next two trading years for each ticker and date."""
    returns = labels.with_max_return(get_current_bars(DAILY_BARS.load(spark, data_dir)))
    return returns.selectExpr(
        *PANEL_KEY,
        "n_closes as n_future",
        "best_close",
        "max_return as future_max_return"
    )


def trailing_max_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from each bar's close to the highest next-day close of the trailing two years."""
    bars = get_current_bars(DAILY_BARS.load(spark, data_dir))
    return labels.with_max_return(bars, LabelRule("trailing")).selectExpr(
        *PANEL_KEY, "next_close", "best_close", "max_return as trailing_max_return"
    )


def composite_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value and quality ranks pooled across all tickers and dates."""
    return _with_candidate_flag(
        ranks.composite_ranks(_load_rank_inputs(spark, data_dir))
    )


def approx_composite_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the pooled ranks with quantile sketches, for panels too large to sort."""
    ranked = ranks.approx_composite_ranks(_load_rank_inputs(spark, data_dir))
    return _with_candidate_flag(ranked, tolerance=0.0)


def daily_composite_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks cross-sectionally within each date to avoid look-ahead bias."""
    panel = _load_rank_inputs(spark, data_dir)
    daily_counts = panel.groupBy("trade_date").agg(count("*").alias("n_stocks"))
    # The counts have one row per date, so they are small enough to broadcast.
    ranked = ranks.composite_ranks(panel, ["trade_date"]).join(
        broadcast(daily_counts), "trade_date"
    )
    return _with_candidate_flag(ranked, "n_stocks")


def value_quality_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers and dates that pass the liquidity, value and quality screens."""
    feeds = Feeds.in_folder(data_dir)
    eligible = _filter_eligible(
        with_dated_report(feeds.bars(spark), feeds.reports(spark))
    )
    candidates = ranks.composite_ranks(materialize(eligible)).where(
        ranks.is_good_candidate()
    )
    return candidates.select(*PANEL_KEY, "close_price", *RANKS)


def point_in_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels from point-in-time reports and daily ranks, dropping rows with unknown outcomes."""
    feeds = Feeds.in_folder(data_dir)
    rule = LabelRule(drop_unknown=True)
    eligible = _filter_eligible(
        with_known_report(feeds.bars(spark), feeds.reports(spark))
    )
    returns = labels.with_max_return(eligible, rule).select(
        *eligible.columns, "max_return"
    )
    labelled = labels.with_target(
        ranks.composite_ranks(materialize(returns), ["trade_date"]), rule
    )
    return labelled.selectExpr(
        *PANEL_KEY, *RANKS, "max_return as future_max_return", "target"
    )


def label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive labels for each combination of rank cutoff and minimum return."""
    panel = _load_panel(spark, data_dir)
    clean_panel = panel.withColumn(
        "close_price", when(is_valid_price("close_price"), col("close_price"))
    )
    returns = labels.with_max_return(clean_panel).select(
        *ranks.rank_inputs(panel.columns), "max_return"
    )
    return labels.label_sensitivity(ranks.composite_ranks(materialize(returns)))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the stored target label."""
    return labels.class_distribution(_load_panel(spark, data_dir))


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_dedup(
        load_factors(spark, data_dir), ["ticker"]
    ).dropDuplicates(list(PANEL_KEY))


def _load_rank_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _load_panel(spark, data_dir)
    return panel.select(*PANEL_KEY, *ranks.rank_inputs(panel.columns))


def _filter_eligible(bars_with_ratios: DataFrame) -> DataFrame:
    liquid_bars = filter_usable_bars(bars_with_ratios).where(is_liquid())
    return liquid_bars.select(
        *PANEL_KEY, "close_price", *ranks.rank_inputs(liquid_bars.columns)
    )


def _with_candidate_flag(
    ranked: DataFrame, *extra_columns: str, tolerance: float = ranks.RANK_TOLERANCE
) -> DataFrame:
    flag = ranks.is_good_candidate(tolerance=tolerance).alias("is_good_candidate")
    return ranked.select(*PANEL_KEY, *extra_columns, *RANKS, flag)
