"""Data quality audits that trace a stock's missing days to the bar feed or a factor build step."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from factorloom.columns import FEATURES
from factorloom.functions.dates import trade_date
from factorloom.functions.numbers import finite
from factorloom.operators.factors import build_factor_features, is_liquid
from factorloom.operators.reports import with_dated_report
from factorloom.operators.rolling import series_window

FUNNEL_STEPS = ("bars", "reported", "core", "complete", "liquid")


def summarize_daily_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compare the first and last delivery per ticker and trade_date (null if unparseable)."""
    close = finite("close_price")
    first_values = [min_by(column, "ingest_seq") for column in (close, "volume")]
    last_values = [max_by(column, "ingest_seq") for column in (close, "volume")]
    return deliveries.groupBy("ticker", trade_date("bar_time").alias("trade_date")).agg(
        F.count("*").alias("n_deliveries"),
        (
            ~first_values[0].eqNullSafe(last_values[0])
            | ~first_values[1].eqNullSafe(last_values[1])
        ).alias("is_corrected"),
        coalesce(last_values[0] <= 0, lit(True)).alias("is_invalid"),
    )


def find_feed_gaps(daily_summary: DataFrame, index_deliveries: DataFrame) -> DataFrame:
    """Return each range of trading days missing between two consecutive bars of a ticker.

    A trading day is a date on which any stock or index has a bar.
    """
    index_days = index_deliveries.select(trade_date("bar_time"))
    date_window = Window.orderBy("trade_date")
    # There is one row per day, so both the unpartitioned window and the broadcast stay small.
    trading_days = (
        daily_summary.select("trade_date").union(index_days).dropna().distinct()
    )
    trading_days = trading_days.withColumns(
        {
            "day_no": row_number().over(date_window),
            "day_before": lag("trade_date").over(date_window),
            "day_after": lead("trade_date").over(date_window),
        }
    )
    ticker_window = series_window()
    gaps = daily_summary.join(broadcast(trading_days), "trade_date").select(
        "ticker",
        lag("day_after").over(ticker_window).alias("first_day"),
        col("day_before").alias("last_day"),
        (col("day_no") - lag("day_no").over(ticker_window) - 1)
        .cast("bigint")
        .alias("n_days"),
    )
    return gaps.where("n_days > 0")


def audit_feed(daily_summary: DataFrame, gaps: DataFrame) -> DataFrame:
    """Count deliveries, unparseable rows, bars, corrections, invalid closes and gaps per ticker."""
    is_bar = col("trade_date").isNotNull()
    metrics = {
        "n_deliveries": F.sum("n_deliveries"),
        "n_unreadable": F.sum(when(~is_bar, col("n_deliveries"))),
        "n_bars": count_if(is_bar),
        "n_corrected": count_if(is_bar & col("is_corrected")),
        "n_invalid": count_if(is_bar & col("is_invalid")),
        "n_gaps": F.count("n_days"),
        "n_absent_days": F.sum("n_days"),
        "longest_gap": F.max("n_days"),
    }
    by_ticker = daily_summary.unionByName(gaps, allowMissingColumns=True).groupBy(
        "ticker"
    )
    return by_ticker.agg(
        *[zeroifnull(metric).alias(name) for name, metric in metrics.items()]
    )


def build_screening_funnel(
    universe: DataFrame, bars: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count each ticker's days left after each factor build step, from current bars and reports.

    `lost_at` is the first step with no days left. `absent_features` lists the features that are
    null on every day that has the core ratios.
    """
    bars_with_reports = with_dated_report(bars, reports)
    input_counts = bars_with_reports.groupBy("ticker").agg(
        F.count("*").alias("n_bars"), F.count("report_date").alias("n_reported")
    )
    features = build_factor_features(bars_with_reports)
    feature_cols = sorted(name for name in FEATURES if name in features.columns)
    is_complete = expr(" and ".join(f"{name} is not null" for name in feature_cols))
    all_null_features = array_compact(
        array(*[when(F.count(name) == 0, name) for name in feature_cols])
    )
    feature_counts = features.groupBy("ticker").agg(
        F.count("*").alias("n_core"),
        count_if(is_complete).alias("n_complete"),
        count_if(is_complete & is_liquid()).alias("n_liquid"),
        all_null_features.alias("absent"),
    )
    step_counts = {step: zeroifnull(f"n_{step}") for step in FUNNEL_STEPS}
    joined = universe.join(input_counts, "ticker", "left").join(
        feature_counts, "ticker", "left"
    )
    return joined.select(
        "ticker",
        *[count.alias(f"n_{step}") for step, count in step_counts.items()],
        coalesce(
            *[when(count == 0, step) for step, count in step_counts.items()]
        ).alias("lost_at"),
        coalesce("absent", array().cast("array<string>")).alias("absent_features"),
    )
