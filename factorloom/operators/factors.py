"""Value, quality, growth and technical features for a panel with one row per ticker and day.

Windows are row-based, so the order of filters affects the result: average turnover uses all bars,
features use the bars with a usable report, and labels use only the liquid ones. All of these
windows share one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from factorloom.columns import CORE_RATIOS, RATIO_FEATURES
from factorloom.functions.numbers import finite, turnover
from factorloom.operators.cleaning import drop_incomplete
from factorloom.operators.rolling import (
    pct_change,
    rolling_mean,
    rolling_std,
    series_window,
    with_wide_rolling_std,
)
from factorloom.settings import LiquidityThresholds

# Window lengths, in rows.
TURNOVER_ROWS = 21
MOMENTUM_ROWS = 120
VOLATILITY_ROWS = 60
GROWTH_ROWS = 4
STABILITY_ROWS = 12
STABILITY_MIN_VALUES = 8

# Number of bars, including the current one, needed to compute turnover, momentum and volatility.
PRICE_HISTORY_ROWS = max(TURNOVER_ROWS, MOMENTUM_ROWS + 1, VOLATILITY_ROWS + 1)


def with_avg_turnover(bars: DataFrame) -> DataFrame:
    """Add `turnover` and its rolling mean, `avg_turnover`, which requires a full window."""
    avg_turnover = rolling_mean("turnover", series_window(), TURNOVER_ROWS)
    turnover_df = bars.withColumn("turnover", turnover("close_price", "volume"))
    return _with_finite_columns(turnover_df, {"avg_turnover": avg_turnover})


def is_liquid(thresholds: LiquidityThresholds = LiquidityThresholds()) -> Column:
    """Return whether a row passes the liquidity screen. The result is never null."""
    exceeds_min_turnover = col("avg_turnover") > thresholds.min_turnover
    return coalesce(
        exceeds_min_turnover & (col("close_price") > thresholds.min_close), lit(False)
    )


def with_price_factors(bars: DataFrame) -> DataFrame:
    """Add momentum and the volatility of one-period returns. Missing closes are never filled."""
    window = series_window()
    returns_df = bars.withColumn("_return", pct_change("close_price", window, 1))
    volatility_df = with_wide_rolling_std(
        returns_df, "_return", window, VOLATILITY_ROWS
    )
    factors = {
        "tech_mom_120d": pct_change("close_price", window, MOMENTUM_ROWS),
        "tech_vol_60d": col("frame_std"),
    }
    return _with_finite_columns(volatility_df, factors).drop("_return", "frame_std")


def with_growth_and_stability(df: DataFrame, on: str = "trade_date") -> DataFrame:
    """Add EPS growth and the rolling standard deviation of ROE, each if its source column exists.

    On quarterly reports the windows span one and three years. On a daily panel they span days,
    so the factors signal the arrival of a new report.
    """
    window = series_window(on=on)
    factors = {}
    if "eps" in df.columns:
        factors["growth_eps_yoy"] = pct_change("eps", window, GROWTH_ROWS)
    if "roe" in df.columns:
        roe_std = rolling_std("roe", window, STABILITY_ROWS, STABILITY_MIN_VALUES)
        factors["quality_roe_stability_3y"] = roe_std
    return _with_finite_columns(df, factors)


def filter_usable_bars(bars_with_ratios: DataFrame) -> DataFrame:
    """Keep bars with non-null average turnover and core ratios, and add the ratios as features."""
    usable_df = drop_incomplete(
        with_avg_turnover(bars_with_ratios), ["avg_turnover", *CORE_RATIOS]
    )
    return usable_df.withColumns(
        {
            name: col(ratio)
            for name, ratio in RATIO_FEATURES.items()
            if ratio in usable_df.columns
        }
    )


def build_factor_features(bars_with_ratios: DataFrame) -> DataFrame:
    """Compute every feature whose source column exists for the usable bars, before any screening."""
    return with_price_factors(
        with_growth_and_stability(filter_usable_bars(bars_with_ratios))
    )


def _with_finite_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns and set non-finite results to null, without evaluating their windows twice."""
    return df.withColumns(columns).withColumns({name: finite(name) for name in columns})
