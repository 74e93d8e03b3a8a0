"""Weekly market data: the Friday calendar, Friday close prices and each run's trading dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    size,
    sort_array,
    transform,
    unix_date,
)

from factorloom.columns import PANEL_KEY, SCORE_KEY
from factorloom.functions.dates import FridayCalendar, is_friday
from factorloom.functions.numbers import ColumnOrName, is_valid_price
from factorloom.functions.series import value_at_week, collect_series
from factorloom.operators.cleaning import deduplicate_values
from factorloom.operators.joins import lookup_join
from factorloom.operators.rolling import series_window
from factorloom.sources.scratch import materialize


def filter_fridays(df: DataFrame) -> DataFrame:
    """Return the rows whose `trade_date` is a Friday."""
    return df.where(is_friday("trade_date"))


def get_weekly_scores(scores: DataFrame) -> DataFrame:
    """Return one score per run, Friday and ticker. Conflicting scores on any day fail the job."""
    return deduplicate_values(
        scores, SCORE_KEY, "prediction_proba", keep=is_friday("trade_date")
    )


@dataclass(frozen=True)
class WeeklyMarket:
    """A panel's Fridays, with or without prices, and its valid close per ticker and Friday."""

    fridays: FridayCalendar
    prices: DataFrame

    @classmethod
    def of(cls, panel: DataFrame, store: bool = False) -> Self:
        """Build the market from a daily panel. Conflicting closes on any day fail the job.

        Set `store` to materialize the prices if several jobs will read them.
        """
        friday_rows = filter_fridays(panel)
        closes = deduplicate_values(
            panel, PANEL_KEY, "close_price", keep=is_friday("trade_date")
        )
        if store:
            friday_rows = closes = materialize(closes)
        # Safe to collect: there are at most 53 Fridays per year.
        days = sorted(
            day
            for (day,) in friday_rows.select(unix_date("trade_date"))
            .distinct()
            .collect()
        )
        return cls(FridayCalendar(days), closes.where(is_valid_price("close_price")))

    def pack(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        value_col: ColumnOrName,
        output_col: str,
    ) -> DataFrame:
        """Aggregate rows dated on the market's Fridays into one weekly series per group."""
        with_week = df.withColumn("week", self.fridays.week_of("trade_date"))
        return with_week.groupBy(*group_cols).agg(
            collect_series("week", value_col).alias(output_col)
        )

    def series(self) -> DataFrame:
        """Return one row per priced ticker, with its closes as the weekly series `prices`."""
        return self.pack(self.prices, ["ticker"], "close_price", "prices")


def build_trading_calendar(scores: DataFrame, market: WeeklyMarket) -> DataFrame:
    """Return the market Fridays on which each run has scores, with a 1-based `week_no`."""
    dates = scores.where(market.fridays.contain("trade_date")).select(
        "run_id", "trade_date"
    )
    return dates.distinct().withColumn(
        "week_no", row_number().over(series_window(["run_id"]))
    )


def build_price_matrix(panel: DataFrame, market: WeeklyMarket) -> DataFrame:
    """Return a `closes` array for every ticker, with one entry per market Friday (null if missing)."""
    n_weeks = len(market.fridays.days)
    nulls = array_repeat(lit(None).cast("double"), n_weeks)
    padded = concat(F.slice(nulls, 1, col("prices.first_week")), "prices.slots", nulls)
    return (
        panel.select("ticker")
        .distinct()
        .join(market.series(), "ticker", "left")
        .withColumn("closes", coalesce(F.slice(padded, 1, n_weeks), nulls))
        .select("ticker", size(array_compact("closes")).alias("n_prices"), "closes")
    )


def build_score_matrix(scores: DataFrame, market: WeeklyMarket) -> DataFrame:
    """Return a `scores` array per run and ticker, aligned to the run's trading dates (null if missing)."""
    weeks = sort_array(collect_list(market.fridays.week_of("trade_date"))).alias(
        "weeks"
    )
    calendars = build_trading_calendar(scores, market).groupBy("run_id").agg(weeks)
    weekly_scores = get_weekly_scores(
        scores.where(market.fridays.contain("trade_date"))
    )
    series = market.pack(
        weekly_scores, ["run_id", "ticker"], "prediction_proba", "series"
    )
    return (
        lookup_join(series, calendars, ["run_id"])
        .withColumn(
            "scores",
            transform("weeks", lambda week: value_at_week(col("series"), week)),
        )
        .select(
            "run_id",
            "ticker",
            size(array_compact("scores")).alias("n_scores"),
            "scores",
        )
    )
