"""Convert model scores to signals, and signals to priced and sized buy orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, min_by, try_divide

from factorloom.columns import PANEL_KEY, SCORE_KEY
from factorloom.functions.numbers import finite
from factorloom.operators.joins import lookup_join, shuffle_hash_join
from factorloom.operators.market import WeeklyMarket
from factorloom.operators.ordering import top_k_per_group
from factorloom.settings import DEFAULT_THRESHOLD, AccountConfig


def get_registered_thresholds(runs: DataFrame) -> DataFrame:
    """Return the manually configured `threshold` of each registered run."""
    return runs.select("run_id", col("buy_threshold").alias("threshold"))


def with_threshold(
    df: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add each run's `threshold`, falling back to `default` if it is missing or non-finite."""
    joined = lookup_join(
        df, thresholds.select("run_id", "threshold"), ["run_id"], "left"
    )
    return joined.withColumn("threshold", coalesce(finite("threshold"), lit(default)))


def is_signal(threshold: Column | float) -> Column:
    """Return whether a row's score is finite and strictly above the threshold."""
    return finite("prediction_proba") > threshold


def filter_signals(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the scores above their run's threshold. Keeps duplicates in order to support streaming."""
    predictions = scores.select(*SCORE_KEY, "prediction_proba")
    return (
        with_threshold(predictions, thresholds)
        .where(is_signal(col("threshold")))
        .drop("threshold")
    )


def get_distinct_signals(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the signals, deduplicated on `SCORE_KEY`."""
    return filter_signals(scores, thresholds).dropDuplicates(list(SCORE_KEY))


def signal_priority_order() -> list[Column]:
    """Return the sort keys for signals within a date: highest score first, then ticker."""
    return [-col("prediction_proba"), col("ticker")]


def select_top_signals(signals: DataFrame, k: int = 10) -> DataFrame:
    """Return the k highest-scoring signals for each run and date."""
    ranked = top_k_per_group(
        signals, ["run_id", "trade_date"], signal_priority_order(), k, "signal_rank"
    )
    return ranked.select(
        "run_id", "trade_date", "signal_rank", "ticker", "prediction_proba"
    )


def exclude_traded(signals: DataFrame, holdings: DataFrame) -> DataFrame:
    """Drop signals for tickers that the run's portfolio bought on an earlier date."""
    first_buys = holdings.groupBy("run_id", "ticker").agg(
        F.min("entry_date").alias("first_bought")
    )
    has_no_prior_buy = col("first_bought").isNull() | (
        col("first_bought") >= col("trade_date")
    )
    joined = signals.join(first_buys, ["run_id", "ticker"], "left")
    return joined.where(has_no_prior_buy).select(*signals.columns)


def build_buy_orders(
    signals: DataFrame,
    market: WeeklyMarket,
    regime: DataFrame,
    account: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Build whole-share buy orders, including fees, for signals with a price on bullish trading dates.

    `market` and `regime` are read twice, so materialize them first.
    """
    bullish_dates = regime.where("is_bullish").select("run_id", "trade_date", "week_no")
    eligible_signals = shuffle_hash_join(
        signals, bullish_dates, ["run_id", "trade_date"]
    )
    prices = market.prices.withColumnRenamed("close_price", "price")
    return (
        shuffle_hash_join(eligible_signals, prices, PANEL_KEY)
        .withColumn("shares", floor(try_divide(lit(account.allocation), "price")))
        .where(col("shares") > 0)
        .withColumn("cost", col("shares") * col("price") * (1 + account.fee))
    )


def to_position_entries(orders: DataFrame) -> DataFrame:
    """Rename order columns to match the positions schema."""
    return orders.withColumnsRenamed(
        {"trade_date": "entry_date", "price": "entry_price"}
    )


def get_earliest_per_ticker(df: DataFrame) -> DataFrame:
    """Return the earliest signal or order for each run and ticker. Supports streaming DataFrames."""
    value_columns = [name for name in df.columns if name not in SCORE_KEY]
    return df.groupBy("run_id", "ticker").agg(
        F.min("trade_date").alias("trade_date"),
        *[min_by(name, "trade_date").alias(name) for name in value_columns],
    )


def get_first_entries(orders: DataFrame) -> DataFrame:
    """Return the first entry for each run and ticker, assuming no cash or position limits."""
    return to_position_entries(get_earliest_per_ticker(orders)).select(
        "run_id",
        "ticker",
        "entry_date",
        "entry_price",
        "prediction_proba",
        "shares",
        "cost",
    )
