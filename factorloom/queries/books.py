"""Queries on booked positions: price paths, cash, equity and performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.operators import books, exits, performance
from factorloom.operators.bars import get_index_closes
from factorloom.operators.market import WeeklyMarket, filter_fridays
from factorloom.sources.tables import HOLDINGS, INDEX_BARS, PRICES


def holding_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly return, running peak and stop price of each position."""
    return exits.holding_paths(
        _load_positions(spark, data_dir), _load_market(spark, data_dir)
    )


def exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and why the exit rules would close each position, ignoring booked exits."""
    market = _load_market(spark, data_dir)
    paths = exits.with_path(_load_positions(spark, data_dir), market)
    return exits.find_exits(paths, market.fridays).selectExpr(
        "position_id",
        "exit_date as signal_date",
        "exit_price as signal_price",
        "pnl_percent",
        "reason",
    )


def exit_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade outcomes across a grid of profit floors and trailing stop distances."""
    return exits.exit_rule_sweep(
        _load_positions(spark, data_dir), _load_market(spark, data_dir)
    )


def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's running cash balance, net of fees."""
    return books.build_cash_ledger(_load_positions(spark, data_dir))


def capacity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each purchase made with ten positions already open or with insufficient cash."""
    return books.audit_capacity(_load_positions(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's equity every Friday: cash plus open positions marked to market."""
    positions = _load_positions(spark, data_dir)
    market = _load_market(spark, data_dir)
    return books.compute_equity_curve(
        positions, market, books.build_book_calendar(positions, market)
    )


def equity_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly returns and drawdowns from each portfolio's equity curve."""
    return performance.with_drawdowns(_compute_equity(spark, data_dir))


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's equity with the market index, rebased to the starting capital."""
    index_closes = get_index_closes(INDEX_BARS.load(spark, data_dir))
    comparison = performance.with_benchmark(
        _compute_equity(spark, data_dir), index_closes
    )
    return comparison.where(col("index_close").isNotNull())


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's win rate, mean win, mean loss and profit factor."""
    return performance.trade_stats(_load_positions(spark, data_dir)).drop("n_entries")


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.get_valid_positions(HOLDINGS.load(spark, data_dir))


def _load_market(spark: SparkSession, data_dir: str) -> WeeklyMarket:
    return WeeklyMarket.of(filter_fridays(PRICES.load(spark, data_dir)))


def _compute_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity_curve(spark, data_dir).select("run_id", "trade_date", "equity")
