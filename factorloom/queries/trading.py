"""Trading queries over the stored scores: calendars, market regime, signals and backtests."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import exits, market, regime, signals
from factorloom.operators.backtest import Backtest
from factorloom.operators.bars import get_current_bars, get_index_closes
from factorloom.operators.market import WeeklyMarket
from factorloom.operators.performance import trade_stats
from factorloom.plans.backtest import (
    read_benchmark,
    report_market_exposure,
    run_backtest,
    write_order_sheet,
    write_positions,
    write_price_matrix,
)
from factorloom.plans.model_folder import ModelFolder
from factorloom.sources.scratch import materialize, new_scratch_path
from factorloom.sources.tables import (
    HOLDINGS,
    INDEX_BARS,
    MODEL_RUNS,
    MODEL_SCORES,
    PRICES,
)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's trading dates: the Fridays present in both its scores and the prices."""
    weekly_market = WeeklyMarket.of(PRICES.load(spark, data_dir))
    return market.build_trading_calendar(
        MODEL_SCORES.load(spark, data_dir), weekly_market
    )


def weekly_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense matrix of Friday prices with one row per ticker."""
    return write_price_matrix(
        spark, PRICES.path(data_dir), new_scratch_path(spark, "price-matrix")
    )


def weekly_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense matrix of each run's Friday scores over its trading dates, one row per ticker."""
    weekly_market = WeeklyMarket.of(PRICES.load(spark, data_dir))
    return market.build_score_matrix(MODEL_SCORES.load(spark, data_dir), weekly_market)


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each date as bullish or bearish by comparing the index to its 200-day moving average."""
    return regime.market_regime(get_current_bars(INDEX_BARS.load(spark, data_dir)))


def run_market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each run's trading dates on which the market regime allows buying."""
    calendar = trading_calendar(spark, data_dir).drop("week_no")
    return regime.run_market_regime(
        calendar, get_index_closes(INDEX_BARS.load(spark, data_dir))
    )


def top_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring buy signals for each run and date."""
    scores = MODEL_SCORES.load(spark, data_dir)
    return signals.select_top_signals(
        signals.get_distinct_signals(scores, _load_thresholds(spark, data_dir))
    )


def untraded_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Friday signals for tickers that the run's portfolio has not bought before."""
    scores = market.filter_fridays(MODEL_SCORES.load(spark, data_dir))
    distinct_signals = signals.get_distinct_signals(
        scores, _load_thresholds(spark, data_dir)
    )
    return signals.exclude_traded(distinct_signals, HOLDINGS.load(spark, data_dir))


def buy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build priced and sized Friday buy orders for signals that pass the threshold and regime filter."""
    scores = market.filter_fridays(MODEL_SCORES.load(spark, data_dir))
    weekly_market = WeeklyMarket.of(
        market.filter_fridays(PRICES.load(spark, data_dir)), store=True
    )
    index_closes = get_index_closes(INDEX_BARS.load(spark, data_dir))
    regime_calendar = materialize(
        regime.run_market_regime(
            market.build_trading_calendar(scores, weekly_market), index_closes
        )
    )
    distinct_signals = signals.get_distinct_signals(
        scores, _load_thresholds(spark, data_dir)
    )
    return signals.build_buy_orders(
        distinct_signals, weekly_market, regime_calendar
    ).drop("week_no")


def first_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry for each run and ticker, ignoring cash and position limits."""
    return signals.get_first_entries(buy_signals(spark, data_dir))


def signal_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entries closed by the trailing stop or the maximum holding period."""
    positions = _prepare_backtest(spark, data_dir).unlimited_positions(
        _load_thresholds(spark, data_dir)
    )
    return exits.trade_log(positions).select(
        "run_id",
        "ticker",
        "entry_date",
        "entry_price",
        "exit_date",
        "exit_price",
        "holding_days",
        "pnl_percent",
        "reason",
    )


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's return, risk and trade statistics when every first signal is bought."""
    backtest = _prepare_backtest(spark, data_dir)
    return backtest.report(
        backtest.unlimited_positions(_load_thresholds(spark, data_dir))
    )


def backtest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each run's positions with limited cash and at most ten open positions."""
    positions = _prepare_backtest(spark, data_dir).positions(
        _load_thresholds(spark, data_dir)
    )
    return write_positions(materialize(positions), new_scratch_path(spark, "backtest"))


def backtest_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's weekly equity, drawdown and rebased benchmark under cash and position limits."""
    backtest = _prepare_backtest(spark, data_dir)
    positions = materialize(backtest.positions(_load_thresholds(spark, data_dir)))
    curve_columns = ("open_positions", "equity", "drawdown", "benchmark_value")
    return backtest.charted_curve(positions).select(
        "run_id", "trade_date", *curve_columns
    )


def exit_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade statistics by run and exit reason."""
    trades = exits.trade_log(
        _prepare_backtest(spark, data_dir).positions(_load_thresholds(spark, data_dir))
    )
    return trade_stats(trades, ["run_id", "reason"]).drop("n_entries")


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores to CSV with a header and read them back as the backtest would."""
    return _stage_predictions(spark, data_dir).read_predictions()


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's return, risk and trade statistics under cash and position limits, from a model folder."""
    folder = _stage_predictions(spark, data_dir)
    folder.write_thresholds(_load_thresholds(spark, data_dir))
    index_path = INDEX_BARS.path(data_dir)
    output_dir = new_scratch_path(spark, "backtest")
    return run_backtest(
        spark, PRICES.path(data_dir), folder.path, index_path, output_dir
    )


def backtest_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run across a range of buy thresholds to measure sensitivity."""
    metric_columns = (
        "n_entries",
        "n_trades",
        "final_value",
        "total_return",
        "max_drawdown",
    )
    return (
        _prepare_backtest(spark, data_dir)
        .threshold_sweep()
        .select("run_id", "threshold_pct", *metric_columns)
    )


def market_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's backtest to the benchmark and report how much market exposure explains."""
    return report_market_exposure(
        *_load_inputs(spark, data_dir), new_scratch_path(spark, "exposure")
    )


def weekly_order_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each run's sell and buy orders for its latest trading Friday, given its holdings."""
    holdings = HOLDINGS.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "orders")
    return write_order_sheet(holdings, *_load_inputs(spark, data_dir), output_dir)


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Load the prices, predictions, thresholds and benchmark, in that order."""
    prices = PRICES.load(spark, data_dir)
    scores = MODEL_SCORES.load(spark, data_dir)
    benchmark = read_benchmark(spark, INDEX_BARS.path(data_dir))
    return prices, scores, _load_thresholds(spark, data_dir), benchmark


def _load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.get_registered_thresholds(MODEL_RUNS.load(spark, data_dir))


def _prepare_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    benchmark = read_benchmark(spark, INDEX_BARS.path(data_dir))
    return Backtest.prepare(
        MODEL_SCORES.load(spark, data_dir), PRICES.load(spark, data_dir), benchmark
    )


def _stage_predictions(spark: SparkSession, data_dir: str) -> ModelFolder:
    folder = ModelFolder(spark, new_scratch_path(spark, "model"))
    folder.write_predictions(MODEL_SCORES.load(spark, data_dir))
    return folder
