"""Sell and buy orders for each run's portfolio on the run's latest trading date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from factorloom.functions.series import value_at_week
from factorloom.operators import books, exits, signals
from factorloom.operators.backtest import Backtest
from factorloom.operators.joins import lookup_join
from factorloom.operators.ordering import with_running_totals, top_k_per_group
from factorloom.operators.rolling import series_window, expanding_window
from factorloom.sources.scratch import materialize

_RUN_KEY = ["run_id"]
_OUTPUT_COLUMNS = (
    "order_date",
    "side",
    "ticker",
    "position_id",
    "shares",
    "price",
    "reason",
    "cash_after",
)


def build_order_sheet(
    holdings: DataFrame, backtest: Backtest, thresholds: DataFrame
) -> DataFrame:
    """Build each run's orders, numbered by `order_no`, with the cash balance after each order.

    Uses the portfolio's state before the order date. Sell orders come first, sorted by position_id,
    for open positions that trigger an exit rule that day. Buy orders follow for the day's strongest
    signals in tickers never held, while the portfolio has capacity and cash for a full allocation.
    """
    latest = F.max(struct("trade_date", "week_no", "is_bullish")).alias("last")
    latest_dates = (
        backtest.calendar.groupBy(*_RUN_KEY).agg(latest).select(*_RUN_KEY, "last.*")
    )
    order_dates = materialize(latest_dates.withColumn("order_date", col("trade_date")))
    positions = materialize(
        _get_prior_positions(holdings, order_dates.select(*_RUN_KEY, "order_date"))
    )
    sales = with_running_totals(
        _build_sell_orders(positions, backtest),
        _RUN_KEY,
        ["position_id"],
        ["proceeds", "sold"],
    )

    cash_flows = books.compute_cash_flows(positions, _RUN_KEY, backtest.account)
    for df in (
        sales.select(*_RUN_KEY, "proceeds", "sold"),
        order_dates.select(*_RUN_KEY),
    ):
        cash_flows = cash_flows.unionByName(df, allowMissingColumns=True)
    flows_by_run = cash_flows.fillna(0).groupBy(*_RUN_KEY)
    opening_cash = backtest.account.capital + F.sum(col("received") - col("paid"))
    balances = flows_by_run.agg(
        opening_cash.alias("opening_cash"),
        (opening_cash + F.sum("proceeds")).alias("cash_to_spend"),
        F.sum("sold").alias("n_sold"),
        F.sum(col("opened") - col("sold")).alias("n_kept"),
    )

    sell_orders = lookup_join(sales, balances, _RUN_KEY).withColumns(
        {
            "side": lit("SELL"),
            "order_no": col("sold_before") + 1,
            "cash_after": col("opening_cash")
            + col("proceeds_before")
            + col("proceeds"),
        }
    )
    buy_orders = _filter_fillable_orders(
        _rank_new_buy_orders(backtest, thresholds, order_dates, positions),
        balances,
        backtest,
    )
    orders = sell_orders.unionByName(buy_orders, allowMissingColumns=True)
    return orders.select(*_RUN_KEY, col("order_no").cast("int"), *_OUTPUT_COLUMNS)


def _get_prior_positions(holdings: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Return positions entered before the order date, nulling out exits on or after that date."""
    positions = lookup_join(books.get_valid_positions(holdings), order_dates, _RUN_KEY)
    is_closed = col("exit_date") < col("order_date")
    return positions.where("entry_date < order_date").withColumns(
        {name: when(is_closed, col(name)) for name in ("exit_date", "exit_price")}
    )


def _build_sell_orders(positions: DataFrame, backtest: Backtest) -> DataFrame:
    """Build sell orders from exit rules triggered on the order date, ignoring earlier triggers."""
    market = backtest.market
    rule = backtest.rule
    price = col("price")
    peak_price = greatest("entry_price", array_max("path.slots"))
    meets_min_profit = price / col("entry_price") - 1 >= rule.min_profit
    reached_max_hold = price.isNotNull() & (
        datediff("order_date", "entry_date") >= rule.max_days
    )
    reason = when(
        meets_min_profit & (price < peak_price * (1 - rule.trail)), exits.TRAILING_STOP
    )
    proceeds = col("shares") * price * (1 - backtest.account.fee)
    return (
        exits.with_path(
            positions.where("exit_date is null"), market, until="order_date"
        )
        .withColumn(
            "price", value_at_week(col("path"), market.fridays.week_of("order_date"))
        )
        .withColumn("reason", reason.when(reached_max_hold, exits.MAX_HOLD))
        .where(col("reason").isNotNull())
        .select(
            *_RUN_KEY,
            "order_date",
            "ticker",
            "position_id",
            "shares",
            "price",
            "reason"
        )
        .withColumns({"proceeds": proceeds, "sold": lit(1)})
    )


def _rank_new_buy_orders(
    backtest: Backtest,
    thresholds: DataFrame,
    order_dates: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Rank the day's buy orders for tickers never held as `place`, keeping the top `max_positions`."""
    account = backtest.account
    buy_signals = signals.filter_signals(backtest.scores, thresholds)
    orders = signals.build_buy_orders(
        buy_signals, backtest.market, order_dates, account
    )
    new_orders = orders.join(
        positions.select(*_RUN_KEY, "ticker").distinct(),
        [*_RUN_KEY, "ticker"],
        "left_anti",
    )
    return top_k_per_group(
        new_orders,
        _RUN_KEY,
        signals.signal_priority_order(),
        account.max_positions,
        "place",
    )


def _filter_fillable_orders(
    orders: DataFrame, balances: DataFrame, backtest: Backtest
) -> DataFrame:
    """Keep orders within the cash and position limits. Buys only consume both, so these form a prefix."""
    account = backtest.account
    priority_window = series_window(_RUN_KEY, "place")
    cash_before = coalesce(lag("cash_after").over(priority_window), "cash_to_spend")
    return (
        lookup_join(orders, balances, _RUN_KEY)
        .withColumn(
            "cash_after",
            col("cash_to_spend")
            - F.sum("cost").over(expanding_window(priority_window)),
        )
        .withColumn("has_cash", cash_before >= account.allocation)
        .where(
            col("has_cash") & (col("n_kept") + col("place") <= account.max_positions)
        )
        .withColumns({"side": lit("BUY"), "order_no": col("n_sold") + col("place")})
        .withColumnRenamed("trade_date", "order_date")
    )
