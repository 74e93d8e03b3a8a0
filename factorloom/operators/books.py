"""Portfolio accounting for positions: cash, market value and limits.

A position is held from entry_date (inclusive) to exit_date (exclusive); exit_date is null while the
position is open. A book is identified by the `by` columns, which default to run_id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    nvl2,
    stack,
    when,
    zeroifnull,
)

from factorloom.functions.numbers import finite, is_valid_price
from factorloom.functions.series import value_at_week, ascending_sequence
from factorloom.operators.joins import salted_join
from factorloom.operators.market import WeeklyMarket
from factorloom.operators.ordering import with_running_totals
from factorloom.operators.rolling import series_window, expanding_window
from factorloom.operators.spreading import repartition_by_group, estimate_num_tasks
from factorloom.settings import AccountConfig

BOOK_KEY = ("run_id",)


def get_valid_positions(holdings: DataFrame) -> DataFrame:
    """Return the holdings with a valid entry price.

    The exit columns are set to null unless the exit has a finite price and is dated after the entry.
    """
    is_closed = (col("exit_date") > col("entry_date")) & finite(
        "exit_price"
    ).isNotNull()
    return holdings.where(is_valid_price("entry_price")).withColumns(
        {name: when(is_closed, col(name)) for name in ("exit_date", "exit_price")}
    )


def compute_cash_flows(
    positions: DataFrame, keep_cols: Sequence[str], account: AccountConfig
) -> DataFrame:
    """Return one row per purchase or sale: `flow_date`, `paid`, `received` and `opened` (1 or -1)."""
    shares, zero = col("shares"), lit(0.0)
    cost = shares * col("entry_price") * (1 + account.fee)
    proceeds = shares * col("exit_price") * (1 - account.fee)
    purchase = (col("entry_date"), cost, zero, lit(1))
    sale = (col("exit_date"), zero, proceeds, lit(-1))
    flows = stack(lit(2), *purchase, *sale).alias(
        "flow_date", "paid", "received", "opened"
    )
    return positions.select(*keep_cols, flows).where(col("flow_date").isNotNull())


def build_cash_ledger(
    positions: DataFrame,
    by: Sequence[str] = BOOK_KEY,
    account: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Return each book's daily payments and receipts, with end-of-day cash and open positions."""
    flows_by_day = compute_cash_flows(positions, by, account).groupBy(*by, "flow_date")
    daily_df = flows_by_day.agg(
        *[F.sum(name).alias(name) for name in ("paid", "received", "opened")]
    )
    return _add_running_balances(daily_df, by, "flow_date", account)


def build_book_calendar(positions: DataFrame, market: WeeklyMarket) -> DataFrame:
    """Return one row per run and market Friday, starting from the run's first purchase."""
    starts_df = positions.groupBy("run_id").agg(F.min("entry_date").alias("start"))
    fridays = market.fridays
    weeks = ascending_sequence(fridays.first_week_from("start"), lit(fridays.last_week))
    # The start dates are few enough to land in one partition, but each explodes into hundreds of rows.
    # If keyed on run_id alone, this shuffle could match the previous one and be optimized away.
    repartitioned_df = repartition_by_group(
        starts_df, ["run_id", "start"], starts_df.count() * len(fridays.days)
    )
    weekly_df = repartitioned_df.withColumn("week", explode(weeks))
    return weekly_df.select("run_id", fridays.date_of("week").alias("trade_date"))


def compute_equity_curve(
    positions: DataFrame,
    market: WeeklyMarket,
    calendar: DataFrame,
    by: Sequence[str] = BOOK_KEY,
    account: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Compute each book's cash, open positions, market value and equity on its calendar's Fridays.

    A position without a price that day is valued at its entry price, never at an earlier close.
    """
    flows_df = compute_cash_flows(positions, by, account).withColumnRenamed(
        "flow_date", "trade_date"
    )
    timeline_df = (
        calendar.select(*by, "trade_date", lit(True).alias("is_valued"))
        .unionByName(flows_df, allowMissingColumns=True)
        .unionByName(
            _compute_weekly_values(positions, market, by), allowMissingColumns=True
        )
    )
    amount_cols = ("paid", "received", "opened", "market_value")
    daily_df = timeline_df.groupBy(*by, "trade_date").agg(
        bool_or("is_valued").alias("is_valued"),
        *[zeroifnull(F.sum(name)).alias(name) for name in amount_cols],
    )
    equity = (col("cash") + col("market_value")).alias("equity")
    return (
        _add_running_balances(daily_df, by, "trade_date", account)
        .where("is_valued")
        .select(*by, "trade_date", "cash", "open_positions", "market_value", equity)
    )


def audit_capacity(
    positions: DataFrame, account: AccountConfig = AccountConfig()
) -> DataFrame:
    """Return the open positions and cash just before each purchase, and flag limit violations.

    Within a date, sales are processed first, then purchases in position_id order.
    """
    flows_df = compute_cash_flows(positions, ["position_id", "run_id"], account)
    events_df = flows_df.withColumn("net", col("received") - col("paid")).drop(
        "received", "paid"
    )
    totals_df = with_running_totals(
        events_df, BOOK_KEY, ["flow_date", "opened", "position_id"], ["opened", "net"]
    )
    cash_before = account.capital + col("net_before")
    return totals_df.where(col("opened") == 1).select(
        "position_id",
        "run_id",
        col("opened_before").alias("open_before"),
        cash_before.alias("cash_before"),
        (col("opened_before") >= account.max_positions).alias("over_cap"),
        (cash_before < account.allocation).alias("short_of_cash"),
    )


def _add_running_balances(
    daily_df: DataFrame, by: Sequence[str], date_col: str, account: AccountConfig
) -> DataFrame:
    running_window = expanding_window(series_window(by, date_col))
    balances = {
        "cash": account.capital
        + F.sum(col("received") - col("paid")).over(running_window),
        "open_positions": F.sum("opened").over(running_window),
    }
    return daily_df.withColumns(balances).drop("opened")


def _compute_weekly_values(
    positions: DataFrame, market: WeeklyMarket, by: Sequence[str]
) -> DataFrame:
    """Compute each position's value on every Friday it is held. Sum the result before shuffling it."""
    fridays = market.fridays
    exit_week = nvl2(
        "exit_date", fridays.first_week_from("exit_date"), lit(len(fridays.days))
    )
    holding_periods_df = positions.withColumns(
        {
            "first_week": fridays.first_week_from("entry_date"),
            "last_week": exit_week - 1,
        }
    )
    price = coalesce(value_at_week(col("prices"), col("week")), "entry_price")
    n_output_rows = (
        holding_periods_df.selectExpr(
            "sum(greatest(last_week - first_week + 1, 0))"
        ).first()[0]
        or 0
    )
    n_tasks = estimate_num_tasks(positions.sparkSession, n_output_rows)
    return (
        salted_join(holding_periods_df, market.series(), "ticker", min_tasks=n_tasks)
        .withColumn(
            "week", explode(ascending_sequence(col("first_week"), col("last_week")))
        )
        .select(
            *by,
            fridays.date_of("week").alias("trade_date"),
            (col("shares") * price).alias("market_value"),
        )
    )
