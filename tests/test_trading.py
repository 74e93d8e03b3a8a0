"""Tests for exit rules, position books, performance metrics and the backtest."""

import math
import random
from datetime import date

import pytest

from factorloom.operators import books
from factorloom.operators.market import WeeklyMarket
from factorloom.settings import AccountConfig
from factorloom.sources.tables import HOLDINGS, PRICES
from tests.support import (
    INF,
    collect_column,
    day,
    make_df,
    friday,
    collect_sorted_tuples,
)

SCORE_SCHEMA = "run_id bigint, trade_date date, ticker string, prediction_proba double"


def market(spark, *closes):
    """Build a WeeklyMarket with closes for ticker A on consecutive Fridays, starting at `friday(1)`."""
    rows = [(friday(week), "A", close) for week, close in enumerate(closes, start=1)]
    return WeeklyMarket.of(make_df(spark, PRICES.schema, rows))


def make_booked_positions(spark, *positions):
    rows = [(n, 1, "A", *position) for n, position in enumerate(positions)]
    return books.get_valid_positions(make_df(spark, HOLDINGS.schema, rows))


def test_position_with_missing_price_is_valued_at_entry_price(spark):
    positions_df = make_booked_positions(
        spark, (friday(1), 30_000.0, 3333, friday(4), 40_000.0)
    )
    weekly_market = market(spark, 30_000.0, 31_000.0, None, 99.0)
    equity_df = books.compute_equity_curve(
        positions_df,
        weekly_market,
        books.build_book_calendar(positions_df, weekly_market),
    )
    assert collect_column(equity_df, "cash") == pytest.approx(
        [899_760_025] * 3 + [1_032_746_725], rel=1e-12
    )
    assert collect_column(equity_df, "market_value") == [
        99_990_000,
        103_323_000,
        99_990_000,
        0,
    ]


def test_far_future_sentinel_date_adds_only_one_week_to_series(spark):
    rows = [(trade_date, "A", 1.0) for trade_date in (friday(0), friday(1), date.max)]
    series_df = WeeklyMarket.of(make_df(spark, PRICES.schema, rows)).series()
    assert series_df.first().prices.slots == [1.0] * 3


def test_capacity_audit_settles_sells_before_buys(spark, as_if_large):
    positions_df = make_booked_positions(
        spark,
        (day(1), 100.0, 1, None, None),
        (day(0), 100.0, 1, day(1), 50.0),
        (day(1), 100.0, 1, None, None),
    )
    audit_df = books.audit_capacity(
        positions_df, AccountConfig(150.0, 100.0, max_positions=1, fee=0.0)
    )
    assert collect_sorted_tuples(audit_df.drop("run_id")) == [
        (0, 0, 100.0, False, False),
        (1, 0, 150.0, False, False),
        (2, 1, 0.0, True, True),
    ]


def make_index_bars(spark, closes):
    return make_df(
        spark, PRICES.schema, [(day(n), "VNINDEX", close) for n, close in closes]
    )


def run_reference_backtest(scores, prices, account, exit_rule):
    """Run the strategy in plain Python. `scores` and `prices` map each week to values by ticker."""
    cash = account.capital
    open_peaks = {}
    positions = {}
    equity = []
    for week in sorted(scores):
        closes = prices[week]
        for ticker in [ticker for ticker in open_peaks if ticker in closes]:
            entry_date, entry_price, shares = positions[ticker][:3]
            price = closes[ticker]
            open_peaks[ticker] = max(open_peaks[ticker], price)
            stop_price = open_peaks[ticker] * (1 - exit_rule.trail)
            stop_triggered = (
                price / entry_price - 1 >= exit_rule.min_profit and price < stop_price
            )
            if stop_triggered or (friday(week) - entry_date).days >= exit_rule.max_days:
                cash += shares * price * (1 - account.fee)
                positions[ticker] = (
                    entry_date,
                    entry_price,
                    shares,
                    friday(week),
                    price,
                )
                del open_peaks[ticker]
        for ticker in sorted(
            scores[week], key=lambda name: (-scores[week][name], name)
        ):
            shares = math.floor(account.allocation / closes.get(ticker, INF))
            has_capacity = (
                len(open_peaks) < account.max_positions and cash >= account.allocation
            )
            if (
                scores[week][ticker] > 0.5399
                and shares
                and has_capacity
                and ticker not in positions
            ):
                cash -= shares * closes[ticker] * (1 + account.fee)
                open_peaks[ticker] = closes[ticker]
                positions[ticker] = (friday(week), closes[ticker], shares, None, None)
        market_value = sum(
            positions[name][2] * closes.get(name, positions[name][1])
            for name in open_peaks
        )
        equity.append((friday(week), cash + market_value))
    return [(ticker, *position) for ticker, position in positions.items()], equity
