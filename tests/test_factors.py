"""Tests for the universe, current bars, rolling features and labels, using hand-computed cases."""

import statistics

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from factorloom.operators import factors
from factorloom.operators.bars import get_current_bars, get_study_bars
from factorloom.operators.rolling import (
    pct_change,
    rolling_std,
    series_window,
    with_wide_rolling_max,
    with_wide_rolling_std,
)
from factorloom.settings import LabelRule, StudyPeriod
from factorloom.sources.tables import DAILY_BARS, LISTINGS
from tests.support import (
    NAN,
    assert_same_rows,
    make_bar,
    collect_column,
    day,
    make_df,
    collect_sorted_tuples,
)


def make_prices_df(spark, prices, ticker="A"):
    rows = [(ticker, day(n), price, 1000) for n, price in enumerate(prices)]
    return make_df(
        spark, "ticker string, trade_date date, close_price double, volume bigint", rows
    )


def test_keeps_latest_ingested_bar_even_with_missing_values(spark):
    raw_bars = [
        make_bar(2, "A", "2021-01-01T15:00:00", NAN, None),
        make_bar(1, "A", "2021-01-01 00:00", 10.0),
        make_bar(3, "A", "n/a", 11.0),
        make_bar(4, "a", "2021-01-01", 12.0),
    ]
    current_df = get_current_bars(make_df(spark, DAILY_BARS.schema, raw_bars))
    actual = collect_sorted_tuples(current_df, "ticker", "close_price", "volume")
    assert actual == [("A", None, None), ("a", 12.0, 1000)]


def test_study_period_includes_entire_start_and_end_dates(spark):
    raw_bars = [make_bar(n, "A", f"{day(n)}T23:59:00", 1.0) for n in range(4)]
    listings_df = make_df(spark, LISTINGS.schema, [("A", "MAIN"), ("A", "OTC")])
    period = StudyPeriod(day(1), day(2))
    study_bars_df = get_study_bars(
        make_df(spark, DAILY_BARS.schema, raw_bars), listings_df, period
    )
    assert collect_column(study_bars_df, "ingest_seq") == [1, 2]


def test_pct_change_divides_by_signed_base(spark):
    growth = pct_change("close_price", series_window(), 1)
    df = make_prices_df(spark, [-2.0, 1.0, 0.0, 5.0]).withColumn("growth", growth)
    assert collect_column(df, "growth") == [None, -1.5, -1.0, None]


def test_rolling_std_min_values_counts_only_non_nulls(spark):
    std_col = rolling_std("close_price", series_window(), 3, min_values=2)
    df = make_prices_df(spark, [1.0, None, 3.0, None, None]).withColumn(
        "spread", std_col
    )
    assert collect_column(df, "spread") == [
        None,
        None,
        pytest.approx(2**0.5),
        None,
        None,
    ]


def test_avg_turnover_requires_full_window_and_liquidity_threshold_is_exclusive(spark):
    df = factors.with_avg_turnover(make_prices_df(spark, [1e6] * 21 + [2e6, None, 2e6]))
    df = df.withColumn("is_liquid", factors.is_liquid())
    assert collect_column(df, "avg_turnover")[19:] == [
        None,
        1e9,
        pytest.approx(22e9 / 21),
        None,
        None,
    ]
    assert collect_column(df, "is_liquid")[19:] == [False, False, True, False, False]


def test_price_factors_are_null_during_warmup_and_partitioned_by_ticker(spark):
    prices = [100.0 + n + 7 * (n % 3) for n in range(122)]
    prices_df = make_prices_df(spark, prices).union(
        make_prices_df(spark, [1.0, 9e9] * 70, ticker=" A")
    )
    factors_df = factors.with_price_factors(prices_df).where("ticker = 'A'")
    returns = [current / previous - 1 for previous, current in zip(prices, prices[1:])]
    volatility = [statistics.stdev(returns[end - 60 : end]) for end in range(60, 122)]
    momentum = [prices[120] / prices[0] - 1, prices[121] / prices[1] - 1]
    actual = collect_column(factors_df, "tech_vol_60d")
    assert actual[:60] == [None] * 60
    assert actual[60:] == pytest.approx(volatility, rel=1e-12)
    assert collect_column(factors_df, "tech_mom_120d") == [None] * 120 + momentum


@pytest.mark.parametrize("n", [2, 7, 12, 60])
def test_wide_rolling_std_matches_brute_force_even_after_outlier(spark, n):
    values = [1e15, *(1000 + k * 37 % 11 / 8 for k in range(70)), None, *[2.5] * 65]
    df = with_wide_rolling_std(
        make_prices_df(spark, values), "close_price", series_window(), n
    )
    frames = [values[max(0, end - n) : end] for end in range(1, len(values) + 1)]
    expected = [
        (
            day(i),
            statistics.stdev(frame) if len(frame) == n and None not in frame else None,
        )
        for i, frame in enumerate(frames)
    ]
    assert_same_rows(collect_sorted_tuples(df, "trade_date", "frame_std"), expected)


@given(
    values=st.lists(
        st.none() | st.integers(-99, 99).map(float), min_size=30, max_size=90
    ),
    n=st.integers(1, 80),
    forward=st.booleans(),
)
@example(values=[float(n * 37 % 601) for n in range(600)], n=504, forward=True)
@example(values=[float(n * 37 % 601) for n in range(600)], n=504, forward=False)
def test_wide_rolling_max_matches_brute_force(spark, values, n, forward):
    df = with_wide_rolling_max(
        make_prices_df(spark, values), "close_price", series_window(), n, forward
    )
    expected = []
    for i in range(len(values)):
        frame = values[i : i + n] if forward else values[max(0, i - n + 1) : i + 1]
        non_null = [value for value in frame if value is not None]
        expected.append((day(i), max(non_null, default=None), len(non_null)))
    assert (
        collect_sorted_tuples(df, "trade_date", "frame_max", "frame_count") == expected
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="direction"):
        LabelRule("sideways")
    with pytest.raises(ValueError, match="ends before"):
        StudyPeriod(day(1), day(0))
