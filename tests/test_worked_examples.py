"""Tests that compare query output on small inputs with hand-computed results."""

import math

import pytest

from factorloom.operators import audits, outcomes
from factorloom.plans import diagnostics as jobs
from factorloom.queries import (
    books,
    diagnostics,
    factors,
    importance,
    labels,
    metrics,
    trading,
)
from factorloom.settings import LabelRule
from factorloom.sources import tables
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_bar,
    day,
    append_parquet_file,
    make_df,
    friday,
    report,
    collect_sorted_tuples,
)

SINGLE_FEATURE_SCHEMA = f"{tables.FACTOR_HISTORY.schema}, value_x double"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the input tables for the worked examples and return their directory.

    Run 1 buys A at 100 and B at 50. A peaks at 150 and is stopped out at 125; B falls to 40.
    """
    folder = str(tmp_path_factory.mktemp("worked"))
    closes = {"A": [100.0, 150.0, 125.0], "B": [60.0, 50.0, 40.0]}
    scores = {"A": [0.9, 0.9, 0.6], "B": [0.6, 0.7, 0.95]}
    ticker_weeks = [(ticker, week) for ticker in "AB" for week in range(3)]
    append_parquet_file(
        tables.PRICES, folder, [(friday(w), t, closes[t][w]) for t, w in ticker_weeks]
    )
    append_parquet_file(
        tables.DAILY_BARS,
        folder,
        [make_bar(w, t, friday(w), closes[t][w]) for t, w in ticker_weeks],
    )
    score_rows = [
        (1, friday(w), t, 1 + w // 2, int(t == "A"), scores[t][w])
        for t, w in ticker_weeks
    ]
    append_parquet_file(tables.MODEL_SCORES, folder, [*score_rows, score_rows[0]])
    append_parquet_file(tables.MODEL_RUNS, folder, [(1, "house", 0.6)])
    append_parquet_file(tables.INDEX_BARS, folder, [])
    append_parquet_file(
        tables.HOLDINGS, folder, [(7, 1, "A", friday(0), 100.0, 10, None, None)]
    )
    importance_rows = [
        (1, day(1), "value_pe", 0.1, 0.05),
        (1, day(1), "value_pe", 0.1, 0.05),
        (1, day(2), "value_pe", 0.3, NAN),
        (1, day(1), "Value_PE", 0.2, 0.0),
        (1, day(2), "a, b", NAN, 0.1),
        (2, day(1), "value_pe", 0.5, 0.25),
    ]
    append_parquet_file(tables.FOLD_IMPORTANCE, folder, importance_rows)
    return folder


# Portfolio equity is 999.75, 1,049.5 and 1,004.1875 million on the three Fridays.
RETURNS = (1049.5 / 999.75 - 1, 1004.1875 / 1049.5 - 1)
SHARPE = math.sqrt(52 / 2) * sum(RETURNS) / (RETURNS[0] - RETURNS[1])
EARLY_DRAWDOWN = 990.8541801 / 1032.8333401 - 1

EXPECTED = {
    importance.importance_report: [
        (1, "Value_PE", 1, 0.2, None, 1),
        (1, "value_pe", 2, 0.2, math.sqrt(0.02), 2),
        (1, "a, b", 0, None, None, 3),
        (2, "value_pe", 1, 0.5, None, 1),
    ],
    importance.importance_history: [
        (1, day(1), "Value_PE", 0.2, 0.2, 0.2, 1),
        (1, day(1), "value_pe", 0.1, 0.05, 0.15, 2),
        (1, day(2), "value_pe", 0.3, None, None, 1),
        (1, day(2), "a, b", None, None, None, 2),
        (2, day(1), "value_pe", 0.5, 0.25, 0.75, 1),
    ],
    importance.importance_matrix: [
        (1, day(1), 0.1, *[None] * 13),
        (1, day(2), 0.3, *[None] * 13),
        (2, day(1), 0.5, *[None] * 13),
    ],
    importance.top_features_history: [
        (1, "Value_PE", day(1), 1, 0.2),
        (1, "value_pe", day(1), 2, 0.1),
        (1, "value_pe", day(2), 2, 0.3),
        (2, "value_pe", day(1), 1, 0.5),
    ],
    importance.feature_catalog: [
        ("value_pe", 2, 3, 0.3, 0.2, 3),
        ("Value_PE", 1, 1, 0.2, None, 3),
        ("a, b", 1, 1, None, None, 3),
    ],
    trading.weekly_score_matrix: [
        (1, "A", 3, [0.9, 0.9, 0.6]),
        (1, "B", 3, [0.6, 0.7, 0.95]),
    ],
    trading.untraded_signals: [
        (1, friday(0), "A", 0.9),
        (1, friday(1), "B", 0.7),
        (1, friday(2), "B", 0.95),
    ],
    trading.first_entries: [
        (1, "A", friday(0), 100.0, 0.9, 1_000_000, 100_250_000.0),
        (1, "B", friday(1), 50.0, 0.7, 2_000_000, 100_250_000.0),
    ],
    trading.signal_trade_log: [
        (1, "A", friday(0), 100.0, friday(2), 125.0, 14, 0.25, "Trailing Stop")
    ],
    trading.exit_reason_summary: [(1, "Trailing Stop", 1, 1.0, 0.25, None, INF)],
    trading.strategy_report: [
        (1, 2, 2, friday(0), friday(2), 1_004_187_500.0, 0.0041875, RETURNS[1], SHARPE)
        + (1, 1.0, 0.25, None, INF)
    ],
    # At thresholds of 70% or more, B is not bought until the last day; below 60%, on the first at 60.
    trading.backtest_threshold_sweep: [
        *[(1, n, 2, 1, 990_854_180.1, -0.0091458199, EARLY_DRAWDOWN) for n in (40, 50)],
        (1, 60, 2, 1, 1_004_187_500.0, 0.0041875, RETURNS[1]),
        *[
            (1, n, 2, 1, 1_024_187_500.0, 0.0241875, 1024.1875 / 1049.75 - 1)
            for n in (70, 80)
        ],
    ],
    books.holding_paths: [
        (7, friday(1), 150.0, 7, 0.5, 150.0, 127.5),
        (7, friday(2), 125.0, 14, 0.25, 150.0, 127.5),
    ],
    books.exit_rule_sweep: [
        (
            (min_profit, trail, 1, 0, 0, 0.25, 1.0, 14.0)
            if min_profit < 30 and trail < 25
            else (min_profit, trail, 0, 0, 1, None, None, None)
        )
        for min_profit in (10, 20, 30)
        for trail in (10, 15, 25)
    ],
    metrics.run_leaderboard: [(1, "house", 2, 0.5, 0.0, 1)],
    metrics.walk_forward_threshold: [(1, 2, 0.9, 1, 0.0, 0.0)],
    factors.ticker_risk_summary: [
        ("A", 3, friday(0), friday(2), 0.25, -1 / 6, math.sqrt(26) / 2),
        ("B", 3, friday(0), friday(2), -1 / 3, -1 / 3, -11 * math.sqrt(26)),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir).collect(), EXPECTED[query])


def test_positive_label_requires_rank_gain_and_enough_future_prices(spark, folder):
    """Ticker A ranks at 0.252 and ends up 60%, but only its first six rows have 120 future prices."""
    rows = [
        (day(n), "A", 16.0 if n == 125 else 10.0, 1, 0, 5.0, 0.2) for n in range(126)
    ]
    rows += [(day(n), "B", 10.0 + n, 1, 0, 9.0, 0.1) for n in range(126)]
    schema = f"{tables.FACTOR_HISTORY.schema}, value_pe double, quality_roe double"
    append_parquet_file(tables.FACTOR_HISTORY, folder, rows, schema)
    assert collect_sorted_tuples(
        labels.label_sensitivity(spark, folder).drop("positive_share")
    ) == [
        (cutoff, gain, 252, 126 * (cutoff > 20), 6 * (cutoff > 20 and gain < 100))
        for cutoff in (20, 30, 40, 50)
        for gain in (25, 50, 100)
    ]


def test_training_label_windows_end_before_fold_test_period(spark, folder):
    days_by_ticker = {"A": list(range(62)), "B": [n for n in range(62) if n % 5]}
    rows = [
        (day(n), ticker, 1.0, 1, 0)
        for ticker in days_by_ticker
        for n in days_by_ticker[ticker]
    ]
    path = append_parquet_file(tables.FACTOR_HISTORY, folder, rows)
    assignments = jobs.plan_embargoed_folds(
        spark, path, folder, 3, gap_days=2, horizon=14
    ).collect()
    for row in (row for row in assignments if row.role != "test"):
        test_start = min(
            r.trade_date for r in assignments if (r.fold, r.role) == (row.fold, "test")
        )
        label_window = [
            day(n) for n in days_by_ticker[row.ticker] if day(n) >= row.label_date
        ][:15]
        assert (row.role == "train") == (max(label_window) < test_start)
    fold_sizes = collect_sorted_tuples(
        spark.read.csv(f"{folder}/folds", header=True), "fold", "n_train"
    )
    assert (
        fold_sizes[0] == ("1", "0") and len(fold_sizes) == 3 and fold_sizes[2][1] != "0"
    )


def test_days_to_gain_counts_to_first_close_reaching_target(spark):
    closes = [10.0, 14.0, NAN, 15.0, 12.0, 30.0, 1.0]
    prices_df = make_df(
        spark,
        tables.PRICES.schema,
        [(day(2 * n), "A", c) for n, c in enumerate(closes)],
    )
    days_to_gain_df = outcomes.compute_days_to_gain(
        prices_df, LabelRule(horizon=3, min_closes=2)
    )
    assert collect_sorted_tuples(days_to_gain_df.drop("ticker")) == [
        (day(0), 6),
        (day(2), None),
        (day(6), 4),
        (day(8), 2),
    ]


def test_signal_hit_rates_and_median_days_to_gain_per_run(spark):
    closes = {
        "A": [10, 15, 1, 1],
        "B": [10, 11, 12, 20],
        "C": [10, 9, 8, 7],
        "D": [10, 9, 16, 9],
    }
    closes |= {"E": [10, 14, 14, 14], "UNKNOWN": [10, 99]}
    prices = [
        (day(n), ticker, float(c))
        for ticker in closes
        for n, c in enumerate(closes[ticker])
    ]
    probabilities = dict(zip(closes, [0.9, 0.8, 0.7, 0.6, 0.1, 0.9]))
    scores = [
        (run_id, day(0), ticker, 1, 0, p)
        for run_id in (1, 1, 2)
        for ticker, p in probabilities.items()
    ]
    hit_rates_df = outcomes.compute_signal_hit_rates(
        make_df(spark, tables.MODEL_SCORES.schema, scores),
        make_df(spark, "run_id bigint, threshold double", [(1, 0.6), (2, 0.95)]),
        make_df(spark, tables.PRICES.schema, prices),
        LabelRule(horizon=3, min_closes=2),
    )
    expected = [
        (1, 5, 3, 2, 2 / 3, 0.6, 10 / 9, 2.0),
        (2, 5, 0, 0, None, 0.6, None, None),
    ]
    assert_same_rows(hit_rates_df.collect(), expected)


def test_screening_funnel_reports_stage_where_each_ticker_is_filtered_out(
    spark, folder
):
    """Of 150 bars, the mean turnover warm-up drops the first 20 and the momentum lookback the next 120."""
    closes = {"GOOD": 1e4, "CHEAP": 4e3, "BANK": 1e4, "LOSS": 1e4, "SILENT": 1e4}
    append_parquet_file(
        tables.LISTINGS, folder, [(ticker, "MAIN") for ticker in (*closes, "IDLE")]
    )
    bars = [
        make_bar(n, ticker, day(n), closes[ticker], 10**6)
        for ticker in closes
        for n in range(150)
    ]
    append_parquet_file(tables.DAILY_BARS, folder, bars)
    missing_ratios = {
        "GOOD": {},
        "CHEAP": {},
        "BANK": {"grossmargin": None},
        "LOSS": {"pe": NAN},
    }
    append_parquet_file(
        tables.RATIO_REPORTS,
        folder,
        [
            report(1, ticker, 2021, 1, **missing_ratios[ticker])
            for ticker in missing_ratios
        ],
    )
    assert collect_sorted_tuples(diagnostics.screening_funnel(spark, folder)) == [
        ("BANK", 150, 150, 130, 0, 0, "complete", ["quality_gross_margin"]),
        ("CHEAP", 150, 150, 130, 10, 0, "liquid", []),
        ("GOOD", 150, 150, 130, 10, 10, None, []),
        ("IDLE", 0, 0, 0, 0, 0, "bars", []),
        ("LOSS", 150, 150, 0, 0, 0, "core", []),
        ("SILENT", 150, 0, 0, 0, 0, "reported", []),
    ]


def test_rank_correlation_and_spread_with_tied_factor_values(spark):
    stocks = dict(
        zip("ABCDE", [(1.0, 9.0), (2.0, 12.0), (2.0, 10.0), (3.0, 11.0), (NAN, 99.0)])
    )
    rows = [
        (day(0), ticker, 10.0, 1, 0, value) for ticker, (value, _) in stocks.items()
    ]
    rows += [
        (day(1), ticker, close, 1, 0, 0.0) for ticker, (_, close) in stocks.items()
    ]
    returns_df = outcomes.compute_factor_returns(
        make_df(spark, SINGLE_FEATURE_SCHEMA, rows), ["value_x"], [1, 2]
    )
    expected = [(1, 1, 3 / math.sqrt(4.5 * 5), None, 0.2), (2, 0, None, None, None)]
    assert_same_rows(returns_df.drop("feature").collect(), expected)


def test_feed_gaps_count_only_trading_days(spark):
    rows = [
        make_bar(1, "A", day(0), 1.0),
        make_bar(2, "A", day(0), 0.0),
        make_bar(3, "A", day(9), NAN),
    ]
    rows += [
        make_bar(4, "A", day(9), None),
        make_bar(5, "A", "?", 1.0),
        make_bar(6, "B", day(3), 1.0),
    ]
    daily_summary_df = audits.summarize_daily_deliveries(
        make_df(spark, tables.DAILY_BARS.schema, rows)
    )
    gaps_df = audits.find_feed_gaps(
        daily_summary_df, make_df(spark, "bar_time string", [(str(day(5)),), (None,)])
    )
    assert collect_sorted_tuples(gaps_df) == [("A", day(3), day(5), 2)]
    expected = [("A", 5, 1, 2, 1, 2, 1, 2, 2), ("B", 1, 0, 1, 0, 0, 0, 0, 0)]
    assert (
        collect_sorted_tuples(audits.audit_feed(daily_summary_df, gaps_df)) == expected
    )
