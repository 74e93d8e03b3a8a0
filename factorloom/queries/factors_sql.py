"""DuckDB reference SQL for the factor queries."""

from factorloom.columns import FEATURES, RANKS, RATIO_FEATURES
from factorloom.queries.common_sql import (
    BARS,
    FORWARD_MAX_CLOSE,
    TICKER_WINDOW,
    FEATURE_LIST,
    IS_VALID_PRICE,
    DEDUPLICATED_REPORTS,
    PANEL,
    RATIO_LIST,
    SHARPE,
    STUDY_BARS,
    pct_change,
    expand_template,
    finite_or_null,
    is_candidate,
    trailing_window,
    with_composite_ranks,
)

IS_LIQUID = "avg_turnover > 1e9 and close_price > 5000"
TRAILING_MAX_CLOSE = f"""
    case when count(next_close) {trailing_window(504)} >= 120 then max(next_close) {trailing_window(504)} end
"""


def with_turnover(bars: str) -> str:
    """Return SQL that adds turnover and avg_turnover to the bars."""
    return f"""
        select *,
            if(count(turnover) {trailing_window(21)} = 21, avg(turnover) {trailing_window(21)}, null)
                as avg_turnover
        from (select *, {finite_or_null("close_price * volume")} as turnover from ({bars}))
    """


def with_price_factors(bars: str) -> str:
    """Return SQL that adds momentum and volatility to the bars."""
    return f"""
        select *, {pct_change("close_price", f"lag(close_price, 120) {TICKER_WINDOW}")} as tech_mom_120d,
            if(count(step) {trailing_window(60)} = 60, stddev_samp(step) {trailing_window(60)}, null)
                as tech_vol_60d
        from (
            select *, {pct_change("close_price", f"lag(close_price) {TICKER_WINDOW}")} as step from ({bars})
        )
    """


def with_dated_report(bars: str) -> str:
    """Return SQL that as-of joins each bar to the latest report whose quarter has started."""
    return f"""
        select b.ticker, trade_date, close_price, volume, report_date, {RATIO_LIST}
        from ({bars}) b asof left join ({DEDUPLICATED_REPORTS}) r
            on b.ticker = r.ticker and trade_date >= report_date
    """


def with_known_report(bars: str) -> str:
    """Return SQL that joins each bar to the latest report fetched before its trade date."""
    return f"""
        select b.ticker, trade_date, close_price, volume, report_date,
            r.fetched_at::date + 1 as known_from, {RATIO_LIST}
        from ({bars}) b left join ({DEDUPLICATED_REPORTS}) r
            on b.ticker = r.ticker and r.fetched_at::date < trade_date
        qualify row_number() over (partition by b.ticker, trade_date order by report_date desc) = 1
    """


def filter_usable_bars(bars_with_ratios: str) -> str:
    """Return SQL that keeps bars with non-null avg_turnover and core ratios, adding ratio features."""
    return f"""
        select *, {", ".join(f"{ratio} as {name}" for name, ratio in RATIO_FEATURES.items())}
        from ({with_turnover(bars_with_ratios)})
        where list_count([avg_turnover, pe, pb, roe, eps]) = 5
    """


def _growth_and_stability(order_col: str) -> str:
    stability_window = trailing_window(12, on=order_col)
    return f"""
        {pct_change("eps", f"lag(eps, 4) over (partition by ticker order by {order_col})")} as growth_eps_yoy,
        if(count(roe) {stability_window} >= 8, stddev_samp(roe) {stability_window}, null) as quality_roe_stability_3y
    """


def _factor_table(max_close_expr: str, excluded_features: tuple[str, ...] = ()) -> str:
    features = [name for name in FEATURES if name not in excluded_features]
    value_ratios = tuple(
        name for name in ("pe", "pb", "ps") if f"value_{name}" in features
    )
    return f"""
        with screened as (
            select *, lead(close_price) {TICKER_WINDOW} as next_close from ({_BARS_WITH_FEATURES})
            where {IS_LIQUID} and list_count([{", ".join(features)}]) = {len(features)}
        )
        select trade_date, ticker, close_price, volume,
            coalesce({is_candidate()} and {max_close_expr} / close_price - 1 >= 0.5, false)::int
                as target,
            {", ".join(features)}, value_rank, quality_rank
        from ({with_composite_ranks("screened", value_inputs=value_ratios)})
    """


_BARS_WITH_FEATURES = with_price_factors(
    f"select *, {_growth_and_stability('trade_date')}"
    f" from ({filter_usable_bars(with_dated_report(STUDY_BARS))})"
)

LIQUIDITY_SCREEN = f"""
    select ticker, trade_date, close_price, turnover, avg_turnover
    from ({with_turnover(BARS)}) where {IS_LIQUID}
"""

PRICE_FACTORS = f"""
    select ticker, trade_date, tech_mom_120d, tech_vol_60d from ({with_price_factors(BARS)})
"""

TICKER_RISK_SUMMARY = f"""
    select ticker, count(*) as n_weeks, min(trade_date) as start_date, max(trade_date) as end_date,
        last(close_price order by trade_date) / first(close_price order by trade_date) - 1
            as total_return,
        min(drawdown) as max_drawdown, {SHARPE} as sharpe
    from (
        select *, close_price / lag(close_price) {TICKER_WINDOW} - 1 as period_return,
            close_price / max(close_price) {TICKER_WINDOW} - 1 as drawdown
        from ({BARS}) where isodow(trade_date) = 5 and {IS_VALID_PRICE}
    )
    group by ticker
"""

QUARTERLY_GROWTH_STABILITY = f"""
    select ticker, report_date, {_growth_and_stability("report_date")} from ({DEDUPLICATED_REPORTS})
"""

BARS_WITH_RATIOS = f"select * exclude (volume) from ({with_dated_report(BARS)})"

BARS_WITH_KNOWN_RATIOS = (
    f"select * exclude (close_price, volume) from ({with_known_report(BARS)})"
)

BARS_WITH_PUBLISHED_RATIOS = f"""
    select b.ticker, trade_date, report_date, published_on, {RATIO_LIST}
    from ({BARS}) b asof left join (
        select *, (report_date + interval 3 month)::date + 44 as published_on from ({DEDUPLICATED_REPORTS})
    ) r on b.ticker = r.ticker and trade_date >= published_on
"""

FACTOR_FEATURES = f"""
    select ticker, trade_date, close_price, avg_turnover, {FEATURE_LIST} from ({_BARS_WITH_FEATURES})
"""

BUILD_FACTOR_TABLE = _factor_table(FORWARD_MAX_CLOSE)

BUILD_FACTOR_TABLE_TRAILING = _factor_table(TRAILING_MAX_CLOSE)

BUILD_FACTOR_TABLE_FEWER_RATIOS = _factor_table(
    FORWARD_MAX_CLOSE, ("value_ps", "quality_current_ratio")
)

STORE_COMPLETE_FACTORS = (
    f"select * from ({PANEL}) where list_count([{FEATURE_LIST}]) = 12"
)

_FETCH_CUTOFF_FILTER = "where fetched_at < '2025-01-01'"
_BASELINE_FACTOR_TABLE = BUILD_FACTOR_TABLE.replace(
    "from daily_bars", f"from (from daily_bars {_FETCH_CUTOFF_FILTER})"
).replace("from ratio_reports", f"from (from ratio_reports {_FETCH_CUTOFF_FILTER})")
_REVISED_COLUMNS = expand_template(
    "if(abs(n.@ - o.@) > 1e-6, '@', null)", ("close_price", "volume", *FEATURES)
)

FACTOR_TABLE_CHANGES = f"""
    select ticker, trade_date,
        case when old_target is null then 'added' when new_target is null then 'removed'
            when old_target <> new_target then 'relabelled'
            when len(changed_columns) > 0 then 'revised' else 'same' end as status,
        * exclude (ticker, trade_date)
    from (
        select ticker, trade_date, list_sort(list_distinct([{_REVISED_COLUMNS}])) as changed_columns,
            o.target as old_target, n.target as new_target, {expand_template("n.@ - o.@ as @_shift", RANKS)}
        from ({_BASELINE_FACTOR_TABLE}) o full join ({BUILD_FACTOR_TABLE}) n using (ticker, trade_date)
    )
"""
