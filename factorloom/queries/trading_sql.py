"""DuckDB reference SQL for the expected results of the trading queries."""

from factorloom.queries.common_sql import (
    BENCHMARK_BARS,
    EXIT_REASON,
    FRIDAY_PRICES,
    FRIDAYS,
    SCORES,
    SHARPE,
    SIGNALS,
    TRADE_METRICS,
    pct_change,
    current_bars,
    finite_or_null,
    trailing_window,
)

TRADING_CALENDAR = f"""
    select *, row_number() over (partition by run_id order by trade_date)::int as week_no
    from (select distinct run_id, trade_date from model_scores where trade_date in ({FRIDAYS}))
"""

WEEKLY_PRICE_MATRIX = f"""
    with cells as (
        select ticker, unnest((select list(trade_date) from ({FRIDAYS}))) as trade_date
        from (select distinct ticker from factor_history)
    )
    select ticker, count(price)::int as n_prices,
        coalesce(list(price order by trade_date) filter (trade_date is not null), []) as closes
    from (select distinct ticker from factor_history)
    left join cells using (ticker) left join ({FRIDAY_PRICES}) using (ticker, trade_date)
    group by ticker
"""

WEEKLY_SCORE_MATRIX = f"""
    select run_id, ticker, count(prediction_proba)::int as n_scores,
        list(prediction_proba order by trade_date) as scores
    from (select distinct run_id, ticker from model_scores where trade_date in ({FRIDAYS}))
    join ({TRADING_CALENDAR}) using (run_id)
    left join ({SCORES}) using (run_id, ticker, trade_date)
    group by run_id, ticker
"""

MARKET_REGIME = f"""
    select ticker, trade_date, close_price,
        if(count(close_price) {trailing_window(200)} >= 100, avg(close_price) {trailing_window(200)}, null)
            as ma200,
        not coalesce(close_price < ma200, false) as is_bullish
    from ({current_bars("index_bars")})
"""

RUN_MARKET_REGIME = f"""
    with calendar as ({TRADING_CALENDAR}),
    seen as (
        select run_id, b.trade_date, close_price
        from calendar c join ({BENCHMARK_BARS}) b
            on week_no = 1 and b.trade_date >= c.trade_date - 300
    ),
    averaged as (
        select *, case when count(close_price) {trailing_window(200, "run_id")} >= 100
            then avg(close_price) {trailing_window(200, "run_id")} end as ma200
        from seen
    )
    select run_id, trade_date, close_price as index_close, ma200,
        not coalesce(close_price < ma200, false) as is_bullish
    from calendar left join averaged using (run_id, trade_date)
"""

TOP_SIGNALS = f"""
    select run_id, trade_date,
        row_number() over (
            partition by run_id, trade_date order by prediction_proba desc, ticker
        )::int as signal_rank,
        ticker, prediction_proba
    from ({SIGNALS}) qualify signal_rank <= 10
"""

UNTRADED_SIGNALS = f"""
    select * from ({SIGNALS}) s
    where isodow(trade_date) = 5 and not exists (
        select 1 from holdings h
        where h.run_id = s.run_id and h.ticker = s.ticker and entry_date < trade_date
    )
"""

EXPORT_PREDICTIONS = f"""
    select distinct run_id, trade_date, ticker, target,
        {finite_or_null("prediction_proba")} as prediction_proba
    from model_scores
"""


def _buy_orders_sql(signals_sql: str) -> str:
    return f"""
        select s.*, price, floor(1e8 / price)::bigint as shares, shares * price * 1.0025 as cost
        from ({signals_sql}) s join ({FRIDAY_PRICES}) using (ticker, trade_date)
        join ({RUN_MARKET_REGIME}) using (run_id, trade_date)
        where is_bullish and price <= 1e8
    """


def _positions_with_exits_sql(entries_sql: str) -> str:
    """Build SQL that finds each entry's exit by joining it to its run's later trading dates."""
    return f"""
        with entries as ({entries_sql}),
        paths as (
            select e.*, p.trade_date, price, greatest(entry_price, max(price) over (
                partition by e.run_id, e.ticker, entry_date order by p.trade_date
            )) as peak
            from (select distinct run_id, ticker, entry_date, entry_price from entries) e
            join ({FRIDAY_PRICES}) p on e.ticker = p.ticker and p.trade_date > entry_date
            join ({TRADING_CALENDAR}) c on c.run_id = e.run_id and c.trade_date = p.trade_date
        ),
        exits as (
            select run_id, ticker, entry_date, trade_date as exit_date, price as exit_price,
                price / entry_price - 1 as pnl_percent, {EXIT_REASON} as reason
            from paths where reason is not null
            qualify trade_date = min(trade_date) over (partition by run_id, ticker, entry_date)
        )
        select * from entries left join exits using (run_id, ticker, entry_date)
    """


def _constrained_positions_sql(signals_sql: str, portfolio_keys: str) -> str:
    """Build SQL for the positions opened under the cash and position-count limits.

    Each iteration of the recursive CTE finds a portfolio's next purchase.
    """
    entries_sql = f"""
        select * rename (trade_date as entry_date, price as entry_price) from ({_buy_orders_sql(signals_sql)})
    """
    return f"""
        with recursive queue as materialized (
            select *, row_number() over (
                partition by {portfolio_keys} order by entry_date, prediction_proba desc, ticker
            ) as place
            from ({_positions_with_exits_sql(entries_sql)})
        ),
        fills as (
            select distinct {portfolio_keys}, 0::bigint as place,
                []::struct(name varchar, paid double, sold date, received double)[] as bought
            from queue
            union all
            select {portfolio_keys}, q.place, list_append(bought, {{
                name: ticker, paid: cost, sold: exit_date, received: shares * exit_price * 0.9975
            }})
            from fills f join queue q using ({portfolio_keys})
            where q.place > f.place and not list_contains([b.name for b in bought], ticker)
                and len([b for b in bought if b.sold is null or b.sold > entry_date]) < 10
                and 1e8 <= 1e9 + coalesce(
                    list_sum([if(b.sold <= entry_date, b.received, 0) - b.paid for b in bought]), 0
                )
            qualify q.place = min(q.place) over (partition by {portfolio_keys})
        )
        select * from queue semi join fills using ({portfolio_keys}, place)
    """


def _equity_curve_ctes(
    positions_sql: str, calendar_sql: str, portfolio_keys: str
) -> str:
    """Build the CTEs ending in `curve`, which holds the equity per portfolio and date."""
    over_clause = f"over (partition by {portfolio_keys} order by trade_date)"
    return f"""
        positions as materialized (select *, pnl_percent as pnl from ({positions_sql})),
        valued as (
            select {portfolio_keys}, trade_date,
                count(*) filter (entry_date <= trade_date)
                    - count(*) filter (exit_date <= trade_date) as n_open,
                1e9 + coalesce(sum(
                    shares * if(
                        exit_date <= trade_date, exit_price * 0.9975, coalesce(price, entry_price)
                    ) - cost
                ) filter (entry_date <= trade_date), 0) as equity
            from ({calendar_sql}) left join positions using ({portfolio_keys})
            left join ({FRIDAY_PRICES}) using (ticker, trade_date)
            group by all
        ),
        curve as (
            select *, {pct_change("equity", f"lag(equity) {over_clause}")} as period_return,
                {pct_change("equity", f"max(equity) {over_clause}")} as drawdown
            from valued
        )
    """


def _performance_report_sql(
    positions_sql: str, calendar_sql: str, portfolio_keys: str
) -> str:
    return f"""
        with {_equity_curve_ctes(positions_sql, calendar_sql, portfolio_keys)},
        risks as (
            select {portfolio_keys}, max(n_open) as max_open, min(trade_date) as start_date,
                max(trade_date) as end_date, last(equity order by trade_date) as final_value,
                final_value / 1e9 - 1 as total_return, min(drawdown) as max_drawdown,
                {SHARPE} as sharpe
            from curve group by {portfolio_keys}
        ),
        trades as (
            select {portfolio_keys}, count(entry_date) as n_entries, {TRADE_METRICS}
            from risks left join positions using ({portfolio_keys}) group by {portfolio_keys}
        )
        select {portfolio_keys}, n_entries, * exclude ({portfolio_keys}, n_entries)
        from risks join trades using ({portfolio_keys})
    """


BUY_SIGNALS = _buy_orders_sql(SIGNALS)

FIRST_ENTRIES = f"""
    select run_id, ticker, trade_date as entry_date, price as entry_price, prediction_proba,
        shares, cost
    from ({BUY_SIGNALS}) qualify trade_date = min(trade_date) over (partition by run_id, ticker)
"""

SIGNAL_TRADE_LOG = f"""
    select run_id, ticker, entry_date, entry_price, exit_date, exit_price,
        (exit_date - entry_date)::int as holding_days, pnl_percent, reason
    from ({_positions_with_exits_sql(FIRST_ENTRIES)}) where reason is not null
"""

STRATEGY_REPORT = _performance_report_sql(
    _positions_with_exits_sql(FIRST_ENTRIES), TRADING_CALENDAR, "run_id"
)

BACKTEST_POSITIONS = f"""
    select run_id, ticker, entry_date, entry_price, shares, exit_date, exit_price, pnl_percent,
        reason
    from ({_constrained_positions_sql(SIGNALS, "run_id")})
"""

BACKTEST_EQUITY_CURVE = f"""
    with {_equity_curve_ctes(_constrained_positions_sql(SIGNALS, "run_id"), TRADING_CALENDAR, "run_id")}
    select run_id, trade_date, n_open as open_positions, equity, drawdown,
        close_price * 1e9 / nullif(arg_min(close_price, trade_date) over (partition by run_id), 0)
            as benchmark_value
    from curve left join ({BENCHMARK_BARS}) using (trade_date)
"""

EXIT_REASON_SUMMARY = f"""
    select run_id, reason, {TRADE_METRICS}
    from (select *, pnl_percent as pnl from ({BACKTEST_POSITIONS}))
    where reason is not null group by run_id, reason
"""

BACKTEST_REPORT = f"""
    select * exclude (n_entries, max_open)
    from ({_performance_report_sql(_constrained_positions_sql(SIGNALS, "run_id"), TRADING_CALENDAR, "run_id")})
"""

_UNNEST_THRESHOLDS = "unnest([40, 50, 60, 70, 80]) as threshold_pct"
_SWEEP_PORTFOLIO_KEYS = "run_id, threshold_pct"
_SWEEP_CALENDAR = f"select *, {_UNNEST_THRESHOLDS} from ({TRADING_CALENDAR})"
_SWEEP_SIGNALS = f"""
    select * from (select *, {_UNNEST_THRESHOLDS} from ({SCORES}))
    where prediction_proba > threshold_pct / 100
"""

BACKTEST_THRESHOLD_SWEEP = f"""
    select run_id, threshold_pct, n_entries, n_trades, final_value, total_return, max_drawdown
    from ({_performance_report_sql(_constrained_positions_sql(_SWEEP_SIGNALS, _SWEEP_PORTFOLIO_KEYS), _SWEEP_CALENDAR, _SWEEP_PORTFOLIO_KEYS)})
"""

MARKET_EXPOSURE_REPORT = f"""
    with {_equity_curve_ctes(_constrained_positions_sql(SIGNALS, "run_id"), TRADING_CALENDAR, "run_id")},
    steps as (
        select run_id, equity / lag(equity) over in_order - 1 as r,
            close_price / lag(close_price) over in_order - 1 as m
        from curve join ({BENCHMARK_BARS}) using (trade_date) where close_price > 0
        window in_order as (partition by run_id order by trade_date)
    )
    select run_id, count(m) as n_returns, product(1 + r) - product(1 + m) as excess_return,
        if(stddev_samp(m) >= 1e-12, regr_slope(r, m), null) as beta,
        52 * (avg(r) - beta * avg(m)) as alpha, sqrt(52) * stddev_samp(r - m) as tracking_error,
        if(stddev_samp(r - m) >= 1e-12, 52 * avg(r - m) / tracking_error, null) as information_ratio
    from (select distinct run_id from curve) left join steps using (run_id) group by run_id
"""

WEEKLY_ORDER_SHEET = f"""
    with dates as (
        select run_id, max(trade_date) as order_date from ({TRADING_CALENDAR}) group by run_id
    ),
    book as (
        select *, coalesce(
            isfinite(exit_price) and entry_date < exit_date and exit_date < order_date, false
        ) as is_closed
        from holdings join dates using (run_id)
        where isfinite(entry_price) and entry_price > 0 and entry_date < order_date
    ),
    paths as (
        select *, greatest(entry_price, max(price) over (partition by position_id)) as peak
        from book join ({FRIDAY_PRICES}) using (ticker)
        where not is_closed and entry_date < trade_date and trade_date <= order_date
    ),
    events as (
        select run_id, 0 as step, (not is_closed)::int as opened,
            if(is_closed, shares * exit_price * 0.9975, 0) - shares * entry_price * 1.0025 as net
        from book
        union all by name
        select run_id, 1 as step, -1 as opened, shares * price * 0.9975 as net, 'SELL' as side,
            ticker, position_id, shares, price, {EXIT_REASON} as reason
        from paths where trade_date = order_date and reason is not null
        union all by name
        select run_id, 2 as step, 1 as opened, -cost as net, 'BUY' as side, ticker, shares, price,
            prediction_proba
        from ({BUY_SIGNALS}) join dates using (run_id) anti join book using (run_id, ticker)
        where trade_date = order_date
    ),
    filled as (
        select *, 1e9 + sum(net) over so_far as cash_after from events
        window so_far as (
            partition by run_id order by step, position_id, prediction_proba desc, ticker
        )
        qualify step = 1 or step = 2 and sum(opened) over so_far <= 10 and cash_after - net >= 1e8
    )
    select run_id,
        row_number() over (
            partition by run_id order by step, position_id, prediction_proba desc, ticker
        )::int as order_no,
        order_date, side, ticker, position_id, shares, price, reason, cash_after
    from filled join dates using (run_id)
"""
