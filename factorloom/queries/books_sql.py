"""DuckDB reference SQL for the queries on booked positions."""

from factorloom.queries.common_sql import (
    BENCHMARK_BARS,
    EXIT_REASON,
    FRIDAY_PRICES,
    FRIDAYS,
    TRADE_METRICS,
    pct_change,
)

_IS_CLOSED = "exit_date > entry_date and isfinite(exit_price)"
_POSITIONS = f"""
    select *, if({_IS_CLOSED}, exit_date, null) as sold_on,
        shares * entry_price * 1.0025 as cost, shares * exit_price * 0.9975 as proceeds
    from holdings where isfinite(entry_price) and entry_price > 0
"""
_PATHS = f"""
    select h.*, trade_date, price,
        greatest(entry_price, max(price) over (partition by position_id order by trade_date))
            as peak
    from ({_POSITIONS}) h join ({FRIDAY_PRICES}) p
        on h.ticker = p.ticker and trade_date > entry_date
"""
_CASH_FLOWS = f"""
    select position_id, run_id, entry_date as flow_date, cost as paid, 0 as received, 1 as opened
    from ({_POSITIONS})
    union all
    select position_id, run_id, sold_on, 0, proceeds, -1
    from ({_POSITIONS}) where sold_on is not null
"""
_RUN_WINDOW = "over (partition by run_id order by trade_date)"

FIRST_EXIT_TRIGGERS = f"""
    select *, {EXIT_REASON} as reason from ({_PATHS}) where reason is not null
    qualify trade_date = min(trade_date) over (partition by position_id)
"""

HOLDING_PATHS = f"""
    select position_id, trade_date, price as close_price,
        (trade_date - entry_date)::int as holding_days, price / entry_price - 1 as current_return,
        peak, 0.85 * peak as stop_price
    from ({_PATHS}) where sold_on is null or trade_date <= sold_on
"""

EXIT_SIGNALS = f"""
    select position_id, trade_date as signal_date, price as signal_price,
        price / f.entry_price - 1 as pnl_percent, reason
    from ({_POSITIONS}) left join ({FIRST_EXIT_TRIGGERS}) f using (position_id)
"""

EXIT_RULE_SWEEP = f"""
    with rules as (
        select floor_pct, unnest([10, 15, 25]) as trail_pct
        from (select unnest([10, 20, 30]) as floor_pct)
    ),
    paths as (
        select *, price / entry_price - 1 as gain, trade_date - entry_date as days from ({_PATHS})
    ),
    exits as (
        select *, gain >= floor_pct / 100 and price < peak * (1 - trail_pct / 100) as is_stop
        from rules left join paths
            on days >= 730 or gain >= floor_pct / 100 and price < peak * (1 - trail_pct / 100)
        qualify row_number() over (partition by floor_pct, trail_pct, position_id order by days) = 1
    )
    select floor_pct, trail_pct, count(*) filter (is_stop) as n_stops,
        count(*) filter (not is_stop) as n_max_hold,
        (select count(*) from ({_POSITIONS})) - count(position_id) as n_open,
        avg(gain) as mean_return, avg((gain > 0)::int) as win_rate, avg(days) as mean_days
    from exits group by floor_pct, trail_pct
"""

CASH_LEDGER = f"""
    select run_id, flow_date, sum(paid) as paid, sum(received) as received,
        1e9 + sum(sum(received - paid)) over to_date as cash,
        (sum(sum(opened)) over to_date)::bigint as open_positions
    from ({_CASH_FLOWS}) group by run_id, flow_date
    window to_date as (partition by run_id order by flow_date)
"""

CAPACITY_AUDIT = f"""
    select position_id, run_id, coalesce(sum(opened) over earlier, 0)::bigint as open_before,
        1e9 + coalesce(sum(received - paid) over earlier, 0) as cash_before,
        open_before >= 10 as over_cap, cash_before < 1e8 as short_of_cash
    from ({_CASH_FLOWS})
    window earlier as (
        partition by run_id order by flow_date, opened, position_id
        rows between unbounded preceding and 1 preceding
    )
    qualify opened = 1
"""

EQUITY_CURVE = f"""
    select run_id, f.trade_date,
        1e9 + sum(if(sold_on <= f.trade_date, proceeds, 0) - cost) as cash,
        count(*) filter (sold_on is null or sold_on > f.trade_date) as open_positions,
        sum(if(sold_on <= f.trade_date, 0, shares * coalesce(price, entry_price))) as market_value,
        cash + market_value as equity
    from ({_POSITIONS}) h join ({FRIDAYS}) f on f.trade_date >= entry_date
    left join ({FRIDAY_PRICES}) p on p.ticker = h.ticker and p.trade_date = f.trade_date
    group by run_id, f.trade_date
"""

EQUITY_DRAWDOWNS = f"""
    select run_id, trade_date, equity,
        {pct_change("equity", f"lag(equity) {_RUN_WINDOW}")} as period_return,
        max(equity) {_RUN_WINDOW} as peak, {pct_change("equity", "peak")} as drawdown
    from ({EQUITY_CURVE})
"""

BENCHMARK_COMPARISON = f"""
    select run_id, trade_date, equity, close_price as index_close,
        close_price * 1e9 / nullif(first_value(close_price) {_RUN_WINDOW}, 0) as benchmark_value
    from ({EQUITY_CURVE}) join ({BENCHMARK_BARS}) using (trade_date) where close_price is not null
"""

TRADE_STATS = f"""
    select run_id, {TRADE_METRICS}
    from (
        select run_id, if({_IS_CLOSED}, exit_price / entry_price - 1, null) as pnl
        from ({_POSITIONS})
    )
    group by run_id
"""
