"""DuckDB reference SQL for the rank and label queries."""

from factorloom.queries.common_sql import (
    BARS,
    FORWARD_MAX_CLOSE,
    TICKER_WINDOW,
    IS_VALID_PRICE,
    FORWARD_WINDOW_504,
    PANEL,
    STUDY_BARS,
    pct_change,
    is_candidate,
    with_composite_ranks,
)
from factorloom.queries.factors_sql import (
    TRAILING_MAX_CLOSE,
    IS_LIQUID,
    filter_usable_bars,
    with_dated_report,
    with_known_report,
)

FORWARD_MAX_RETURN = f"""
    select ticker, trade_date, (count(close_price) {FORWARD_WINDOW_504})::int as n_future,
        {FORWARD_MAX_CLOSE} as best_close, {pct_change("best_close", "close_price")} as future_max_return
    from ({BARS})
"""

TRAILING_MAX_RETURN = f"""
    select ticker, trade_date, next_close, {TRAILING_MAX_CLOSE} as best_close,
        {pct_change("best_close", "close_price")} as trailing_max_return
    from (select *, lead(close_price) {TICKER_WINDOW} as next_close from ({BARS}))
"""

COMPOSITE_RANKS = f"""
    select ticker, trade_date, value_rank, quality_rank, {is_candidate()} as is_good_candidate
    from ({with_composite_ranks(f"({PANEL})")})
"""

DAILY_COMPOSITE_RANKS = f"""
    select ticker, trade_date, count(*) over (partition by trade_date) as n_stocks,
        value_rank, quality_rank, {is_candidate()} as is_good_candidate
    from ({with_composite_ranks(f"({PANEL})", by="trade_date")})
"""

VALUE_QUALITY_CANDIDATES = f"""
    with eligible as (select * from ({filter_usable_bars(with_dated_report(STUDY_BARS))}) where {IS_LIQUID})
    select ticker, trade_date, close_price, value_rank, quality_rank
    from ({with_composite_ranks("eligible")}) where {is_candidate()}
"""

POINT_IN_TIME_LABELS = f"""
    with eligible as (
        select *, {FORWARD_MAX_CLOSE} / close_price - 1 as future_max_return
        from ({filter_usable_bars(with_known_report(STUDY_BARS))}) where {IS_LIQUID}
    )
    select ticker, trade_date, value_rank, quality_rank, future_max_return,
        ({is_candidate()} and future_max_return >= 0.5)::int as target
    from ({with_composite_ranks("eligible", by="trade_date")}) where future_max_return is not null
"""

LABEL_SENSITIVITY = f"""
    with priced as (
        select * replace (if({IS_VALID_PRICE}, close_price, null) as close_price) from ({PANEL})
    ),
    measured as (select *, {FORWARD_MAX_CLOSE} / close_price - 1 as gain from ({with_composite_ranks("priced")})),
    settings as (
        select cutoff_pct, unnest([25, 50, 100]) as gain_pct
        from (select unnest([20, 30, 40, 50]) as cutoff_pct)
    )
    select cutoff_pct, gain_pct, (select count(*) from priced) as n_rows,
        count(ticker) as n_candidates, count(*) filter (gain >= gain_pct / 100) as n_positive,
        n_positive / (select nullif(count(*), 0) from priced) as positive_share
    from settings left join measured on {is_candidate("cutoff_pct / 100")}
    group by cutoff_pct, gain_pct
"""

CLASS_DISTRIBUTION = f"""
    select target, count(*) as n_rows, count(*) / sum(count(*)) over () as share
    from ({PANEL}) group by target
"""
