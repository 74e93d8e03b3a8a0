"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from factorloom.queries.books_sql import FIRST_EXIT_TRIGGERS
from factorloom.queries.common_sql import (
    BARS,
    DEDUPLICATED_REPORTS,
    RATIO_LIST,
    SIGNALS,
    valid_deliveries,
    finite_or_null,
)
from factorloom.queries.factors_sql import IS_LIQUID, with_price_factors, with_turnover

STREAM_BARS_WITH_RATIOS = f"""
    select b.ingest_seq, b.ticker, trade_date, close_price, report_date, pe, pb, roe, eps
    from ({valid_deliveries("daily_bars")}) b asof left join ({DEDUPLICATED_REPORTS}) r
        on b.ticker = r.ticker and trade_date >= report_date
"""

STREAM_FIRST_REPORTS = f"""
    select ticker, fiscal_year, fiscal_quarter, ingest_seq, n_deliveries, {RATIO_LIST}
    from ({DEDUPLICATED_REPORTS})
"""

STREAM_LATEST_FACTORS = f"""
    select ticker, trade_date, close_price, avg_turnover, tech_mom_120d, tech_vol_60d,
        coalesce({IS_LIQUID}, false) as is_liquid
    from ({with_price_factors(with_turnover(BARS))})
    qualify trade_date = max(trade_date) over (partition by ticker)
"""

STREAM_FIRST_SIGNALS = f"""
    select run_id, ticker, trade_date as signal_date, prediction_proba
    from ({SIGNALS}) where isodow(trade_date) = 5
    qualify trade_date = min(trade_date) over (partition by run_id, ticker)
"""

STREAM_SCORE_MONITOR = f"""
    select run_id, date_trunc('month', trade_date)::date as month_start, count(*) as n_rows,
        count(*) - count(score) as n_missing, count(*) filter (score > 0.5) as n_predicted,
        count(score) filter (target = 1) as n_positive,
        count(*) filter (score > 0.5 and target = 1) as n_hits,
        n_hits / greatest(n_predicted, 1) as precision, n_hits / greatest(n_positive, 1) as recall
    from (select distinct *, {finite_or_null("prediction_proba")} as score from model_scores)
    group by run_id, month_start
"""

STREAM_EXIT_ALERTS = f"""
    select position_id, trade_date as alert_date, price, peak, reason
    from ({FIRST_EXIT_TRIGGERS}) where exit_date is null
"""
