"""DuckDB reference SQL for the diagnostic queries."""

from itertools import combinations

from factorloom.columns import FEATURES
from factorloom.queries.common_sql import (
    BARS,
    TICKER_WINDOW,
    FEATURE_LIST,
    IS_VALID_PRICE,
    DEDUPLICATED_REPORTS,
    PANEL,
    SCORES,
    STUDY_BARS,
    current_bars,
    valid_deliveries,
    expand_template,
    finite_or_null,
)
from factorloom.queries.diagnostics import AUDITED_RATIO_NAMES
from factorloom.queries.factors_sql import FACTOR_FEATURES, IS_LIQUID
from factorloom.queries.feeds_sql import RESPONSE_LEAVES, SELECT_UNIVERSE
from factorloom.queries.folds_sql import FOLDS
from factorloom.queries.quality_sql import cells

RATIO_MAP_AUDIT = f"""
    with {RESPONSE_LEAVES},
    names(ratio_path, standard_name) as (values {", ".join(map(str, AUDITED_RATIO_NAMES.items()))}),
    found as (
        select replace(array_to_string(keys, '_'), '.', '_') as ratio_path, ticker,
            response_id || ':' || record_index as record,
            json_type(node) in ('DOUBLE', 'BIGINT', 'UBIGINT') as is_number
        from leaves
    ),
    covered as (
        select standard_name, count(distinct record) filter (is_number) as n_covered
        from names left join found using (ratio_path) group by standard_name
    )
    select ratio_path, standard_name, count(distinct record) as n_records,
        count(distinct record) filter (is_number) as n_numeric,
        count(distinct ticker) filter (is_number) as n_tickers,
        max(n_covered) / nullif((select count(*) from records), 0) as name_coverage
    from found full join names using (ratio_path) left join covered using (standard_name)
    group by ratio_path, standard_name
"""

BAR_FEED_AUDIT = f"""
    with bars as ({BARS}),
    originals as (
        select * from ({valid_deliveries("daily_bars")})
        qualify ingest_seq = min(ingest_seq) over (partition by ticker, trade_date)
    ),
    market as (select trade_date from bars union select trade_date from ({current_bars("index_bars")})),
    gaps as (
        select ticker, count(*) as n_days
        from (select *, lag(trade_date) {TICKER_WINDOW} as previous from bars) b
        join market m on m.trade_date > b.previous and m.trade_date < b.trade_date
        group by ticker, b.trade_date
    )
    select ticker, n_deliveries, n_deliveries - coalesce(n_readable, 0) as n_unreadable,
        {expand_template("coalesce(@, 0)::bigint as @", ("n_bars", "n_corrected", "n_invalid"))},
        {expand_template("coalesce(@, 0)::bigint as @", ("n_gaps", "n_absent_days", "longest_gap"))}
    from (select ticker, count(*) as n_deliveries from daily_bars group by ticker)
    left join (
        select ticker, count(*) as n_readable from ({valid_deliveries("daily_bars")}) group by ticker
    ) using (ticker)
    left join (
        select ticker, count(*) as n_bars,
            count_if(b.close_price is distinct from o.close_price
                or b.volume is distinct from o.volume) as n_corrected,
            count_if(b.close_price is null or b.close_price <= 0) as n_invalid
        from bars b join originals o using (ticker, trade_date) group by ticker
    ) using (ticker)
    left join (
        select ticker, count(*) as n_gaps, sum(n_days) as n_absent_days, max(n_days) as longest_gap
        from gaps group by ticker
    ) using (ticker)
"""

SCREENING_FUNNEL = f"""
    with early as (
        select ticker, count(*) as n_bars, count(*) filter (trade_date >= since) as n_reported
        from ({STUDY_BARS}) left join (
            select ticker, min(report_date) as since from ({DEDUPLICATED_REPORTS}) group by ticker
        ) using (ticker)
        group by ticker
    ),
    late as (
        select ticker, count(*) as n_core, count(*) filter (n_features = 12) as n_complete,
            count(*) filter (n_features = 12 and {IS_LIQUID}) as n_liquid,
            list_sort(list_distinct([{expand_template("if(count(@) = 0, '@', null)", FEATURES)}])) as absent
        from (select *, list_count([{FEATURE_LIST}]) as n_features from ({FACTOR_FEATURES}))
        group by ticker
    )
    select ticker,
        {expand_template("coalesce(n_@, 0) as n_@", ("bars", "reported", "core", "complete", "liquid"))},
        case when early.n_bars is null then 'bars' when early.n_reported = 0 then 'reported'
            when late.n_core is null then 'core' when late.n_complete = 0 then 'complete'
            when late.n_liquid = 0 then 'liquid' end as lost_at,
        coalesce(absent, []) as absent_features
    from ({SELECT_UNIVERSE}) left join early using (ticker) left join late using (ticker)
"""

FACTOR_RETURN_REPORT = f"""
    with horizons as (select unnest([21, 120, 504]) as horizon_rows),
    returns as (
        select *, lead(price, horizon_rows) over (
            partition by ticker, horizon_rows order by trade_date
        ) / price - 1 as gain
        from (select *, if({IS_VALID_PRICE}, close_price, null) as price from ({PANEL})), horizons
    ),
    ranked as (
        select *, count(*) over day as n,
            (rank() over (day order by value) + count(*) over (day order by value)) / 2 as x,
            (rank() over (day order by gain) + count(*) over (day order by gain)) / 2 as y
        from ({cells("returns", FEATURES, "trade_date, horizon_rows, gain")})
        where value is not null and gain is not null
        window day as (partition by feature, horizon_rows, trade_date)
    ),
    days as (
        select feature, horizon_rows, corr(x, y) as ic,
            avg(gain) filter (x / n > 0.7) - avg(gain) filter (x / n <= 0.3) as spread
        from ranked group by feature, horizon_rows, trade_date
        having min(value) < max(value) and min(gain) < max(gain)
    )
    select feature, horizon_rows, count(ic) as n_dates, avg(ic) as mean_ic,
        stddev_samp(ic) as std_ic, avg(spread) as mean_spread
    from (select unnest({list(FEATURES)}) as feature, horizon_rows from horizons)
    left join days using (feature, horizon_rows)
    group by feature, horizon_rows
"""

SIGNAL_HIT_REPORT = f"""
    with numbered as (
        select ticker, trade_date, if({IS_VALID_PRICE}, close_price, null) as price,
            row_number() {TICKER_WINDOW} as n
        from ({PANEL})
    ),
    waits as (
        select a.ticker, a.trade_date,
            min(b.trade_date - a.trade_date) filter (b.price / a.price - 1 >= 0.5) as wait
        from numbered a join numbered b on a.ticker = b.ticker and b.n - a.n between 1 and 504
        where a.price is not null group by all having count(b.price) >= 120
    )
    select run_id, count(*) as n_scores, count(*) filter (is_signal) as n_signals,
        count(wait) filter (is_signal) as n_hits, n_hits / nullif(n_signals, 0) as hit_rate,
        count(wait) / n_scores as base_rate, hit_rate / nullif(base_rate, 0) as lift,
        median(wait::double) filter (is_signal) as median_wait_days
    from (
        select *, prediction_proba > coalesce({finite_or_null("buy_threshold")}, 0.5399) as is_signal
        from ({SCORES}) join waits using (ticker, trade_date) left join model_runs using (run_id)
    )
    group by run_id
"""

EMBARGOED_FOLDS = f"""
    with {FOLDS},
    ends as (
        select ticker, trade_date as label_date, max(trade_date) over (
            partition by ticker order by trade_date rows between current row and 504 following
        ) as horizon_end
        from ({PANEL})
    )
    select fold, ticker, trade_date, label_date, horizon_end,
        case when row_idx >= first_row then 'test'
            when horizon_end < test_start then 'train' else 'embargoed' end as role
    from (from train union all from test) join ends using (ticker, label_date)
    join (select fold, min(trade_date) as test_start from test group by fold) using (fold)
"""

FOLD_FEATURE_DRIFT = f"""
    with {FOLDS},
    sides as (select *, row_idx >= first_row as is_test from (from train union all from test)),
    observed as (
        select *, if(is_test, null, value) as trained, if(is_test, value, null) as tested
        from ({cells("sides", FEATURES, "fold, is_test")})
    ),
    compared as (
        select *,
            count(trained) over (whole order by value) / nullif(count(trained) over whole, 0)
                - count(tested) over (whole order by value) / nullif(count(tested) over whole, 0)
                as distance,
            tested < min(trained) over whole or tested > max(trained) over whole as is_outside
        from observed window whole as (partition by fold, feature)
    )
    select fold, feature, avg((value is null)::int) filter (not is_test) as train_missing_share,
        avg((value is null)::int) filter (is_test) as test_missing_share,
        max(abs(distance)) as ks_distance, avg(is_outside::int) as outside_share
    from compared group by fold, feature
"""

FEATURE_CORRELATIONS = f"""
    with pairs(feature_a, feature_b) as (
        values {", ".join(map(str, combinations(sorted(FEATURES), 2)))}
    ),
    ranked as (
        select *, (rank() over (partition by feature order by value)
            + (count(*) over (partition by feature, value) - 1) / 2)
            / count(*) over (partition by feature) as percentile
        from (unpivot ({PANEL}) on {FEATURE_LIST} into name feature value value)
    ),
    measured as (
        select a.feature as feature_a, b.feature as feature_b, count(*) as n_rows,
            least(count(distinct a.value), count(distinct b.value)) > 1 as both_vary,
            if(both_vary, corr(a.value, b.value), null) as correlation,
            if(both_vary, corr(a.percentile, b.percentile), null) as rank_correlation
        from ranked a join ranked b using (ticker, trade_date)
        where a.feature < b.feature group by a.feature, b.feature
    )
    select feature_a, feature_b, coalesce(n_rows, 0) as n_rows, correlation, rank_correlation
    from pairs left join measured using (feature_a, feature_b)
"""
