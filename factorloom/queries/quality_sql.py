"""DuckDB reference SQL for the data-quality queries."""

from factorloom.columns import FEATURES, RATIOS
from factorloom.queries.common_sql import BARS, RAW_RATIOS, finite_or_null


def cells(
    table: str, columns: tuple[str, ...], id_columns: str = "null as unused"
) -> str:
    """Build SQL that unpivots columns into (feature, value) rows, replacing NaN with null."""
    return " union all ".join(
        f"""select {id_columns}, '{name}' as feature,
            if(isnan({name}::double), null, {name}::double) as value from {table}"""
        for name in columns
    )


def _percentile(percent: int) -> str:
    """Build SQL for a linearly interpolated percentile of the `sorted` list column."""
    scaled_index = f"({percent} * (len(sorted) - 1))"
    low = f"sorted[1 + {scaled_index} // 100]"
    high = f"sorted[1 + ({scaled_index} + 99) // 100]"
    return f"""case when isinf({low}) then {low} when isinf({high}) then {high}
        else {low} + ({high} - {low}) * ({scaled_index} % 100 / 100) end"""


def _ratio_sql(count_column: str) -> str:
    """Build SQL for count_column / n_rows, rounded half-even to three decimals in exact arithmetic."""
    quotient = f"(1000 * {count_column} // n_rows)"
    twice_remainder = f"(2 * (1000 * {count_column} % n_rows))"
    return f"({quotient} + ({twice_remainder} > n_rows or {twice_remainder} = n_rows and {quotient} % 2 = 1)::int) / 1000"


_COUNT_AGGREGATES = """
    count(*) as n_rows, count(*) - count(value) as n_missing,
    count(*) filter (isinf(value)) as n_infinite
"""
_MIN_MAX_AGGREGATES = "min(value) as min, max(value) as max"
_SORTED_VALUES = "list(value order by value) filter (value is not null) as sorted"
_MISSING_AND_INF_RATIOS = (
    f"{_ratio_sql('n_missing')} as nan_ratio, {_ratio_sql('n_infinite')} as inf_ratio"
)
_STATISTICS = f"""
    min, {_percentile(1)} as p1, {_percentile(5)} as p5, {_percentile(50)} as median,
    {_percentile(95)} as p95, {_percentile(99)} as p99, max
"""
_WARNINGS = """
    concat_ws('; ',
        if(n_missing / n_rows > 0.5, 'MANY_MISSING', null),
        if(n_infinite > 0, 'HAS_INF', null),
        if(greatest(max, -min) > 1000, 'EXTREME', null),
        if(regexp_matches(feature, 'roe|roa|return') and greatest(max, -min) > 5,
            'RETURN_RANGE', null),
        if(feature like '%pe%' and greatest(max, -min) > 100, 'PE_RANGE', null),
        if(contains(feature, 'current_ratio') and (min < 0 or max > 100),
            'CURRENT_RATIO_RANGE', null)
    )
"""

QUALITY_REPORT = f"""
    select feature, {_MISSING_AND_INF_RATIOS}, {_STATISTICS}, coalesce(nullif({_WARNINGS}, ''), 'OK') as warnings
    from (
        select feature, {_COUNT_AGGREGATES}, {_MIN_MAX_AGGREGATES}, {_SORTED_VALUES}
        from ({cells("factor_history", ("volume", "target", *FEATURES))}) group by feature
    )
"""

TICKER_QUALITY_WARNINGS = f"""
    select *, {_WARNINGS} as warnings
    from (
        select ticker, feature, {_COUNT_AGGREGATES}, {_MIN_MAX_AGGREGATES}
        from ({cells("factor_history", FEATURES, "ticker")}) group by ticker, feature
    )
    where warnings <> ''
"""

MISSING_PROFILE = f"""
    with flat as (select fiscal_year, {RAW_RATIOS} from ratio_reports)
    select fiscal_year, feature as ratio_name, {_COUNT_AGGREGATES}, {_MISSING_AND_INF_RATIOS}
    from ({cells("flat", RATIOS, "fiscal_year")}) group by fiscal_year, feature
"""

_BAR_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")

QUANTILE_PROFILE = f"""
    with bars as (select *, year(trade_date)::int as trade_year from ({BARS})),
    finite_cells as (
        select * replace ({finite_or_null("value")} as value)
        from ({cells("bars", _BAR_COLUMNS, "trade_year")})
    )
    select trade_year, feature, n_values, {_STATISTICS}
    from (
        select trade_year, feature, count(value) as n_values, {_MIN_MAX_AGGREGATES}, {_SORTED_VALUES}
        from finite_cells group by trade_year, feature
    )
"""
