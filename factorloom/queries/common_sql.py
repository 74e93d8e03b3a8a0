"""Shared fragments of the DuckDB reference SQL. Each table is expected as a view of the same name.

The SQL deliberately uses plain windows, range joins and ASOF joins, so that it stays independent
of the techniques used by the distributed operators under test.
"""

from factorloom.columns import FEATURES, RATIO_NAMES, RATIOS


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of `expr` with null."""
    return f"(case when isfinite({expr}) then {expr} end)"


def pct_change(current: str, base: str) -> str:
    """Return SQL for current / base - 1, which is null if undefined or non-finite."""
    return finite_or_null(f"({current} / nullif({base}, 0) - 1)")


def expand_template(template: str, names: tuple[str, ...]) -> str:
    """Build a select list by repeating the template for each name, substituted for every @."""
    return ", ".join(template.replace("@", name) for name in names)


def trailing_window(n_rows: int, by: str = "ticker", on: str = "trade_date") -> str:
    """Return an OVER clause for the last `n_rows` rows, including the current row."""
    return f"over (partition by {by} order by {on} rows {n_rows - 1} preceding)"


def valid_deliveries(table: str) -> str:
    """Return SQL for the raw bars with a parseable date, with non-finite closes set to null."""
    return f"""
        select * replace ({finite_or_null("close_price")} as close_price),
            try_cast(left(bar_time, 10) as date) as trade_date
        from {table}
        where strftime(trade_date, '%Y-%m-%d') = left(bar_time, 10) and year(trade_date) > 0
    """


def current_bars(table: str) -> str:
    """Return SQL that deduplicates a bar feed to the latest record per ticker and trade date."""
    return f"""
        select * from ({valid_deliveries(table)})
        qualify row_number() over (partition by ticker, trade_date order by ingest_seq desc) = 1
    """


def with_composite_ranks(
    relation: str, by: str = "null", value_inputs: tuple[str, ...] = ("pe", "pb", "ps")
) -> str:
    """Return SQL that adds value_rank and quality_rank to the relation."""

    def percentile_rank(column: str, direction: str) -> str:
        return f"""case when {column} is not null then
            (rank() over (partition by {by} order by {column} {direction} nulls last)
                + (count(*) over (partition by {by}, {column}) - 1) / 2)
            / count({column}) over (partition by {by}) end"""

    value_ranks = ", ".join(
        percentile_rank(f"value_{name}", "asc") for name in value_inputs
    )
    quality_ranks = ", ".join(
        percentile_rank(f"quality_{name}", "desc") for name in ("roe", "gross_margin")
    )
    return f"""
        select *, list_avg([{value_ranks}]) as value_rank, list_avg([{quality_ranks}]) as quality_rank
        from {relation}
    """


def is_candidate(cutoff: str = "0.3") -> str:
    """Return a SQL predicate that is true when both composite ranks are at most the cutoff."""
    return (
        f"coalesce(round(value_rank, 12) <= {cutoff}"
        f" and round(quality_rank, 12) <= {cutoff}, false)"
    )


TICKER_WINDOW = "over (partition by ticker order by trade_date)"
FORWARD_WINDOW_504 = """
    over (partition by ticker order by trade_date rows between 1 following and 504 following)
"""
FORWARD_MAX_CLOSE = f"case when count(close_price) {FORWARD_WINDOW_504} >= 120 then max(close_price) {FORWARD_WINDOW_504} end"
IS_VALID_PRICE = "isfinite(close_price) and close_price > 0"

FEATURE_LIST = ", ".join(FEATURES)
RATIO_LIST = ", ".join(RATIOS)
RAW_RATIOS = ", ".join(
    f"ratios.{path.replace('_', '.')} as {name}" for path, name in RATIO_NAMES.items()
)

IS_TRADABLE = (
    "ticker <> 'VNINDEX' and ticker not like '%FU%' and ticker not like '%EIB%'"
)
IS_LISTED = f"ticker in (select ticker from listings where {IS_TRADABLE})"

BARS = current_bars("daily_bars")
STUDY_BARS = f"""
    select * from ({BARS}) where {IS_LISTED} and trade_date between '2018-01-01' and '2025-08-28'
"""
BENCHMARK_BARS = (
    f"select * from ({current_bars('index_bars')}) where ticker = 'VNINDEX'"
)

DEDUPLICATED_REPORTS = f"""
    select ticker, fiscal_year, fiscal_quarter, ingest_seq, fetched_at,
        make_date(fiscal_year, 3 * fiscal_quarter - 2, 1) as report_date,
        count(*) over (partition by ticker, fiscal_year, fiscal_quarter) as n_deliveries,
        {expand_template(finite_or_null("@") + " as @", RATIOS)}
    from (select *, {RAW_RATIOS} from ratio_reports)
    where fiscal_year between 2017 and 2025 and fiscal_quarter between 1 and 4
    qualify ingest_seq = min(ingest_seq) over (partition by ticker, fiscal_year, fiscal_quarter)
"""

PANEL = f"""
    select distinct trade_date, ticker, {finite_or_null("close_price")} as close_price, volume, target,
        {expand_template(finite_or_null("@") + " as @", FEATURES)}
    from factor_history
"""

SCORES = "select distinct * from model_scores where isfinite(prediction_proba)"
SIGNALS = f"""
    select run_id, trade_date, ticker, prediction_proba
    from ({SCORES}) left join model_runs using (run_id)
    where prediction_proba > coalesce({finite_or_null("buy_threshold")}, 0.5399)
"""

FRIDAYS = "select distinct trade_date from factor_history where isodow(trade_date) = 5"
FRIDAY_PRICES = f"""
    select distinct ticker, trade_date, close_price as price
    from factor_history where isodow(trade_date) = 5 and {IS_VALID_PRICE}
"""

EXIT_REASON = """
    case when price / entry_price - 1 >= 0.2 and price < 0.85 * peak then 'Trailing Stop'
        when trade_date - entry_date >= 730 then 'Max Hold Period' end
"""

SHARPE = """
    case when count(period_return) = 0 then 0
        when stddev_samp(period_return) >= 1e-12
        then sqrt(52) * avg(period_return) / stddev_samp(period_return) end
"""

TRADE_METRICS = """
    count(pnl) as n_trades,
    coalesce(avg((pnl > 0)::int), 0) as win_rate,
    if(count(pnl) = 0, 0, avg(pnl) filter (pnl > 0)) as avg_win,
    if(count(pnl) = 0, 0, avg(pnl) filter (pnl <= 0)) as avg_loss,
    coalesce(
        coalesce(sum(pnl) filter (pnl > 0), 0) / nullif(-sum(pnl) filter (pnl <= 0), 0),
        'inf'::double
    ) as profit_factor
"""
