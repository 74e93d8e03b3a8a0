"""DuckDB reference SQL for the feed queries."""

from factorloom.columns import RATIO_NAMES, RATIOS
from factorloom.queries.common_sql import (
    BARS,
    IS_LISTED,
    DEDUPLICATED_REPORTS,
    RATIO_LIST,
    RAW_RATIOS,
    STUDY_BARS,
    IS_TRADABLE,
    valid_deliveries,
    expand_template,
    finite_or_null,
)
from factorloom.queries.factors_sql import PRICE_FACTORS

_PRICE_COLUMNS = expand_template(
    finite_or_null("@") + " as @",
    ("open_price", "high_price", "low_price", "close_price"),
)

RESPONSE_LEAVES = """
    recursive arrays as (
        select response_id, case when json_valid(payload) then payload::json end as items
        from ratio_responses
    ),
    elements as (
        select response_id, unnest(items -> '$[*]') as item,
            unnest(range(json_array_length(items)::bigint))::int as record_index
        from arrays where json_type(items) = 'ARRAY'
    ),
    records as (
        select response_id, record_index,
            if(json_type(item, 'ticker') = 'VARCHAR', item ->> 'ticker', null) as ticker,
            if(json_type(item, 'year') like '%BIGINT', item ->> 'year', null)::int as fiscal_year,
            if(json_type(item, 'quarter') like '%BIGINT', item ->> 'quarter', null)::int
                as fiscal_quarter,
            json_extract(item, 'ratios') as node
        from elements where json_type(item) = 'OBJECT'
    ),
    nodes as (
        select *, []::varchar[] as keys from records where json_type(node) = 'OBJECT'
        union all
        select response_id, record_index, ticker, fiscal_year, fiscal_quarter, child.value,
            list_append(keys, lower(child.key))
        from nodes, json_each(node) as child where json_type(node) = 'OBJECT'
    ),
    leaves as (
        select *, if(json_type(node) in ('DOUBLE', 'BIGINT', 'UBIGINT'), node, null)::double
            as value
        from nodes where json_type(node) is distinct from 'OBJECT'
    )
"""
_RATIO_NAME_CASES = " ".join(
    f"when '{path}' then '{name}'" for path, name in RATIO_NAMES.items()
)
_STANDARD_RATIO_COLUMNS = ", ".join(
    f"max(value) filter (keys = {path.split('_')}) as {name}"
    for path, name in RATIO_NAMES.items()
)

SELECT_UNIVERSE = f"""
    select ticker, count(*) as n_listings, list_sort(list(distinct exchange_code)) as exchanges
    from listings where {IS_TRADABLE} group by ticker
"""

LOAD_DAILY_BARS = f"""
    select ticker, trade_date, {_PRICE_COLUMNS}, volume, {finite_or_null("close_price * volume")} as turnover
    from ({STUDY_BARS})
"""

LOAD_RATIO_REPORTS = f"""
    select ticker, fiscal_year, fiscal_quarter, report_date, {RATIO_LIST}
    from ({DEDUPLICATED_REPORTS}) where {IS_LISTED}
"""

_RESTATED_RATIOS = expand_template(
    "if(@ is distinct from lag(@, 1, @) over arrivals, '@', null)", RATIOS
)
_ARRIVAL_WINDOW = (
    "arrivals as (partition by ticker, fiscal_year, fiscal_quarter order by ingest_seq)"
)

RATIO_RESTATEMENT_HISTORY = f"""
    with deliveries as (
        select * replace ({expand_template(finite_or_null("@") + " as @", RATIOS)})
        from (select *, {RAW_RATIOS} from ratio_reports)
        where fiscal_year between 2017 and 2025 and fiscal_quarter between 1 and 4
    ),
    versions as (
        select *, fetched_at::date + 1 as known_from,
            list_sort(list_distinct([{_RESTATED_RATIOS}])) as changed_ratios
        from deliveries window {_ARRIVAL_WINDOW}
        qualify row_number() over arrivals = 1 or len(changed_ratios) > 0
    )
    select ticker, fiscal_year, fiscal_quarter, (row_number() over arrivals)::int as version_no,
        ingest_seq, known_from, lead(known_from) over arrivals as known_until, changed_ratios,
        {RATIO_LIST}
    from versions window {_ARRIVAL_WINDOW}
"""

FLATTEN_RATIO_RESPONSES = f"""
    with {RESPONSE_LEAVES}
    select response_id, record_index, ticker, fiscal_year, fiscal_quarter,
        case flat {_RATIO_NAME_CASES} else flat end as ratio_name, value as ratio_value
    from (select *, replace(array_to_string(keys, '_'), '.', '_') as flat from leaves)
"""

MERGE_RATIO_RESPONSES = f"""
    with {RESPONSE_LEAVES},
    versions as (
        select ticker, fiscal_year, fiscal_quarter, 'stored' as origin, null::bigint as response_id,
            0 as record_index, {RATIO_LIST}
        from ({DEDUPLICATED_REPORTS})
        union all
        select r.ticker, r.fiscal_year, r.fiscal_quarter, 'response', response_id, record_index,
            {_STANDARD_RATIO_COLUMNS}
        from records r left join leaves using (response_id, record_index)
        where r.ticker is not null
            and r.fiscal_year between 2017 and 2025 and r.fiscal_quarter between 1 and 4
        group by all
    )
    select * exclude (record_index) from versions
    qualify 1 = row_number() over (
        partition by ticker, fiscal_year, fiscal_quarter
        order by response_id nulls first, record_index
    )
"""

UPSERT_DAILY_BARS = (
    f"select ticker, trade_date, ingest_seq, {_PRICE_COLUMNS}, volume from ({BARS})"
)

REFRESH_PRICE_FACTORS = f"""
    select * from ({PRICE_FACTORS}) join (
        select ticker, trade_date, min(fetched_at) >= '2025-07-01' as is_new
        from ({valid_deliveries("daily_bars")}) group by all
    ) using (ticker, trade_date)
"""
