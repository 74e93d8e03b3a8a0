"""DuckDB reference SQL for the training example and walk-forward fold queries."""

from factorloom.columns import FEATURES
from factorloom.queries.common_sql import PANEL, expand_template

SHIFT_LABELS = f"""
    with panel as ({PANEL})
    select a.ticker, a.trade_date, b.trade_date as label_date, b.target, {expand_template("a.@", FEATURES)}
    from panel a join panel b on a.ticker = b.ticker and b.trade_date - a.trade_date = 21
"""

FOLDS = f"""
    examples as (
        select *, row_number() over (order by trade_date, ticker) - 1 as row_idx
        from ({SHIFT_LABELS})
    ),
    folds as (
        select fold, n - (6 - fold) * (n // 6) as first_row, n - (5 - fold) * (n // 6) as end_row
        from (select count(*) as n, unnest([1, 2, 3, 4, 5]) as fold from examples) where n >= 6
    ),
    train as (select * from examples join folds on row_idx < first_row),
    test as (select * from examples join folds on row_idx >= first_row and row_idx < end_row)
"""

WALK_FORWARD_FOLDS = f"""
    with {FOLDS}
    select e.ticker, e.trade_date, row_idx, fold as test_fold
    from examples e left join test using (row_idx)
"""

FOLD_SUMMARY = f"""
    with {FOLDS}
    select fold, n_train, n_test, train_start, train_end, test_start, fold_end_date,
        n_test_positive, n_test_classes
    from (
        select fold, count(*) as n_train, min(trade_date) as train_start,
            max(trade_date) as train_end
        from train group by fold
    ) join (
        select fold, count(*) as n_test, min(trade_date) as test_start,
            max(trade_date) as fold_end_date, count(*) filter (target = 1) as n_test_positive,
            count(distinct target)::int as n_test_classes
        from test group by fold
    ) using (fold)
"""

BALANCED_WEIGHTS = f"""
    with {FOLDS}
    select fold, target, count(*) as n_rows,
        first_row / (count(*) over (partition by fold) * count(*)) as weight
    from train group by fold, target, first_row
"""

STANDARDIZE_FOLDS = f"""
    with {FOLDS},
    scalers as (
        select fold, {expand_template("avg(@) as mean_@", FEATURES)},
            {expand_template("if(count(distinct @) = 1, 1, stddev_pop(@)) as scale_@", FEATURES)}
        from train group by fold
    )
    select ticker, trade_date, fold, {expand_template("(@ - mean_@) / scale_@ as @", FEATURES)}
    from test join scalers using (fold)
"""
