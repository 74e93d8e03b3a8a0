"""DuckDB reference SQL for the feature importance queries."""

from factorloom.columns import FEATURES, RANKS
from factorloom.queries.common_sql import expand_template, finite_or_null

_HISTORY = f"""
    select distinct run_id, fold_end_date, feature,
        {expand_template(finite_or_null("@") + " as @", ("importance_mean", "importance_std"))}
    from fold_importance
"""

IMPORTANCE_REPORT = f"""
    select run_id, feature, count(importance_mean) as n_folds,
        avg(importance_mean) as mean_importance, stddev_samp(importance_mean) as std_importance,
        row_number() over (
            partition by run_id order by round(avg(importance_mean), 10) desc nulls last, feature
        )::int as importance_rank
    from ({_HISTORY}) group by run_id, feature
"""

IMPORTANCE_HISTORY = f"""
    select run_id, fold_end_date, feature, importance_mean,
        importance_mean - importance_std as band_low, importance_mean + importance_std as band_high,
        row_number() over (
            partition by run_id, fold_end_date order by importance_mean desc nulls last, feature
        )::int as fold_rank
    from ({_HISTORY})
"""

IMPORTANCE_MATRIX = f"""
    pivot ({_HISTORY}) on feature in ({expand_template("'@'", (*FEATURES, *RANKS))})
    using first(importance_mean) group by run_id, fold_end_date
"""

TOP_FEATURES_HISTORY = f"""
    select run_id, feature, fold_end_date, importance_rank as feature_rank, importance_mean
    from ({_HISTORY}) join ({IMPORTANCE_REPORT}) using (run_id, feature)
    where importance_rank <= 7 and n_folds > 0
"""

FEATURE_CATALOG = f"""
    select feature, count(distinct run_id) as n_runs, count(*) as n_folds,
        avg(importance_mean) as mean_importance, stddev_samp(importance_mean) as std_importance,
        count(*) over () as n_features
    from ({_HISTORY}) group by feature
"""
