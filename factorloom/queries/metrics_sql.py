"""DuckDB reference SQL for the model evaluation queries."""

from factorloom.queries.common_sql import SCORES


def roc_auc(group_keys: str) -> str:
    """Build SQL for the exact AUC per group, using the rank sum of positives (Mann-Whitney U)."""
    return f"""
        select {group_keys}, count(*) filter (target = 1) as n_positive,
            count(*) filter (target = 0) as n_negative,
            (sum(place * target) - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
                as auc
        from (
            select *, rank() over (partition by {group_keys} order by prediction_proba)
                + (count(*) over (partition by {group_keys}, prediction_proba) - 1) / 2 as place
            from ({SCORES})
        )
        group by {group_keys} having n_positive > 0 and n_negative > 0
    """


def pr_curve(scores_sql: str, group_keys: str) -> str:
    """Build SQL for precision and recall at every distinct score in each group."""
    return f"""
        select distinct {group_keys}, prediction_proba as threshold,
            sum(target) over selected / count(*) over selected as precision,
            coalesce(sum(target) over selected / nullif(sum(target) over (partition by {group_keys}), 0), 1)
                as recall
        from ({scores_sql}) window selected as (partition by {group_keys} order by prediction_proba desc)
    """


def _best_f1_point(scores_sql: str, group_keys: str) -> str:
    return f"""
        select *, 2 * (precision * recall) / (precision + recall + 1e-8) as f1
        from ({pr_curve(scores_sql, group_keys)})
        qualify row_number() over (partition by {group_keys} order by f1 desc, threshold) = 1
    """


FOLD_AUC = roc_auc("run_id, fold")

FOLD_CLASSIFICATION_METRICS = f"""
    select run_id, fold,
        count(*) filter (prediction_proba > 0.5 and target = 1) as tp,
        count(*) filter (prediction_proba > 0.5 and target = 0) as fp,
        count(*) filter (prediction_proba <= 0.5 and target = 1) as fn,
        count(*) filter (prediction_proba <= 0.5 and target = 0) as tn,
        tp / greatest(tp + fp, 1) as precision, tp / (tp + fn) as recall,
        2 * tp / (2 * tp + fp + fn) as f1
    from ({SCORES}) group by run_id, fold having count(distinct target) = 2
"""

RUN_LEADERBOARD = f"""
    select run_id, run_name, count(*) as n_folds, avg(auc) as mean_auc, min(auc) as worst_auc,
        row_number() over (order by round(avg(auc), 10) desc, run_id) as run_rank
    from ({FOLD_AUC}) left join model_runs using (run_id) group by run_id, run_name
"""

PRECISION_RECALL_CURVE = f"""
    select run_id, threshold, false as is_end, precision, recall from ({pr_curve(SCORES, "run_id")})
    union all
    select distinct run_id, 1, true, 1, 0 from ({SCORES})
"""

BEST_THRESHOLD = _best_f1_point(SCORES, "run_id")

_PRIOR_FOLD_SCORES = f"""
    select s.* replace (f.fold as fold)
    from ({SCORES}) s join (select distinct run_id, fold from ({SCORES})) f
        on s.run_id = f.run_id and s.fold < f.fold
    qualify max(target) over (partition by s.run_id, f.fold) = 1
"""

WALK_FORWARD_THRESHOLD = f"""
    select run_id, fold, threshold, count(*) filter (prediction_proba > threshold) as n_signals,
        count(*) filter (prediction_proba > threshold and target = 1) / greatest(n_signals, 1)
            as precision,
        count(*) filter (prediction_proba > threshold and target = 1) / greatest(sum(target), 1)
            as recall
    from ({SCORES}) join ({_best_f1_point(_PRIOR_FOLD_SCORES, "run_id, fold")}) using (run_id, fold)
    group by run_id, fold, threshold
"""

# Isotonic regression via the max-min formula: the fit at a score is the maximum, over all start
# points at or below it, of the minimum mean label of any interval beginning at that start point.
CALIBRATED_SCORES = f"""
    with scores as ({SCORES}),
    history as (
        select run_id, f.fold, prediction_proba as score, count(*) as n, sum(target) as hits,
            sum(count(*)) over rising as n_up_to, sum(sum(target)) over rising as hits_up_to
        from (select distinct run_id, fold from scores) f join scores s using (run_id)
        where s.fold < f.fold group by run_id, f.fold, prediction_proba
        window rising as (partition by run_id, f.fold order by prediction_proba)
    ),
    fits as (
        select run_id, fold, a.score, max(min(
            (b.hits_up_to - a.hits_up_to + a.hits)::double / (b.n_up_to - a.n_up_to + a.n)
        )) over (partition by run_id, fold order by a.score) as fit
        from history a join history b using (run_id, fold)
        where b.score >= a.score group by run_id, fold, a.score
    )
    select s.*, coalesce(fit, lowest) as calibrated_proba
    from scores s asof left join fits f
        on s.run_id = f.run_id and s.fold = f.fold and prediction_proba >= score
    left join (select run_id, fold, min(fit) as lowest from fits group by all) l
        on s.run_id = l.run_id and s.fold = l.fold
"""
