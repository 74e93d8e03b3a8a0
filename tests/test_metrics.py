"""Tests for exact and approximate classification metrics."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.operators import approx_metrics, metrics
from factorloom.queries import metrics as queries
from factorloom.queries import metrics_sql
from factorloom.queries.common_sql import SCORES
from tests.support import (
    assert_same_rows,
    make_df,
    pairwise_auc,
    run_duckdb_sql,
    collect_sorted_tuples,
)

RUN_KEYS = ["run_id"]
WORKED_EXAMPLE = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def scores(spark, *runs):
    rows = [(run_id, *pair) for run_id, run in enumerate(runs) for pair in run]
    return make_df(spark, "run_id bigint, target int, prediction_proba double", rows)


def test_metrics_match_worked_example(spark):
    scores_df = scores(spark, WORKED_EXAMPLE)
    assert collect_sorted_tuples(metrics.compute_roc_auc(scores_df, RUN_KEYS)) == [
        (0, 2, 2, 0.75)
    ]
    assert collect_sorted_tuples(
        metrics.compute_classification_metrics(scores_df, RUN_KEYS)
    ) == [(0, 1, 0, 1, 2, 1.0, 0.5, 2 / 3)]
    assert metrics.find_best_threshold(scores_df, RUN_KEYS).first().threshold == 0.35
    assert collect_sorted_tuples(
        metrics.compute_precision_recall_curve(scores_df, RUN_KEYS).drop("run_id")
    ) == [
        (0.1, False, 0.5, 1.0),
        (0.35, False, 2 / 3, 1.0),
        (0.4, False, 0.5, 0.5),
        (0.8, False, 1.0, 0.5),
        (1.0, True, 1.0, 0.0),
    ]


def test_single_class_run_has_threshold_but_no_auc(spark):
    scores_df = scores(spark, [(0, 0.7), (0, 0.2)])
    assert metrics.compute_roc_auc(scores_df, RUN_KEYS).isEmpty()
    assert metrics.compute_classification_metrics(scores_df, RUN_KEYS).isEmpty()
    assert collect_sorted_tuples(metrics.find_best_threshold(scores_df, RUN_KEYS)) == [
        (0, 0.2, 0.0, 1.0, 0.0)
    ]


@given(
    run=st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 12).map(float)), min_size=25
    )
)
def test_auc_matches_pairwise_reference(spark, as_if_large, run):
    run = [*run, *WORKED_EXAMPLE]
    assert metrics.compute_roc_auc(
        scores(spark, run), RUN_KEYS
    ).first().auc == pytest.approx(pairwise_auc(run))


def make_edge_case_runs():
    """Return runs with dispersed, single-bin, constant and out-of-range scores, plus a two-row run."""
    rng = random.Random(3)
    dispersed = [(n % 2, 0.7 * rng.random() + 0.3 * (n % 2)) for n in range(600)]
    single_bin = [(target, 0.5 + score * 1e-9) for target, score in dispersed]
    constant = [(target, 0.5) for target, _ in dispersed]
    out_of_range = [(target, (score - 0.5) * 1e300) for target, score in dispersed]
    return [dispersed, single_bin, constant, out_of_range, [(0, 0.50001), (1, 0.50002)]]


def f1_at_threshold(run, threshold):
    selected = [target for target, score in run if score >= threshold]
    return 2 * sum(selected) / (len(selected) + sum(target for target, _ in run))


def test_approx_auc_is_within_error_bound(spark):
    runs = make_edge_case_runs()
    actual = collect_sorted_tuples(
        approx_metrics.approx_roc_auc(scores(spark, *runs), RUN_KEYS), "run_id", "auc"
    )
    assert [auc for _, auc in actual] == pytest.approx(
        list(map(pairwise_auc, runs)), abs=0.005
    )


def test_approx_threshold_f1_is_within_error_bound(spark):
    runs = make_edge_case_runs()
    actual = collect_sorted_tuples(
        approx_metrics.approx_best_threshold(scores(spark, *runs, [(0, 0.3)]), RUN_KEYS)
    )
    for run, (_, n_scores, threshold, f1) in zip(runs, actual, strict=True):
        assert n_scores == len(run)
        assert f1 == pytest.approx(f1_at_threshold(run, threshold))
        assert f1 >= max(f1_at_threshold(run, score) for _, score in run) - 0.01


def test_approx_metrics_are_within_error_bounds_on_sample_tables(spark, medium_dir):
    exact = sorted(run_duckdb_sql(metrics_sql.roc_auc("run_id"), medium_dir)[1])
    approximate = collect_sorted_tuples(queries.approx_run_auc(spark, medium_dir))
    assert_same_rows([row[:3] for row in approximate], [row[:3] for row in exact])
    assert [row[3] for row in approximate] == pytest.approx(
        [row[3] for row in exact], abs=0.005
    )

    f1_by_run = defaultdict(dict)
    for run_id, threshold, p, r in run_duckdb_sql(
        metrics_sql.pr_curve(SCORES, "run_id"), medium_dir
    )[1]:
        if p > 0:
            f1_by_run[run_id][threshold] = 2 * p * r / (p + r)
    best_thresholds = queries.approx_best_threshold(spark, medium_dir).collect()
    assert {row.run_id for row in best_thresholds} == set(f1_by_run)
    for row in best_thresholds:
        assert row.f1 == pytest.approx(f1_by_run[row.run_id][row.threshold])
        assert row.f1 >= max(f1_by_run[row.run_id].values()) - 0.01
