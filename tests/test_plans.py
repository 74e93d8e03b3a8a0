"""Tests for the physical plan properties that job performance depends on."""

import re

import pytest

from factorloom.operators.ordering import with_running_totals
from factorloom.queries import (
    books,
    diagnostics,
    factors,
    labels,
    metrics,
    quality,
    trading,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints, then its final plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)

    def explain(query):
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def test_bars_scan_pushes_down_date_filter_and_prunes_columns(plan_of):
    scan = re.search(r"FileScan .*daily_bars.*", plan_of(factors.factor_features))[0]
    assert (
        "GreaterThanOrEqual(bar_time,2018-01-01), LessThan(bar_time,2025-08-29)" in scan
    )
    assert "open_price" not in scan and "fetched_at" not in scan


def test_ratios_scan_prunes_unused_nested_fields(plan_of):
    read_schema = re.search(
        r"ReadSchema: .*", plan_of(factors.quarterly_growth_stability)
    )[0]
    assert "basiceps" in read_schema and "pricetobook" not in read_schema


@pytest.mark.parametrize("query", [factors.price_factors, labels.forward_max_return])
def test_partial_deduplication_precedes_first_shuffle_and_windows_share_second(
    plan_of, query
):
    plan_nodes = re.findall(r"Exchange|Sort \[|partial_max_by", plan_of(query))
    assert plan_nodes == ["Sort [", "Exchange", "Exchange", "partial_max_by"]


@pytest.mark.parametrize("n_groups", [2, 1000])
def test_running_totals_shuffle_input_once(plan_of, n_groups):
    def compute_totals(spark, _):
        df = spark.range(5000).selectExpr(f"id % {n_groups} as key", "id")
        return with_running_totals(df, ["key"], ["id"], ["id"])

    # Ignore the plan below the broadcast, which only handles the per-slice subtotals.
    main_plan, _, _ = plan_of(compute_totals).partition("BroadcastExchange")
    assert main_plan.count("Exchange") == 1


def test_top_signals_apply_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(trading.top_signals))


@pytest.mark.parametrize(
    "query",
    [
        labels.composite_ranks,
        metrics.fold_auc,
        metrics.run_leaderboard,
        quality.quantile_profile,
        trading.buy_signals,
        books.capacity_audit,
        books.exit_rule_sweep,
        diagnostics.fold_feature_drift,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_row_udf(plan_of, query):
    forbidden_pattern = (
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    )
    assert not re.findall(forbidden_pattern, plan_of(query))
