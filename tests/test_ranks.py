"""Tests for exact and approximate composite ranks."""

import pytest
from factorloom.queries import labels, labels_sql
from factorloom.sources.tables import load_factors
from tests.support import make_df, run_duckdb_sql, collect_sorted_tuples

SCHEMA = "n int, value_pe double, quality_roe double"


def make_panel_df(spark, values):
    return make_df(spark, SCHEMA, [(n, value, value) for n, value in enumerate(values)])


def assert_ranks_are_close(approximate, exact):
    assert len(approximate) == len(exact)
    for actual, expected in zip(approximate, exact):
        assert actual == pytest.approx(expected, abs=0.002)


def test_approx_ranks_are_within_error_bound_on_sample_tables(spark, medium_dir):
    approximate = collect_sorted_tuples(
        labels.approx_composite_ranks(spark, medium_dir)
    )
    exact = sorted(
        run_duckdb_sql(labels_sql.COMPOSITE_RANKS, medium_dir)[1],
        key=lambda row: row[:2],
    )
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert_ranks_are_close(
        [row[2:4] for row in approximate], [row[2:4] for row in exact]
    )
    for *_, value_rank, quality_rank, is_candidate in approximate:
        assert is_candidate == (
            None not in (value_rank, quality_rank)
            and max(value_rank, quality_rank) <= 0.3
        )
