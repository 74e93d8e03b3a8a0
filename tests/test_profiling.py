"""Tests for column profiling and the data quality report."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from factorloom.operators import profiling
from factorloom.queries import quality
from factorloom.sources.tables import load_factors
from tests.support import INF, NAN, make_df, collect_sorted_tuples


def profile_feature(spark, name, values):
    df = make_df(spark, f"`{name}` double", [(value,) for value in values])
    return profiling.build_quality_report(df, [name]).first()


@given(values=st.lists(st.integers(-20, 20).map(float), min_size=1, max_size=150))
def test_percentiles_interpolate_linearly(spark, as_if_large, values):
    row = profile_feature(spark, "x", [*values, None, NAN])
    expected = np.percentile(values, [0, *profiling.PERCENTILES.values(), 100])
    assert [row[name] for name in profiling.STATISTICS] == pytest.approx(
        expected.tolist()
    )


def test_quality_report_includes_infinities_in_statistics(spark):
    row = profile_feature(spark, "x", [-INF, 1.0, INF, None])
    assert (row.nan_ratio, row.inf_ratio) == (0.25, 0.5)
    assert [row[name] for name in profiling.STATISTICS] == [
        -INF,
        -INF,
        -INF,
        1.0,
        INF,
        INF,
        INF,
    ]


def test_nan_and_inf_ratios_are_rounded_half_even(spark):
    assert profile_feature(spark, "x", [None] + [INF] * 3 + [1.0] * 12)[1:3] == (
        0.062,
        0.188,
    )


@pytest.mark.parametrize(
    ("name", "values", "warnings"),
    [
        ("x", [None, 1000.0], "OK"),
        ("x", [], "OK"),
        ("x", [None, NAN, 1.0], "MANY_MISSING"),
        ("x", [-INF], "HAS_INF; EXTREME"),
        ("Quality.ROE", [-5.1], "RETURN_RANGE"),
        ("open", [1.0, 2000.0], "EXTREME; PE_RANGE"),
        ("current_ratio", [-0.1], "CURRENT_RATIO_RANGE"),
    ],
)
def test_warnings(spark, name, values, warnings):
    row = profile_feature(spark, name, values)
    assert (row.feature, row.warnings) == (name, warnings)


def test_sketches_of_uneven_disjoint_partitions_are_merged_by_weight(spark):
    df = spark.range(100_000, numPartitions=3).union(
        spark.range(100_000, 100_010, 1, 10)
    )
    df = df.selectExpr("id", "double(null) as blank")
    blank_profile, id_profile = collect_sorted_tuples(
        profiling.profile_approx_quantiles(df, ["blank", "id"])
    )
    assert blank_profile == ("blank", 0, *[None] * 7)
    assert id_profile[:3] + id_profile[-1:] == ("id", 100_010, 0, 100_009)
    assert id_profile[3:-1] == pytest.approx(
        [1000, 5000, 50_005, 95_010, 99_010], abs=51
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_dir):
    table = load_factors(spark, medium_dir).toArrow()
    rows = quality.approx_quantile_profile(spark, medium_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = table[row.feature].to_numpy()
        values = values[np.isfinite(values)]
        assert (row.n_values, row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, percent in profiling.PERCENTILES.items():
            assert np.mean(values < row[name]) <= percent / 100 + 0.001
            assert np.mean(values <= row[name]) >= percent / 100 - 0.001
