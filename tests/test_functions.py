"""Tests for column expression helpers."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, sequence, transform

from factorloom.functions import dates, numbers, series
from factorloom.functions.permutations import permute_index
from tests.support import (
    INF,
    NAN,
    collect_column,
    day,
    make_df,
    friday,
    collect_sorted_tuples,
)


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return collect_column(df.withColumn("y", expression), "y", order="n")


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, 0.0, -2.0, None, NAN, INF, -INF]
    expected = [1.5, 0.0, -2.0, None, None, None, None]
    assert evaluate_expression(spark, "double", values, numbers.finite("x")) == expected
    assert (
        evaluate_expression(spark, "double", values, numbers.finite(col("x")))
        == expected
    )


def test_valid_price_is_finite_and_positive(spark):
    actual = evaluate_expression(
        spark, "double", [5.0, 0.0, -1.0, NAN, INF], numbers.is_valid_price("x")
    )
    assert actual == [True, False, False, False, False]


def test_simple_return_is_null_on_zero_base_or_overflow(spark):
    return_col = numbers.simple_return(lit(1e300), "x")
    assert evaluate_expression(
        spark, "double", [5e299, 0.0, None, 1e-300], return_col
    ) == [1.0, None, None, None]


def test_row_mean_skips_nulls(spark):
    df = make_df(spark, "a double, b double", [(1.0, 2.0), (None, 4.0), (None, None)])
    assert collect_sorted_tuples(df.select(numbers.row_mean(["a", "b"]))) == [
        (1.5,),
        (4.0,),
        (None,),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_trade_date_requires_valid_iso_date_prefix(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["2021-03-05", "2021-03-05 00:00", "2021-03-05T15:00:00", "2021-03-05junk"]
    invalid = [None, "", "2021", "2021-3-5", "2021-02-30", " 2021-03-05", "17/03/2022"]
    actual = evaluate_expression(
        spark, "string", valid + invalid, dates.trade_date("x")
    )
    assert actual == [date(2021, 3, 5)] * len(valid) + [None] * len(invalid)


def test_quarter_start_date_returns_first_day_of_quarter(spark):
    actual = evaluate_expression(
        spark, "int", [1, 2, 4], dates.quarter_start_date(lit(2020), "x")
    )
    assert actual == [date(2020, 1, 1), date(2020, 4, 1), date(2020, 10, 1)]


@pytest.mark.parametrize("weeks", [[], [1], [0, 1, 3, 4], [-3000, 0, 2, 3, 4, 5, 9000]])
def test_calendar_finds_previous_and_next_friday_inclusive(spark, weeks):
    fridays = [friday(week) for week in weeks]
    days = [day(n) for n in range(-2, 38)]
    calendar = dates.FridayCalendar([(d - date(1970, 1, 1)).days for d in fridays])
    on_or_before = evaluate_expression(
        spark, "date", days, calendar.date_of(calendar.week_of("x"))
    )
    on_or_after = evaluate_expression(
        spark, "date", days, calendar.date_of(calendar.first_week_from("x"))
    )
    assert on_or_before == [
        max((d for d in fridays if d <= x), default=None) for x in days
    ]
    assert on_or_after == [
        min((d for d in fridays if d >= x), default=None) for x in days
    ]


def test_series_preserves_gaps_and_supports_lookup_and_clipping(spark):
    df = make_df(spark, "week int, v double", [(13, 4.0), (10, 1.0), (14, 5.0)])
    series_col = col("s")
    first_week = col("s.first_week")
    result_df = df.agg(series.collect_series("week", "v").alias("s")).select(
        series_col["slots"],
        array(
            *[
                series.value_at_week(series_col, first_week + n)
                for n in (-1, 0, 1, 4, 5)
            ]
        ),
        series.clip_series(series_col, first_week + 1, first_week + 3)["slots"],
        series.clip_series(series_col, first_week - 9, first_week)["slots"],
        series.clip_series(series_col, first_week + 9)["slots"],
    )
    assert tuple(result_df.first()) == (
        [1.0, None, None, 4.0, 5.0],
        [None, 1.0, None, 5.0, None],
        [None, None, 4.0],
        [1.0],
        [],
    )


def collect_permutations(df):
    """Collect the full permutation for each row's `size` and `key`."""
    size = col("size")
    permuted_indices = transform(
        sequence(lit(0), size - 1), lambda n: permute_index(n, size, col("key"))
    )
    return [
        tuple(permutation) for (permutation,) in df.select(permuted_indices).collect()
    ]


def test_keyed_permutation_is_bijective_at_every_size(spark):
    permutations = collect_permutations(
        spark.range(1, 140).selectExpr("id as size", "id % 3 as key")
    )
    assert [sorted(permutation) for permutation in permutations] == [
        list(range(n)) for n in range(1, 140)
    ]
    large_index_col = permute_index(col("id"), lit(10**15 + 7), lit(1))
    indices = {
        index
        for (index,) in spark.range(10**15 - 500, 10**15)
        .select(large_index_col)
        .collect()
    }
    assert (
        len(indices) == 500
        and min(indices) < 10**13
        and 0.99e15 < max(indices) < 10**15 + 7
    )


def test_permutations_are_uniformly_distributed_over_keys(spark):
    counts = Counter(
        collect_permutations(spark.range(6000).selectExpr("5L as size", "id as key"))
    )
    assert len(counts) == 120 and sum((n - 50) ** 2 / 50 for n in counts.values()) < 170
