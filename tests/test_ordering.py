"""Tests that running totals and row numbers match a local reference regardless of partitioning."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, spark_partition_id

from factorloom.operators.ordering import (
    descending_key,
    with_global_row_number,
    with_row_number,
    with_running_totals,
    top_k_per_group,
)
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, place int, amount bigint"
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "", "z", None]),
        st.integers(-50, 50),
        st.integers(-9, 9),
    ),
    min_size=20,
    max_size=60,
    unique_by=lambda row: row[:2],
)


@given(rows=ROWS)
@example(rows=[])
def test_running_totals(spark, rows):
    totals_df = with_running_totals(
        make_df(spark, SCHEMA, rows), ["key"], [descending_key("place")], ["amount"]
    )
    expected = [
        (
            *row,
            sum(
                amount
                for key, place, amount in rows
                if key == row[0] and place > row[1]
            ),
            sum(amount for key, _, amount in rows if key == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(totals_df.collect(), expected)


@given(rows=ROWS)
def test_row_numbers_within_groups(spark, rows):
    numbered_df = with_row_number(make_df(spark, SCHEMA, rows), ["key"], ["place"], "n")
    expected = [
        (*row, sum(key == row[0] and p <= row[1] for key, p, _ in rows)) for row in rows
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_global_row_number_follows_byte_order(spark):
    names = ["b", "", "B", "é", "😀", "￿", " ", *(f"t{n}" for n in range(40))]
    df = make_df(spark, "name string", [(name,) for name in names]).repartition(3)
    sorted_names = sorted(names, key=str.encode)
    expected = [(name, n, len(names)) for n, name in enumerate(sorted_names, start=1)]
    assert_same_rows(
        with_global_row_number(df, ["name"], "n", "size").collect(), expected
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(3000).selectExpr("id % 2 as key", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(2 * k)]
    assert_same_rows(top_k_per_group(df, ["key"], ["id"], k, "n").collect(), expected)


def test_running_totals_distribute_single_group_across_partitions(spark):
    df = spark.range(40_000).selectExpr("'hot' as key", "id", "1 as amount")
    totals_df = with_running_totals(df, ["key"], ["id"], ["amount"])
    is_correct = col("amount_before") == col("id")
    partition_counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count_if(is_correct)
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 40_000
    assert max(sizes) < 7_500
