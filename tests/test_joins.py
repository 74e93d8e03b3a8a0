"""Tests for the as-of join and the skew-resistant joins."""

from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from factorloom.operators import reports
from factorloom.operators.joins import (
    asof_join,
    lookup_join,
    salted_join,
    shuffle_hash_join,
)
from factorloom.sources.tables import RATIO_REPORTS
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    report,
    collect_sorted_tuples,
)

POINTS = st.lists(
    st.tuples(st.sampled_from("ab"), st.integers(0, 12), st.none() | st.integers(0, 5)),
    min_size=5,
    max_size=20,
    unique_by=lambda point: point[:2],
)


@given(left=POINTS, right=POINTS)
def test_asof_join_keeps_left_rows_and_matches_entire_latest_right_row(
    spark, left, right
):
    joined_df = asof_join(
        make_df(spark, "key string, at int, x int", left),
        make_df(spark, "key string, since int, y int", right),
        ["key"],
        "at",
        "since",
    )

    def find_latest_match(key, at):
        candidates = [
            (since, y)
            for right_key, since, y in right
            if right_key == key and since <= at
        ]
        return max(candidates, key=lambda match: match[0], default=(None, None))

    assert_same_rows(
        joined_df.collect(), [(*row, *find_latest_match(*row[:2])) for row in left]
    )


def kept(spark, *deliveries):
    return reports.deduplicate_reports(make_df(spark, RATIO_REPORTS.schema, deliveries))


def bars(spark, *trade_dates):
    return make_df(
        spark,
        "ticker string, trade_date date",
        [("A", trade_date) for trade_date in trade_dates],
    )


def test_null_ratio_is_not_filled_from_older_report_or_restatement(spark):
    reports_df = kept(
        spark,
        report(1, "A", 2020, 1, pe=10.0),
        report(2, "A", 2020, 2, pe=None),
        report(3, "A", 2020, 2, pe=12.0),
    )
    bars_df = bars(
        spark, date(2019, 12, 31), date(2020, 1, 1), date(2020, 3, 31), date(2020, 4, 1)
    )
    assert collect_column(reports.with_dated_report(bars_df, reports_df), "pe") == [
        None,
        10.0,
        10.0,
        None,
    ]


def test_last_report_stays_effective_beyond_study_period(spark):
    effective_df = reports.forward_fill_reports(
        kept(spark, report(1, "A", 2020, 1, pe=10.0))
    )
    bars_df = bars(spark, date(2019, 12, 31), date(2023, 5, 5), date(2040, 1, 1))
    assert collect_column(
        reports.with_effective_report(bars_df, effective_df), "pe"
    ) == [None, 10.0, 10.0]


def test_report_is_known_next_day_and_not_replaced_by_late_arriving_older_report(spark):
    reports_df = kept(
        spark,
        report(1, "A", 2020, 2, datetime(2020, 7, 20, 23, 59), pe=2.0),
        report(2, "A", 2020, 1, datetime(2020, 8, 1), pe=1.0),
    )
    bars_df = bars(spark, date(2020, 7, 20), date(2020, 7, 21), date(2020, 9, 1))
    assert collect_column(reports.with_known_report(bars_df, reports_df), "pe") == [
        None,
        2.0,
        2.0,
    ]


def test_report_is_published_at_fixed_lag_after_quarter_end(spark):
    reports_df = kept(spark, report(1, "A", 2020, 1, pe=10.0))
    bars_df = bars(spark, date(2020, 4, 9), date(2020, 4, 10))
    assert collect_column(
        reports.with_published_report(bars_df, reports_df, lag_days=10), "pe"
    ) == [None, 10.0]


def make_skewed_df(spark, n_rows):
    df = spark.range(n_rows, numPartitions=8)
    return df.selectExpr("if(id % 2 = 0, 0, id % 101) as key", "id")


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure, as_if_large
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = make_skewed_df(spark, 100_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    counts_match = (count("*") == F.max("count")).alias("agrees")
    result_df = joined_df.groupBy("key").agg(counts_match, F.sum("id"))
    assert all(row.agrees for row in result_df.collect())
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_null_safe(spark):
    df = make_df(spark, "key int", [(None,), (1,)])
    lookup_df = make_df(spark, "key int, value string", [(None, "none"), (0, "zero")])
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["key"], "left")) == [
        (1, None),
        (None, "none"),
    ]


def test_shuffle_hash_join_keeps_duplicates_and_is_null_safe(spark):
    keys = [(1, "A"), (1, None), (None, "A"), (None, None), (0, "")]
    matched_rows = [(*key, n) for n, key in enumerate(keys)]
    df = make_df(spark, "run_id int, ticker string", [*keys, *keys, (2, "A")])
    lookup_df = make_df(
        spark, "run_id bigint, ticker string, value int", [*matched_rows, (1, "B", 9)]
    )
    assert_same_rows(
        shuffle_hash_join(df, lookup_df, ["run_id", "ticker"]).collect(),
        matched_rows * 2,
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, as_if_large):
    df = make_skewed_df(spark, 20_000)
    lookup_df = spark.range(50).selectExpr("id as key", "id * 2 as value")
    joined_df = salted_join(df, lookup_df, "key", rows_per_salt=200)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 5000
