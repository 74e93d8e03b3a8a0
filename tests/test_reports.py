"""Tests for revisions, calibration and correlations against hand-computed and brute-force results."""

import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col
from factorloom.operators.calibration import calibrate_scores
from factorloom.operators.correlations import compute_feature_correlations
from factorloom.operators.revisions import diff_factor_tables, build_report_versions
from factorloom.sources import tables
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    make_df,
    report,
    collect_sorted_tuples,
)


def test_new_report_version_is_created_only_when_ratios_change(spark):
    ratios_by_seq = {
        1: {"pe": NAN, "pb": 0.0},
        2: {"pe": None, "pb": -0.0},
        3: {"pe": 5.0, "pb": 2.0},
        2**30: {"pe": 5.0, "pb": 2.0},
        2**30 + 1: {"pe": INF, "pb": 2.0},
    }
    rows = [
        report(seq, "A", 2020, 1, datetime(2021, 1, n + 1, 23, 59), **ratios)
        for n, (seq, ratios) in enumerate(ratios_by_seq.items())
    ]
    raw_reports_df = make_df(
        spark, tables.RATIO_REPORTS.schema, [*rows, report(9, "A", 2020, 5)]
    )
    columns = (
        "version_no",
        "ingest_seq",
        "known_from",
        "known_until",
        "changed_ratios",
        "pe",
    )
    assert collect_sorted_tuples(build_report_versions(raw_reports_df), *columns) == [
        (1, 1, day(1), day(3), [], None),
        (2, 3, day(3), day(5), ["pb", "pe"], 5.0),
        (3, 2**30 + 1, day(5), None, ["pe"], None),
    ]


def test_factor_diff_assigns_first_matching_status(spark):
    feature_schema = "tech_x double, value_rank double, quality_rank double"
    schema = f"{tables.FACTOR_HISTORY.schema}, {feature_schema}"

    def make_factors_df(**rows):
        return make_df(
            spark, schema, [(day(0), ticker, *row, 0.5) for ticker, row in rows.items()]
        )

    base_row = (10.0, 2**60, 0, 1.0, 0.25)
    old_df = make_factors_df(A=base_row, B=base_row, C=base_row, D=base_row)
    new_df = make_factors_df(
        B=(11.0, 2**60, 1, 1.0, 0.25),
        C=(10.0, 2**60 + 1, 0, 1.00001, 0.25),
        D=(10.0, 2**60, 0, 1.0000001, 0.75),
        E=base_row,
    )
    assert collect_sorted_tuples(
        diff_factor_tables(old_df, new_df).drop("trade_date", "quality_rank_shift")
    ) == [
        ("A", "removed", [], 0, None, None),
        ("B", "relabelled", ["close_price"], 0, 1, 0.0),
        ("C", "revised", ["tech_x", "volume"], 0, 0, 0.0),
        ("D", "same", [], 0, 0, 0.5),
        ("E", "added", [], None, 0, None),
    ]


def brute_force_isotonic_fit(history, score):
    """Return the isotonic regression fit at `score`, using the max-min formula over interval means."""
    knots = sorted({x for x, _ in history})
    knot = max([x for x in knots if x <= score], default=knots[0])

    def mean_label(low, high):
        labels = [target for x, target in history if low <= x <= high]
        return Fraction(sum(labels), len(labels))

    starts = [x for x in knots if x <= knot]
    ends = [x for x in knots if x >= knot]
    return float(max(min(mean_label(low, high) for high in ends) for low in starts))


def test_calibration_matches_exact_fit_across_partitions_and_arrow_batches(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng, rows = random.Random(5), []
    for n in range(150):
        score = rng.randrange(20) / 20
        run_id = rng.choice([1, 1, 1, 2])
        fold = rng.choice([1, 2, 5])
        rows.append((run_id, day(n), "A", fold, int(rng.random() < score), score))

    def build_expected_row(row):
        history = [(r[5], r[4]) for r in rows if r[0] == row[0] and r[3] < row[3]]
        return (*row, brute_force_isotonic_fit(history, row[5]) if history else None)

    scores_df = make_df(spark, tables.MODEL_SCORES.schema, rows)
    assert_same_rows(
        calibrate_scores(scores_df).collect(), map(build_expected_row, rows)
    )
    assert calibrate_scores(scores_df.where(col("fold") > 5)).collect() == []


def test_correlations_use_pairwise_complete_rows_and_global_percentiles(spark):
    values = [(1.0, 1.0, 0.1), (2.0, 3.0, 0.1), (4.0, 2.0, 0.1), (3.0, INF, 0.7)]
    schema = "ticker string, trade_date date, x double, y double, z double, w double"
    rows = [("A", day(n), *row, NAN) for n, row in enumerate(values)]
    correlations_df = compute_feature_correlations(
        make_df(spark, schema, [*rows, rows[0]]), list("xyzw")
    )
    stats_by_pair = {(a, b): stats for a, b, *stats in correlations_df.collect()}
    # In the three complete rows, the ranks of x equal its values: 1, 2 and 4.
    assert stats_by_pair["x", "y"] == pytest.approx([3, *[1 / math.sqrt(28 / 3)] * 2])
    assert stats_by_pair["y", "z"] == [3, None, None] and stats_by_pair["w", "x"] == [
        0,
        None,
        None,
    ]
    assert len(stats_by_pair) == 6
