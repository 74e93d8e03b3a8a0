"""Feature drift between the training and test periods of each fold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    nvl2,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from factorloom.functions.numbers import finite
from factorloom.operators.ordering import with_running_totals
from factorloom.settings import TrainingConfig


def compute_feature_drift(
    folds_df: DataFrame, features: Sequence[str], n_folds: int = TrainingConfig.n_folds
) -> DataFrame:
    """Compute missing rates, Kolmogorov-Smirnov distance and `outside_share` per fold and feature.

    `outside_share` is the fraction of test values outside the training range. All metrics are exact.
    Values are counted per block of examples, so all folds share one sort of the distinct values.
    """
    blocks = range(n_folds + 1)
    exploded_df = folds_df.select(
        zeroifnull("test_fold").alias("block"),
        posexplode(array(*map(finite, features))).alias("place", "value"),
    )
    counts_df = exploded_df.groupBy("place", "value").agg(
        *[count_if(col("block") == block).alias(f"rows{block}") for block in blocks]
    )
    non_null_counts = {
        f"n{block}": nvl2("value", f"rows{block}", lit(0)) for block in blocks
    }
    totals_df = with_running_totals(
        counts_df.withColumns(non_null_counts),
        ["place"],
        ["value"],
        list(non_null_counts),
    )
    metrics_df = totals_df.groupBy("place").agg(
        array(*map(_fold_drift_metrics, blocks[1:])).alias("folds")
    )
    feature = get(lit(list(features)), col("place")).alias("feature")
    drift_df = metrics_df.select(feature, inline("folds")).where(
        "test_missing_share is not null"
    )
    return drift_df.select("fold", "feature", *drift_df.columns[2:])


def _fold_drift_metrics(fold: int) -> Column:
    def train_expr(template: str) -> Column:
        return expr(" + ".join(template.format(block) for block in range(fold)))

    def test_expr(template: str) -> Column:
        return expr(template.format(fold))

    cumulative_sql = "n{0}_before + n{0}"
    total_sql = "n{0}_total"
    missing_sql = "rows{0} - n{0}"
    cdfs = [
        try_divide(split_expr(cumulative_sql), split_expr(total_sql))
        for split_expr in (train_expr, test_expr)
    ]
    missing_rates = [
        try_divide(F.sum(split_expr(missing_sql)), F.sum(split_expr("rows{0}")))
        for split_expr in (train_expr, test_expr)
    ]
    is_out_of_range = (train_expr(cumulative_sql) == 0) | (
        train_expr("n{0}_before") == train_expr(total_sql)
    )
    n_out_of_range = when(
        train_expr(total_sql) > 0, is_out_of_range.cast("int") * test_expr("n{0}")
    )
    return struct(
        lit(fold).alias("fold"),
        missing_rates[0].alias("train_missing_share"),
        missing_rates[1].alias("test_missing_share"),
        F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks_distance"),
        try_divide(F.sum(n_out_of_range), F.sum(test_expr("n{0}"))).alias(
            "outside_share"
        ),
    )
