"""Column profiles: missing values, percentiles and warnings, one row per profiled `feature`."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    explode,
    expr,
    get,
    lit,
    nanvl,
    nvl2,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from factorloom.functions.numbers import finite, quoted
from factorloom.functions.warnings import NO_WARNINGS, quality_warnings
from factorloom.operators.ordering import with_running_totals
from factorloom.operators.sketches import sketch_columns

# Output column name to percentile level (0-100).
PERCENTILES = {"p1": 1, "p5": 5, "median": 50, "p95": 95, "p99": 99}
STATISTICS = ("min", *PERCENTILES, "max")

# Data quality rules do not apply to key and price columns.
UNPROFILED_COLUMNS = ("ticker", "trade_date", "close_price")

SHARE_DECIMALS = 3


def get_numeric_columns(
    df: DataFrame, exclude: Collection[str] = UNPROFILED_COLUMNS
) -> list[str]:
    """Return the names of the numeric and boolean columns that are not in `exclude`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in exclude
    ]


def profile_missing_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and ratios of missing (null or NaN) and infinite values, plus min and max."""
    unpivoted = _unpivot_columns(df, columns, group_cols)
    return _with_nan_inf_ratios(
        unpivoted.groupBy(*group_cols, "feature").agg(*_basic_statistics(lit(1)))
    )


def find_flagged_features(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return the group and feature combinations that trigger a data quality warning."""
    profile = profile_missing_values(df, columns, group_cols).drop(
        "nan_ratio", "inf_ratio"
    )
    with_warnings = profile.withColumn("warnings", quality_warnings())
    return with_warnings.where(col("warnings") != NO_WARNINGS)


def profile_quantiles(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of the finite values."""
    unpivoted = _unpivot_columns(df, columns, group_cols).withColumn(
        "value", finite("value")
    )
    value_counts = unpivoted.groupBy(*group_cols, "feature", "value").count()
    return _compute_exact_profile(value_counts, group_cols).select(
        *group_cols, "feature", "n_values", *STATISTICS
    )


def profile_approx_quantiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute the exact count, min and max of finite values, and percentiles within `rank_error`."""
    probabilities = [percent / 100 for percent in PERCENTILES.values()]
    sketches = sketch_columns(df, columns, probabilities, rank_error)
    percentiles = {name: get("quantiles", i) for i, name in enumerate(PERCENTILES)}
    return sketches.withColumns(percentiles).select("feature", "n_values", *STATISTICS)


def build_quality_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report missing-value ratios, exact percentiles and warnings. Statistics include infinities."""
    value_counts = _unpivot_columns(df, columns, []).groupBy("feature", "value").count()
    # Zero-count placeholder rows keep every column in the report when the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    return _with_nan_inf_ratios(
        _compute_exact_profile(value_counts.union(placeholders), [])
    ).select(
        "feature",
        "nan_ratio",
        "inf_ratio",
        *STATISTICS,
        quality_warnings().alias("warnings"),
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot columns into `feature` and `value` rows, casting to double and replacing NaN with null."""
    quoted_names = [quoted(name) for name in columns]
    value_exprs = [f"nanvl(double({name}), null) as {name}" for name in quoted_names]
    return df.selectExpr(*group_cols, *value_exprs).unpivot(
        list(group_cols), quoted_names, "feature", "value"
    )


def _basic_statistics(weight: Column) -> list[Column]:
    value = col("value")
    return [
        F.sum(weight).alias("n_rows"),
        F.sum(when(value.isNull(), weight).otherwise(0)).alias("n_missing"),
        F.sum(when(F.abs(value) == math.inf, weight).otherwise(0)).alias("n_infinite"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def _with_nan_inf_ratios(profile: DataFrame) -> DataFrame:
    return profile.withColumns(
        {
            "nan_ratio": bround(try_divide("n_missing", "n_rows"), SHARE_DECIMALS),
            "inf_ratio": bround(try_divide("n_infinite", "n_rows"), SHARE_DECIMALS),
        }
    )


def _compute_exact_profile(
    value_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute all profile statistics from the `count` of each distinct value.

    Spark's built-in exact percentile collects a column's distinct values in a single task. To avoid
    that, running totals give each value its positions in sorted order, and a regular aggregation
    selects the two values on either side of each percentile.
    """
    feature_key = [*group_cols, "feature"]
    non_null_counts = value_counts.withColumn("n", nvl2("value", "count", lit(0)))
    cumulative_counts = with_running_totals(
        non_null_counts, feature_key, ["value"], ["n"]
    )

    bound_exprs, percentiles = [], {}
    for name, percent in PERCENTILES.items():
        # Positions are scaled by 100 so that they remain exact integers.
        scaled_position = f"{percent} * (n_total - 1)"
        bound_exprs += [
            expr(
                f"max(if(100 * n_before <= {scaled_position}, value, null)) as {name}_low"
            ),
            expr(
                f"min(if(100 * (n_before + n - 1) >= {scaled_position}, value, null)) as {name}_high"
            ),
        ]
        fraction = expr(f"{percent} * (n_values - 1) % 100 / 100d")
        percentiles[name] = _interpolate(
            col(f"{name}_low"), col(f"{name}_high"), fraction
        )

    profile = cumulative_counts.groupBy(*feature_key).agg(
        F.sum("n").alias("n_values"), *_basic_statistics(col("count")), *bound_exprs
    )
    return profile.withColumns(percentiles)


def _interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Interpolate linearly. The result is infinite if one bound is, and null between -inf and +inf."""
    interpolated = nanvl(low * (1 - fraction) + high * fraction, lit(None))
    return when(low == high, low).otherwise(interpolated)
