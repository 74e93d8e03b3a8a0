"""Rolling time series statistics. Window frames count rows, not days, including rows with nulls."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    stddev_samp,
    var_pop,
    when,
)

from factorloom.functions.numbers import simple_return

# Number of partial maxima combined in each pass of `with_wide_rolling_max`.
_FAN_IN = 8


def series_window(
    partition_by: Sequence[str] = ("ticker",), on: str = "trade_date"
) -> WindowSpec:
    """Return a window partitioned by series and ordered by the date column `on`."""
    return Window.partitionBy(*partition_by).orderBy(on)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(window: WindowSpec, n: int) -> WindowSpec:
    """Return a window over the last n rows, including the current row."""
    return window.rowsBetween(1 - n, Window.currentRow)


def pct_change(column: str, window: WindowSpec, n: int) -> Column:
    """Return the relative change from the value n rows earlier, keeping the denominator's sign."""
    return simple_return(column, lag(column, n).over(window))


def rolling_mean(
    column: str, window: WindowSpec, n: int, min_values: int | None = None
) -> Column:
    """Return the mean of the last n rows, or null if fewer than `min_values` (default n) are non-null."""
    frame = trailing_window(window, n)
    return when(count(column).over(frame) >= (min_values or n), avg(column).over(frame))


def rolling_std(
    column: str, window: WindowSpec, n: int, min_values: int | None = None
) -> Column:
    """Return the sample standard deviation of the last n rows.

    The result is null if fewer than `min_values` (default n) values are non-null.
    """
    frame = trailing_window(window, n)
    return when(
        count(column).over(frame) >= (min_values or n), stddev_samp(column).over(frame)
    )


def with_wide_rolling_std(
    df: DataFrame, column: str, window: WindowSpec, n: int
) -> DataFrame:
    """Add `frame_std`, the sample standard deviation of the last n rows (null if any is missing).

    Spark rescans a sliding frame for every row, which costs O(n) per row. Instead, this computes the
    mean and variance over short blocks and pools the blocks in each frame: 16 steps for 60 rows.
    Unlike with running sums of squares, an outlier causes no precision loss after it leaves the frame.
    """
    n_blocks = max(k for k in range(1, math.isqrt(n) + 1) if n % k == 0)
    block_size = n // n_blocks
    block_stats = {
        "_mean": rolling_mean(column, window, block_size),
        "_variance": var_pop(column).over(trailing_window(window, block_size)),
    }
    lagged_stats = {
        f"{stat}{k}": lag(stat, k * block_size).over(window)
        for stat in block_stats
        for k in range(n_blocks)
    }
    mean_sql = (
        "(" + " + ".join(f"_mean{k}" for k in range(n_blocks)) + f") / {n_blocks}"
    )
    squares_sql = " + ".join(
        f"_variance{k} + pow(_mean{k} - {mean_sql}, 2)" for k in range(n_blocks)
    )
    return (
        df.withColumns(block_stats)
        .withColumns(lagged_stats)
        .withColumn(
            "frame_std", expr(f"sqrt(({squares_sql}) * {block_size} / {n - 1})")
        )
        .drop(*block_stats, *lagged_stats)
    )


def with_wide_rolling_max(
    df: DataFrame, column: str, window: WindowSpec, n: int, forward: bool
) -> DataFrame:
    """Add `frame_max` and `frame_count` over n rows starting (if `forward`) or ending at each row.

    Overlapping frames don't affect a maximum, so the frame grows from 8 rows to 64 and on to n by
    combining shifted partial maxima. The count is a difference of cumulative counts. In total this
    takes 23 steps for 504 rows.
    """
    shift = lead if forward else lag
    df = df.withColumns(
        {
            "frame_max": col(column),
            "_seen": count(column).over(expanding_window(window)),
        }
    )
    running_count = col("_seen")
    if forward:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        end_count = coalesce(
            lead(running_count, n - 1).over(window), count(column).over(full_window)
        )
        frame_count = end_count - running_count + col(column).isNotNull().cast("int")
    else:
        frame_count = running_count - lag(running_count, n, 0).over(window)
    df = df.withColumn("frame_count", frame_count.cast("int")).drop("_seen")

    width = 1
    while width < n:
        next_width = min(width * _FAN_IN, n)
        offsets = [*range(width, next_width - width, width), next_width - width]
        shifted = [shift("frame_max", offset).over(window) for offset in offsets]
        df = df.withColumn("frame_max", greatest("frame_max", *shifted))
        width = next_width
    return df
