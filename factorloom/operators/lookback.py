"""Incremental recomputation of momentum and volatility from the stored rows around changed bars.

Both windows are row-based, so the time span they cover depends on the gaps in each ticker's data. A
calendar of row counts per ticker and month identifies exactly which months need to be read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from factorloom.columns import PANEL_KEY
from factorloom.operators.factors import PRICE_HISTORY_ROWS, with_price_factors
from factorloom.operators.rolling import series_window, expanding_window

# A bar's factors depend on this many preceding rows, and its close affects as many following rows.
LOOKBACK_ROWS = PRICE_HISTORY_ROWS - 1
TICKER_MONTH = ["ticker", "month"]


def month() -> Column:
    """Return `trade_date` truncated to the first day of its month."""
    return trunc("trade_date", "month").alias("month")


def count_monthly_rows(
    new_bars: DataFrame, before: DataFrame | None = None
) -> DataFrame:
    """Count the new bars per ticker and `month`, adding the `n_rows` of the calendar `before` if given."""
    counts_df = new_bars.select("ticker", month(), lit(1).alias("n_rows"))
    if before is not None:
        counts_df = counts_df.unionByName(before)
    return counts_df.groupBy(*TICKER_MONTH).agg(F.sum("n_rows").alias("n_rows"))


def find_lookback_months(
    calendar: DataFrame, incoming_df: DataFrame, lookback_rows: int = LOOKBACK_ROWS
) -> DataFrame:
    """Return the ticker and month of all stored rows within `lookback_rows` of an incoming bar's month."""
    incoming_months_df = incoming_df.select(
        "ticker", month(), lit(True).alias("is_touched")
    )
    months_df = (
        calendar.join(incoming_df.select("ticker").distinct(), "ticker", "left_semi")
        .unionByName(incoming_months_df, allowMissingColumns=True)
        .groupBy(*TICKER_MONTH)
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n"),
            bool_or("is_touched").alias("is_touched"),
        )
    )
    preceding_window = expanding_window(series_window(on="month"))
    following_window = expanding_window(
        Window.partitionBy("ticker").orderBy(desc("month"))
    )
    start_offset = col("end") - col("n")
    end_offset = col("end")
    is_touched = col("is_touched")
    row_distance = least(
        start_offset - F.max(when(is_touched, end_offset)).over(preceding_window),
        F.min(when(is_touched, start_offset)).over(following_window) - end_offset,
    )
    distances_df = months_df.withColumn(
        "end", F.sum("n").over(preceding_window)
    ).withColumn("gap", row_distance)
    return distances_df.where((col("n") > 0) & (col("gap") < lookback_rows)).select(
        *TICKER_MONTH
    )


def recompute_affected_factors(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the rows that incoming current bars insert (`is_added`) or update, with recomputed factors.

    `existing_df` only needs to contain the months within the lookback range. Its outermost rows are
    used as lookback only and are never returned, because their own windows are truncated.
    """
    old_df = existing_df.select(*PANEL_KEY, struct(*existing_df.columns).alias("old"))
    is_added = col("old").isNull()
    window = series_window()
    is_newer = coalesce(col("ingest_seq") > col("old.ingest_seq"), is_added)
    latest_close = when(is_newer, col("close_price")).otherwise(col("old.close_price"))
    merged_df = old_df.join(incoming_df, list(PANEL_KEY), "full").withColumns(
        {
            "ingest_seq": greatest("ingest_seq", "old.ingest_seq"),
            "close_price": latest_close,
            "is_new": coalesce("old.is_new", lit(True)),
            "is_newer": is_newer,
        }
    )
    row_number = col("row_no")
    last_changed_row = F.max(when(col("is_newer"), row_number)).over(
        expanding_window(window)
    )
    is_unchanged = struct(*existing_df.columns).eqNullSafe(col("old"))
    return (
        with_price_factors(merged_df.withColumn("row_no", F.row_number().over(window)))
        .withColumn("is_reached", row_number - last_changed_row <= LOOKBACK_ROWS)
        .where(col("is_reached") & ~is_unchanged)
        .select(*existing_df.columns, is_added.alias("is_added"))
    )
