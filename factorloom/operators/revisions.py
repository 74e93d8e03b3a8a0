"""Change detection: version history of quarterly reports and diffs between factor table builds."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    size,
    struct,
    to_date,
    when,
)

from factorloom.columns import PANEL_KEY, RANKS, REPORT_KEY, select_feature_columns
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.reports import (
    flatten_ratios,
    has_valid_quarter,
    get_ratio_columns,
)
from factorloom.settings import StudyPeriod

# Feature differences between two builds up to this size are treated as rounding error.
REVISION_TOLERANCE = 1e-6

# Consecutive duplicates are first dropped within buckets of 2 ** _BUCKET_BITS sequence numbers.
_BUCKET_BITS = 20


def build_report_versions(
    raw_reports: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Return every version of each quarterly report with its validity interval (SCD Type 2).

    A version is a report's first record, or one whose ratios differ from the previous record;
    `changed_ratios` lists the ratios that differ. It is valid from the day after it was fetched
    until the next version's start date (exclusive). To limit skew from reports that are resent
    unchanged, only one copy per `ingest_seq` bucket reaches the task that numbers the versions.
    """
    flattened = nullify_non_finite(
        flatten_ratios(raw_reports.where(has_valid_quarter(period)))
    )
    ratio_columns = get_ratio_columns(flattened)
    previous = col("_previous")

    def drop_unchanged(df: DataFrame, *bucket_keys: Column) -> DataFrame:
        arrival_window = Window.partitionBy(*REPORT_KEY, *bucket_keys).orderBy(
            "ingest_seq"
        )
        lagged = df.withColumn(
            "_previous", lag(struct(*ratio_columns)).over(arrival_window)
        )
        return lagged.where(~previous.eqNullSafe(struct(*ratio_columns)))

    def is_restated(name: str) -> Column:
        return previous.isNotNull() & ~previous[name].eqNullSafe(col(name))

    version_window = Window.partitionBy(*REPORT_KEY).orderBy("ingest_seq")
    known_from = date_add(to_date("fetched_at"), 1)
    return drop_unchanged(
        drop_unchanged(flattened, shiftright("ingest_seq", _BUCKET_BITS))
    ).select(
        *REPORT_KEY,
        row_number().over(version_window).alias("version_no"),
        "ingest_seq",
        known_from.alias("known_from"),
        lead(known_from).over(version_window).alias("known_until"),
        _matching_names(ratio_columns, is_restated).alias("changed_ratios"),
        *ratio_columns,
    )


def diff_factor_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per ticker and date in either factor table, with its `status` and changes.

    The status is the first match among "added", "removed", "relabelled", "revised" and "same".
    Ranks are computed over pooled rows, so nearly any change moves them; rank shifts are reported
    but do not affect the status.
    """
    compared_columns = [
        "close_price",
        "volume",
        *select_feature_columns(new_df.columns, exclude=RANKS),
    ]
    before, after = col("old"), col("new")

    def is_revised(name: str) -> Column:
        if name == "volume":
            return after[name] != before[name]
        return F.abs(after[name] - before[name]) > REVISION_TOLERANCE

    values = struct("target", *compared_columns, *RANKS)
    joined = old_df.select(*PANEL_KEY, values.alias("old")).join(
        new_df.select(*PANEL_KEY, values.alias("new")), list(PANEL_KEY), "full"
    )
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before.target != after.target, "relabelled")
        .when(size("changed_columns") > 0, "revised")
        .otherwise("same")
    )
    return joined.withColumn(
        "changed_columns", _matching_names(compared_columns, is_revised)
    ).select(
        *PANEL_KEY,
        status.alias("status"),
        "changed_columns",
        before.target.alias("old_target"),
        after.target.alias("new_target"),
        *[(after[rank] - before[rank]).alias(f"{rank}_shift") for rank in RANKS],
    )


def _matching_names(names: Iterable[str], predicate: Callable[[str], Column]) -> Column:
    """Return an array of the names that satisfy `predicate`, sorted in byte order."""
    # concat supports codegen, whereas array_compact would evaluate every predicate in interpreted mode.
    empty_array = array().cast("array<string>")
    matches = [
        when(predicate(name), lit([name])).otherwise(empty_array)
        for name in sorted(names)
    ]
    return concat(empty_array, *matches)
