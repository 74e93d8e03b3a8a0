"""Weekly (Friday) time series stored in a single struct column.

A series is a struct of `first_week` and `slots`, an array with one entry per week and nulls for
missing weeks. Its length is bounded by the calendar (52 or 53 entries a year), not by data volume.
Attaching a ticker's series to a position allows tracking it over time without joining and
shuffling one row per week.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from factorloom.functions.numbers import ColumnOrName, as_column


def collect_series(week_col: str, value: ColumnOrName) -> Column:
    """Aggregate rows into a series. Expects at most one row per week index."""
    point = struct(col(week_col).alias("week"), as_column(value).alias("value"))
    points = sort_array(collect_list(point))
    previous_weeks = F.slice(
        array_prepend(points["week"], F.min(week_col) - 1), 1, size(points)
    )

    def pad_missing_weeks(current: Column, previous_week: Column) -> Column:
        padding = array_repeat(lit(None), current["week"] - previous_week - 1)
        return concat(padding, array(current["value"]))

    slots = flatten(zip_with(points, previous_weeks, pad_missing_weeks))
    return struct(F.min(week_col).alias("first_week"), slots.alias("slots"))


def value_at_week(series: Column, week: Column) -> Column:
    """Return the value for a week, or null if the week is missing or out of range."""
    return get(series["slots"], week - series["first_week"])


def clip_series(
    series: Column, first_week: Column, last_week: Column | None = None
) -> Column:
    """Slice a series to an inclusive week range. An omitted or null `last_week` is unbounded."""
    start = greatest(first_week, series["first_week"])
    length = size(series["slots"])
    if last_week is not None:
        length = least(length, last_week - start + 1)
    slots = F.slice(
        series["slots"], start - series["first_week"] + 1, greatest(length, lit(0))
    )
    return struct(start.alias("first_week"), slots.alias("slots"))


def ascending_sequence(first: Column, last: Column) -> Column:
    """Return the integers from first to last, or null (not a descending array) if last < first."""
    return when(first <= last, sequence(first, last))
