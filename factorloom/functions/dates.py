"""Date expressions for trading days, fiscal quarters and the weekly (Friday) trading calendar."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    date_from_unix_date,
    date_sub,
    expr,
    get,
    greatest,
    least,
    lit,
    make_date,
    substring,
    unix_date,
    weekday,
    when,
)

from factorloom.functions.numbers import ColumnOrName, as_column, constant_array, quoted

_ISO_DATE_PREFIX = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_FRIDAY = 4
_MAX_TABULATED_DAYS = 36_500


def trade_date(bar_time: ColumnOrName) -> Column:
    """Parse the date prefix of a bar timestamp. Return null if it is not a valid yyyy-MM-dd."""
    text = as_column(bar_time)
    return when(text.rlike(_ISO_DATE_PREFIX), substring(text, 1, 10).try_cast("date"))


def quarter_start_date(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Return the first day of a quarter."""
    return make_date(year, as_column(quarter) * 3 - 2, lit(1))


def is_friday(day: ColumnOrName) -> Column:
    """Check whether the day is a weekly trading date. Friday holidays have no fallback day."""
    return weekday(day) == _FRIDAY


@dataclass(frozen=True)
class FridayCalendar:
    """A market's trading Fridays, stored as ascending epoch days with zero-based week indices.

    Only Fridays that are present get an index, so an outlier centuries away adds just one week.
    """

    days: Sequence[int]

    @property
    def last_week(self) -> int:
        """The highest week index, or -1 if the calendar is empty."""
        return len(self.days) - 1

    def contain(self, col_name: str) -> Column:
        """Check whether the date in the named column is in this calendar."""
        return expr(
            f"unix_date({quoted(col_name)}) in ({', '.join(map(str, self.days)) or 'null'})"
        )

    def week_of(self, day: ColumnOrName) -> Column:
        """Return the week index of the last Friday on or before the day, or -1 if there is none.

        Uses a lookup table with one entry per calendar week. If outlier dates would make that table
        span centuries, falls back to binary search, which Spark's codegen does not support.
        """
        epoch_day = unix_date(day)
        if self.days and self.days[-1] - self.days[0] <= _MAX_TABULATED_DAYS:
            all_fridays = range(self.days[0] - 7, self.days[-1] + 1, 7)
            lookup = constant_array(
                [bisect_right(self.days, d) - 1 for d in all_fridays], "int"
            )
            clamped_day = least(
                greatest(epoch_day, lit(all_fridays[0])), lit(all_fridays[-1])
            )
            return get(lookup, ((clamped_day - all_fridays[0]) / 7).cast("int"))

        days = constant_array(self.days, "int")
        steps = [2**power for power in reversed(range(len(self.days).bit_length()))]

        def advance(week: Column, step: Column) -> Column:
            return when(get(days, week + step) <= epoch_day, week + step).otherwise(
                week
            )

        return aggregate(constant_array(steps, "int"), lit(-1), advance)

    def first_week_from(self, day: ColumnOrName) -> Column:
        """Return the week index of the first Friday on or after the day."""
        return self.week_of(date_sub(day, 1)) + 1

    def date_of(self, week: ColumnOrName) -> Column:
        """Return the date of the Friday at this week index."""
        return date_from_unix_date(
            get(constant_array(self.days, "int"), as_column(week))
        )
