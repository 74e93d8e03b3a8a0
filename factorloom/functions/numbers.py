"""Numeric expressions that represent all missing values as null.

Spark treats NaN as a regular value, sorts it above infinity and propagates it through sums, so NaN
and infinities are converted to null on input and wherever a calculation can produce them.
"""

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column. Names are taken literally, even if they contain dots or backticks."""
    return col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(
    values: Sequence[float | None], element_type: str = "double"
) -> Column:
    """Build a large numeric array literal, sent to the JVM as one string instead of per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    if isinstance(value, str):
        return expr(f"if(abs({quoted(value)}) < double('inf'), {quoted(value)}, null)")
    return when(F.abs(value) < math.inf, value)


def is_valid_price(value: ColumnOrName) -> Column:
    """Check whether the value is a tradable price: finite and positive."""
    column = as_column(value)
    return (column > 0) & (column < math.inf)


def turnover(close: ColumnOrName, volume: ColumnOrName) -> Column:
    """Return a bar's traded value (close * volume)."""
    return finite(as_column(close) * as_column(volume))


def simple_return(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return current / base - 1, or null if either is missing or the base is 0."""
    return finite(try_divide(current, base) - 1)


def share(
    numerator: ColumnOrName, denominator: ColumnOrName, if_empty: float = 0.0
) -> Column:
    """Return numerator / denominator, or `if_empty` when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(if_empty))


def row_mean(values: Iterable[ColumnOrName]) -> Column:
    """Return the mean across columns, ignoring nulls, or null if all are null."""
    columns = [as_column(value) for value in values]
    total = reduce(operator.add, (zeroifnull(column) for column in columns))
    n_non_null = reduce(
        operator.add, (column.isNotNull().cast("int") for column in columns)
    )
    return try_divide(total, n_non_null)
