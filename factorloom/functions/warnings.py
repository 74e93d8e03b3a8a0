"""Data quality rules evaluated against column statistics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when


class RangeRule(NamedTuple):
    """Expected range for columns whose name contains any of `name_parts` (case-insensitive)."""

    code: str
    name_parts: tuple[str, ...]
    low: float
    high: float


MAX_MISSING_SHARE = 0.5

# Expected ranges, in the order their warning codes are reported. "" matches every column name.
RANGE_RULES = (
    RangeRule("EXTREME", ("",), -1000, 1000),
    RangeRule("RETURN_RANGE", ("roe", "roa", "return"), -5, 5),
    RangeRule("PE_RANGE", ("pe",), -100, 100),
    RangeRule("CURRENT_RATIO_RANGE", ("current_ratio",), 0, 100),
)

NO_WARNINGS = "OK"


def quality_warnings() -> Column:
    """Return a profile row's warning codes joined with "; ", or "OK" if there are none.

    Requires the columns feature, n_rows, n_missing, n_infinite, min and max.
    """
    codes = [
        when(col("n_missing") > col("n_rows") * MAX_MISSING_SHARE, "MANY_MISSING"),
        when(col("n_infinite") > 0, "HAS_INF"),
    ]
    for rule in RANGE_RULES:
        name_matches = col("feature").rlike("(?i)" + "|".join(rule.name_parts))
        out_of_range = (col("min") < rule.low) | (col("max") > rule.high)
        codes.append(when(name_matches & out_of_range, rule.code))
    return coalesce(nullif(concat_ws("; ", *codes), lit("")), lit(NO_WARNINGS))
