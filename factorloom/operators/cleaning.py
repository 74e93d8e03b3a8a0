"""Null handling, deduplication and validation of pipeline stages."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from factorloom.errors import EmptyInputError
from factorloom.functions.numbers import finite
from factorloom.operators.spreading import repartition_for_dedup


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(name) for name in float_cols})


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Columns missing from `df` are ignored."""
    return df.dropna(subset=[name for name in columns if name in df.columns])


def select_quarantine_rows(df: DataFrame, is_invalid: Column) -> DataFrame:
    """Return the invalid rows, rebalanced to avoid writing one small file per input file."""
    return df.where(is_invalid).hint("rebalance")


def deduplicate_values(
    df: DataFrame, key_cols: Sequence[str], value_col: str, keep: Column
) -> DataFrame:
    """Deduplicate to one finite or null value for each key that satisfies `keep`.

    Conflicting duplicates fail the job, even for keys that `keep` excludes: the check is part of
    the filter, so Spark cannot push the filter down past it.
    """
    comparable_value = coalesce(finite(value_col), lit(math.nan))
    min_value = F.min(comparable_value).alias(value_col)
    max_value = F.max(comparable_value).alias("_high")
    error_message = concat(
        lit(f"Conflicting {value_col} for "), to_json(struct(*key_cols))
    )
    keep_or_raise = when(col(value_col) == col("_high"), keep).otherwise(
        raise_error(error_message)
    )
    bounds_df = (
        repartition_for_dedup(df.select(*key_cols, value_col), key_cols)
        .groupBy(*key_cols)
        .agg(min_value, max_value)
    )
    return bounds_df.where(keep_or_raise).select(
        *key_cols, finite(value_col).alias(value_col)
    )


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Return `df` unchanged, or raise `EmptyInputError` with `message` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(message)
    return df
