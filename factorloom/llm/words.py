"""Column expressions for text and word processing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, in order and without normalization."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_digest(text: Column) -> Column:
    """Return a 128-bit fingerprint of the text (truncated SHA-256)."""
    return unhex(substring(sha2(text, 256), 1, 32))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that selecting it evaluates it only once per row.

    Catalyst inlines an ordinary column's expression into the filters and lambdas that use it, where
    it would be re-evaluated for every array element. It never inlines the output of a generator.
    """
    return explode(array(expr))
