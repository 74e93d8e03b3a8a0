"""Parse raw bar deliveries (possibly late, duplicated or corrected) into one bar per day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by

from factorloom.columns import PANEL_KEY
from factorloom.functions.dates import trade_date
from factorloom.operators.cleaning import nullify_non_finite, select_quarantine_rows
from factorloom.operators.universe import in_universe
from factorloom.settings import BENCHMARK, StudyPeriod


def fetched_before(day: date) -> Column:
    """Return a predicate for deliveries fetched before the start of `day`."""
    return col("fetched_at") < lit(day).cast("timestamp_ntz")


def get_unparseable_bars(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose bar_time does not start with a date, unchanged."""
    return select_quarantine_rows(deliveries, trade_date("bar_time").isNull())


def parse_bars(deliveries: DataFrame) -> DataFrame:
    """Add trade_date, drop unparseable deliveries, and replace non-finite numbers with null."""
    # Use a generator to parse the string once; a plain column would be re-parsed by every filter.
    parsed_date = explode(array(trade_date("bar_time")))
    parsed_bars = deliveries.withColumn("trade_date", parsed_date).where(
        col("trade_date").isNotNull()
    )
    return nullify_non_finite(parsed_bars.drop("bar_time", "fetched_at"))


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the bar with the highest ingest_seq per ticker and trade_date, including its nulls."""
    value_cols = [
        name for name in bars.columns if name not in (*PANEL_KEY, "ingest_seq")
    ]
    return bars.groupBy(*PANEL_KEY).agg(
        F.max("ingest_seq").alias("ingest_seq"),
        *[max_by(name, "ingest_seq").alias(name) for name in value_cols],
    )


def get_current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each parseable bar."""
    return deduplicate_bars(parse_bars(deliveries))


def get_study_bars(
    deliveries: DataFrame, listings: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Return the current bars of the tradable universe within the study period."""
    # ISO dates sort lexicographically, and filtering the raw column allows Parquet predicate pushdown.
    end_exclusive = period.end + timedelta(days=1)
    bar_time = col("bar_time")
    in_period = (bar_time >= period.start.isoformat()) & (
        bar_time < end_exclusive.isoformat()
    )
    return in_universe(get_current_bars(deliveries.where(in_period)), listings)


def get_index_closes(deliveries: DataFrame, symbol: str = BENCHMARK) -> DataFrame:
    """Return the current bars of one market index."""
    return get_current_bars(deliveries.where(col("ticker") == symbol))


def get_bars_to_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming current bars that are inserts (`is_new`) or supersede a stored bar."""
    stored_versions = stored.select(*PANEL_KEY, col("ingest_seq").alias("_stored_seq"))
    is_new = col("_stored_seq").isNull()
    return (
        incoming.join(stored_versions, list(PANEL_KEY), "left")
        .where(is_new | (col("ingest_seq") > col("_stored_seq")))
        .select(*incoming.columns, is_new.alias("is_new"))
    )
