"""Queries that ingest and incrementally update the vendor feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import universe
from factorloom.plans import ingest, maintenance
from factorloom.sources.scratch import new_scratch_path
from factorloom.sources.tables import (
    DAILY_BARS,
    LISTINGS,
    RATIO_REPORTS,
    RATIO_RESPONSES,
)

# Deliveries from these dates onward are applied as incremental updates, not in the initial load.
BAR_UPDATES_SINCE = date(2025, 1, 1)
FACTOR_UPDATES_SINCE = date(2025, 7, 1)


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tradable tickers across all exchanges, omitting funds and excluded symbols."""
    return universe.select_universe(LISTINGS.load(spark, data_dir))


def load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned bars for the study period, one per tradable ticker and date."""
    output_dir = new_scratch_path(spark, "bars")
    return ingest.load_bars(
        spark, DAILY_BARS.path(data_dir), LISTINGS.path(data_dir), output_dir
    )


def load_ratio_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened reports, keeping the first one fetched per tradable ticker and quarter."""
    reports_path = RATIO_REPORTS.path(data_dir)
    output_dir = new_scratch_path(spark, "reports")
    return ingest.load_reports(spark, reports_path, LISTINGS.path(data_dir), output_dir)


def ratio_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each quarterly report with its effective date range (SCD type 2)."""
    reports_path = RATIO_REPORTS.path(data_dir)
    output_path = new_scratch_path(spark, "restatements")
    return ingest.write_restatement_history(spark, reports_path, output_path)


def flatten_ratio_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vendor's raw JSON responses to one row per ratio, regardless of nesting."""
    output_dir = new_scratch_path(spark, "responses")
    return ingest.flatten_responses(spark, RATIO_RESPONSES.path(data_dir), output_dir)


def merge_ratio_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored reports with the quarters found only in the raw responses."""
    reports_path = RATIO_REPORTS.path(data_dir)
    output_dir = new_scratch_path(spark, "reports")
    return ingest.merge_responses(
        spark, reports_path, RATIO_RESPONSES.path(data_dir), output_dir
    )


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each quarter's new, late-arriving and corrected bars and return the stored table."""
    store_dir = new_scratch_path(spark, "bar-store")
    return maintenance.backfill_bars(
        spark, DAILY_BARS.path(data_dir), store_dir, BAR_UPDATES_SINCE
    )


def refresh_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored momentum and volatility after recomputing only the rows near new deliveries."""
    bars_path = DAILY_BARS.path(data_dir)
    store_dir = new_scratch_path(spark, "bar-store")
    return maintenance.backfill_price_factors(
        spark, bars_path, store_dir, FACTOR_UPDATES_SINCE
    )
