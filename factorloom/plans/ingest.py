"""Ingestion jobs that load vendor feeds into clean tables and quarantine rejected rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factorloom.columns import PANEL_KEY, RATIO_NAMES, RATIOS, REPORT_KEY
from factorloom.functions.numbers import turnover
from factorloom.operators import responses
from factorloom.operators.bars import get_study_bars, get_unparseable_bars
from factorloom.operators.cleaning import require_non_empty
from factorloom.operators.reports import (
    deduplicate_reports,
    get_ratio_columns,
    filter_undated_reports,
)
from factorloom.operators.revisions import build_report_versions
from factorloom.operators.universe import in_universe
from factorloom.settings import StudyPeriod
from factorloom.sources import files, tables
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import write_table


def load_bars(
    spark: SparkSession,
    bars_path: str,
    listings_path: str,
    output_dir: str,
    period: StudyPeriod = StudyPeriod(),
) -> DataFrame:
    """Write `bars` (one row per tradable ticker and day) and `quarantine` (unparseable rows)."""
    raw_bars = tables.DAILY_BARS.read(spark, bars_path)
    listings = tables.LISTINGS.read(spark, listings_path)
    write_table(get_unparseable_bars(raw_bars), f"{output_dir}/quarantine")
    bars = get_study_bars(raw_bars, listings, period).drop("ingest_seq")
    bars_with_turnover = bars.withColumn("turnover", turnover("close_price", "volume"))
    return write_table(bars_with_turnover, f"{output_dir}/bars", sort_by=PANEL_KEY)


def load_reports(
    spark: SparkSession,
    reports_path: str,
    listings_path: str,
    output_dir: str,
    period: StudyPeriod = StudyPeriod(),
    names: Mapping[str, str] = RATIO_NAMES,
) -> DataFrame:
    """Write `reports` (one row per tradable ticker and quarter) and `quarantine` (invalid quarters)."""
    raw_reports = tables.read_reports(spark, reports_path, names=names)
    listings = tables.LISTINGS.read(spark, listings_path)
    require_non_empty(raw_reports, f"There are no ratio reports at {reports_path}")
    write_table(filter_undated_reports(raw_reports, period), f"{output_dir}/quarantine")
    reports = in_universe(deduplicate_reports(raw_reports, period, names), listings)
    output_df = reports.select(*REPORT_KEY, "report_date", *get_ratio_columns(reports))
    return write_table(output_df, f"{output_dir}/reports", sort_by=REPORT_KEY)


def write_restatement_history(
    spark: SparkSession,
    reports_path: str,
    output_path: str,
    period: StudyPeriod = StudyPeriod(),
) -> DataFrame:
    """Write every version of each report, unlike `load_reports`, which keeps only the first."""
    files.require_no_path_overlap(spark, output_path, reports_path)
    versions = build_report_versions(
        tables.RATIO_REPORTS.read(spark, reports_path), period
    )
    return write_table(versions, output_path, sort_by=[*REPORT_KEY, "version_no"])


def flatten_responses(
    spark: SparkSession, responses_path: str, output_dir: str
) -> DataFrame:
    """Flatten raw responses and write `leaves` (long format), `ratios` (wide format) and `failed`.

    If there are too many columns for one table, they overflow into `ratios_2`, `ratios_3` and so on.
    """
    parsed = _parse_and_record_failures(spark, responses_path, output_dir)
    leaves = write_table(responses.explode_ratio_leaves(parsed), f"{output_dir}/leaves")
    for table_no, wide_df in enumerate(responses.pivot_ratio_tables(parsed), start=1):
        write_table(
            wide_df, f"{output_dir}/ratios" + (f"_{table_no}" if table_no > 1 else "")
        )
    return leaves


def audit_ratio_map(
    spark: SparkSession, responses_path: str, names: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Check a rename map against raw responses, and write the `audit` and `failed` tables."""
    parsed = _parse_and_record_failures(spark, responses_path, output_dir, names={})
    return write_table(responses.audit_ratio_map(parsed, names), f"{output_dir}/audit")


def merge_responses(
    spark: SparkSession,
    reports_path: str,
    responses_path: str,
    output_dir: str,
    period: StudyPeriod = StudyPeriod(),
) -> DataFrame:
    """Insert missing quarters from raw responses into `reports`, leaving existing rows unchanged.

    The first run initializes the table from `reports_path`. Also writes `failed` and `invalid`.
    """
    table = KeyedTable(spark, f"{output_dir}/reports", REPORT_KEY, "fiscal_year")
    if not table.exists():
        initial_reports = deduplicate_reports(
            tables.RATIO_REPORTS.read(spark, reports_path), period
        )
        null_response_id = lit(None).cast("bigint").alias("response_id")
        origin = lit("stored").alias("origin")
        table.upsert(
            initial_reports.select(*REPORT_KEY, origin, null_response_id, *RATIOS)
        )

    parsed = _parse_and_record_failures(spark, responses_path, output_dir)
    write_table(
        responses.filter_invalid_records(parsed, period), f"{output_dir}/invalid"
    )
    incoming = responses.get_earliest_reports(parsed, period)
    existing = table.read(near=incoming)
    new_reports = incoming.join(existing, list(REPORT_KEY), "left_anti")
    table.upsert(
        new_reports.withColumn("origin", lit("response")).select(*existing.columns)
    )
    return table.read()


def _parse_and_record_failures(
    spark: SparkSession,
    path: str,
    output_dir: str,
    names: Mapping[str, str] = RATIO_NAMES,
) -> DataFrame:
    parsed = materialize(
        responses.parse_responses(tables.RATIO_RESPONSES.read(spark, path), names)
    )
    write_table(responses.get_failed_responses(parsed), f"{output_dir}/failed")
    return parsed
