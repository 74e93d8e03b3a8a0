"""Streaming jobs for the vendor's bar and report feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, min_by, struct, unix_date

from factorloom.columns import (
    CORE_RATIOS,
    PANEL_KEY,
    PRICE_FEATURES,
    RATIOS,
    REPORT_KEY,
)
from factorloom.operators import factors, reports
from factorloom.operators.bars import parse_bars, deduplicate_bars, get_unparseable_bars
from factorloom.operators.ordering import top_k_per_group
from factorloom.settings import LiquidityThresholds, StudyPeriod
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.partitioning import Buckets
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import DAILY_BARS, RATIO_REPORTS
from factorloom.streaming.runner import (
    Pace,
    Sink,
    append_once,
    read_appended,
    run_streams,
)

_BAR_FIELDS = ("trade_date", "ingest_seq", "close_price", "volume")


def enrich_bars(
    spark: SparkSession,
    bars_path: str,
    reports_path: str,
    output_dir: str,
    period: StudyPeriod = StudyPeriod(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Enrich each parseable bar with the ratios effective on its date and append it to `bars`.

    Unparseable records go to `quarantine`. The reports are read once, when the job starts.
    """
    deduplicated_reports = reports.deduplicate_reports(
        RATIO_REPORTS.read(spark, reports_path), period
    )
    effective_reports = reports.forward_fill_reports(deduplicated_reports, period)
    effective_reports = materialize(
        effective_reports.select("ticker", "quarter", "report_date", *CORE_RATIOS)
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            get_unparseable_bars(batch_df), f"{output_dir}/quarantine", batch_id
        )
        bars = parse_bars(batch_df).select("ingest_seq", *PANEL_KEY, "close_price")
        enriched_bars = reports.with_effective_report(bars, effective_reports, period)
        append_once(enriched_bars, f"{output_dir}/bars", batch_id)

    stream = DAILY_BARS.stream(spark, bars_path, pace.files_per_batch)
    run_streams(pace, Sink(stream, enrich_batch, f"{output_dir}/checkpoint"))
    return read_appended(spark, f"{output_dir}/bars")


def keep_first_reports(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    period: StudyPeriod = StudyPeriod(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the first fetched version of each report into `reports`, regardless of arrival order.

    A second, stateless query writes records without a valid quarter to `quarantine`.
    """
    table = KeyedTable(spark, f"{output_dir}/reports", REPORT_KEY, "fiscal_year")
    raw_reports = RATIO_REPORTS.stream(spark, reports_path, pace.files_per_batch)
    deduplicated_reports = reports.deduplicate_reports(raw_reports, period)
    updates = deduplicated_reports.select(
        *REPORT_KEY, "ingest_seq", "n_deliveries", *RATIOS
    )

    def quarantine_undated_reports(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            reports.filter_undated_reports(batch_df, period),
            f"{output_dir}/quarantine",
            batch_id,
        )

    run_streams(
        pace,
        Sink(
            updates,
            lambda batch_df, _: table.upsert(batch_df),
            f"{output_dir}/checkpoint",
        ),
        Sink(
            raw_reports,
            quarantine_undated_reports,
            f"{output_dir}/quarantine_checkpoint",
        ),
    )
    return table.read()


def track_latest_factors(
    spark: SparkSession,
    bars_path: str,
    output_dir: str,
    liquidity: LiquidityThresholds = LiquidityThresholds(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each ticker's latest liquidity, momentum and volatility into `factors`.

    Each row also stores the bars in its lookback window. Bars are inserted and updated but never
    deleted, so an older bar cannot re-enter the window, however late its correction arrives.
    """
    table = KeyedTable(spark, f"{output_dir}/factors", ["ticker"], Buckets(("ticker",)))

    def upsert_factors(batch_df: DataFrame, _: int) -> None:
        bars = parse_bars(batch_df).select("ticker", *_BAR_FIELDS)
        if table.exists():
            tickers = batch_df.select("ticker").distinct()
            existing_factors = table.read(near=tickers).join(
                tickers, "ticker", "left_semi"
            )
            bars = bars.unionByName(
                existing_factors.select("ticker", inline("recent_bars"))
            )
        table.upsert(_compute_latest_factors(deduplicate_bars(bars), liquidity))

    stream = DAILY_BARS.stream(spark, bars_path, pace.files_per_batch)
    run_streams(pace, Sink(stream, upsert_factors, f"{output_dir}/checkpoint"))
    return table.read().drop("recent_bars")


def _compute_latest_factors(
    bars: DataFrame, liquidity: LiquidityThresholds
) -> DataFrame:
    date_desc_order = [-unix_date("trade_date")]
    recent_bars = top_k_per_group(
        bars, ["ticker"], date_desc_order, factors.PRICE_HISTORY_ROWS, "age"
    )
    bars_with_factors = factors.with_price_factors(
        factors.with_avg_turnover(recent_bars)
    )
    output_columns = ("trade_date", "close_price", "avg_turnover", *PRICE_FEATURES)
    latest_factors = bars_with_factors.groupBy("ticker").agg(
        *[min_by(name, "age").alias(name) for name in output_columns],
        collect_list(struct(*_BAR_FIELDS)).alias("recent_bars"),
    )
    return latest_factors.withColumn("is_liquid", factors.is_liquid(liquidity))
