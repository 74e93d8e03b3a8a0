"""Incrementally update the bar and price factor tables with new, late and corrected bars.

An incoming record only replaces a stored bar with a lower ingest_seq. Batches are therefore
idempotent and can be applied in any order, and an interrupted job is resumed by rerunning it.
"""

import logging
import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    explode,
    last_day,
    lit,
    to_date,
    trunc,
)

from factorloom.columns import PANEL_KEY, PRICE_FEATURES
from factorloom.errors import InputError
from factorloom.operators import lookback
from factorloom.operators.bars import (
    get_current_bars,
    parse_bars,
    fetched_before,
    get_bars_to_upsert,
    get_unparseable_bars,
)
from factorloom.operators.factors import with_price_factors
from factorloom.session import run_concurrently
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.partitioning import by_month
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import DAILY_BARS, write_table

logger = logging.getLogger(__name__)


def get_bar_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the current bar table, partitioned by month so daily loads touch few partitions."""
    return KeyedTable(spark, f"{store_dir}/bars", PANEL_KEY, by_month("trade_date"))


def read_batch_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the number of bars inserted and updated by each batch."""
    commits = get_bar_table(spark, store_dir).commits(
        "batch string, n_inserted long, n_updated long"
    )
    totals = [F.sum(name).alias(name) for name in ("n_inserted", "n_updated")]
    return commits.dropna().groupBy("batch").agg(*totals)


def upsert_bars(raw_bars: DataFrame, store_dir: str, batch_name: str) -> None:
    """Upsert a named batch of raw bars into the bar table, quarantining unparseable records."""
    if not re.fullmatch(r"[\w-]+", batch_name):
        raise InputError(
            f"A batch name becomes a folder name, so it cannot be {batch_name!r}"
        )
    spark = raw_bars.sparkSession
    table = get_bar_table(spark, store_dir)
    (changes, counts), _ = run_concurrently(
        spark,
        lambda: _materialize_and_count_changes(raw_bars, table),
        lambda: write_table(
            get_unparseable_bars(raw_bars), f"{store_dir}/quarantine/batch={batch_name}"
        ),
    )
    table.upsert(changes, {"batch": batch_name, **counts})
    logger.info("Applied the bar deliveries of %s: %s", batch_name, counts)


def backfill_bars(
    spark: SparkSession, bars_path: str, store_dir: str, cutoff_date: date
) -> DataFrame:
    """Load bars fetched before `cutoff_date`, then upsert the rest by calendar quarter fetched."""
    raw_bars = DAILY_BARS.read(spark, bars_path)
    table = get_bar_table(spark, store_dir)

    def run_initial_load() -> None:
        if not table.exists():
            upsert_bars(
                raw_bars.where(fetched_before(cutoff_date)), store_dir, "initial"
            )

    _, (incremental_bars, quarter_ranges) = run_concurrently(
        spark,
        run_initial_load,
        lambda: _materialize_with_quarter_ranges(
            raw_bars.where(~fetched_before(cutoff_date))
        ),
    )
    for start, end in quarter_ranges:
        batch = incremental_bars.where(~fetched_before(start) & fetched_before(end))
        upsert_bars(batch, store_dir, f"{start.year}Q{start.month // 3 + 1}")
    return table.read()


def get_price_factor_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the table of momentum, volatility and their input closes, partitioned by month."""
    return KeyedTable(
        spark, f"{store_dir}/price_factors", PANEL_KEY, by_month("trade_date")
    )


def update_price_factors(raw_bars: DataFrame, store_dir: str) -> None:
    """Recompute the rows that the incoming bars can affect, and upsert only those that changed.

    A late or corrected bar also changes the 120 rows after it. Only partitions within 120 rows of
    an incoming bar are read, so a new day scans about six months of history. The calendar of monthly
    row counts used for this pruning is committed together with the rows. The first call builds the
    table; bars inserted by later calls are flagged `is_new`.
    """
    spark = raw_bars.sparkSession
    table = get_price_factor_table(spark, store_dir)
    incoming = materialize(
        get_current_bars(raw_bars).select(*PANEL_KEY, "ingest_seq", "close_price")
    )
    if table.exists():
        calendar = spark.read.parquet(f"{table.path}/{table.state()['calendar']}")
        existing = _read_months(
            table, materialize(lookback.find_lookback_months(calendar, incoming))
        )
        changes = materialize(lookback.recompute_affected_factors(existing, incoming))
        calendar = lookback.count_monthly_rows(
            changes.where("is_added"), before=calendar
        )
    else:
        changes = with_price_factors(incoming.withColumn("is_new", lit(False)))
        calendar = lookback.count_monthly_rows(incoming)
    calendar_subdir = f"calendars/{uuid.uuid4().hex}"
    write_table(
        calendar, f"{table.path}/{calendar_subdir}", sort_by=lookback.TICKER_MONTH
    )
    table.upsert(changes.drop("is_added"), state={"calendar": calendar_subdir})


def backfill_price_factors(
    spark: SparkSession, bars_path: str, store_dir: str, cutoff_date: date
) -> DataFrame:
    """Build factors from bars fetched before `cutoff_date`, then apply the rest incrementally."""
    raw_bars = DAILY_BARS.read(spark, bars_path)
    table = get_price_factor_table(spark, store_dir)
    if not table.exists():
        update_price_factors(raw_bars.where(fetched_before(cutoff_date)), store_dir)
    update_price_factors(raw_bars.where(~fetched_before(cutoff_date)), store_dir)
    return table.read().select(*PANEL_KEY, *PRICE_FEATURES, "is_new")


def _materialize_and_count_changes(
    raw_bars: DataFrame, table: KeyedTable
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the bars to upsert, counting inserts and updates in the same pass."""
    incoming = get_current_bars(raw_bars)
    changes = incoming.withColumn("is_new", lit(True))
    if table.exists():
        changes = get_bars_to_upsert(incoming, table.read(near=parse_bars(raw_bars)))
    # Observe the counts after the last shuffle, where retried tasks are counted only once.
    observation = Observation()
    observed_changes = changes.observe(
        observation,
        count_if(col("is_new")).alias("n_inserted"),
        count_if(~col("is_new")).alias("n_updated"),
    )
    return materialize(observed_changes.drop("is_new")), observation.get


def _materialize_with_quarter_ranges(
    raw_bars: DataFrame,
) -> tuple[DataFrame, list[tuple[date, date]]]:
    """Return the materialized bars and the [start, end) dates of each quarter in `fetched_at`."""
    materialized = materialize(raw_bars)
    quarter_start = trunc(to_date("fetched_at"), "quarter")
    return materialized, sorted(
        materialized.select(quarter_start, add_months(quarter_start, 3))
        .distinct()
        .collect()
    )


def _read_months(table: KeyedTable, ticker_months: DataFrame) -> DataFrame:
    """Read the rows for the given tickers and months, pruning the partitions of other months."""
    month_bounds = explode(array("month", last_day("month"))).alias("trade_date")
    pruned_df = table.read(near=ticker_months.select("ticker", month_bounds))
    matched_df = pruned_df.select("*", lookback.month()).join(
        ticker_months, lookback.TICKER_MONTH, "left_semi"
    )
    return matched_df.select(*pruned_df.columns)
