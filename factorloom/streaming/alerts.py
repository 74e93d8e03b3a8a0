"""Generate sell alerts for open positions from a stream of prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size

from factorloom.functions.numbers import is_valid_price
from factorloom.operators.exits import find_exits, with_path
from factorloom.operators.market import WeeklyMarket
from factorloom.settings import ExitRule
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.partitioning import Buckets
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import HOLDINGS, PRICES
from factorloom.streaming.runner import (
    Pace,
    Sink,
    append_once,
    read_appended,
    run_streams,
)


def emit_exit_alerts(
    spark: SparkSession,
    prices_path: str,
    holdings_path: str,
    output_dir: str,
    exit_rule: ExitRule = ExitRule(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a row to `alerts` for the first Friday on which each open position meets an exit rule.

    A ticker's prices must arrive in date order across micro-batches. The `watch` state table stores
    each position's peak price and last processed date, so duplicate prices are ignored.
    """
    state_table = KeyedTable(
        spark, f"{output_dir}/watch", ["position_id"], Buckets(("position_id",))
    )
    holdings = HOLDINGS.read(spark, holdings_path)
    open_positions = holdings.where(
        col("exit_date").isNull() & is_valid_price("entry_price")
    ).select("position_id", "ticker", "entry_date", "entry_price")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        market = WeeklyMarket.of(batch_df, store=True)
        priced_positions = open_positions.join(
            market.prices.select("ticker").distinct(), "ticker"
        )
        price_paths = with_path(
            _get_unalerted_positions(materialize(priced_positions), state_table),
            market,
            after="seen_until",
        )
        n_weeks = size("path.slots")
        updated_positions = price_paths.where(n_weeks > 0).withColumn(
            "seen_until", market.fridays.date_of(col("path.first_week") + n_weeks - 1)
        )
        exit_results = materialize(
            find_exits(updated_positions, market.fridays, exit_rule, peak="peak")
        )
        has_exit = col("exit_date").isNotNull()
        alerts = exit_results.where(has_exit).selectExpr(
            "position_id",
            "exit_date as alert_date",
            "exit_price as price",
            "peak",
            "reason",
        )
        # Write alerts first: once the state is upserted, a replayed batch no longer produces them.
        append_once(alerts, f"{output_dir}/alerts", batch_id)
        state_table.upsert(
            exit_results.select(
                "position_id", "peak", "seen_until", has_exit.alias("fired")
            )
        )

    stream = PRICES.stream(spark, prices_path, pace.files_per_batch)
    run_streams(pace, Sink(stream, process_batch, f"{output_dir}/checkpoint"))
    return read_appended(spark, f"{output_dir}/alerts")


def _get_unalerted_positions(
    positions: DataFrame, state_table: KeyedTable
) -> DataFrame:
    """Return the positions that have no alert yet, with their current `peak` and `seen_until`."""
    initial_state = {"peak": col("entry_price"), "seen_until": col("entry_date")}
    if not state_table.exists():
        return positions.withColumns(initial_state)
    return materialize(
        positions.join(state_table.read(near=positions), "position_id", "left")
        .where(~col("fired").eqNullSafe(True))
        .withColumns(
            {name: coalesce(name, default) for name, default in initial_state.items()}
        )
        .drop("fired")
    )
