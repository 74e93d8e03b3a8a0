"""Forward-return analysis of signals and features: hit rates and rank correlations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    call_function,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    lit,
    median,
    nullifzero,
    posexplode,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.columns import PANEL_KEY
from factorloom.functions.numbers import finite, is_valid_price
from factorloom.operators.joins import lookup_join
from factorloom.operators.labels import with_max_return
from factorloom.operators.metrics import filter_valid_scores
from factorloom.operators.ordering import with_running_totals
from factorloom.operators.rolling import series_window
from factorloom.operators.signals import is_signal, with_threshold
from factorloom.operators.spreading import (
    ROWS_PER_TASK,
    repartition_by_group,
    repartition_for_dedup,
)
from factorloom.settings import LabelRule
from factorloom.sources.scratch import materialize

# One month, six months and two years, in trading days.
RETURN_HORIZONS = (21, 120, 504)
# The spread compares stocks with a daily percentile rank above TOP_SHARE to those up to BOTTOM_SHARE.
BOTTOM_SHARE, TOP_SHARE = 0.3, 0.7

_DAILY_METRICS_SCHEMA = pa.schema(
    {
        "place": pa.int32(),
        "horizon_rows": pa.int32(),
        "ic": pa.float64(),
        "spread": pa.float64(),
    }
)


def compute_days_to_gain(panel: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Compute `wait_days` until the target gain, for each priced row with enough future prices.

    `wait_days` is null if the gain is not reached within the horizon. Each ticker's history, whose
    size is bounded by the calendar, is searched with binary lifting: blocks of 256, 128, ... rows
    are skipped if their maximum price is too low, which takes 9 steps for 504 rows.
    """
    ticker_window = series_window()
    prices = with_max_return(_select_prices(panel), rule).withColumn(
        "best0", col("close_price")
    )
    levels = range(rule.horizon.bit_length())
    for level in levels[:-1]:
        block_max = greatest(
            f"best{level}", lead(f"best{level}", 2**level).over(ticker_window)
        )
        prices = prices.withColumn(f"best{level + 1}", block_max)
    block_maxima = array(*[f"best{level}" for level in levels]).alias("bests")
    day_struct = struct("trade_date", "close_price", "best_close", block_maxima)
    histories = prices.groupBy("ticker").agg(
        sort_array(collect_list(day_struct)).alias("days")
    )

    def compute_outcome(day: Column, index: Column) -> Column:
        def meets_min_gain(price: Column) -> Column:
            return price / day.close_price - 1 >= rule.min_gain

        def advance_search(position: Column, level: Column) -> Column:
            block_size = call_function("shiftleft", lit(1), level)
            return when(
                meets_min_gain(get("days", position).bests[level]), position
            ).otherwise(position + block_size)

        first_hit = get(
            "days", aggregate(lit(list(reversed(levels))), index + 1, advance_search)
        )
        wait_days = when(
            meets_min_gain(day.best_close),
            datediff(first_hit.trade_date, day.trade_date),
        )
        is_known = day.close_price.isNotNull() & day.best_close.isNotNull()
        return struct(day.trade_date, is_known, wait_days)

    outcomes = inline(transform("days", compute_outcome)).alias(
        "trade_date", "is_known", "wait_days"
    )
    return histories.select("ticker", outcomes).where("is_known").drop("is_known")


def compute_signal_hit_rates(
    scores: DataFrame,
    thresholds: DataFrame,
    panel: DataFrame,
    rule: LabelRule = LabelRule(),
) -> DataFrame:
    """Compute each run's signal hit rate, median days to gain and lift over all its scored rows."""
    score_outcomes = lookup_join(
        filter_valid_scores(scores), compute_days_to_gain(panel, rule), PANEL_KEY
    )
    has_signal = is_signal(col("threshold"))
    signal_wait_days = when(has_signal, col("wait_days"))
    hit_rate = try_divide(F.count(signal_wait_days), count_if(has_signal))
    base_rate = F.count("wait_days") / F.count("*")
    outcomes_by_run = with_threshold(score_outcomes, thresholds).groupBy("run_id")
    return outcomes_by_run.agg(
        F.count("*").alias("n_scores"),
        count_if(has_signal).alias("n_signals"),
        F.count(signal_wait_days).alias("n_hits"),
        hit_rate.alias("hit_rate"),
        base_rate.alias("base_rate"),
        try_divide(hit_rate, base_rate).alias("lift"),
        # The exact median buffers one count per distinct value, so the calendar bounds its memory.
        median(signal_wait_days).alias("median_wait_days"),
    )


def compute_factor_returns(
    factors: DataFrame,
    features: Sequence[str],
    horizons: Sequence[int] = RETURN_HORIZONS,
    max_rows_per_day: int = ROWS_PER_TASK,
) -> DataFrame:
    """Summarize the daily information coefficient (IC) and return spread per feature and horizon.

    A day's `ic` is the rank correlation between the feature and the forward return. Its spread is
    the mean return of the top-ranked stocks minus that of the bottom-ranked. Days with at most
    `max_rows_per_day` rows are ranked in a single task. Larger days are ranked with distributed
    running totals, so they can be any size.
    """
    # One row per day.
    daily_counts = factors.groupBy("trade_date").count()
    n_rows, max_daily_count = daily_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    feature_values = array(*map(finite, features)).cast("array<double>").alias("values")
    forward_returns = {
        f"return{h}": lead("close_price", h).over(series_window()) / col("close_price")
        - 1
        for h in horizons
    }
    df = _select_prices(repartition_for_dedup(factors, ["ticker"]), feature_values)
    df = df.withColumns(forward_returns).drop("ticker", "close_price")
    if max_daily_count <= max_rows_per_day:
        daily_metrics = _compute_daily_metrics_local(df, n_rows, horizons)
    else:
        oversized_days = broadcast(daily_counts.where(col("count") > max_rows_per_day))
        small_days_df, large_days_df = (
            lookup_join(df, oversized_days, ["trade_date"], how)
            for how in ("anti", "semi")
        )
        large_day_metrics = _compute_daily_metrics_distributed(
            large_days_df, len(features), horizons
        )
        daily_metrics = _compute_daily_metrics_local(
            small_days_df, n_rows, horizons
        ).unionByName(large_day_metrics)

    # Placeholder rows with null metrics keep every feature and horizon in the report.
    placeholders = factors.sparkSession.range(len(features), numPartitions=1).select(
        col("id").cast("int").alias("place"),
        explode(lit(list(horizons))).alias("horizon_rows"),
    )
    return (
        daily_metrics.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            get(lit(list(features)), col("place")).alias("feature"), "horizon_rows"
        )
        .agg(
            F.count("ic").alias("n_dates"),
            avg("ic").alias("mean_ic"),
            stddev_samp("ic").alias("std_ic"),
            avg("spread").alias("mean_spread"),
        )
    )


def _select_prices(panel: DataFrame, *extra_cols: Column) -> DataFrame:
    price = when(is_valid_price("close_price"), col("close_price")).alias("close_price")
    return panel.dropDuplicates(list(PANEL_KEY)).select(*PANEL_KEY, price, *extra_cols)


def _compute_daily_metrics_local(
    df: DataFrame, n_rows: int, horizons: Sequence[int]
) -> DataFrame:
    """Compute `ic` and `spread` per day, feature and horizon where both feature and return vary."""

    def compute_day_metrics(day_table: pa.Table) -> pa.Table:
        values = (
            day_table["values"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
        ranks_by_feature = list(map(_dense_ranks, values.reshape(len(day_table), -1).T))
        records = []
        for horizon in horizons:
            returns = day_table[f"return{horizon}"].to_numpy()
            return_ranks = _dense_ranks(returns)
            for feature_index, feature_ranks in enumerate(ranks_by_feature):
                is_valid = (feature_ranks >= 0) & (return_ranks >= 0)
                if metrics := _ic_and_spread(
                    feature_ranks[is_valid], return_ranks[is_valid], returns[is_valid]
                ):
                    records.append(
                        dict(
                            zip(
                                _DAILY_METRICS_SCHEMA.names,
                                (feature_index, horizon, *metrics),
                            )
                        )
                    )
        return pa.Table.from_pylist(records, _DAILY_METRICS_SCHEMA)

    grouped_by_day = repartition_by_group(df, ["trade_date"], n_rows).groupBy(
        "trade_date"
    )
    return grouped_by_day.applyInArrow(
        compute_day_metrics, from_arrow_schema(_DAILY_METRICS_SCHEMA)
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each value, or -1 for NaN."""
    return np.where(np.isnan(values), -1, np.unique(values, return_inverse=True)[1])


def _average_ranks(dense_ranks: np.ndarray) -> np.ndarray:
    tie_counts = np.bincount(dense_ranks)
    return (tie_counts.cumsum() - (tie_counts - 1) / 2)[dense_ranks]


def _ic_and_spread(
    feature_dense_ranks: np.ndarray, return_dense_ranks: np.ndarray, returns: np.ndarray
) -> tuple[float, float | None] | None:
    n = len(returns)
    ranks = _average_ranks(feature_dense_ranks)
    x = ranks - (n + 1) / 2
    y = _average_ranks(return_dense_ranks) - (n + 1) / 2
    denominator = np.sqrt((x * x).sum() * (y * y).sum())
    if not denominator:
        return None
    top = returns[ranks / n > TOP_SHARE]
    bottom = returns[ranks / n <= BOTTOM_SHARE]
    return (x * y).sum() / denominator, (
        top.mean() - bottom.mean() if len(top) and len(bottom) else None
    )


def _compute_daily_metrics_distributed(
    df: DataFrame, n_features: int, horizons: Sequence[int]
) -> DataFrame:
    """Compute `ic` and `spread` for days that are too large for a single task."""
    ranked = _with_return_ranks(materialize(df), n_features, horizons)
    exploded = ranked.select("*", posexplode("values").alias("place", "value"))
    agg_exprs = []
    for h in horizons:
        return_rank = get(f"ranks{h}", col("place"))
        agg_exprs += [
            F.count(f"return{h}").alias(f"n{h}"),
            struct(
                F.sum(return_rank).alias("ranks"),
                F.sum(return_rank * return_rank).alias("squares"),
                F.sum(f"return{h}").alias("returns"),
            ).alias(f"sums{h}"),
        ]
    value_stats = (
        exploded.where("value is not null")
        .groupBy("trade_date", "place", "value")
        .agg(*agg_exprs)
    )
    value_stats = with_running_totals(
        value_stats, ["trade_date", "place"], ["value"], [f"n{h}" for h in horizons]
    )
    metrics = array(*map(_daily_metrics_struct, horizons)).alias("measures")
    daily_metrics = value_stats.groupBy("trade_date", "place").agg(metrics)
    return daily_metrics.select("place", inline("measures")).where("ic is not null")


def _centered_rank(count: str) -> Column:
    """Return the average rank of tied values minus the mean rank of their group."""
    return expr(f"{count}_before + ({count} - {count}_total) / 2d")


def _with_return_ranks(
    df: DataFrame, n_features: int, horizons: Sequence[int]
) -> DataFrame:
    """Add `ranks<h>` per horizon: the centered rank of `return<h>` among each feature's non-null rows."""
    return_cols = [f"return{h}" for h in horizons]
    return_key = ["trade_date", "horizon", "return"]
    count_cols = [f"has{i}" for i in range(n_features)]
    non_null_counts = [
        F.count(get("values", i)).alias(name) for i, name in enumerate(count_cols)
    ]
    exploded = df.select(
        "*", posexplode(array(*return_cols)).alias("horizon", "return")
    )
    return_counts = (
        exploded.where("return is not null").groupBy(*return_key).agg(*non_null_counts)
    )
    ranks = array(*map(_centered_rank, count_cols)).alias("ranks")
    ranks = materialize(
        with_running_totals(
            return_counts, return_key[:2], ["return"], count_cols
        ).select(*return_key, ranks)
    )
    for horizon_index, h in enumerate(horizons):
        horizon_ranks = ranks.where(col("horizon") == horizon_index).drop("horizon")
        horizon_ranks = horizon_ranks.toDF("trade_date", f"return{h}", f"ranks{h}")
        # Force a sort-merge join: there is nearly one rank per row, however small the compressed source looks.
        df = lookup_join(
            df, horizon_ranks.hint("merge"), ["trade_date", f"return{h}"], "left"
        )
    return df


def _daily_metrics_struct(horizon: int) -> Column:
    n = col(f"n{horizon}")
    sums = col(f"sums{horizon}")
    centered_rank = _centered_rank(f"n{horizon}")
    percentile_rank = (col(f"n{horizon}_before") + (n + 1) / 2) / nullifzero(
        f"n{horizon}_total"
    )

    def mean_return(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, sums.returns)), F.sum(when(condition, n))
        )

    denominator = sqrt(F.sum(n * centered_rank * centered_rank) * F.sum(sums.squares))
    return struct(
        lit(horizon).alias("horizon_rows"),
        try_divide(F.sum(centered_rank * sums.ranks), denominator).alias("ic"),
        (
            mean_return(percentile_rank > TOP_SHARE)
            - mean_return(percentile_rank <= BOTTOM_SHARE)
        ).alias("spread"),
    )
