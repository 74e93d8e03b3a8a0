"""Flatten and deduplicate quarterly ratio reports, and join them to daily bars."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    last_day,
    lead,
    least,
    lit,
    min_by,
    sequence,
    to_date,
    trunc,
)
from pyspark.sql.types import StructType

from factorloom.columns import RATIO_NAMES, RATIOS, REPORT_KEY, ratio_name
from factorloom.functions.dates import quarter_start_date
from factorloom.functions.numbers import finite, quoted
from factorloom.operators.cleaning import nullify_non_finite, select_quarantine_rows
from factorloom.operators.joins import asof_join, lookup_join
from factorloom.operators.rolling import series_window, expanding_window
from factorloom.settings import StudyPeriod

# Days after the end of a quarter by which most companies have reported.
PUBLICATION_LAG_DAYS = 45


def has_valid_quarter(period: StudyPeriod = StudyPeriod()) -> Column:
    """Return whether the quarter is 1-4 and the fiscal year is in the study period (never null)."""
    year_in_range = col("fiscal_year").between(
        period.first_fiscal_year, period.last_fiscal_year
    )
    return coalesce(year_in_range & col("fiscal_quarter").between(1, 4), lit(False))


def filter_undated_reports(
    raw_reports: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Return the raw reports without a valid quarter, unchanged, for quarantine."""
    return select_quarantine_rows(raw_reports, ~has_valid_quarter(period))


def flatten_ratios(
    raw_reports: DataFrame, rename_map: Mapping[str, str] = RATIO_NAMES
) -> DataFrame:
    """Flatten the `ratios` struct into one column per leaf field, renamed using `rename_map`.

    If several fields map to the same name, the first finite value in schema order is used.
    """
    columns_by_name = defaultdict(list)
    for path in _iter_leaf_paths(raw_reports.schema["ratios"].dataType):
        columns_by_name[ratio_name(path, rename_map)].append(
            col(".".join(map(quoted, ("ratios", *path))))
        )
    ratio_exprs = {
        name: coalesce(*map(finite, columns)) if len(columns) > 1 else columns[0]
        for name, columns in columns_by_name.items()
    }
    return raw_reports.withColumns(ratio_exprs).drop("ratios")


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in _iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def get_ratio_columns(df: DataFrame) -> list[str]:
    """Return the names of the standard ratio columns present in `df`."""
    return [name for name in RATIOS if name in df.columns]


def deduplicate_reports(
    raw_reports: DataFrame,
    period: StudyPeriod = StudyPeriod(),
    rename_map: Mapping[str, str] = RATIO_NAMES,
) -> DataFrame:
    """Keep the first ingested report per ticker and quarter, with the quarter start as `report_date`.

    Restatements never overwrite values or fill nulls. Supports streaming DataFrames.
    """
    flattened = nullify_non_finite(
        flatten_ratios(raw_reports.where(has_valid_quarter(period)), rename_map)
    )
    value_columns = ["fetched_at", *get_ratio_columns(flattened)]
    deduplicated = flattened.groupBy(*REPORT_KEY).agg(
        F.min("ingest_seq").alias("ingest_seq"),
        count("*").alias("n_deliveries"),
        *[min_by(name, "ingest_seq").alias(name) for name in value_columns],
    )
    return deduplicated.withColumn(
        "report_date", quarter_start_date("fiscal_year", "fiscal_quarter")
    )


def with_dated_report(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join each bar to the latest report whose quarter has started.

    Both inputs must be deduplicated. This introduces look-ahead bias, as bars get figures before
    they were published; `with_known_report` avoids it.
    """
    ratios = reports.select("ticker", "report_date", *get_ratio_columns(reports))
    return asof_join(bars, ratios, ["ticker"], "trade_date", "report_date")


def with_published_report(
    bars: DataFrame, reports: DataFrame, lag_days: int = PUBLICATION_LAG_DAYS
) -> DataFrame:
    """Join each deduplicated bar to the latest report whose quarter ended at least `lag_days` earlier.

    This avoids look-ahead bias in backfilled data, where fetch times don't reflect publication dates.
    """
    quarter_end = last_day(add_months("report_date", 2))
    published_on = date_add(quarter_end, lag_days).alias("published_on")
    ratios = reports.select(
        "ticker", "report_date", published_on, *get_ratio_columns(reports)
    )
    return asof_join(bars, ratios, ["ticker"], "trade_date", "published_on")


def with_known_report(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each deduplicated bar to the latest quarter's report fetched before its trade date."""
    arrival_window = Window.partitionBy("ticker").orderBy(
        "known_from", desc("report_date")
    )
    latest_known = (
        reports.withColumn("known_from", date_add(to_date("fetched_at"), 1))
        .withColumn(
            "_newest", F.max("report_date").over(expanding_window(arrival_window))
        )
        .where(col("report_date") == col("_newest"))
        .select("ticker", "report_date", "known_from", *get_ratio_columns(reports))
    )
    return asof_join(bars, latest_known, ["ticker"], "trade_date", "known_from")


def forward_fill_reports(
    reports: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Forward-fill deduplicated reports to one row per ticker and `quarter` (at most four a year)."""
    next_report_date = lead("report_date").over(series_window(on="report_date"))
    fill_until = coalesce(add_months(next_report_date, -3), _last_quarter(period))
    quarters = sequence("report_date", "_until", expr("interval 3 months"))
    return reports.withColumn("_until", fill_until).select(
        "ticker",
        explode(quarters).alias("quarter"),
        "report_date",
        *get_ratio_columns(reports),
    )


def with_effective_report(
    bars: DataFrame, filled_reports: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Equi-join version of `with_dated_report` for raw bars, whose count per ticker is unbounded."""
    quarter = least(trunc("trade_date", "quarter"), _last_quarter(period))
    keyed_bars = bars.withColumn("quarter", quarter)
    return lookup_join(keyed_bars, filled_reports, ["ticker", "quarter"], "left").drop(
        "quarter"
    )


def _last_quarter(period: StudyPeriod) -> Column:
    return lit(date(period.last_fiscal_year, 10, 1))
