"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import RATIO_NAMES
from factorloom.errors import InputError
from factorloom.plans import backtest, diagnostics, ingest, maintenance
from factorloom.plans.factor_table import (
    Feeds,
    build_factor_table,
    report_factor_changes,
)
from factorloom.plans.model_folder import ModelFolder
from factorloom.plans.reporting import report_importance, report_quality
from factorloom.plans.research import STAGES, Research
from factorloom.plans.training import (
    pick_stocks,
    train_under_embargo,
    train_walk_forward,
)
from factorloom.session import build_session
from factorloom.settings import (
    AccountConfig,
    ExitRule,
    LabelRule,
    StudyPeriod,
    TrainingConfig,
)
from factorloom.sources.tables import DAILY_BARS, HOLDINGS, PRICES

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_FEEDS = ("listings", "bars", "reports")
_PATH_HELP = {
    "listings": "Parquet table of the exchanges' ticker lists",
    "bars": "Parquet table of daily bar deliveries",
    "reports": "Parquet table of quarterly ratio deliveries",
    "responses": "Parquet table of the vendor's raw answers",
    "factors": "Parquet factor table",
    "prices": "Parquet table with ticker, trade_date and close_price",
    "holdings": "Parquet table of booked positions",
    "table": "any Parquet table",
    "model-dir": "folder of predictions, thresholds, importance and the final model",
    "store": "folder of the stored bars and price factors",
    "output": "folder to write to",
}
# Config fields exposed as CLI options of the same name. Types and defaults come from the class.
_CONFIG_HELP = {
    LabelRule: {
        "min_gain": "the gain that counts as a success, as a fraction",
        "horizon": "the trading days within which the gain must come",
        "min_closes": "the closes within the horizon that a known outcome needs",
    },
    TrainingConfig: {
        "n_folds": "the number of walk-forward folds",
        "label_gap_days": "the calendar days between features and their label",
    },
    AccountConfig: {
        "capital": "the starting cash",
        "allocation": "the money spent on each purchase",
        "max_positions": "the most positions held at once",
        "fee": "the fee on purchases and sales, as a fraction",
    },
    ExitRule: {
        "min_profit": "the gain from which the trailing stop applies",
        "trail": "the fall from the peak that triggers the stop",
        "max_days": "the calendar days after which a position is sold",
    },
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job, show the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options).show(truncate=False)
    except InputError as error:
        print(f"factorloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the labelled factor table from the feeds."""
    return build_factor_table(
        spark, _build_feeds(options), options.output, _build_label_rule(options)
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show which factor rows the deliveries since a date added, removed, revised or relabelled."""
    feeds = _build_feeds(options)
    label_rule = _build_label_rule(options)
    return report_factor_changes(
        spark, feeds, options.since, options.output, label_rule
    )


def _restatements(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List every version of each quarterly report."""
    return ingest.write_restatement_history(spark, options.reports, options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and evaluate on walk-forward folds, and save the final model."""
    return train_walk_forward(
        spark, options.factors, options.model_dir, _build_training_config(options)
    )


def _train_embargoed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the folds under an embargo, and compare their AUC with that of a training without."""
    config = _build_config(TrainingConfig, options, embargo_rows=options.horizon)
    paths = (options.factors, options.model_dir)
    return train_under_embargo(spark, *paths, config, options.baseline)


def _backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Trade the stored predictions week by week."""
    paths = (options.prices, options.model_dir, options.index, options.output)
    return backtest.run_backtest(spark, *paths, *_build_trading_rules(options))


def _exposure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure each run's backtest against the index: excess return, beta and alpha."""
    inputs = _read_trading_inputs(spark, options)
    return backtest.report_market_exposure(
        *inputs, options.output, *_build_trading_rules(options)
    )


def _orders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List what each book should sell and buy on its latest trading Friday."""
    inputs = (
        HOLDINGS.read(spark, options.holdings),
        *_read_trading_inputs(spark, options),
    )
    orders = backtest.write_order_sheet(
        *inputs, options.output, *_build_trading_rules(options)
    )
    return orders.orderBy("run_id", "order_no")


def _importance(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the features by their stored importance."""
    return report_importance(spark, options.model_dir, options.output)


def _research(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the four stages of a study, or some of them, reusing those that are finished."""
    study = Research(
        spark,
        _build_feeds(options),
        options.index,
        options.output,
        _build_label_rule(options),
        _build_training_config(options),
        *_build_trading_rules(options),
    )
    study.run(options.stages, options.force)
    progress = [(stage, study.is_finished(stage)) for stage in STAGES]
    if all(is_finished for _, is_finished in progress):
        return study.summary()
    return spark.createDataFrame(progress, "stage string, is_finished boolean")


def _pick(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the latest day's liquid stocks with the final model."""
    bundle_path = ModelFolder(spark, options.model_dir).bundle_path
    return pick_stocks(
        spark, _build_feeds(options), bundle_path, options.output
    ).orderBy("pick_rank")


def _quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile the numeric columns of a table and warn about implausible ones."""
    return report_quality(spark, options.table, options.output)


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply one batch of bar deliveries to the stored bars and price factors."""
    deliveries = DAILY_BARS.read(spark, options.bars)
    maintenance.upsert_bars(deliveries, options.store, options.batch)
    maintenance.update_price_factors(deliveries, options.store)
    return maintenance.read_batch_counts(spark, options.store)


def _audit_bars(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check each stock's bars for gaps, corrections and impossible closes."""
    return diagnostics.audit_bar_feed(
        spark, options.bars, options.index, options.output
    )


def _audit_ratios(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the map of ratio names against the vendor's raw answers."""
    return ingest.audit_ratio_map(
        spark, options.responses, _resolve_ratio_names(options), options.output
    )


def _factor_returns(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure how well each feature orders a day's stocks by their later returns."""
    return diagnostics.report_factor_returns(spark, options.factors, options.output)


def _folds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Lay out walk-forward folds whose training labels end before their test period."""
    fold_params = (options.n_folds, options.label_gap_days, options.horizon)
    return diagnostics.plan_embargoed_folds(
        spark, options.factors, options.output, *fold_params
    )


def _hits(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure how often and how soon the stored signals made the required gain."""
    model_folder = ModelFolder(spark, options.model_dir)
    return diagnostics.report_signal_hits(
        PRICES.read(spark, options.prices),
        model_folder.read_predictions(),
        model_folder.read_thresholds(),
        options.output,
        _build_config(LabelRule, options),
    )


def _build_config[T](kind: type[T], options: argparse.Namespace, **kwargs: object) -> T:
    return kind(
        **{name: getattr(options, name) for name in _CONFIG_HELP[kind]}, **kwargs
    )


def _build_trading_rules(options: argparse.Namespace) -> tuple[AccountConfig, ExitRule]:
    return _build_config(AccountConfig, options), _build_config(ExitRule, options)


def _read_trading_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, ...]:
    """Read the prices, predictions, thresholds and benchmark."""
    model_folder = ModelFolder(spark, options.model_dir)
    prices = PRICES.read(spark, options.prices)
    benchmark = backtest.read_benchmark(spark, options.index)
    return (
        prices,
        model_folder.read_predictions(),
        model_folder.read_thresholds(),
        benchmark,
    )


def _build_label_rule(options: argparse.Namespace) -> LabelRule:
    return _build_config(LabelRule, options, direction=options.label)


def _build_training_config(options: argparse.Namespace) -> TrainingConfig:
    return _build_config(
        TrainingConfig,
        options,
        embargo_rows=options.horizon if options.embargo else None,
    )


def _resolve_ratio_names(options: argparse.Namespace) -> dict[str, str]:
    return {**RATIO_NAMES, **dict(options.ratio)}


def _add_config_arguments(
    parser: argparse.ArgumentParser, kind: type, *names: str
) -> None:
    """Add CLI options for the named fields of a config class (default: all exposed fields)."""
    for name in names or _CONFIG_HELP[kind]:
        flag = "--" + name.replace("_", "-")
        default = getattr(kind, name)
        help_text = f"{_CONFIG_HELP[kind][name]} (default: {default:g})"
        parser.add_argument(
            flag, type=type(default), default=default, metavar="N", help=help_text
        )


def _build_feeds(options: argparse.Namespace) -> Feeds:
    period = StudyPeriod.covering(options.start, options.end)
    return Feeds(
        options.listings,
        options.bars,
        options.reports,
        period,
        _resolve_ratio_names(options),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "factorloom", description="Equity factor research on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, command: Command, *paths: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_HELP[path]
            )
        return subparser

    build = add_job("build", _build, *_FEEDS, "output")
    changes = add_job("changes", _changes, *_FEEDS, "output")
    add_job("restatements", _restatements, "reports", "output")
    train = add_job("train", _train, "factors", "model-dir")
    embargoed = add_job("train-embargoed", _train_embargoed, "factors", "model-dir")
    trading_parsers = (
        add_job("backtest", _backtest, "prices", "model-dir", "output"),
        add_job("exposure", _exposure, "prices", "model-dir", "output"),
        add_job("orders", _orders, "holdings", "prices", "model-dir", "output"),
    )
    add_job("importance", _importance, "model-dir", "output")
    research = add_job("research", _research, *_FEEDS, "output")
    pick = add_job("pick", _pick, *_FEEDS, "model-dir", "output")
    add_job("quality", _quality, "table", "output")
    update = add_job("update", _update, "bars", "store")
    audit_bars = add_job("audit-bars", _audit_bars, "bars", "output")
    audit_ratios = add_job("audit-ratios", _audit_ratios, "responses", "output")
    add_job("factor-returns", _factor_returns, "factors", "output")
    folds = add_job("folds", _folds, "factors", "output")
    hits = add_job("hits", _hits, "prices", "model-dir", "output")

    for subparser in (build, changes, research, pick):
        subparser.add_argument(
            "--start", type=date.fromisoformat, default=StudyPeriod.start
        )
        subparser.add_argument(
            "--end", type=date.fromisoformat, default=StudyPeriod.end
        )
    for subparser in (build, changes, research):
        subparser.add_argument(
            "--label", choices=("forward", "trailing"), default="forward"
        )
    for subparser in (build, changes, research, pick, audit_ratios):
        subparser.add_argument(
            "--ratio",
            nargs=2,
            action="append",
            default=[],
            metavar=("PATH", "NAME"),
            help="read a standard ratio from this flattened, lower-case vendor path too",
        )
    for subparser in (build, changes, research, hits):
        _add_config_arguments(subparser, LabelRule)
    for subparser in (train, embargoed, folds):
        _add_config_arguments(subparser, LabelRule, "horizon")
    for subparser in (train, embargoed, research, folds):
        _add_config_arguments(subparser, TrainingConfig)
    for subparser in (train, research):
        help_text = "train only on labels whose horizon ends before the test period"
        subparser.add_argument("--embargo", action="store_true", help=help_text)
    for subparser in (*trading_parsers, research):
        _add_config_arguments(subparser, AccountConfig)
        _add_config_arguments(subparser, ExitRule)
    for subparser in (*trading_parsers, research, audit_bars):
        subparser.add_argument(
            "--index", metavar="PATH", help="Parquet table of index bars"
        )
    changes.add_argument(
        "--since", required=True, type=date.fromisoformat, metavar="DATE"
    )
    embargoed.add_argument(
        "--baseline", metavar="PATH", help="model folder of a plain training"
    )
    research.add_argument(
        "--stages", nargs="+", choices=list(STAGES), default=list(STAGES)
    )
    research.add_argument("--force", action="store_true", help="redo finished stages")
    update.add_argument(
        "--batch", required=True, help="the name under which to record the batch"
    )
    return parser
