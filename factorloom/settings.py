"""Study configuration. The default values define the baseline strategy."""

from dataclasses import dataclass
from datetime import date
from typing import Self

# Symbols that are not tradable stocks: the benchmark index, funds (FU) and one excluded issuer.
BENCHMARK = "VNINDEX"
EXCLUDED_TICKER_PARTS = ("FU", "EIB")

# Fallback buy threshold for runs that do not define one.
DEFAULT_THRESHOLD = 0.5399


@dataclass(frozen=True)
class StudyPeriod:
    """Inclusive ranges of the trading days and fiscal years under study."""

    start: date = date(2018, 1, 1)
    end: date = date(2025, 8, 28)
    first_fiscal_year: int = 2017
    last_fiscal_year: int = 2025

    def __post_init__(self) -> None:
        if self.start > self.end or self.first_fiscal_year > self.last_fiscal_year:
            raise ValueError(f"The period ends before it starts: {self}")

    @classmethod
    def covering(cls, start: date, end: date) -> Self:
        """Create a period for a date range, covering its fiscal years and the preceding one."""
        return cls(start, end, start.year - 1, end.year)


@dataclass(frozen=True)
class LiquidityThresholds:
    """Thresholds that a stock's mean turnover and close must strictly exceed to be tradable."""

    min_turnover: float = 1e9
    min_close: float = 5000.0


@dataclass(frozen=True)
class LabelRule:
    """Labelling rule: a positive is cheap, high quality and gains `min_gain` within `horizon` rows.

    `direction` is "forward" to use the following rows, or "trailing" to use the next-day closes of
    the preceding rows. With fewer than `min_closes` closes in that window the outcome is unknown,
    and the row is labelled 0 unless `drop_unknown` is set.
    """

    direction: str = "forward"
    horizon: int = 504
    min_closes: int = 120
    min_gain: float = 0.5
    rank_cutoff: float = 0.3
    drop_unknown: bool = False

    def __post_init__(self) -> None:
        if self.direction not in ("forward", "trailing"):
            raise ValueError(
                f"direction must be 'forward' or 'trailing', not {self.direction!r}"
            )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters of the boosted-tree classifier.

    Each round adds one tree of up to 2 ** `max_depth` leaves at `learning_rate`. Early stopping
    needs a holdout set, which is only split off with more than `min_rows_for_holdout` examples.
    """

    max_rounds: int = 500
    patience: int = 30
    tolerance: float = 1e-7
    learning_rate: float = 0.05
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    holdout_fraction: float = 0.1
    min_rows_for_holdout: int = 10_000
    seed: int = 42


@dataclass(frozen=True)
class TrainingConfig:
    """Walk-forward evaluation settings. Training uses all features except `excluded_features`.

    If `embargo_rows` is set to the label horizon, a fold trains only on examples whose outcome was
    known before its first test date. Set `n_shuffles` to 0 to skip permutation importance.
    """

    label_gap_days: int = 21
    n_folds: int = 5
    embargo_rows: int | None = None
    n_shuffles: int = 10
    excluded_features: tuple[str, ...] = ()
    boosting: BoostingConfig = BoostingConfig()


@dataclass(frozen=True)
class ExitRule:
    """Trailing stop and maximum holding period.

    Sell `trail` below the peak while the gain is at least `min_profit`, or after `max_days`.
    """

    min_profit: float = 0.2
    trail: float = 0.15
    max_days: int = 730


@dataclass(frozen=True)
class AccountConfig:
    """Capital and position limits of one portfolio. `fee` applies to both buys and sells."""

    capital: float = 1e9
    allocation: float = 1e8
    max_positions: int = 10
    fee: float = 0.0025
