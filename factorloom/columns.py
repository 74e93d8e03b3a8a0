"""Column names for panel keys, vendor ratios and derived features."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from factorloom.errors import SchemaError

PANEL_KEY = ("ticker", "trade_date")
REPORT_KEY = ("ticker", "fiscal_year", "fiscal_quarter")
SCORE_KEY = ("run_id", "trade_date", "ticker")

# Maps the vendor's flattened ratio paths to short column names.
RATIO_NAMES = {
    "valuationratios_pricetoearning": "pe",
    "valuationratios_pricetobook": "pb",
    "valuationratios_pricetosales": "ps",
    "valuationratios_basiceps": "eps",
    "profitabilityratio_roe": "roe",
    "profitabilityratio_roa": "roa",
    "profitabilityratio_grossmargin": "grossmargin",
    "solvencyratio_debttoequityratio": "debttoequity",
    "currentratio": "currentratio",
}
RATIOS = tuple(RATIO_NAMES.values())

# Ratios required for a bar to be usable.
CORE_RATIOS = ("pe", "pb", "roe", "eps")

# Features taken directly from a reported ratio.
RATIO_FEATURES = {
    "value_pe": "pe",
    "value_pb": "pb",
    "value_ps": "ps",
    "quality_roe": "roe",
    "quality_roa": "roa",
    "quality_debt_equity": "debttoequity",
    "quality_current_ratio": "currentratio",
    "quality_gross_margin": "grossmargin",
}
HISTORY_FEATURES = ("growth_eps_yoy", "quality_roe_stability_3y")
PRICE_FEATURES = ("tech_mom_120d", "tech_vol_60d")
FEATURES = (*RATIO_FEATURES, *HISTORY_FEATURES, *PRICE_FEATURES)
RANKS = ("value_rank", "quality_rank")

# Prefixes that identify feature columns. The last two are for features added elsewhere.
FACTOR_PREFIXES = ("value_", "quality_", "growth_", "tech_")
FEATURE_PREFIXES = (*FACTOR_PREFIXES, "flow_", "industry_")


def ratio_name(path: Sequence[str], name_map: Mapping[str, str] = RATIO_NAMES) -> str:
    """Return the ratio's column name for a path of vendor keys (case-insensitive)."""
    flat_path = "_".join(path).replace(".", "_").lower()
    return name_map.get(flat_path, flat_path)


def select_feature_columns(
    columns: Iterable[str],
    prefixes: Sequence[str] = FEATURE_PREFIXES,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the feature columns, preserving input order."""
    return [
        name
        for name in columns
        if name.startswith(tuple(prefixes)) and name not in exclude
    ]


def require_columns(
    columns: Collection[str], required: Iterable[str], input_name: str
) -> None:
    """Raise a SchemaError listing all missing required columns, if there are any."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"{input_name} lacks required columns: {', '.join(missing)}")
