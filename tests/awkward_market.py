"""A small synthetic market dataset with as many data quality issues as the schemas allow.

Names contain delimiters, quotes, line breaks and padding. Any number may be null, NaN, infinite,
zero or negative. Records are duplicated, conflicting and late-arriving, some rows are dated
9999-12-31, and one run has enough tickers to hit its cash and position limits.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from factorloom.columns import FEATURES
from factorloom.sources import tables
from tests.support import INF, NAN, make_bar, append_parquet_file, report

EDGE_CASE_NAMES = [
    "",
    " ",
    " PAD ",
    "a,b",
    'say "hi"',
    "line\nbreak",
    "cr\r\nlf",
    "back\\",
    "#1",
    "Ünï😀",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -3.0]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2021-02-30",
    "2021-3-5 00:00",
    " 2021-03-05",
    "0000-01-01",
]
DAYS = [date(2022, 6, 1) + timedelta(days=n) for n in range(1220)]
WEEKDAYS = [day for day in DAYS if day.weekday() < 5]
RATIO_RANGES = {
    "pe": (-2, 20),
    "pb": (1, 4),
    "ps": (1, 4),
    "eps": (-1, 9),
    "roe": (0, 6),
    "roa": (0, 3),
    "grossmargin": (0, 5),
    "debttoequity": (0, 3),
    "currentratio": (0, 200),
}


def write_edge_case_market(data_dir):
    generator = _MarketGenerator(data_dir)
    generator.write_bars()
    generator.write_reports()
    generator.write_panel()
    generator.write_runs()
    generator.write_holdings()


class _MarketGenerator:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.random = random.Random(7)
        self.feed_tickers = [
            "AAA",
            "aaa",
            "fu",
            "XFUND",
            "EIB",
            "UNLISTED",
            *EDGE_CASE_NAMES[:4],
        ]
        self.tickers = [*EDGE_CASE_NAMES, *(f"T{n}" for n in range(20))]

    def chance(self, probability):
        return self.random.random() < probability

    def dirty(self, value, probability=0.03):
        return (
            self.random.choice(EDGE_CASE_NUMBERS) if self.chance(probability) else value
        )

    def walk(self, days, start_price, volatility):
        price = start_price
        for day in days:
            price *= 1 + self.random.gauss(volatility / 15, volatility)
            yield day, float(round(price))

    def write(self, table, rows, copies=0.0, schema=None):
        rows = rows + [row for row in rows if self.chance(copies)]
        self.random.shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            append_parquet_file(table, self.data_dir, batch, schema)

    def deliveries(self, tickers, start_price, volatility):
        rows = []
        for ticker in tickers:
            for day, close in self.walk(
                WEEKDAYS[self.random.randrange(60) :], start_price, volatility
            ):
                for _ in range(self.random.choices([0, 1, 2], [1, 95, 4])[0]):
                    raw_timestamp = day.isoformat() + self.random.choice(
                        ["", " 00:00", "T15:00:00"]
                    )
                    if self.chance(0.003):
                        raw_timestamp = self.random.choice(INVALID_TIMESTAMPS)
                    delay_days = self.random.randrange(200) if self.chance(0.05) else 0
                    fetched_at = datetime.combine(
                        min(day + timedelta(delay_days), DAYS[-1]), time()
                    )
                    volume = (
                        None if self.chance(0.001) else self.random.randrange(250_000)
                    )
                    price = self.dirty(close + self.random.randrange(2), 0.002)
                    rows.append(
                        make_bar(
                            len(rows), ticker, raw_timestamp, price, volume, fetched_at
                        )
                    )
        return rows

    def write_bars(self):
        listed_tickers = [
            ticker for ticker in self.feed_tickers if ticker != "UNLISTED"
        ]
        listings = [
            (ticker, "MAIN") for ticker in (*listed_tickers, None, "VNINDEX", "NOBARS")
        ]
        self.write(tables.LISTINGS, [*listings, ("AAA", "OTC")], copies=0.3)
        self.write(tables.DAILY_BARS, self.deliveries(self.feed_tickers, 12_000, 0.03))
        index_bars = self.deliveries(["VNINDEX", "OTHER"], 1000, 0.01)
        self.write(tables.INDEX_BARS, [(*row[:4], row[-1]) for row in index_bars])

    def ratios(self):
        return {
            name: self.dirty(float(self.random.randint(*bounds)), 0.02)
            for name, bounds in RATIO_RANGES.items()
        }

    def write_reports(self):
        quarters = [
            (year, quarter) for year in range(2022, 2026) for quarter in range(1, 5)
        ]
        invalid_quarters = [
            (2016, 4),
            (2026, 1),
            (None, 1),
            (2023, None),
            (2023, 0),
            (2023, 5),
        ]
        rows = []
        for ticker in self.feed_tickers:
            for year, quarter in quarters + invalid_quarters:
                for _ in range(self.random.choices([0, 1, 2], [1, 7, 2])[0]):
                    offset_days = 91 * (quarter or 1) + self.random.choice(
                        [20, 20, 111, 400]
                    )
                    fetched_at = datetime(year or 2023, 1, 1, 23, 59) + timedelta(
                        offset_days
                    )
                    row = report(
                        len(rows), ticker, year, quarter, fetched_at, **self.ratios()
                    )
                    rows.append(
                        (*row[:4], None, fetched_at) if self.chance(0.02) else row
                    )
        self.write(tables.RATIO_REPORTS, rows)

        responses = [
            json.dumps([self.record() for _ in range(12)], indent=1) for _ in range(8)
        ]
        invalid_responses = [
            None,
            "",
            "[]",
            "[1, null]",
            '{"error": 1}',
            "<html>",
            responses[0][:-9],
        ]
        self.write(
            tables.RATIO_RESPONSES,
            list(enumerate(responses + invalid_responses + responses[:1])),
        )

    def record(self):
        choice = self.random.choice
        ratios = {
            choice(["ValuationRatios", "VALUATIONRATIOS"]): {
                "PriceToEarning": choice([7, 2.5, "n/a"])
            },
            "ProfitabilityRatio": choice(
                [None, {}, {"ROE": self.random.random(), "Roa": None}]
            ),
            "Bank": {"Capital": {"Tier.1": 0.1}, "Notes": [1, 2], "Listed": True},
        }
        return {
            "ticker": choice([*self.feed_tickers[:3], "NEW", None, 5]),
            "year": choice([2024, 2025, 2025, "2025", 2025.5]),
            "quarter": choice([1, 2, 3, 4, 5]),
            "ratios": choice([ratios, ratios, ratios, None, {}]),
        }

    def write_panel(self):
        days = [
            day for day in DAYS if day.weekday() in (1, 4) and not self.chance(0.03)
        ]
        days.append(date.max)
        rows = []
        for ticker in self.tickers:
            for day, close in self.walk(
                days[self.random.randrange(40) :], 20_000, 0.06
            ):
                if not self.chance(0.05):
                    features = [
                        self.dirty(self.random.randrange(-9, 30) / 4) for _ in FEATURES
                    ]
                    close = 2e8 if self.chance(0.001) else self.dirty(close)
                    rows.append(
                        (day, ticker, close, 100, int(self.chance(0.2)), *features)
                    )
        schema = ", ".join(
            [tables.FACTOR_HISTORY.schema, *(f"{name} double" for name in FEATURES)]
        )
        self.write(tables.FACTOR_HISTORY, rows, copies=0.02, schema=schema)

    def write_runs(self):
        runs = [
            (1, "house", 0.6),
            (2, None, NAN),
            (3, "Ünï", None),
            (4, "", INF),
            (9, "idle", 0.1),
        ]
        self.write(tables.MODEL_RUNS, [*runs, (6, "never buys", 2.0)])
        fridays = [day for day in DAYS if day.weekday() == 4]
        run_configs = {
            1: (fridays, [*self.tickers, "UNPRICED"], 2),
            2: ([*fridays[20::3], date.max], self.tickers[:14], 1),
            3: (DAYS[:30], self.tickers[:3], 6),
            4: ([day for day in DAYS[:200] if day.weekday() == 1], self.tickers[:2], 0),
            5: (fridays[60:61], self.tickers, 3),
            6: (fridays[:40], self.tickers[:1], 3),
        }
        score_rows, importance_rows = [], []
        for run_id, (days, tickers, decimals) in run_configs.items():
            for day_index, day in enumerate(days):
                for ticker in tickers:
                    fold = 1 + 5 * day_index // len(days)
                    target = int(
                        run_id != 6 and (run_id, fold) != (3, 1) and self.chance(0.3)
                    )
                    score = self.dirty(
                        round(0.8 * self.random.random() + 0.2 * target, decimals)
                    )
                    score_rows.append((run_id, day, ticker, fold, target, score))
            for fold_end in fridays[: 10 * run_id : 10]:
                for feature in self.random.sample(
                    [*FEATURES, *EDGE_CASE_NAMES, "Value_PE"], 16
                ):
                    mean = self.dirty(self.random.randrange(-2, 5) / 64, 0.15)
                    importance_rows.append(
                        (run_id, fold_end, feature, mean, self.dirty(0.01, 0.1))
                    )
        self.write(tables.MODEL_SCORES, score_rows, copies=0.03)
        self.write(tables.FOLD_IMPORTANCE, importance_rows, copies=0.1)

    def write_holdings(self):
        rows = []
        for position_id in range(150):
            entry_date = self.random.choice(DAYS) + timedelta(
                self.random.choice([-400, 0, 0, 0, 90])
            )
            holding_days = self.random.choice([None, None, -3, 0, 1, 7, 100, 900])
            rows.append(
                (
                    position_id,
                    self.random.choice([1, 1, 1, 2, 3, 77]),
                    self.random.choice([*self.tickers, "UNPRICED"]),
                    entry_date,
                    self.random.choice(
                        [*EDGE_CASE_NUMBERS[1:], *[18_000.0, 26_000.0] * 20]
                    ),
                    self.random.choice([0, 3700, 5000, 5001]),
                    (
                        None
                        if holding_days is None
                        else entry_date + timedelta(holding_days)
                    ),
                    self.dirty(self.random.choice([18_000.0, 30_000.0]), 0.2),
                )
            )
        self.write(tables.HOLDINGS, rows)
