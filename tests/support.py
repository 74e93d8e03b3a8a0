"""Helpers for building small inputs and comparing results."""

import itertools
import math
import os
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf
FIRST_FRIDAY = date(2021, 1, 1)

# Makes Spark treat small tables like large ones: many partitions, and no automatic broadcast.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "VARCHAR": "string",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}

_arrival_counter = itertools.count(1_700_000_000)


def day(n):
    return FIRST_FRIDAY + timedelta(days=n)


def friday(n):
    return day(7 * n)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(table, data_dir, rows, schema=None):
    """Write rows as the newest Parquet file in a table's directory and return the directory path."""
    return write_input_file(
        table.path(data_dir), make_arrow_table(schema or table.schema, rows)
    )


def write_input_file(path, arrow_table):
    os.makedirs(path, exist_ok=True)
    mtime = next(_arrival_counter)
    file_path = os.path.join(path, f"{mtime}.parquet")
    pq.write_table(arrow_table, file_path)
    os.utime(file_path, (mtime, mtime))
    return path


def make_bar(
    seq, ticker, bar_time, close, volume=1000, fetched_at=datetime(2021, 1, 1)
):
    """Build a daily_bars row."""
    bar_time_str = bar_time.isoformat() if isinstance(bar_time, date) else bar_time
    return (seq, ticker, bar_time_str, close, close, close, close, volume, fetched_at)


def report(seq, ticker, year, quarter, fetched_at=datetime(2021, 1, 1), **ratios):
    """Build a ratio_reports row. Unspecified ratios default to 1."""

    def get_ratio(name):
        return ratios.get(name, 1.0)

    nested_ratios = {
        "valuationratios": {
            "pricetoearning": get_ratio("pe"),
            "pricetobook": get_ratio("pb"),
            "pricetosales": get_ratio("ps"),
            "basiceps": get_ratio("eps"),
        },
        "profitabilityratio": {
            name: get_ratio(name) for name in ("roe", "roa", "grossmargin")
        },
        "solvencyratio": {"debttoequityratio": get_ratio("debttoequity")},
        "currentratio": get_ratio("currentratio"),
    }
    return (seq, ticker, year, quarter, nested_ratios, fetched_at)


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_column(df, column, order="trade_date"):
    """Collect the values of `column`, sorted by the `order` column."""
    return [value for _, value in collect_sorted_tuples(df, order, column)]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal in any order, comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        is_close = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_close, f"{actual_row} instead of {expected_row}"


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its Spark dtypes and rows."""
    with duckdb.connect() as conn:
        for name in os.listdir(data_dir):
            if name.endswith(".parquet"):
                path = os.path.join(data_dir, name)
                file_pattern = (
                    os.path.join(path, "*.parquet") if os.path.isdir(path) else path
                )
                conn.execute(
                    f"create view {name.removesuffix('.parquet')} as from '{file_pattern}'"
                )
        result = conn.sql(sql)
        spark_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_duckdb_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def pairwise_auc(scored):
    """Compute the AUC of (target, score) pairs by comparing every positive with every negative."""
    positives = [score for target, score in scored if target == 1]
    negatives = [score for target, score in scored if target == 0]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows):
    def sort_key(value):
        return (value is None, str(value) if isinstance(value, list) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
