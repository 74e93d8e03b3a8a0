"""The Parquet tables that the jobs read, with their declared schemas."""

import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from factorloom.columns import (
    RATIO_NAMES,
    RATIOS,
    select_feature_columns,
    ratio_name,
    require_columns,
)
from factorloom.errors import SchemaError
from factorloom.functions.numbers import quoted
from factorloom.sources import files


@dataclass(frozen=True)
class Table:
    """A table definition: its name and the SQL type of each required column."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def stored_schema(self, spark: SparkSession, path: str) -> StructType:
        """Return the files' schema, raising on missing columns that a scan would read as null."""
        files.require_path(spark, path, self.name)
        schema = spark.read.parquet(path).schema
        require_columns(schema.names, self.columns, f"{self.name} at {path}")
        return schema

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns from a file or directory."""
        self.stored_schema(spark, path)
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, as a placeholder for an optional input."""
        null_exprs = [
            f"cast(null as {dtype}) as {quoted(name)}"
            for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def holding(
        self, spark: SparkSession, rows: Sequence[Sequence[object]]
    ) -> DataFrame:
        """Create a DataFrame from a few rows on the driver, such as model metrics."""
        schema = StructType.fromDDL(self.schema)
        records = [dict(zip(self.columns, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files that arrive in a directory, or a single file, as a stream."""
        files.require_path(spark, path, self.name)
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(spark, path):
            # The file source only accepts directories and globs, so use a glob matching this file.
            directory, filename = posixpath.split(path)
            path = posixpath.join(directory, "{" + filename + "}")
        return reader.parquet(path)


LISTINGS = Table("listings", {"ticker": "string", "exchange_code": "string"})

DAILY_BARS = Table(
    "daily_bars",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "bar_time": "string",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
        "fetched_at": "timestamp_ntz",
    },
)

INDEX_BARS = Table(
    "index_bars",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "bar_time": "string",
        "close_price": "double",
        "fetched_at": "timestamp_ntz",
    },
)

RATIO_REPORTS = Table(
    "ratio_reports",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "ratios": """struct<
            valuationratios: struct<
                pricetoearning: double, pricetobook: double, pricetosales: double, basiceps: double
            >,
            profitabilityratio: struct<roe: double, roa: double, grossmargin: double>,
            solvencyratio: struct<debttoequityratio: double>,
            currentratio: double
        >""",
        "fetched_at": "timestamp_ntz",
    },
)

RATIO_RESPONSES = Table(
    "ratio_responses", {"response_id": "bigint", "payload": "string"}
)

# The factor table has these columns and any number of features; see `read_factors`.
FACTOR_HISTORY = Table(
    "factor_history",
    {
        "trade_date": "date",
        "ticker": "string",
        "close_price": "double",
        "volume": "bigint",
        "target": "int",
    },
)

# The subset of factor table columns that a backtest needs.
PRICES = Table(
    "factor_history",
    {"trade_date": "date", "ticker": "string", "close_price": "double"},
)

MODEL_RUNS = Table(
    "model_runs", {"run_id": "bigint", "run_name": "string", "buy_threshold": "double"}
)

MODEL_SCORES = Table(
    "model_scores",
    {
        "run_id": "bigint",
        "trade_date": "date",
        "ticker": "string",
        "fold": "int",
        "target": "int",
        "prediction_proba": "double",
    },
)

FOLD_IMPORTANCE = Table(
    "fold_importance",
    {
        "run_id": "bigint",
        "fold_end_date": "date",
        "feature": "string",
        "importance_mean": "double",
        "importance_std": "double",
    },
)

HOLDINGS = Table(
    "holdings",
    {
        "position_id": "bigint",
        "run_id": "bigint",
        "ticker": "string",
        "entry_date": "date",
        "entry_price": "double",
        "shares": "bigint",
        "exit_date": "date",
        "exit_price": "double",
    },
)


def read_reports(
    spark: SparkSession,
    path: str,
    excluded_ratios: Collection[str] = (),
    names: Mapping[str, str] = RATIO_NAMES,
) -> DataFrame:
    """Read nested reports, pruning the schema to the standard ratios present in the files.

    A ratio that the vendor never sent, or one in `excluded_ratios`, is omitted rather than read as
    an all-null column, so the features derived from it are skipped. `names` maps the vendor's
    flattened field paths to the standard names.
    """
    stored_type = RATIO_REPORTS.stored_schema(spark, path)["ratios"].dataType
    selected_ratios = set(RATIOS) - set(excluded_ratios)
    pruned_type = _prune_schema(
        stored_type, lambda leaf_path: ratio_name(leaf_path, names) in selected_ratios
    )
    if not pruned_type.fields:
        raise SchemaError(
            f"The reports at {path} hold none of the ratios that features need"
        )
    fields = [
        StructField("ratios", pruned_type) if field.name == "ratios" else field
        for field in StructType.fromDDL(RATIO_REPORTS.schema)
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def _prune_schema(
    schema: StructType,
    predicate: Callable[[Sequence[str]], bool],
    parent_path: tuple[str, ...] = (),
) -> StructType:
    pruned_schema = StructType()
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested_schema = _prune_schema(
                field.dataType, predicate, (*parent_path, field.name)
            )
            if nested_schema.fields:
                pruned_schema.add(field.name, nested_schema)
        elif predicate((*parent_path, field.name)):
            pruned_schema.add(field.name, DoubleType())
    return pruned_schema


def read_factors(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a factor table's base and feature columns, or only `columns` if given."""
    feature_columns = select_feature_columns(
        FACTOR_HISTORY.stored_schema(spark, path).names
    )
    factor_table = Table(
        "factors",
        {**FACTOR_HISTORY.columns, **dict.fromkeys(feature_columns, "double")},
    )
    factors = spark.read.schema(factor_table.schema).parquet(path)
    if columns is None:
        return factors
    require_columns(factors.columns, columns, f"The factor table at {path}")
    return factors.select(*columns)


def load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the factor history table, including its feature columns, from `data_dir`."""
    return read_factors(spark, FACTOR_HISTORY.path(data_dir))


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table, sorting each partition by `sort_by`, and read it back."""
    sorted_df = df.sortWithinPartitions(*sort_by) if sort_by else df
    sorted_df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
