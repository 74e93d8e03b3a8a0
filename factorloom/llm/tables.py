"""Corpus input readers, and helpers for intermediate tables in shared scratch storage."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct

from factorloom.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_KEYS = 1_000_000
_materialized_steps: ContextVar[list[str]] = ContextVar("steps_stored")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels for a subset of the documents: doc_id, quality, toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: conv_id, turn, role, text."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id, embedding, label."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table that survives executor loss, and read it back.

    Upstream shuffle files are cleaned up as soon as the table is written, so a multi-step job only
    needs enough local disk for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    _materialized_steps.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def keeping_only_the_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result, then delete that call's intermediate tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        intermediate_paths: list[str] = []
        token = _materialized_steps.set(intermediate_paths)
        try:
            df = job(*args, **kwargs)
        finally:
            _materialized_steps.reset(token)
        result = materialize(df, "result")
        spark = df.sparkSession
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, intermediate_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return wrapper


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a table of short keys and broadcast up to a million rows to avoid shuffling texts."""
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
