"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of name. Empty input produces empty output.
`sf_dir` is the directory containing documents.parquet and labels.parquet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from factorloom.llm.mixing import MixPlan
from factorloom.llm.near_duplicates import drop_near_duplicates
from factorloom.llm.pii import redact_pii
from factorloom.llm.quality_rules import fit_log_ratios, filter_by_quality
from factorloom.llm.queries import build_packing_manifest, filter_trusted_documents
from factorloom.llm.tables import read_documents, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the trusted documents."""
    return filter_by_quality(
        docs, fit_log_ratios(filter_trusted_documents(docs, sf_dir), docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute n_chars. No rows are dropped."""
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to per-source targets. Upsampled documents repeat with the same doc_id."""
    return MixPlan(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
