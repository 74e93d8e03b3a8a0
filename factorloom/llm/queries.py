"""Predefined audit queries over a corpus directory, each a function of (spark, data_dir).

Each query runs one operator over all documents and reports per-document results. Large outputs
such as texts and token IDs are reduced to digests so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from factorloom.llm import pii
from factorloom.llm.clustering import cluster_vectors
from factorloom.llm.mixing import MixPlan
from factorloom.llm.near_duplicates import find_near_duplicates
from factorloom.llm.nearest import top_inner_products
from factorloom.llm.packing import pack_pieces
from factorloom.llm.quality_classifier import score_quality
from factorloom.llm.quality_rules import fit_log_ratios, evaluate_quality_rules
from factorloom.llm.substrings import remove_repeated_passages
from factorloom.llm.tables import (
    broadcast_if_small,
    read_documents,
    read_embeddings,
    read_labels,
)
from factorloom.llm.tokens import tokenize_into_pieces
from factorloom.llm.words import evaluate_once, split_words


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality_rules(
        docs, fit_log_ratios(filter_trusted_documents(docs, data_dir), docs)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score. A third of the labels are held out for testing."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    positives = read_labels(spark, data_dir).where(~held_out & (col("quality") == 1))
    return score_quality(read_documents(spark, data_dir), positives).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.withColumn("kept", evaluate_once(split_words(col("text")))).select(
        "doc_id",
        (size("kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII, and all spans, obfuscated or not."""
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def format_spans(spans: Column | str) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_plain_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix uses per document, with its source's target."""
    return MixPlan(read_documents(spark, data_dir)).usage()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every 100th embedding."""
    embeddings = read_embeddings(spark, data_dir)
    return top_inner_products(embeddings.where(col("vec_id") % 100 == 0), embeddings)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and distance, with the inertia and a centroid digest."""
    assignments, clusters, inertia = cluster_vectors(read_embeddings(spark, data_dir))
    centroid_str = array_join(col("centroid").cast("array<string>"), ",")
    summary_cols = {
        "cluster_inertia": col("cluster_inertia"),
        "inertia": lit(inertia).cast("long"),
        "centroid_sha256": sha2(centroid_str, 256),
    }
    # Safe to broadcast: there is only one row per cluster.
    joined = assignments.join(broadcast(clusters.withColumns(summary_cols)), "cluster")
    return joined.select(*assignments.columns, *summary_cols)


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality in `data_dir`."""
    trusted_ids = (
        read_labels(docs.sparkSession, data_dir).where("quality = 1").select("doc_id")
    )
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return packed pieces with a token ID checksum. The default tokenizer is in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_pieces(
        tokenize_into_pieces(docs, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
