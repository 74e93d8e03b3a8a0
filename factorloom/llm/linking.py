"""Cluster near-duplicates from LSH band signatures without an all-pairs comparison within a class.

A duplicate class is a connected component of the graph whose edges are the pairs with weighted
Jaccard similarity at or above the threshold. Edges are found in two stages, both of which verify
every edge against the full shingle profiles:

1. Compare each text with the leader (most representative text) of each of its LSH buckets. This is
   linear in the bucket size and connects most of each class.
2. Find the remaining edges between different classes. Two similar texts must share one of their
   rarest shingles (prefix and positional filtering, Xiao et al., 2008), so this stage is exact and
   never pairs texts already in the same class. Hot shingles, which would generate too many
   candidate pairs, are handled by a tiled comparison instead (`crowds.py`).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    size,
    struct,
    when,
)

from factorloom.llm import batches
from factorloom.llm.components import find_connected_components
from factorloom.llm.crowds import link_hot_shingles
from factorloom.llm.profiles import FLOAT_TOLERANCE
from factorloom.llm.tables import materialize
from factorloom.llm.words import text_digest, text_or_empty
from factorloom.operators.joins import lookup_join

# A shingle is a hot key if it occurs in more than this many texts outside its main class.
_MAX_PAIRWISE_OUTLIERS = 32


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> pa.ListArray:
    """Split each row of the signature matrix into bands and hash each band to an LSH bucket key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.tile(
        batches.splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(bands), 1)
    )
    for column in range(bands.shape[2]):
        keys = batches.splitmix64(keys + bands[:, :, column])
    offsets = np.arange(len(keys) + 1) * n_bands
    return batches.Ragged(keys.ravel().view(np.int64), offsets).to_arrow()


def cluster_profiles(
    profiles: DataFrame, bands: DataFrame, threshold: float
) -> DataFrame:
    """Return the digest and component `root` of each profile. Profiles in a class share a root.

    `bands` has one row per profile, with columns `node`, `typical` and `bands` (the bucket keys).
    """
    n_nodes = profiles.count()
    leader_edges = _verified(_pair_with_bucket_leaders(bands), profiles, threshold)
    roots = find_connected_components(leader_edges, n_nodes)
    cross_class_edges = _find_cross_class_links(profiles, roots, threshold)
    roots = find_connected_components(cross_class_edges.union(roots), n_nodes)
    return _add_root(profiles.select("node", "digest"), roots).drop("node")


def assign_duplicate_classes(docs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return doc_id, digest, `class_id` and `is_kept` for each row, given the component roots.

    The class ID is the smallest doc_id in the class, and that row is marked as kept. Exact
    duplicates are always in the same class.
    """
    members = docs.select("doc_id", text_digest(text_or_empty()).alias("digest"))
    unlinked_digest = when(col("root").isNull(), col("digest"))
    members = lookup_join(members, roots, ["digest"], "left").withColumn(
        "unlinked", unlinked_digest
    )
    members = materialize(members, "class-members")
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    representatives = members.groupBy("root", "unlinked").agg(
        F.min(sort_key).alias("first")
    )
    return lookup_join(members, representatives, ["root", "unlinked"]).select(
        "doc_id",
        "digest",
        col("first.doc_id").alias("class_id"),
        (sort_key == col("first")).alias("is_kept"),
    )


def _add_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _pair_with_bucket_leaders(bands: DataFrame) -> DataFrame:
    """Pair each text with the leader of each of its LSH buckets.

    The leader is the text whose shingles are most common, i.e. the least edited copy.
    """
    members = bands.select("node", "typical", explode("bands").alias("key"))
    leaders = (
        members.groupBy("key")
        .agg(F.max(struct("typical", "node")).node.alias("a"), count("*").alias("n"))
        .where("n > 1")
    )
    pairs = lookup_join(members, leaders, ["key"]).where("node != a")
    return pairs.select("a", col("node").alias("b"))


def _find_cross_class_links(
    profiles: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return edges that connect any two classes with a matching pair of texts."""
    postings = materialize(
        _find_cross_class_shingles(profiles, roots, threshold), "contested-shingles"
    )
    outliers = postings.where("root != main")
    outlier_counts = outliers.groupBy("key").agg(count("*").alias("n_outsiders"))
    hot_shingles = materialize(
        outlier_counts.where(col("n_outsiders") > _MAX_PAIRWISE_OUTLIERS),
        "crowded-shingles",
    )
    pairwise_outliers = lookup_join(
        outliers, hot_shingles.select("key"), ["key"], "left_anti"
    )
    edges = _verified(
        _find_cross_class_pairs(postings, pairwise_outliers, threshold),
        profiles,
        threshold,
    )
    if hot_shingles.isEmpty():
        return edges
    return edges.union(
        link_hot_shingles(
            lookup_join(postings, hot_shingles, ["key"]), profiles, threshold
        )
    )


def _can_reach_threshold(
    remaining_weight: Column, total: Column, other_total: Column, threshold: float
) -> Column:
    return remaining_weight * (1 + threshold) >= (threshold - FLOAT_TOLERANCE) * (
        total + other_total
    )


def _find_cross_class_shingles(
    profiles: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return the postings of prefix shingles that occur in more than one class.

    Only postings that pass the positional filter are kept. A shingle's `main` class is the one in
    which it occurs most often.
    """
    prefix = arrays_zip(F.slice("shingles", 1, size("rests")), "rests").alias("rarest")
    postings = _add_root(profiles.select("node", "total", prefix), roots).select(
        "node", "root", "total", inline("rarest").alias("key", "rest")
    )
    class_stats = postings.groupBy("key", "root").agg(
        count("*").alias("n"), F.min("total").alias("lightest")
    )
    shared_shingles = (
        class_stats.groupBy("key")
        .agg(
            F.max(struct("n", "root")).root.alias("main"),
            F.min("lightest").alias("lightest"),
            count("*").alias("n_classes"),
        )
        .where("n_classes > 1")
    )
    return lookup_join(postings, shared_shingles, ["key"]).where(
        _can_reach_threshold(col("rest"), col("total"), col("lightest"), threshold)
    )


def _find_cross_class_pairs(
    postings: DataFrame, outliers: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-class pairs that share a prefix shingle and pass the positional filter."""
    left, right = col("one"), col("other")
    right_postings = outliers.select("key", struct("*").alias("other"))
    pairs = lookup_join(
        postings.select("key", struct("*").alias("one")), right_postings, ["key"]
    )
    return pairs.where(
        ((left.root == left.main) | (left.root < right.root))
        & _can_reach_threshold(
            least(left.rest, right.rest), left.total, right.total, threshold
        )
    ).select(
        least(left.node, right.node).alias("a"),
        greatest(left.node, right.node).alias("b"),
    )


def _verified(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs (a, b) whose weighted Jaccard similarity meets the threshold."""

    @arrow_udf("double")
    def weighted_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        shingles = [batches.to_ragged(side.field("shingles")) for side in (left, right)]
        weights = [batches.to_ragged(side.field("weights")) for side in (left, right)]
        overlaps = np.zeros(len(left))
        for row in range(len(left)):
            _, left_idx, right_idx = np.intersect1d(
                shingles[0].row(row),
                shingles[1].row(row),
                assume_unique=True,
                return_indices=True,
            )
            overlaps[row] = np.minimum(
                weights[0].row(row)[left_idx], weights[1].row(row)[right_idx]
            ).sum()
        totals = left.field("total").to_numpy() + right.field("total").to_numpy()
        return pa.array(overlaps / (totals - overlaps))

    pairs = pairs.distinct()
    for endpoint in ("a", "b"):
        profile = struct("shingles", "weights", "total").alias(f"profile_{endpoint}")
        pairs = lookup_join(
            pairs, profiles.select(col("node").alias(endpoint), profile), [endpoint]
        )
    is_match = weighted_jaccard("profile_a", "profile_b") >= threshold - FLOAT_TOLERANCE
    return pairs.where(is_match).select("a", "b")
