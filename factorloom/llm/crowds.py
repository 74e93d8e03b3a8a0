"""Exact similarity matching for hot shingles, which many texts of different classes share.

Pages generated from one template can share even their rarest shingles and all fall just below the
similarity threshold, so no filter can isolate the few that match. Emitting one row per candidate
pair would shuffle two profiles per pair. Instead, texts are partitioned into tiles of about 1.6 MB.
Two tiles are compared only if they share a hot shingle; a task compares them as arrays and returns
fewer edges than it has texts.

Computation is still quadratic in the number of texts sharing a hot shingle, because no match may
be missed. However, shuffle volume drops by a factor of the tile size (a few hundred texts), and
task size stays bounded regardless of skew.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    greatest,
    least,
    pmod,
    size,
    struct,
    xxhash64,
)

from factorloom.llm.batches import to_ragged
from factorloom.llm.profiles import FLOAT_TOLERANCE
from factorloom.llm.tables import materialize
from factorloom.operators.joins import lookup_join

_TILE_SHINGLES = 100_000


def link_hot_shingles(
    postings: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (a, b) between roots with the same connectivity as all matches in `postings`.

    `postings` has one row per hot shingle `key` and `node` containing it, along with the node's
    `root`, the shingle's `main` class, and `n_outsiders`, the number of nodes outside that class
    that contain the shingle.
    """

    def link_group(tile_pair: tuple[pa.Scalar, pa.Scalar], texts: pa.Table) -> pa.Table:
        return _link_tile_pair(texts, *(tile.as_py() for tile in tile_pair), threshold)

    postings = postings.withColumn("is_outsider", col("root") != col("main"))
    texts = materialize(_assign_tiles(postings, profiles), "crowd-tiles")
    tile_pairs = _candidate_tile_pairs(
        lookup_join(postings, texts.select("node", "tile"), ["node"])
    )
    exploded_pairs = tile_pairs.withColumn(
        "tile", explode(array_distinct(array("low", "high")))
    )
    texts_by_pair = lookup_join(exploded_pairs, texts.drop("node"), ["tile"])
    return texts_by_pair.groupBy("low", "high").applyInArrow(
        link_group, "a long, b long"
    )


def _assign_tiles(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each node's profile and `tile`, grouping nodes by their hottest shingle.

    Nodes in that shingle's main class get separate tiles, which need not be compared to each other.
    """
    group_key = xxhash64(F.max(struct("n_outsiders", "key", "is_outsider"))).alias(
        "home"
    )
    texts = postings.groupBy("node", "root").agg(group_key).join(profiles, "node")
    n_tiles = ceil(F.sum(size("shingles")) / _TILE_SHINGLES).alias("n_tiles")
    tile = xxhash64("home", pmod(xxhash64("node"), col("n_tiles"))).alias("tile")
    with_tile_counts = lookup_join(texts, texts.groupBy("home").agg(n_tiles), ["home"])
    return with_tile_counts.select("node", "root", tile, "total", "shingles", "weights")


def _candidate_tile_pairs(postings: DataFrame) -> DataFrame:
    """Return tile pairs (`low` <= `high`) sharing a shingle, unless only within its main class."""
    tiles = postings.groupBy("key", "tile").agg(
        F.max("is_outsider").alias("has_outsider")
    )
    non_main_tiles = tiles.where("has_outsider").select(
        "key", col("tile").alias("other")
    )
    pair_columns = [
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
    ]
    return lookup_join(tiles, non_main_tiles, ["key"]).select(*pair_columns).distinct()


def _link_tile_pair(texts: pa.Table, low: int, high: int, threshold: float) -> pa.Table:
    """Compare all text pairs across two tiles and link each root to its smallest connected root."""
    tiles, roots, totals = (
        texts[name].to_numpy() for name in ("tile", "root", "total")
    )
    shingles, weights = (
        to_ragged(texts[name].combine_chunks()) for name in ("shingles", "weights")
    )
    codes = shingles._replace(values=pd.factorize(shingles.values)[0])
    high_rows = np.flatnonzero(tiles == high)
    high_mask = (tiles == high)[codes.owners()]
    high_codes = codes.where(high_mask)
    high_weights = weights.values[high_mask]

    row_weights = np.zeros(codes.values.max() + 1)
    labels = roots.copy()
    for row in np.flatnonzero(tiles == low):
        row_weights[codes.row(row)] = weights.row(row)
        min_weights = np.minimum(row_weights[high_codes.values], high_weights)
        row_weights[codes.row(row)] = 0
        overlaps = np.add.reduceat(min_weights, high_codes.offsets[high_rows])
        is_match = (
            overlaps / (totals[row] + totals[high_rows] - overlaps)
            >= threshold - FLOAT_TOLERANCE
        )
        matched_labels = labels[np.append(high_rows[is_match], row)]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    _, first_rows = np.unique(roots, return_index=True)
    relabelled_rows = first_rows[labels[first_rows] != roots[first_rows]]
    return pa.table({"a": roots[relabelled_rows], "b": labels[relabelled_rows]})
