"""Represent texts as weighted sets of word shingles, using exact document frequencies.

Most shingles occur in only one text and cannot contribute to an intersection. A profile therefore
stores only the shared shingles; the rest count only toward its total weight.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.llm import batches
from factorloom.llm.batches import Ragged
from factorloom.llm.repeats import RepeatCounts, apply_with_counts, count_blocks
from factorloom.llm.tables import materialize
from factorloom.llm.words import text_digest, text_or_empty

# Bounds are relaxed by this amount so that rounding errors never drop a pair at the threshold.
FLOAT_TOLERANCE = 1e-9

_PROFILE_SCHEMA = """
    digest binary, total double, typical double,
    shingles array<long>, weights array<double>, rests array<double>
"""


def build_shingle_profiles(
    docs: DataFrame,
    width: int,
    threshold: float,
    idf: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return one profile per distinct text that could reach the similarity threshold with another.

    A shingle's weight is its term frequency times `idf` of its document frequency over distinct
    texts, or 1 if `idf` is not given. A text's Jaccard similarity to any other is bounded by the
    shared fraction of its weight, so pruning texts that share less than `threshold` loses no pairs.

    In addition to `node`, a unique ID, and the text's `digest`, the columns are:
    - `total`: the total weight of all its shingles;
    - `shingles` and `weights`: the shared shingles and their weights, rarest first;
    - `rests`: suffix sums of `weights`, truncated once they are too small to produce a match;
    - `typical`: the mean log document frequency, which is highest for the least edited text in a
      group of near-duplicates.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PROFILE_SCHEMA))

    def extract_hashes(texts: pa.Array) -> np.ndarray:
        return _count_shingles(texts, width)[0].values

    def profile_block(block: pa.Table, repeat_counts: RepeatCounts) -> pa.Table:
        shingles, counts = _count_shingles(block["text"].combine_chunks(), width)
        doc_freqs = repeat_counts.of(shingles.values)
        row_ids = shingles.owners()
        weights = counts * idf(doc_freqs) if idf else np.ones(len(counts))
        totals = np.bincount(row_ids, weights)
        min_overlap = (threshold - FLOAT_TOLERANCE) * totals
        rows = []
        for row in np.flatnonzero(
            np.bincount(row_ids, weights * (doc_freqs > 1)) > min_overlap
        ):
            start, end = shingles.offsets[row : row + 2]
            shared = start + np.flatnonzero(doc_freqs[start:end] > 1)
            # A stable sort keeps ties in hash order, which is consistent across texts.
            shared = shared[np.argsort(doc_freqs[shared], stable=True)]
            suffix_sums = np.cumsum(weights[shared][::-1])[::-1]
            rows.append(
                {
                    "digest": block["digest"][row].as_py(),
                    "total": totals[row],
                    "typical": np.log(doc_freqs[start:end]).mean(),
                    "shingles": shingles.values[shared].view(np.int64),
                    "weights": weights[shared],
                    "rests": suffix_sums[suffix_sums >= min_overlap[row]],
                }
            )
        return pa.Table.from_pylist(rows, schema)

    n_blocks = count_blocks(docs)
    # Identical texts hash to the same block and are deduplicated map-side, before the shuffle.
    texts = (
        docs.groupBy(pmod(xxhash64(text_or_empty()), lit(n_blocks)).alias("block"))
        .agg(collect_set(text_or_empty()).alias("texts"))
        .select("block", explode("texts").alias("text"))
        .withColumn("digest", text_digest(col("text")))
    )
    profiles = apply_with_counts(
        texts, n_blocks, extract_hashes, profile_block, _PROFILE_SCHEMA
    )
    return materialize(
        profiles.withColumn("node", monotonically_increasing_id()), "shingle-profiles"
    )


def _count_shingles(texts: pa.Array, width: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their term frequencies."""
    shingles = batches.hash_shingles(texts, width)
    for row in range(len(texts)):
        shingles.row(row).sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))
