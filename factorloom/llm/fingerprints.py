"""Document-level MinHash signatures (Broder, 1997) and near-duplicate clustering with LSH."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, explode, lit

from factorloom.llm import batches
from factorloom.llm.linking import (
    compute_band_keys,
    assign_duplicate_classes,
    cluster_profiles,
)
from factorloom.llm.profiles import build_shingle_profiles
from factorloom.llm.tables import (
    broadcast_if_small,
    keeping_only_the_result,
    materialize,
)
from factorloom.llm.words import text_digest, text_or_empty
from factorloom.operators.joins import lookup_join

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for signatures of `n_bands` * `band_size` hashes over `width`-word shingles.

    With the defaults, two texts with similarity 0.8 have a 1 in 20 million chance of sharing no
    band.
    """

    width: int = 5
    n_bands: int = 32
    band_size: int = 4
    seed: int = 42

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with the minimum of each multiply-add-shift universal hash."""
        shape = (2, self.n_bands * self.band_size, 1)
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        )
        multipliers |= 1
        min_hashes = np.full((len(texts), len(multipliers)), 2**64 - 1, np.uint64)
        rows = iter(min_hashes)
        for batch in batches.rebatch_by_size([pa.record_batch({"text": texts})]):
            shingles = batches.hash_shingles(batch["text"], self.width)
            for text_shingles, signature in zip(
                np.split(shingles.values, shingles.offsets[1:-1]), rows
            ):
                for start in range(0, len(text_shingles), _SHINGLES_PER_BATCH):
                    permuted = (
                        multipliers * text_shingles[start : start + _SHINGLES_PER_BATCH]
                    )
                    permuted += increments
                    np.minimum(signature, permuted.min(axis=1), out=signature)
        return (min_hashes >> 32).astype("<u4")


def minhash_signature(text: Column, minhash: MinHashConfig = MinHashConfig()) -> Column:
    """Compute the MinHash signature of a whole text, encoded as four bytes per hash function.

    Texts with the same words have the same signature. A text shorter than the shingle width is
    treated as a single shingle. Null, empty and blank texts share a signature that is distinct
    from all others.
    """

    @arrow_udf("binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in minhash.signatures(texts)], pa.binary()
        )

    return compute_signatures(coalesce(text, lit("")))


def estimate_jaccard(left_signature: Column, right_signature: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""

    @arrow_udf("double")
    def compute_match_fraction(left: pa.Array, right: pa.Array) -> pa.Array:
        min_hashes = [
            batches.to_byte_arrays(side).values.view("<u4") for side in (left, right)
        ]
        return pa.array(np.equal(*min_hashes).reshape(len(left), -1).mean(axis=1))

    return compute_match_fraction(left_signature, right_signature)


@keeping_only_the_result
def fingerprint_classes(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest doc_id it transitively matches.

    Texts that share an LSH band with another text are candidates, and two candidates match if the
    exact Jaccard similarity of their shingle sets is at least `threshold`. Identical texts always
    share a class, including null and empty ones. Duplicate rows are each returned, and a class
    containing only null ids has a null class id. An empty input yields no rows, and other columns
    are ignored regardless of their names. Each text is hashed whole, so memory use is proportional
    to its length.
    """

    @arrow_udf("array<long>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        return compute_band_keys(minhash.signatures(texts), minhash.n_bands)

    texts = docs.select(
        text_or_empty().alias("text"), text_digest(text_or_empty()).alias("digest")
    )
    bands = materialize(
        texts.select("digest", compute_bands("text").alias("bands")).distinct(), "bands"
    )
    band_keys = bands.select("digest", explode("bands").alias("key"))
    colliding_keys = band_keys.groupBy("key").count().where("count > 1").select("key")
    candidates = (
        lookup_join(band_keys, colliding_keys, ["key"], "left_semi")
        .select("digest")
        .distinct()
    )
    candidates = broadcast_if_small(materialize(candidates, "candidates"))

    candidate_texts = materialize(
        texts.join(candidates, "digest", "left_semi").distinct(), "candidate-texts"
    )
    profiles = build_shingle_profiles(candidate_texts, minhash.width, threshold)
    candidate_bands = bands.join(profiles.select("digest", "node", "typical"), "digest")
    roots = cluster_profiles(profiles, candidate_bands, threshold)
    return assign_duplicate_classes(docs, roots).select("doc_id", "class_id")
