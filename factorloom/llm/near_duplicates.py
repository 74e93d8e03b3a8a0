"""Near-duplicate detection with weighted MinHash over TF-IDF weighted word shingles.

A shingle's weight is its count in the text times 1 + log(N / df) / log(N), where df is its document
frequency among N distinct texts. This IDF factor stays between 1 and 2 for any corpus size. It
down-weights boilerplate, but keeps the shingles of a page copied a million times from becoming
negligible compared with the edits in its copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm import batches
from factorloom.llm.linking import (
    compute_band_keys,
    assign_duplicate_classes,
    cluster_profiles,
)
from factorloom.llm.profiles import build_shingle_profiles
from factorloom.llm.tables import keeping_only_the_result, materialize, row_as_struct
from factorloom.llm.words import text_digest, text_or_empty
from factorloom.operators.joins import lookup_join

_TABLE_BITS = 12
_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class WeightedMinHashConfig:
    """Configuration for weighted MinHash LSH.

    Texts match if their similarity is at least `threshold`. Each signature has `n_bands` *
    `band_size` samples.

    Changing one word affects `width` shingles, so the defaults tolerate edits to about one word in
    fifty. For fuzzier matching, lower the threshold and use more, smaller bands, e.g. a threshold of
    0.5 with 32 bands of size 3.
    """

    width: int = 5
    threshold: float = 0.8
    n_bands: int = 16
    band_size: int = 4
    seed: int = 42


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two weighted sets produce the same sample equals their weighted Jaccard
    similarity. Each sample needs two Gamma(2) variates and one uniform variate per shingle. These
    come from five random lookup tables, each indexed by different bits of the shingle's hash.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (2**_TABLE_BITS, n_samples)
        self.n_samples = n_samples
        self.tables = [
            *rng.standard_exponential((4, *shape), "f"),
            rng.random(shape, "f"),
        ]

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature, where each value encodes a sampled shingle and its weight level."""
        sample_idx = np.arange(self.n_samples)
        min_log_a = np.full(self.n_samples, np.inf)
        signature = np.zeros(self.n_samples, np.int64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            r1, r2, c1, c2, beta = (
                table[(shingles[batch] >> (_TABLE_BITS * i)) % len(table)]
                for i, table in enumerate(self.tables)
            )
            r = r1 + r2
            level = np.floor(np.log(weights[batch, None]).astype("f") / r + beta)
            log_a = np.log(c1 + c2) - r * (level - beta + 1)
            min_idx = log_a.argmin(axis=0)
            batch_samples = shingles[batch][min_idx] + level[
                min_idx, sample_idx
            ].astype(np.int64)
            signature = np.where(
                log_a[min_idx, sample_idx] < min_log_a, batch_samples, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
        return signature.view(np.uint64)


def find_near_duplicates(
    docs: DataFrame, settings: WeightedMinHashConfig = WeightedMinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return doc_id, `class_id` and `is_kept` for each row.

    Two texts match if the exact weighted Jaccard similarity of their shingles meets the threshold.
    A class is a connected component of matches. Its smallest doc_id is the class ID and is marked
    as kept. Exact duplicates, including null and empty texts, are always in the same class. A text
    shorter than the shingle width forms a single shingle; a text without words matches only its
    exact duplicates.

    Null IDs sort last, and duplicate rows each get an output row. Empty input gives empty output.
    Extra columns are ignored and cannot cause name collisions. Each task holds a block of about
    2 MB of complete texts and their hashes in memory; a longer text increases its block's size.
    """
    return _cluster_documents(docs, settings).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: WeightedMinHashConfig = WeightedMinHashConfig()
) -> DataFrame:
    """Return exactly one row per class with all its columns, even if that row is duplicated."""
    join_keys = ["doc_id", "digest"]
    kept_counts = (
        _cluster_documents(docs, settings).where("is_kept").groupBy(*join_keys).count()
    )
    keyed_docs = docs.select(
        "doc_id", text_digest(text_or_empty()).alias("digest"), row_as_struct()
    )
    deduplicated = lookup_join(
        keyed_docs, kept_counts.select(*join_keys), join_keys, "left_semi"
    )
    # dropDuplicates shuffles the texts a second time, so run it only if there are duplicate rows.
    if not kept_counts.where("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(join_keys)
    return deduplicated.select("row.*")


@keeping_only_the_result
def _cluster_documents(docs: DataFrame, settings: WeightedMinHashConfig) -> DataFrame:
    n_texts = docs.select(text_digest(text_or_empty())).distinct().count()

    def idf(doc_frequencies: np.ndarray) -> np.ndarray:
        return 2 - np.log(doc_frequencies) / np.log(max(n_texts, 2))

    def compute_bands(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = ConsistentSampler(
            settings.n_bands * settings.band_size, settings.seed
        )
        for batch in record_batches:
            shingles, weights = batches.to_ragged(batch["shingles"]), batches.to_ragged(
                batch["weights"]
            )
            signatures = [
                sampler.sample(shingles.row(i), weights.row(i))
                for i in range(len(batch))
            ]
            bands = compute_band_keys(np.stack(signatures), settings.n_bands)
            yield batch.select(["node", "typical"]).append_column("bands", bands)

    # Sampling only shingles shared with other texts can only raise a match's collision probability.
    profiles = build_shingle_profiles(docs, settings.width, settings.threshold, idf)
    bands = profiles.select("node", "typical", "shingles", "weights").mapInArrow(
        compute_bands, "node long, typical double, bands array<long>"
    )
    roots = cluster_profiles(profiles, materialize(bands, "bands"), settings.threshold)
    return assign_duplicate_classes(docs, roots)
