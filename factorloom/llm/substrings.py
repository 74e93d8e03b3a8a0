"""Substring deduplication: keep only the first occurrence of each repeated passage.

The Rabin-Karp hash of every sliding window of words is counted in Spark. Windows seen more than
once get a second, independent hash, and the combined 128 bits determine whether the same word
sequence starts earlier. Duplicate windows are merged into maximal intervals and removed.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from factorloom.llm import batches
from factorloom.llm.repeats import (
    RepeatCounts,
    apply_with_counts,
    count_blocks,
    compute_group_spans,
)
from factorloom.llm.tables import keeping_only_the_result, materialize
from factorloom.llm.words import WORD_PATTERN, text_or_empty

_MAX_ID = 2**63 - 1
_DOCUMENT_KEY = ["order_id", "text_hash"]
_WORD = re.compile(WORD_PATTERN)
_INTERVALS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Return doc_id, the deduplicated `text` and the `removed` word intervals [start, end).

    A word is removed if it lies in a window of `width` words whose sequence also starts earlier: in
    a document with a smaller doc_id, or earlier in the same document. Windows are evaluated on the
    original input. A word is removed with its trailing whitespace; the rest is unchanged.

    Every row is returned. Null texts become empty, and texts under `width` words are unchanged.
    Null ids sort last. Rows with the same doc_id and text count as one document and get the same
    result; different texts with the same doc_id are ordered by hash. Empty input returns no rows,
    and other columns are ignored regardless of their names. Each task holds a block of about 2 MB
    of whole texts plus their hashes; a longer text increases the size of its block.
    """
    texts = docs.select(
        "doc_id",
        coalesce("doc_id", lit(_MAX_ID)).alias("order_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    duplicate_spans = _find_repeated_windows(texts.drop("doc_id"), width)

    def remove_spans(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_size(batch_iter):
            starts, ends = batches.to_ragged(batch["starts"]), batches.to_ragged(
                batch["ends"]
            )
            removed = [
                _merge_intervals(starts.row(row), ends.row(row))
                for row in range(len(batch))
            ]
            deduplicated = map(
                _remove_word_intervals, batch["text"].to_pylist(), removed
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(deduplicated, pa.string()),
                    "removed": pa.array(removed, _INTERVALS_ARROW_TYPE),
                }
            )

    texts_with_spans = texts.join(duplicate_spans, _DOCUMENT_KEY, "left")
    return texts_with_spans.select(
        col("doc_id").cast("long"), "text", "starts", "ends"
    ).mapInArrow(
        remove_spans,
        "doc_id long, text string, removed array<struct<start: int, end: int>>",
    )


@keeping_only_the_result
def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's sorted `starts` and `ends` of spans that duplicate earlier text."""

    def compute_window_hashes(texts: pa.Array, seed: int = 0) -> batches.Ragged:
        return batches.hash_windows(batches.hash_words(texts, seed), width)

    def find_block_repeats(block: pa.Table, hash_counts: RepeatCounts) -> pa.Table:
        keys = (
            block.select(_DOCUMENT_KEY)
            .to_pandas()
            .drop_duplicates()
            .sort_values(_DOCUMENT_KEY)
        )
        sorted_texts = block["text"].take(keys.index.to_numpy()).combine_chunks()
        low = compute_window_hashes(sorted_texts)
        high = compute_window_hashes(sorted_texts, seed=1)
        repeat_idx = np.flatnonzero(hash_counts.of(low.values) > 1)
        windows = keys.iloc[low.owners()[repeat_idx]].assign(
            low=low.values[repeat_idx].view(np.int64),
            high=high.values[repeat_idx].view(np.int64),
            start=low.places()[repeat_idx].astype(np.int32),
        )
        is_duplicate = windows.duplicated(["low", "high"]).to_numpy()
        # Known duplicates don't need a row each, so collapse consecutive ones into a single run.
        starts = windows["start"].to_numpy()
        extends_run = np.zeros(len(windows), bool)
        extends_run[1:] = (
            is_duplicate[1:]
            & is_duplicate[:-1]
            & (np.diff(repeat_idx) == 1)
            & (np.diff(starts) == 1)
        )
        lengths = starts[~np.roll(extends_run, -1)] - starts[~extends_run] + width
        runs = windows.assign(later=is_duplicate)[~extends_run].assign(length=lengths)
        return pa.Table.from_pandas(runs, preserve_index=False)

    n_blocks = count_blocks(texts)
    block_id = pmod(xxhash64(*_DOCUMENT_KEY), lit(n_blocks))
    repeated_windows = apply_with_counts(
        texts.withColumn("block", block_id),
        n_blocks,
        lambda texts: compute_window_hashes(texts).values,
        find_block_repeats,
        "order_id long, text_hash long, low long, high long, start int, later boolean, length int",
    )
    windows, is_duplicate = materialize(repeated_windows, "window-hashes"), col("later")
    rank = F.rank().over(
        Window.partitionBy("low", "high", "salt").orderBy(*_DOCUMENT_KEY, "start")
    )
    # Among identical windows, only the first in each block, and then in each group of blocks,
    # advances to the next round. The rest are known duplicates and are salted to avoid skew.
    for group_span in compute_group_spans(n_blocks):
        salt = when(is_duplicate, -1 - block_id).otherwise(
            block_id - block_id % group_span
        )
        windows = windows.withColumn("salt", salt).withColumn(
            "later", is_duplicate | (rank > 1)
        )
    duplicates = windows.where(is_duplicate).withColumn(
        "end", col("start") + col("length")
    )
    bounds = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(*bounds)


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals."""
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[is_new_interval].tolist(),
            ends[np.roll(is_new_interval, -1)].tolist(),
        )
    )


def _remove_word_intervals(text: str, intervals: list[tuple[int, int]]) -> str:
    if not intervals:
        return text
    word_starts = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    offsets = [
        0,
        *(word_starts[word_idx] for interval in intervals for word_idx in interval),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
