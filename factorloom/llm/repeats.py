"""Count every word n-gram in a corpus and join the counts back to the texts.

One row per n-gram would shuffle four times the corpus size. Instead, texts are partitioned into
blocks of about 2 MB. Each block pre-aggregates its counts and sends its distinct hashes, as arrays,
to the buckets that sum them. Only the small fraction of hashes seen more than once is sent back.

Fan-in is limited to 16,384 senders per bucket. Beyond that, counting uses tree aggregation: blocks
form groups with their own buckets, which combine the group's counts and forward them as if they
were blocks. Totals return along the same path. This avoids skew even when a passage occurs in every
block, and keeps the arrays from shrinking as the number of blocks grows. One level handles 32 GB of
text, and two levels handle 500 TB.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from factorloom.llm.batches import Ragged, to_ragged, release_memory
from factorloom.llm.tables import materialize
from factorloom.llm.words import text_or_empty
from factorloom.session import get_task_count

_BLOCK_BYTES = 2_000_000
_MAX_SENDERS = 2**14
_MESSAGE_SCHEMA = "sender long, receiver long, hashes array<long>, counts array<long>"


class RepeatCounts(NamedTuple):
    """Corpus-wide counts for the hashes in one block that occur more than once in the corpus."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each of the block's hashes, defaulting to 1."""
        indices = pd.Index(self.hashes).get_indexer(hashes.view(np.int64))
        return np.append(self.counts, 1)[indices]


def count_blocks(docs: DataFrame) -> int:
    """Return the number of blocks to partition the texts into.

    There are as many buckets as blocks, so neither block nor bucket size grows with the data.
    """
    n_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    return max(-(-n_bytes // _BLOCK_BYTES), get_task_count(docs.sparkSession))


def compute_group_spans(n_blocks: int) -> list[int]:
    """Return the number of consecutive blocks per group at each level. The last covers them all."""
    n_levels = 1
    while _MAX_SENDERS**n_levels < n_blocks:
        n_levels += 1
    fan_in = math.floor(n_blocks ** (1 / n_levels))
    while fan_in**n_levels < n_blocks:
        fan_in += 1
    return [fan_in**level for level in range(1, n_levels + 1)]


def apply_with_counts(
    texts: DataFrame,
    n_blocks: int,
    hash_fn: Callable[[pa.Array], np.ndarray],
    block_fn: Callable[[pa.Table, RepeatCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Count hashes from `hash_fn` corpus-wide, then apply `block_fn` to each block and its counts.

    `texts` must have a `text` column and a `block` column in [0, n_blocks). It is evaluated twice.
    """
    spans = compute_group_spans(n_blocks)

    def pre_aggregate(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        release_memory()
        hashes, counts = np.unique(
            hash_fn(block["text"].combine_chunks()), return_counts=True
        )
        return _route_to_buckets(key[0], spans[0], hashes, counts)

    def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        return block_fn(block, _parse_repeat_counts(messages))

    replies = _replies(
        texts.groupBy("block").applyInArrow(pre_aggregate, _MESSAGE_SCHEMA), spans[1:]
    )
    return (
        texts.groupBy("block")
        .cogroup(replies.groupBy("receiver"))
        .applyInArrow(process_block, schema)
    )


def _replies(sent: DataFrame, wider_spans: Sequence[int]) -> DataFrame:
    """Return messages that give each sender the corpus-wide counts of its repeated hashes."""

    def sum_counts(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        hashes, counts = _unpack_messages(messages)
        codes, _ = pd.factorize(hashes.values)
        totals = np.bincount(codes, counts.values).astype(np.int64)[codes]
        return _reply_to_senders(key[0], messages["sender"], hashes, totals)

    def forward_subtotals(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        hashes, counts = _unpack_messages(messages)
        unique_hashes, codes = np.unique(
            hashes.values.view(np.uint64), return_inverse=True
        )
        subtotals = np.bincount(codes, counts.values).astype(np.int64)
        return _route_to_buckets(key[0], wider_spans[0], unique_hashes, subtotals)

    def propagate_totals(
        key: tuple[pa.Scalar], messages: pa.Table, replies: pa.Table
    ) -> pa.Table:
        hashes, _ = _unpack_messages(messages)
        totals = _parse_repeat_counts(replies).of(hashes.values)
        return _reply_to_senders(key[0], messages["sender"], hashes, totals)

    if not wider_spans:
        return materialize(
            sent.groupBy("receiver").applyInArrow(sum_counts, _MESSAGE_SCHEMA),
            "repeat-counts",
        )
    buckets = materialize(sent, "group-hashes").groupBy("receiver")
    replies = _replies(
        buckets.applyInArrow(forward_subtotals, _MESSAGE_SCHEMA), wider_spans[1:]
    )
    cogrouped = buckets.cogroup(replies.groupBy("receiver"))
    return materialize(
        cogrouped.applyInArrow(propagate_totals, _MESSAGE_SCHEMA), "repeat-counts"
    )


def _route_to_buckets(
    sender: pa.Scalar, span: int, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Partition sorted hashes by their high bits into the `span` buckets of the sender's group."""
    first_bucket = sender.as_py() // span * span
    return _build_messages(
        sender, first_bucket + (((hashes >> 32) * span) >> 32), hashes, counts
    )


def _reply_to_senders(
    bucket: pa.Scalar, senders: pa.ChunkedArray, hashes: Ragged, totals: np.ndarray
) -> pa.Table:
    receivers = senders.to_numpy()[hashes.owners()]
    is_repeat = totals > 1
    return _build_messages(
        bucket, receivers[is_repeat], hashes.values[is_repeat], totals[is_repeat]
    )


def _build_messages(
    sender: pa.Scalar, receivers: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one message row per run of consecutive hashes with the same receiver."""
    receivers = receivers.astype(np.int64)
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = np.append(starts, len(hashes))
    return pa.table(
        {
            "sender": np.full(len(starts), sender.as_py()),
            "receiver": receivers[starts],
            "hashes": Ragged(hashes.view(np.int64), offsets).to_arrow(),
            "counts": Ragged(counts, offsets).to_arrow(),
        }
    )


def _unpack_messages(messages: pa.Table) -> list[Ragged]:
    return [to_ragged(messages[name].combine_chunks()) for name in ("hashes", "counts")]


def _parse_repeat_counts(replies: pa.Table) -> RepeatCounts:
    return RepeatCounts(*(column.values for column in _unpack_messages(replies)))
