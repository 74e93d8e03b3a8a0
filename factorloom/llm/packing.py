"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

The goal is to pack document pieces into as few sequences as possible. Pieces of equal length are
interchangeable, so the plan is computed from the length histogram, which has at most `capacity`
entries for any corpus size. The plan is global, which avoids a partially filled sequence per shard.
Spark then numbers the pieces of each length and joins them to their slots. Both the piece numbers
and the sequence IDs are randomly permuted, so reading sequences in order yields a shuffled stream
in which copies of a document end up together only by chance.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factorloom.functions.numbers import constant_array
from factorloom.functions.permutations import permute_index
from factorloom.llm.tables import row_as_struct
from factorloom.llm.words import evaluate_once
from factorloom.operators.ordering import with_row_number


class PackingPattern(NamedTuple):
    """A sequence layout with `pieces[length]` pieces of each length, used `repeats` times."""

    pieces: Counter[int]
    repeats: int


class _SlotRange(NamedTuple):
    """Slot assignment for the pieces of one length numbered `first` to `last`, inclusive."""

    length: int
    first: int
    last: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048, seed: int = 42) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with doc_id, piece and length columns.

    Sequence IDs start at 0, and pieces are contiguous within a sequence. Every row is assigned
    deterministically, including duplicate rows and null IDs. Existing `sequence_id` and `offset`
    columns are overwritten; all others pass through unchanged. Empty input gives empty output.

    Raises ValueError if any length is not between 1 and `capacity`.
    """
    keyed = pieces.select("doc_id", "piece", "length", row_as_struct())
    numbered = with_row_number(keyed, ["length"], ["doc_id", "piece"], "number")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(numbered.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )

    # Each pattern at least halves the remaining count of one length, so the plan's size depends on
    # the capacity rather than the corpus size.
    patterns = list(plan_patterns(histogram, capacity))
    slots = pd.DataFrame(_assign_slots(patterns), columns=_SlotRange._fields)
    schema = ", ".join(f"{name} long" for name in _SlotRange._fields)
    slots = broadcast(pieces.sparkSession.createDataFrame(slots, schema))

    length_counts = constant_array(
        [histogram.get(length) for length in range(capacity + 1)], "long"
    )
    n_pieces = get(length_counts, col("length").cast("int"))
    shuffle_key = xxhash64(lit(seed), "length")
    permuted = numbered.withColumn(
        "lot",
        evaluate_once(permute_index(col("number") - 1, n_pieces, shuffle_key) + 1),
    )
    assigned = permuted.join(slots, "length").where("lot between first and last")
    slot_index = col("lot") - col("first")
    sequence_index = col("first_sequence") + expr("(lot - first) div per_sequence")
    n_sequences = max(sum(pattern.repeats for pattern in patterns), 1)
    sequence_id = permute_index(sequence_index, lit(n_sequences), lit(seed))
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and ordered `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces.ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Greedily yield minimum-slack patterns, each repeated as often as the remaining pieces allow.

    Each pattern is seeded with the longest remaining piece (Fleszar and Hindi, 2002). That piece
    must be packed anyway, and placing it early saves short pieces to fill the gaps left by long ones.
    """
    remaining = +Counter(histogram)
    while remaining:
        pieces = Counter([max(remaining)])
        pieces += solve_subset_sum(remaining - pieces, capacity - max(remaining))
        repeats = min(remaining[length] // count for length, count in pieces.items())
        remaining -= Counter(
            {length: count * repeats for length, count in pieces.items()}
        )
        yield PackingPattern(pieces, repeats)


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the pieces with the largest total length within `capacity`, preferring longer pieces.

    Uses bitset dynamic programming: bit s is set if some subset sums to s, so adding a piece takes
    a single shift.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history: list[tuple[int, int]] = []
    for length in sorted(length_counts, reverse=True):
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, reachable_before in reversed(history):
        if not (reachable_before >> remaining_sum) & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _assign_slots(patterns: Iterable[PackingPattern]) -> Iterator[_SlotRange]:
    assigned_counts, first_sequence = Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            first = assigned_counts[length] + 1
            assigned_counts[length] += count * repeats
            yield _SlotRange(
                length, first, assigned_counts[length], count, first_sequence, offset
            )
            offset += length * count
        first_sequence += repeats
