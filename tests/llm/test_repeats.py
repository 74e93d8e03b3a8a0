"""Tests that counts are exact for any number of aggregation levels and bucket fan-in is bounded."""

from collections import Counter

import pyarrow as pa
import pytest

from factorloom.llm import batches, repeats
from factorloom.llm.repeats import apply_with_counts, compute_group_spans
from tests.llm.corpus import generate_text, split_words
from tests.support import make_df, collect_sorted_tuples

N_BLOCKS = 23


@pytest.mark.parametrize(
    ("n_blocks", "spans"),
    [
        (1, [1]),
        (16_384, [16_384]),
        (16_385, [129, 129**2]),
        (50_000_000, [7072, 7072**2]),
        (10**9, [1000, 1000**2, 1000**3]),
    ],
)
def test_group_spans_cover_all_blocks_with_fewest_levels(n_blocks, spans):
    assert compute_group_spans(n_blocks) == spans


@pytest.mark.parametrize(("max_senders", "n_levels"), [(N_BLOCKS, 1), (3, 3)])
def test_counts_are_exact_with_a_hot_key_in_every_block(
    spark, monkeypatch, max_senders, n_levels
):
    rows = [
        (n, n % N_BLOCKS, f"everywhere only{n} {generate_text(n, 30)}")
        for n in range(60)
    ]
    rows += [(60, 0, ""), (61, 22, "twice twice")]
    messages_by_level = []
    original_replies = repeats._replies

    def spy_replies(messages_df, remaining_spans):
        messages_by_level.append(
            collect_sorted_tuples(messages_df, "sender", "receiver")
        )
        return original_replies(messages_df, remaining_spans)

    def lookup_word_counts(block, counts):
        hashes = batches.hash_words(block["text"].combine_chunks())
        word_counts = hashes._replace(values=counts.of(hashes.values))
        return pa.table({"n": block["n"], "counts": word_counts.to_arrow()})

    monkeypatch.setattr(repeats, "_MAX_SENDERS", max_senders)
    monkeypatch.setattr(repeats, "_replies", spy_replies)
    result_df = apply_with_counts(
        make_df(spark, "n bigint, block bigint, text string", rows),
        N_BLOCKS,
        lambda texts: batches.hash_words(texts).values,
        lookup_word_counts,
        "n long, counts array<long>",
    )
    totals = Counter(word for *_, text in rows for word in split_words(text))
    assert dict(result_df.collect()) == {
        n: [totals[w] for w in split_words(text)] for n, _, text in rows
    }
    assert len(messages_by_level) == n_levels
    for messages in messages_by_level:
        for endpoint_ids in zip(*messages):
            assert max(Counter(endpoint_ids).values()) <= max_senders
