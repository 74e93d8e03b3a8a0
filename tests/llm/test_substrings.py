"""Tests that substring deduplication matches a brute-force sliding-window scan."""

import random

from factorloom.llm import batches, repeats
from factorloom.llm.substrings import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_tuples


def brute_force_deduplicate(rows, width=20):
    seen_windows, remaining_words = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(row[1]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_positions.update(range(start, start + width))
            seen_windows.add(window)
        remaining_words[row] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return [(row[0], remaining_words[row]) for row in rows]


def make_repeated_passage_rows():
    shared_words = split_words(generate_text(1, 60))
    long_text = generate_text(2, 40_000)
    suffixes = [" ".join(shared_words[start:]) for start in range(45)]
    texts = [
        *[
            f"{generate_text(10 + n, n)} {suffixes[n % 45]} {generate_text(90 + n, 30)}"
            for n in range(60)
        ],
        *[generate_text(3, 50)] * 3,
        "again " * 70,
        f"{generate_text(4, 25)} x {generate_text(4, 25)}",
        long_text,
        long_text[-900:],
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(500, generate_text(5, 40))] * 2,
        (None, generate_text(5, 40)),
    ]


def assert_matches_brute_force(spark, rows):
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, split_words(row.text)) for row in actual],
        brute_force_deduplicate(rows),
    )


def test_keeps_only_first_occurrence_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_matches_brute_force(spark, make_repeated_passage_rows())


def test_multi_level_aggregation_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MAX_SENDERS", 3)
    assert len(repeats.compute_group_spans(8)) == 2
    assert_matches_brute_force(spark, make_repeated_passage_rows())


def test_collisions_in_counting_hash_do_not_affect_result(spark, monkeypatch):
    def hash_with_seed_zero_collisions(texts, seed=0, hash_words=batches.hash_words):
        hashes = hash_words(texts, seed)
        return hashes if seed else hashes._replace(values=hashes.values * 0)

    monkeypatch.setattr(batches, "hash_words", hash_with_seed_zero_collisions)
    assert_matches_brute_force(spark, make_repeated_passage_rows())


def test_merges_adjacent_windows_and_preserves_surrounding_whitespace(spark):
    docs_df = documents(spark, [(1, "a b - c d"), (2, " x\n\na b c d\ty  z c d")])
    assert collect_sorted_tuples(remove_repeated_passages(docs_df, width=2)) == [
        (1, "a b - c d", []),
        (2, " x\n\ny  z ", [(1, 5), (7, 9)]),
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
