"""Tests for cached tokenization, the subset-sum solver and sequence packing."""

import os
import random
from array import array
from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_patterns,
)
from factorloom.llm.queries import build_packing_manifest
from factorloom.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

FRAGMENTS = [*" \n\t.,a7é×я中😀  \x85\x1c", "  ", "'s", "'", "word", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return CachingEncoder(Path(tokenizer_path(request.param)).read_text("utf-8"))


@given(texts=TEXTS)
@settings(max_examples=150)
def test_caching_encoder_matches_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [actual.row(n).tolist() for n in range(len(texts))] == [
        encoding.ids for encoding in expected
    ]


@given(lengths=st.lists(st.integers(1, 40), max_size=12), room=st.integers(0, 90))
@settings(max_examples=200)
def test_subset_sum_matches_brute_force_optimum(lengths, room):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= room
        }
    subset = solve_subset_sum(Counter(lengths), room)
    assert subset <= Counter(lengths) and sum(subset.elements()) == max(reachable_sums)


def test_plan_for_a_trillion_pieces_has_few_patterns_and_little_padding():
    rng = random.Random(1)
    histogram = {n: rng.randrange(10**12) // (n + 100) for n in range(1, 513)}
    patterns = list(plan_patterns(histogram, 512))
    packed_counts = Counter()
    for pieces, repeats in patterns:
        assert sum(pieces.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == histogram and len(patterns) < 1024
    n_tokens = sum(length * count for length, count in histogram.items())
    assert sum(repeats for _, repeats in patterns) < 1.001 * n_tokens / 512


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *[(n, generate_text(n, n % 45)) for n in range(200)],
        (200, generate_text(1, 3000)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(300 + n, " a" * n) for n in (63, 64, 127)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_path(), 64), 64
    )
    sequences = {
        n: list(array("I", ids))
        for n, ids, *_ in assemble_sequences(packed_df).collect()
    }

    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -64))[::-1]
        piece_bounds = enumerate(zip([0, *ends], ends))
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in piece_bounds
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    n_tokens = sum(len(row[3]) for row in expected)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.02 * n_tokens / 64


def test_assigns_unique_positions_with_skewed_lengths_and_duplicate_rows(
    spark, as_if_large
):
    packed_df = pack_pieces(
        documents(spark, [(n // 2, 0, 3) for n in range(900)], PIECE_SCHEMA), 10
    )
    expected = [(n // 3, n % 3 * 3, "extra") for n in range(900)]
    assert collect_sorted_tuples(packed_df, "sequence_id", "offset", "row") == expected


def test_randomizes_duplicate_placement_and_sequence_order(spark):
    pieces = [(n, 0, 2 + 3 * (n < 1000)) for n in range(2000)] * 2
    packed_df = pack_pieces(documents(spark, pieces, PIECE_SCHEMA), 10)
    rows = collect_sorted_tuples(packed_df, "doc_id", "sequence_id")
    # With 1,400 sequences, about seven duplicate pairs land in the same or adjacent sequences by chance.
    assert (
        sum(
            second - first < 2 for (_, first), (_, second) in zip(rows[::2], rows[1::2])
        )
        < 20
    )
    assert {sequence_id for _, sequence_id in rows} == set(range(1400))
    assert 900 < sum(sequence_id < 700 for _, sequence_id in rows[:2000]) < 1100


def test_manifest_has_token_id_checksum_per_piece(spark):
    text = generate_text(1, 2000)
    ids = [
        *Tokenizer.from_file(tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids,
        0,
    ]
    manifest = collect_sorted_tuples(
        build_packing_manifest(documents(spark, [(1, text)])),
        "start",
        "length",
        "ids_crc32",
    )
    assert len(manifest) > 1 and sum(length for _, length, _ in manifest) == len(ids)
    assert all(
        crc == crc32(array("I", ids[start:][:length]))
        for start, length, crc in manifest
    )


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            documents(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECE_SCHEMA), 10
        )
