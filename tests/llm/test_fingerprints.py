"""Test MinHash Jaccard estimates and compare duplicate classes with brute force."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from factorloom.llm.fingerprints import (
    MinHashConfig,
    minhash_signature,
    fingerprint_classes,
    estimate_jaccard,
)
from tests.llm.corpus import (
    brute_force_duplicate_classes,
    documents,
    apply_random_edits,
    make_near_duplicate_rows,
    generate_text,
    make_shingles,
)
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("n_edits", [0, 20, 100, 400])
def test_signature_match_rate_estimates_jaccard_similarity(n_edits):
    texts = [
        generate_text(1, 2000),
        apply_random_edits(generate_text(1, 2000), 1, n_edits),
    ]
    shingles_a, shingles_b = (set(make_shingles(text)) for text in texts)
    sig_a, sig_b = MinHashConfig(n_bands=512).signatures(pa.array(texts))
    assert (sig_a == sig_b).mean() == pytest.approx(
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.04
    )


def test_signatures_cover_full_text_and_handle_edge_cases(spark):
    prefix = generate_text(1, 20_000)
    pairs = [(None, ""), ("", "word"), ("a b", "a\n b"), ("a b", "b a")]
    pairs.append((prefix, f"{prefix} {generate_text(2, 20_000)}"))
    signatures = [minhash_signature(col(name)) for name in "ab"]
    similarity_df = make_df(spark, "a string, b string", pairs).select(
        estimate_jaccard(*signatures)
    )
    actual = [similarity for (similarity,) in similarity_df.collect()]
    assert actual == [1.0, 0.0, 1.0, 0.0, pytest.approx(0.5, abs=0.15)]


def test_classes_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    expected = brute_force_duplicate_classes(
        rows, lambda text: dict.fromkeys(make_shingles(text), 1)
    )
    assert_same_rows(fingerprint_classes(documents(spark, rows)).collect(), expected)


def test_empty_input_returns_no_classes(spark):
    assert fingerprint_classes(documents(spark, [])).collect() == []
