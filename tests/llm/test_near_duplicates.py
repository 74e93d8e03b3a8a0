"""Test weighted MinHash Jaccard estimates and compare near-duplicate classes with brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from factorloom.llm import crowds, linking
from factorloom.llm.components import find_connected_components
from factorloom.llm.near_duplicates import (
    ConsistentSampler,
    WeightedMinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_duplicate_classes,
    documents,
    apply_random_edits,
    make_near_duplicate_rows,
    generate_text,
    make_shingles,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


@pytest.mark.parametrize("spread", [0.0, 0.3, 1.0, 2.0])
def test_sample_match_rate_estimates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(2**63), 2**63, 700)
    weights = rng.uniform(0.2, 9, 700)
    noisy_weights = weights * rng.lognormal(0, spread, 700)
    sampler = ConsistentSampler(1024, seed=2)
    matches = sampler.sample(hashes, weights) == sampler.sample(
        hashes[::-1], noisy_weights[::-1]
    )
    similarity = (
        np.minimum(weights, noisy_weights).sum()
        / np.maximum(weights, noisy_weights).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.05)


def brute_force_weighted_classes(rows):
    texts = {text or "" for _, text in rows}
    doc_frequencies = Counter(
        shingle for text in texts for shingle in set(make_shingles(text))
    )

    def tf_idf(text):
        return {
            shingle: count
            * (1 + math.log(len(texts) / doc_frequencies[shingle], len(texts)))
            for shingle, count in Counter(make_shingles(text)).items()
        }

    return brute_force_duplicate_classes(rows, tf_idf)


def test_classes_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = make_near_duplicate_rows()
    expected = brute_force_weighted_classes(rows)
    result_df = find_near_duplicates(documents(spark, rows))
    assert_same_rows(collect_sorted_tuples(result_df, "doc_id", "class_id"), expected)
    assert 50 < Counter(class_id for _, class_id in expected).most_common(1)[0][1] < 170


def fill_template(template, seed):
    """Replace three words. Two outputs match only if at least two replaced positions coincide."""
    words = split_words(template)
    for position in random.Random(seed).sample(range(6, len(words) - 5, 6), 3):
        words[position] = f"field{seed}"
    return " ".join(words)


def test_large_groups_just_below_threshold_keep_full_recall_with_few_candidate_pairs(
    spark, monkeypatch
):
    rows = [(n, fill_template(generate_text(n % 2, 320), n)) for n in range(240)]
    pair_counts = []
    match_counts = []
    original_verify = linking._verified

    def verify_and_count(pairs_df, *args):
        matches_df = original_verify(pairs_df, *args)
        pair_counts.append(pairs_df.distinct().count())
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(linking, "_verified", verify_and_count)
    monkeypatch.setattr(crowds, "_TILE_SHINGLES", 8000)
    # A single long LSH band rarely collides, so the tiled comparison has to find the matches.
    result_df = find_near_duplicates(
        documents(spark, rows), WeightedMinHashConfig(n_bands=1, band_size=96)
    )
    expected = brute_force_weighted_classes(rows)
    assert_same_rows(collect_sorted_tuples(result_df, "doc_id", "class_id"), expected)
    n_merged = sum(doc_id != class_id for doc_id, class_id in expected)
    assert 2 * sum(match_counts) < n_merged < 200
    # Nearly every pair within each of the two template groups passes the candidate filters.
    assert sum(pair_counts) < 0.1 * 2 * math.comb(120, 2)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(1, 300)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 1, 1)),
            (4, generate_text(2, 300)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (n, "extra") for n in (-(2**63), 2, 4, 9001, 9003, 9004, 9005, 9006, None)
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "digest") == expected


def test_connected_components_handle_long_chains_across_partitions(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges_df = make_df(spark, "a bigint, b bigint", [*edges, edges[0], (5000, 5000)])
    roots_df = find_connected_components(edges_df, n_nodes=10**6)
    assert collect_sorted_tuples(roots_df) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )
