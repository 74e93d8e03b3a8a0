"""Tests for the quality rules and quality classifier on synthetic clean and noisy text."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from factorloom.llm import queries
from factorloom.llm.quality_classifier import (
    ClassifierConfig,
    _make_nnpu_gradient_fn,
    fit_quality_model,
    score_quality,
    extract_features,
)
from factorloom.llm.quality_rules import (
    fit_log_ratios,
    evaluate_quality_rules,
    filter_by_quality,
)
from factorloom.llm.tables import read_documents, read_labels
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, make_df, pairwise_auc, collect_sorted_tuples

CLEAN_ROWS = [(n, generate_text(n, 60 + 3 * (n % 100))) for n in range(300)]
NOISE_SEPARATORS = ["### ", " | ", "$$$ "]
NOISY_ROWS = [
    (1000 + n, NOISE_SEPARATORS[n % 3].join(split_words(generate_text(1000 + n, 150))))
    for n in range(100)
]
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        "a a a",
        "a a a a",
        "a b a b",
        "x <y>\n \n \nx <y>\nx <y> \nx <y>",
        *[" ".join(unique_words[:end]) for end in (49, 50)],
        *[" ".join(unique_words[:end] + unique_words[:15]) for end in (44, 45)],
        generate_text(1, 30_000) + " la" * 30_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = evaluate_quality_rules(documents(spark, rows), [0.25] * 4)
    expected = [
        (n, *brute_force_metrics(text), 0.25 * bool(split_words(text)))
        for n, text in rows
    ]
    assert_same_rows(
        collect_sorted_tuples(metrics_df, "doc_id", *METRIC_COLUMNS, "log_ratio"),
        expected,
    )


@pytest.mark.parametrize(
    "others", [NOISY_ROWS + EDGE_CASE_ROWS, []], ids=["dirty", "all clean"]
)
def test_filter_keeps_exactly_the_documents_similar_to_trusted_text(spark, others):
    docs_df = documents(spark, CLEAN_ROWS + others)
    filtered_df = filter_by_quality(
        docs_df, fit_log_ratios(documents(spark, CLEAN_ROWS[:100]), docs_df)
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == CLEAN_ROWS


def test_log_ratios_match_brute_force_unigram_and_bigram_counts(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\s,.#|$]+|[,.#|$]+", text)
        return [(token, None) for token in tokens] + list(
            zip(tokens, [*tokens[1:], None])
        )

    trusted = CLEAN_ROWS[:3]
    raw = CLEAN_ROWS[:6] + NOISY_ROWS[:3]
    ngrams_df = make_df(
        spark,
        "a string, b string",
        {ngram for _, text in raw for ngram in extract_ngrams(text)},
    )
    buckets = {
        (a, b): n
        for a, b, n in ngrams_df.selectExpr("*", "pmod(hash(a, b), 64)").collect()
    }
    trusted_counts, raw_counts = (
        Counter(buckets[g] for _, t in rows for g in extract_ngrams(t))
        for rows in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected_ratios = [
        math.log((trusted_counts[n] + 20) / (raw_counts[n] * scale + 20))
        for n in range(64)
    ]
    fitted_ratios = fit_log_ratios(
        documents(spark, trusted), documents(spark, raw), n_buckets=64
    )
    assert fitted_ratios == pytest.approx(expected_ratios)
    expected_means = {
        n: np.mean([expected_ratios[buckets[ngram]] for ngram in extract_ngrams(text)])
        for n, text in raw
    }
    metrics_df = evaluate_quality_rules(documents(spark, raw), fitted_ratios)
    assert dict(
        collect_sorted_tuples(metrics_df, "doc_id", "log_ratio")
    ) == pytest.approx(expected_means, abs=1e-4)


@pytest.mark.parametrize(
    "corpus_odds", [1.0, -4.0], ids=["risk", "climbing back from below 0"]
)
def test_nnpu_gradients_match_finite_differences(corpus_odds):
    def objective(log_odds):
        positive, unlabelled = (1 / (1 + np.exp(-log_odds))).mean(axis=1)
        negative_risk = unlabelled - 0.6 * positive
        return (
            0.6 * (1 - positive) + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    log_odds = np.array(
        [[0.5, 2.0, -1.0], [corpus_odds, corpus_odds - 1, corpus_odds + 1]]
    )
    perturbations = 1e-6 * np.eye(6).reshape(6, 2, 3)
    numeric_grads = [
        (objective(log_odds + step) - objective(log_odds - step)) / 2e-6
        for step in perturbations
    ]
    analytic_grads = (
        np.concatenate(_make_nnpu_gradient_fn(0.6)(*(1 / (1 + np.exp(-log_odds))))) / 3
    )
    assert analytic_grads.tolist() == pytest.approx(numeric_grads, abs=1e-7)


def test_only_base_rules_apply_without_trusted_text(spark):
    empty_df = documents(spark, [])
    assert (
        fit_log_ratios(empty_df, documents(spark, NOISY_ROWS), n_buckets=3) == [0.0] * 3
    )
    assert evaluate_quality_rules(empty_df, [0.0]).collect() == []


def test_classifier_estimates_prior_and_detects_noise_without_negative_labels(spark):
    examples_df = extract_features(documents(spark, CLEAN_ROWS + NOISY_ROWS))
    examples_df = examples_df.withColumn(
        "positive", expr("doc_id < 1000 and doc_id % 2 = 0")
    )
    model, prior = fit_quality_model(examples_df, ClassifierConfig(max_examples=300))
    assert prior == pytest.approx(0.75, abs=0.05)
    scores = examples_df.select("doc_id", model.score(col("features"))).collect()
    assert sum((score >= 0.5) == (doc_id < 1000) for doc_id, score in scores) >= 392


def test_scores_every_row_using_only_its_text(spark):
    extra_rows = [(777, CLEAN_ROWS[0][1]), (778, f"{generate_text(1, 1000)} " * 400)]
    docs_df = documents(
        spark, [*CLEAN_ROWS[:40], *NOISY_ROWS[:10], *EDGE_CASE_ROWS, *extra_rows]
    )
    scores = collect_sorted_tuples(
        score_quality(
            docs_df, documents(spark, [*CLEAN_ROWS[:20], CLEAN_ROWS[0], (None, "")])
        )
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[777] == dict(scores)[0]
        and dict(scores)[9001] == dict(scores)[9002]
    )

    empty_df = documents(spark, [])
    assert {row.score for row in score_quality(docs_df, empty_df).collect()} == {0.5}
    assert score_quality(empty_df, docs_df).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, folder):
    scored_df = queries.quality_scores(spark, medium_dir)
    labels_df = read_labels(spark, medium_dir)
    held_out_rows = scored_df.where("held_out").join(labels_df, "doc_id").collect()
    assert pairwise_auc([(row.quality, row.score) for row in held_out_rows]) > 0.97
    assert sum(row.predicted == row.quality for row in held_out_rows) > 0.95 * len(
        held_out_rows
    )

    read_documents(spark, medium_dir).write.parquet(f"{folder}/documents.parquet")
    train_labels_df = labels_df.join(scored_df.where("held_out"), "doc_id", "left_anti")
    train_labels_df.write.parquet(f"{folder}/labels.parquet")
    assert collect_sorted_tuples(
        queries.quality_scores(spark, folder)
    ) == collect_sorted_tuples(scored_df)
