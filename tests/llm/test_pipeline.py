"""End-to-end tests of the five pipeline stages on a synthetic corpus with injected defects."""

from collections import Counter

import corpus_pipeline
from factorloom.llm.tables import read_documents, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, 1) for n in range(0, 60, 2)] + [(1, None), (200, 0)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    clean_texts = {n: generate_text(n, 200 + 9 * n) for n in range(60)}
    dirty_rows = [
        (100, clean_texts[1]),
        (101, apply_random_edits(clean_texts[2], 1, 1)),
        (102, f"{generate_text(102, 200)} kim [at] example [dot] com"),
        *[(n, " | ".join(split_words(generate_text(n, 200)))) for n in range(200, 205)],
    ]
    write_corpus(
        spark,
        folder,
        [*clean_texts.items(), (3, clean_texts[3]), *dirty_rows, *EDGE_CASE_ROWS],
    )
    docs_df = read_documents(spark, folder)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, folder), name)
        )
    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert [n for (n,) in collect_sorted_tuples(filtered_df, "doc_id")] == sorted(
        [*clean_texts, 3, 100, 101, 102]
    )
    assert [n for (n,) in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        *clean_texts,
        102,
    ]
    expected_texts = {**clean_texts, 102: f"{generate_text(102, 200)} <EMAIL>"}
    expected_rows = [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert (
        collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == expected_rows
    )

    sampled_rows = collect_sorted_tuples(mixed_df, "doc_id", "text")
    assert set(sampled_rows) <= set(expected_texts.items())
    n_words = sum(len(split_words(text)) for text in expected_texts.values())
    assert (
        1.45 < sum(len(split_words(text)) for _, text in sampled_rows) / n_words < 1.55
    )
    assert Counter(
        collect_sorted_tuples(packed_df.where("piece = 0"), "doc_id")
    ) == Counter(collect_sorted_tuples(mixed_df, "doc_id"))


def test_pipeline_handles_empty_corpus(spark, folder):
    write_corpus(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).collect() == []
