"""Test data mixing: source targets, sampling, sharding and hypergeometric quota splitting."""

import math
import statistics
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from factorloom.llm.hypergeometric import sample_hypergeometric, split_quotas
from factorloom.llm.mixing import MixPlan, MixConfig, compute_source_targets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"
ROOT_SCHEMA = "group bigint, quotas array<bigint>"
SOURCES = ["hot", "hot", "hot", "B", "a", "é", None]
ROWS = [
    *[(n, generate_text(n, 5 + n % 40), SOURCES[n % 7]) for n in range(700)],
    *[(*row, "a") for row in EDGE_CASE_ROWS],
    (800, None, "wordless"),
]
SMALL_SHARD_RECIPE = MixConfig(block_words=100, shard_blocks=40)


@pytest.fixture(scope="module")
def mix(spark):
    return MixPlan(documents(spark, ROWS, SCHEMA), SMALL_SHARD_RECIPE)


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0.1, [20, 15, 30, 45]), (1.5, [20, 1050, 180, 400]), (3.0, [20, 1600, 180, 400])],
)
def test_source_shortfall_is_redistributed_to_other_sources(spark, budget, expected):
    sizes = [("B", 10), ("a", 800), ("é", 90), (None, 200)]
    sources_df = make_df(spark, "source string, size bigint", sizes)
    targets_df = compute_source_targets(sources_df, MixConfig(budget=budget))
    assert_same_rows(
        collect_sorted_tuples(targets_df, "number", "target"),
        enumerate(expected, start=1),
    )


def test_each_source_is_within_half_a_document_of_its_target(mix):
    usage = mix.usage().collect()
    assert sum(row.size for row in usage) == sum(
        len(split_words(row[1])) for row in ROWS
    )
    for source in {row[2] for row in ROWS}:
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 22
        pass_counts = {row.taken // row.size for row in source_rows if row.size}
        assert pass_counts <= {0, 1} or pass_counts <= {1, 2}


def test_shards_contain_sampled_rows_and_are_balanced_and_shuffled(mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    rows = mixed_df.select("doc_id", "text", "source", spark_partition_id()).collect()
    words_by_doc = Counter()
    words_by_shard = Counter()
    for doc_id, text, _, shard in rows:
        words_by_doc[doc_id] += len(split_words(text))
        words_by_shard[shard] += len(split_words(text))
    assert words_by_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert len(words_by_shard) == mix.n_shards == 7
    assert max(words_by_shard.values()) < 1.15 * min(words_by_shard.values())
    assert sum(
        row.source != next_row.source for row, next_row in zip(rows, rows[1:])
    ) > 0.6 * len(rows)


def test_sampling_is_independent_of_row_order_and_query_plan(spark, mix, as_if_large):
    reordered_mix = MixPlan(documents(spark, ROWS[::-1], SCHEMA), SMALL_SHARD_RECIPE)
    assert collect_sorted_tuples(reordered_mix.draws) == collect_sorted_tuples(
        mix.draws
    )


def test_splitting_sources_across_rows_preserves_all_draws(spark, mix):
    grouped_mix = MixPlan(
        documents(spark, ROWS, SCHEMA), replace(SMALL_SHARD_RECIPE, sources_per_row=2)
    )
    draw_columns = ("doc_id", "source", "pass")
    assert collect_sorted_tuples(
        grouped_mix.draws, *draw_columns
    ) == collect_sorted_tuples(mix.draws, *draw_columns)
    assert {
        shard for (shard,) in collect_sorted_tuples(grouped_mix.draws, "shard")
    } == set(range(mix.n_shards))


@pytest.mark.parametrize(
    ("total", "marked", "draws"), [(20, 7, 16), (900, 300, 400), (5, 5, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (total, marked, draws)), col("id")
    )
    counts = dict(spark.range(4000).groupBy(sample_col).count().collect())
    cdf_error = 0.0
    for k in range(draws + 1):
        n_combinations = math.comb(marked, k) * math.comb(total - marked, draws - k)
        cdf_error += counts.get(k, 0) / 4000 - n_combinations / math.comb(total, draws)
        assert abs(cdf_error) < 0.03


def test_split_quotas_assigns_each_block_exactly_once(spark):
    quotas = [700, 0, 3, 297]
    leaves = split_quotas(
        make_df(spark, ROOT_SCHEMA, [(0, quotas)]), 67, seed=1
    ).collect()
    assert sorted(leaf.shard for leaf in leaves) == list(range(67))
    assert {sum(leaf.quotas) for leaf in leaves} == {14, 15}
    for source, quota in enumerate(quotas):
        blocks = [
            leaf.firsts[source] + n
            for leaf in leaves
            for n in range(leaf.quotas[source])
        ]
        assert sorted(blocks) == list(range(quota))


def test_remainder_blocks_of_many_groups_are_balanced_across_shards(spark):
    roots_df = make_df(spark, ROOT_SCHEMA, [(group, [1, 0]) for group in range(12)])
    shard_counts = Counter(
        leaf.shard for leaf in split_quotas(roots_df, 4, seed=1).collect()
    )
    assert shard_counts == dict.fromkeys(range(4), 3)


def test_grouped_sources_follow_joint_hypergeometric_distribution(spark):
    """Each of the 128 shards samples 30 of the 3,840 blocks without replacement."""
    quotas = [[12] * 128, [15] * 128, [9] * 32 + [8] * 12]
    leaves = split_quotas(
        make_df(spark, ROOT_SCHEMA, enumerate(quotas)), 128, seed=1
    ).collect()
    sizes = Counter({(leaf.group, leaf.shard): sum(leaf.quotas) for leaf in leaves})
    assert {sum(sizes[group, shard] for group in range(3)) for shard in range(128)} == {
        30
    }
    for group, group_quotas in enumerate(quotas):
        shard_quotas = [leaf.quotas for leaf in leaves if leaf.group == group]
        assert list(map(sum, zip(*shard_quotas))) == group_quotas
        fraction = sum(group_quotas) / 3840
        variance = statistics.pvariance(sizes[group, n] for n in range(128))
        assert variance == pytest.approx(
            30 * fraction * (1 - fraction) * 3810 / 3839, rel=0.35
        )


def test_targets_match_iterative_redistribution(spark):
    sizes = [7**n % 1000 for n in range(300)]
    weights, targets = [(3, 1, 2)[n % 3] for n in range(300)], {}
    while len(targets) < 300:
        remaining = [n for n in range(300) if n not in targets]
        budget_per_weight = (1.5 * sum(sizes) - sum(targets.values())) / sum(
            weights[n] for n in remaining
        )
        capped = {
            n: 2 * sizes[n]
            for n in remaining
            if budget_per_weight * weights[n] > 2 * sizes[n]
        }
        targets |= capped or {n: budget_per_weight * weights[n] for n in remaining}
    sources_df = make_df(spark, "source int, size bigint", enumerate(sizes))
    assert_same_rows(
        collect_sorted_tuples(
            compute_source_targets(sources_df, MixConfig()), "source", "target"
        ),
        targets.items(),
    )


def test_handles_empty_input_and_very_long_document(spark):
    assert MixPlan(documents(spark, [], SCHEMA)).usage().collect() == []
    single_doc_mix = MixPlan(
        documents(spark, [(1, "a " * 500_000, "s")], SCHEMA), MixConfig(budget=2)
    )
    assert collect_sorted_tuples(single_doc_mix.usage(), "size", "taken") == [
        (500_000, 1_000_000)
    ]
