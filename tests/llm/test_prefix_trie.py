"""Tests that PrefixTrie matches a brute-force trie keyed by full prefixes. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from factorloom.llm.prefix_trie import PrefixTrie
from tests.llm.corpus import sha256_hex, documents, split_words
from tests.llm.test_chat import TURN_SCHEMA
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) turns for each conv_id."""
    conversations = defaultdict(list)
    normalized_rows = [
        ((turn is not None, turn), role or "", text or "", n)
        for n, turn, role, text in rows
    ]
    for _, role, text, conv_id in sorted(normalized_rows, key=lambda row: row[:3]):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def brute_force_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def get_sorted_ids(prefix):
        return sorted(n for n in ids_by_prefix[prefix] if n is not None)

    for prefix in ids_by_prefix:
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        yield (
            min(get_sorted_ids(prefix), default=None),
            len(prefix),
            min(get_sorted_ids(prefix[:-1]), default=None) if prefix else None,
            len(ids_by_prefix[prefix]),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(split_words(node[-1][1]))
                for node in subtree
                if node
            ),
            sha256_hex(
                ",".join(
                    str(n)
                    for n in get_sorted_ids(prefix)
                    if len(conversations[n]) == len(prefix)
                )
            ),
        )


def test_merges_shared_conversation_prefixes(spark):
    answers = {1: "no", 2: "yes it is", 3: "yes it is"}
    rows = [(n, 0, "user", "is it") for n in answers]
    rows += [(n, 1, "assistant", text) for n, text in answers.items()]
    trie = PrefixTrie(documents(spark, rows, TURN_SCHEMA))
    assert collect_sorted_tuples(trie.with_texts(), *NODE_COLUMNS, "text") == [
        (1, 0, None, 3, 1, 2, 7, None),
        (1, 1, 1, 3, 2, 2, 7, "is it"),
        (1, 2, 1, 1, 0, 1, 0, "no"),
        (2, 2, 1, 2, 0, 1, 3, "yes it is"),
    ]


def test_matches_brute_force_across_three_band_levels_with_edge_cases(
    spark, as_if_large
):
    rng, paths = random.Random(2), [[]]
    for _ in range(60):
        prefix = rng.choice(paths)[: rng.randrange(16)]
        paths.append(prefix + rng.choices(["a", "b c", ""], k=rng.randrange(9)))
    rows = [
        (n * 30_000, d, "user", t)
        for n, path in enumerate(paths)
        for d, t in enumerate(path)
    ]
    rows += [(-n * 20_000, 0, "user", "a") for n in range(1, 30)]
    rows += [(1, None, None, None), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    rows += [
        (2, 0, "", ""),
        (3, 0, "us", "er:a"),
        (4, 0, "us:er", "a"),
        (None, 0, "tool", "😀"),
    ]
    rows += [
        (n, 0, "user", "long " * 200_000 + suffix)
        for n, suffix in ((5, "x"), (6, "x"), (7, "y"))
    ]
    assert 9 <= max(map(len, paths)) < 27
    conv_ids_df = make_df(spark, "conv_id bigint", [(8,), (8,), (1,)])
    trie = PrefixTrie(documents(spark, rows, TURN_SCHEMA), conv_ids_df, band_height=3)
    expected = brute_force_trie_nodes(group_turns_by_conversation(rows) | {8: []})
    assert_same_rows(
        collect_sorted_tuples(trie.with_end_digests(), *NODE_COLUMNS, "ends_sha256"),
        expected,
    )


def test_handles_skew_from_two_long_conversations(spark, as_if_large):
    rows = [(n, d, "user", f"a {n * (d >= 700)}") for n in (1, 2) for d in range(1000)]
    nodes_df = PrefixTrie(documents(spark, rows, TURN_SCHEMA), band_height=32).nodes
    shared_nodes = [(1, d, 2, 2 * (701 - max(d, 1))) for d in range(701)]
    branch_nodes = [(n, d, 1, 0) for n in (1, 2) for d in range(701, 1001)]
    assert (
        collect_sorted_tuples(nodes_df, "conv_id", "depth", "n_leaves", "saved_tokens")
        == shared_nodes + branch_nodes
    )


def test_handles_empty_input_and_rejects_invalid_band_height(spark):
    assert (
        PrefixTrie(documents(spark, [], TURN_SCHEMA)).with_end_digests().collect() == []
    )
    with pytest.raises(ValueError, match="two depths"):
        PrefixTrie(documents(spark, [], TURN_SCHEMA), band_height=1)
