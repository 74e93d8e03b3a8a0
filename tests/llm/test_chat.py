"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql.functions import col

from factorloom.llm.chat import format_conversations, parse_turns, extract_loss_text
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"<|>\\\n$%+ 😀",
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|im_sep|>",
    "<\\|",
    "$1",
]
ROLES = ["user", "assistant", "assistant", None, "tool\n<|im_end|> é%"]


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    loss_text = extract_loss_text(text, col("loss_spans"))
    return formatted_df.select("conv_id", "part", parse_turns(text), loss_text)


def test_merges_consecutive_same_role_turns_and_loss_spans_cover_only_assistant_text(
    spark,
):
    turns = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "😀<|x"),
        (1, 1, "assistant", "a"),
    ]
    expected_text = "<|im_start|>user\n😀<\\|x<|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<|im_end|>\n"
    formatted_df = format_conversations(documents(spark, turns, TURN_SCHEMA))
    assert collect_sorted_tuples(formatted_df) == [
        (1, 0, 1, expected_text, [(55, 56), (66, 67)])
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    turns = [
        (
            n // 5,
            n % 5,
            rng.choice(ROLES),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=n % 7)),
        )
        for n in range(1000)
    ]
    turns[3] = (0, 3, "assistant", "long <| " * 100_000)
    actual = collect_sorted_tuples(
        parse_formatted_chats(
            format_conversations(documents(spark, turns, TURN_SCHEMA))
        )
    )
    assert len(actual) == 200
    for conv_id, _, parsed_turns, loss_text in actual:
        expected_turns = [
            (role or "", text) for n, _, role, text in turns if n == conv_id
        ]
        assert parsed_turns == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_preserves_turns_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
        (None, None, "assistant", None),
    ]
    assert collect_sorted_tuples(
        parse_formatted_chats(
            format_conversations(documents(spark, turns, TURN_SCHEMA))
        )
    ) == [
        (None, 0, [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")], ""),
    ]
    assert format_conversations(documents(spark, [], TURN_SCHEMA)).collect() == []


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = documents(
        spark, [(1, n, "assistant", str(n)) for n in range(7)], TURN_SCHEMA
    )
    parts = collect_sorted_tuples(
        parse_formatted_chats(format_conversations(turns_df, turns_per_part=3))
    )
    assert [loss_text for *_, loss_text in parts] == ["012", "345", "6"]


def test_part_size_is_bounded_regardless_of_turn_numbering(spark, as_if_large):
    turns = [
        *[(1, 10**12 * n, "assistant", str(n)) for n in (-1, 0, 1)],
        *[(2, 0, "assistant", "c")] * 250,
        *[(None, None, "assistant", "z")] * 100,
        (None, 5, "assistant", "a"),
    ]
    formatted_df = format_conversations(
        documents(spark, turns, TURN_SCHEMA), turns_per_part=100
    )
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    assert collect_sorted_tuples(
        formatted_df, "conv_id", "part", "n_parts", loss_text
    ) == [
        (1, 0, 1, "-101"),
        (2, 0, 3, "c" * 100),
        (2, 1, 3, "c" * 100),
        (2, 2, 3, "c" * 50),
        (None, 0, 2, "a" + "z" * 99),
        (None, 1, 2, "z"),
    ]


def test_text_and_loss_spans_with_tied_turns_are_independent_of_part_size(
    spark, as_if_large
):
    rng = random.Random(4)
    roles = ["assistant"] * 3 + ["user"]
    rows = [(1, n // 7, rng.choice(roles), f"{rng.randrange(9)}") for n in range(3000)]
    expected_text, expected_spans = "", []
    for role, turns in groupby(sorted(rows), lambda row: row[2]):
        for i, (*_, content) in enumerate(turns):
            expected_text += (
                f"<|im_sep|>{content}" if i else f"<|im_start|>{role}\n{content}"
            )
            expected_spans += [
                (len(expected_text) - len(content), len(expected_text))
            ] * (role == "assistant")
        expected_text += "<|im_end|>\n"

    for part_size in (1, 1024, 3000):
        parts_df = format_conversations(
            documents(spark, rows, TURN_SCHEMA), turns_per_part=part_size
        )
        actual_text, actual_spans = "", []
        for _, part_text, part_spans in collect_sorted_tuples(
            parts_df, "part", "formatted", "loss_spans"
        ):
            actual_spans += [
                (len(actual_text) + start, len(actual_text) + end)
                for start, end in part_spans
            ]
            actual_text += part_text
        assert (actual_text, actual_spans) == (expected_text, expected_spans)
