"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.pii import detect_pii, find_pii_spans, redact_pii
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (_aé😀0",
    "b.c",
    "1.2.",
    "256",
    "0007",
    "4242 4242",
    "55501",
    " dot ",
    "one ",
]


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield (kind, *match.span(), False)


@given(text=st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=60).map("".join))
@settings(max_examples=500)
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [span for span in find_pii_spans(text) if not span[3]] == list(
        find_reference_spans(text)
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "kim [at] example [dot] com"),
        ("email", "kim  [at]  example  [dot]  com"),
        ("email", "kim  at  example  dot  de"),
        ("email", "kim @ example.org"),
        ("email", "kim ( at ) example ( dot ) museum"),
        ("email", "kim(AT)example.com"),
        ("email", "kim dot lee at mail dot example dot org"),
        ("email", "kim＠ехample．com"),
        ("email", "ki​m@​​example.com"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", " ".join(["four two"] * 8)),
        ("card", "４２４２ ٤٢٤٢ 𝟒𝟐𝟒𝟐 4242"),
        ("phone", "plus one two-zero-two Five five five 0 1 four three"),
        ("phone", "plus one two oh two five five five oh one four oh"),
        ("phone", "plus eins zwei null zwei fünf fünf fünf null eins vier drei"),
        ("card", " ".join(["quatre deux"] * 4 + ["cuatro  dos"] * 4)),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    prefix = "😀 ﬁve​ (dot) nine, "
    span = (kind, len(prefix), len(prefix) + len(disguised), True)
    assert find_pii_spans(f"{prefix}{disguised}​, two") == [span]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "at one, I saw a dot",
        "Bought 10 shares @ 12.50 each",
        "Look at the dot product first",
        "They laughed at the dot com bubble",
        "Aim at red dot on the wall",
        "4242 4242 4242 4243",
        "+1 202 5550 un",
        "1.2.3.256",
        "+1 2",
    ],
)
def test_ignores_prose_and_invalid_numbers(text):
    assert find_pii_spans(text) == []


def test_redacts_only_credential_values(spark):
    # These credentials are made up for the test.
    benign_text = 'A token: "one" and title = "a_long_harmless_name"'
    expected_by_input = {
        f'token = "{"0f" * 20}"#': 'token = "<SECRET>"#',
        "{'DB_Password': 'made-up-42'}": "{'DB_Password': '<SECRET>'}",
        f"key AKIA{'X' * 16}, ghp_{'x' * 36}.": "key <SECRET>, <SECRET>.",
        benign_text: benign_text,
    }
    redacted_df = redact_pii(documents(spark, enumerate(expected_by_input)))
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )


def test_long_adversarial_inputs_run_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "@",
        " @a.b",
        "+1",
        "0.0",
        " at a",
        "one ",
        "un, ",
        "(",
        " ",
    ):
        find_pii_spans(fragment * (100_000 // len(fragment)) + "@")
    assert time.process_time() - start_time < 10


def test_detects_and_redacts_pii_in_dataframe(spark):
    # The second address starts with a Cyrillic letter, so its unobfuscated span covers only part of it.
    text = "a@b.c_d@e.f, еve@example.com or +1 (202) 555-0143 from 192.0.2.7."
    docs_df = documents(spark, [(1, text), *EDGE_CASE_ROWS])
    span_counts = collect_sorted_tuples(
        detect_pii(docs_df).selectExpr("doc_id", "size(spans)")
    )
    assert_same_rows(
        span_counts, [(1, 6), *[(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS]]
    )

    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "<EMAIL><EMAIL>, <EMAIL> or <PHONE> from <IP>."), *EDGE_CASE_ROWS]
    assert_same_rows(collect_sorted_tuples(redacted_df, "doc_id", "text"), expected)
    assert detect_pii(documents(spark, [])).collect() == []
