"""Detect and redact plain or obfuscated PII: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from factorloom.llm.batches import release_memory
from factorloom.llm.credentials import find_credentials
from factorloom.llm.disguises import deobfuscate
from factorloom.llm.words import text_or_empty

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents the search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# An "at" or @ surrounded by spaces is usually prose. Treat it as an email address only if the
# domain has a country-code or common TLD and does not start or end with an English stop word.
_BARE_AT = re.compile(r"(?i)\w +(?:at|@) +\w")
_COMMON_TLDS = frozenset("com org net edu gov mil int info biz xyz app dev".split())
_STOP_WORDS = frozenset(
    "a an the this that each every any some my your his her its our their".split()
    + "as at be by if in is it of on or so to".split()
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return doc_id and PII `spans` (kind, start, end, disguised) for each row, without a shuffle.

    Offsets are code points in the original text, end exclusive. Spans are sorted by kind, in
    `PII_KINDS` order, then by start. `disguised` marks a span found only after `deobfuscate`; it
    may overlap a plain span. Null and empty texts have no spans. Duplicate rows are preserved, and
    empty input returns no rows. Other columns are ignored, regardless of name. Runtime is linear
    in the text length, and memory use is a few copies of one text.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py()) for text in texts], pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.select("doc_id", spans_udf(text_or_empty()).alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as <EMAIL>.

    Credentials become <SECRET>. Overlapping spans are merged and use the first span's placeholder.
    All rows, other columns and other characters are preserved. Null texts stay null, and empty
    input returns no rows.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array([_redact_text(text.as_py()) for text in texts], pa.string())

    return docs.withColumn("text", redact_udf(col("text").cast("string")))


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return (kind, start, end, disguised) for each plain or obfuscated identifier in the text."""
    plain_spans = set(_find_identifiers(text))
    normalized = deobfuscate(text)
    all_spans = set(plain_spans)
    if normalized.text != text:
        for kind, *span in _find_identifiers(normalized.text):
            start, end = normalized.source_span(*span)
            if kind != "email" or _is_likely_email(
                normalized.text[slice(*span)], written=text[start:end]
            ):
                all_spans.add((kind, start, end))
    sorted_spans = sorted(all_spans, key=lambda span: (PII_KINDS.index(span[0]), span))
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _redact_text(text: str | None) -> str | None:
    if not text:
        return text
    spans = [
        *find_pii_spans(text),
        *(("secret", *span) for span in find_credentials(text)),
    ]
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    yield from (("email", start, end) for start, end in _find_emails(text))
    if first_digit := _DIGIT.search(text):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning left from each @, which takes linear time on any input."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_likely_email(candidate: str, written: str) -> bool:
    """Check whether a deobfuscated match is a plausible email, given its source text `written`."""
    host, *_, tld = candidate.lower().partition("@")[2].split(".")
    if len(tld) < 2 or not tld.isalpha():
        return False
    is_known_tld = len(tld) == 2 or tld in _COMMON_TLDS
    return (
        not _BARE_AT.search(written)
        or is_known_tld
        and _STOP_WORDS.isdisjoint((host, tld))
    )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
