"""Normalisation of obfuscated identifiers, with offset mapping back to the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII lookalikes.
_HOMOGLYPHS = {
    **str.maketrans("аеорсухіјѕАВЕКМНОРСТХ", "aeopcyxijsABEKMHOPCTX"),
    **str.maketrans("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    **str.maketrans("‐‒–−。", "----."),
}
# Names of the digits 0-9 in English, German, French and Spanish.
_ENGLISH_DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
_NON_ENGLISH_DIGIT_NAMES = (
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
)
_DIGIT_BY_NAME = {
    name: str(n)
    for names in (_ENGLISH_DIGIT_NAMES, *_NON_ENGLISH_DIGIT_NAMES)
    for n, name in enumerate(names)
}
_DIGIT_BY_NAME["oh"] = "0"

_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)
_OPTIONAL_SPACES = " {0,4}"
_OBFUSCATED_AT = rf"{_OPTIONAL_SPACES}[\[({{<]{_OPTIONAL_SPACES}(?:at|@){_OPTIONAL_SPACES}[\])}}>]{_OPTIONAL_SPACES}"
_OBFUSCATED_DOT = rf"(?:{_OPTIONAL_SPACES}[\[({{<]{_OPTIONAL_SPACES}(?:dot|\.){_OPTIONAL_SPACES}[\])}}>]{_OPTIONAL_SPACES}| {_OPTIONAL_SPACES}dot {_OPTIONAL_SPACES})"

# Matches any character other than ASCII and accented Latin letters.
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7F\xC0-ſ]")
_SPELLED_DIGIT = re.compile(
    rf"(?<!\w)({_DIGIT_NAME_PATTERN})\b(?:[ -]{_OPTIONAL_SPACES}(?=(?:{_DIGIT_NAME_PATTERN})\b))?"
)
_PRECEDING_DIGIT_NAME = re.compile(
    rf"\b(?:{_DIGIT_NAME_PATTERN})[ -]{_OPTIONAL_SPACES}\Z"
)
# A bare "at" is treated as ordinary prose unless the domain after it is also obfuscated.
_SPELLED_SYMBOL = re.compile(
    rf"(?=[ \[({{<p])(?={_OPTIONAL_SPACES} ?(?:[\[({{<@]|at |dot |plus))(?:"
    rf"(?P<at>{_OBFUSCATED_AT}| {_OPTIONAL_SPACES}(?:@ {_OPTIONAL_SPACES}|at {_OPTIONAL_SPACES}(?=[a-z0-9.-]++{_OBFUSCATED_DOT}[a-z])))"
    rf"|(?P<dot>{_OBFUSCATED_DOT})"
    rf"|(?P<plus>\bplus ?(?=[0-9])))",
    re.ASCII,
)
_SYMBOL_BY_NAME = {"at": "@", "dot": ".", "plus": "+"}


class _Edit(NamedTuple):
    """A replacement of the input span source_start:source_end by the output span start:end."""

    start: int
    end: int
    source_start: int
    source_end: int


class DeobfuscatedText(NamedTuple):
    """Normalised text and the edits made by each normalisation pass."""

    text: str
    passes: list[list[_Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map text[start:end] back to its span in the original text."""
        for edits in reversed(self.passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Normalise homoglyphs and case, then spelled-out digits, then spelled-out @, . and + signs."""
    text, char_edits = _replace_with_edits(text, _NON_LATIN_CHAR, _normalize_character)
    # Replace the dotted capital I first to preserve offsets: only its lowercase form is longer.
    text, digit_edits = _replace_with_edits(
        text.replace("İ", "ı").lower(), _SPELLED_DIGIT, _normalize_digit
    )
    text, symbol_edits = _replace_with_edits(
        text, _SPELLED_SYMBOL, lambda match: _SYMBOL_BY_NAME[match.lastgroup]
    )
    return DeobfuscatedText(text, [char_edits, digit_edits, symbol_edits])


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _normalize_digit(match: re.Match) -> str:
    """Convert a digit name to its digit.

    Ambiguous words such as "oh", "un" and "dos" are converted only next to another digit name.
    """
    name, start = match[1].lower(), match.start()
    has_next_digit = match.end(1) < match.end()
    if (
        name in _ENGLISH_DIGIT_NAMES
        or has_next_digit
        or _PRECEDING_DIGIT_NAME.search(match.string, start - 12, start)
    ):
        return _DIGIT_BY_NAME[name]
    return match[0]


def _replace_with_edits(
    text: str, pattern: re.Pattern, get_replacement: Callable[[re.Match], str]
) -> tuple[str, list[_Edit]]:
    edits = [_Edit(0, 0, 0, 0)]

    def replace_and_record(match: re.Match) -> str:
        replacement = get_replacement(match)
        if replacement != match[0] and not len(replacement) == len(match[0]) == 1:
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(_Edit(start, start + len(replacement), *match.span()))
        return replacement

    return pattern.sub(replace_and_record, text), edits


def _get_source_span(edits: list[_Edit], index: int) -> tuple[int, int]:
    edit = edits[bisect_right(edits, index, key=lambda edit: edit.start) - 1]
    if index < edit.end:
        return edit.source_start, edit.source_end
    source_index = edit.source_end + index - edit.end
    return source_index, source_index + 1
