"""Detection of passwords, tokens and keys, which are not PII but must stay out of training data."""

import re
from collections.abc import Iterator

# A quoted value after an equals sign or colon, and the key names that mark it as a credential.
_ASSIGNED_VALUE = re.compile(r"""[=:] {0,3}(["'])([^\s"']{8,}+)\1""")
_SECRET_NAME = re.compile(
    r"""(?i)(token|secret|passw(or)?d|(api|access|secret)[_-]?key)["' ]*\Z"""
)
_MAX_NAME_LENGTH = 16

# Published formats of AWS access key IDs, GitHub tokens and Slack tokens.
_PROVIDER_TOKEN_PATTERNS = (
    re.compile(r"AKIA[0-9A-Z]{16}"),
    re.compile(r"gh[pousr]_[0-9A-Za-z]{36,}"),
    re.compile(r"xox[abprs]-[0-9A-Za-z-]{10,}"),
)


def find_credentials(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) span of each credential value. Spans are unsorted and may overlap."""
    for match in _ASSIGNED_VALUE.finditer(text):
        if _SECRET_NAME.search(
            text, max(match.start() - _MAX_NAME_LENGTH, 0), match.start()
        ):
            yield match.span(2)
    for pattern in _PROVIDER_TOKEN_PATTERNS:
        yield from (match.span() for match in pattern.finditer(text))
