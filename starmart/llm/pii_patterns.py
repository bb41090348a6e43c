"""Rule-based PII detection using regular expressions and validators."""

from __future__ import annotations

import re
from typing import NamedTuple

# Entity types with a regex come first. This order breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name")

# Luhn lookup table: the digit sum of 2 * d for each digit d.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``learned`` marks model predictions."""

    kind: str
    start: int
    end: int
    learned: bool = False

    @property
    def order(self) -> tuple[int, int]:
        """The sort key: start offset, then position in ``KINDS``."""
        return self.start, KINDS.index(self.kind)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten if the final check digit is valid."""
    return sum(map(int, digits[::-2])) + sum(
        LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2]
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]+", "", text)


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15


# Maps entity type to (regex, validator); group 1 captures the value. A second regex alternative
# consumes runs that cannot start a match, which avoids retrying at every character.
_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _is_ip_address),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Line prefilter: every match lies within one line and contains a digit or "@".
_CANDIDATE_LINE_TAIL = re.compile("[0-9@].*")


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches per entity type, dropping invalid ones."""
    spans = []
    for line_tail in _CANDIDATE_LINE_TAIL.finditer(text):
        line_start = text.rfind("\n", 0, line_tail.start()) + 1
        for kind, (pattern, is_valid) in _PATTERNS.items():
            matches = pattern.finditer(text, line_start, line_tail.end())
            spans += (Span(kind, *m.span()) for m in matches if m[1] and is_valid(m[1]))
    return spans
