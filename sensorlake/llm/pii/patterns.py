"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of a given ``kind``, covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


# The email and IP suffixes are optional so that a run without one is consumed in a single match.
# This finds the same addresses as requiring the suffix, but in linear time on any input.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(found)) <= 15


_RULES = {
    "email": (_EMAIL_PATTERN, lambda found: "@" in found),
    "ip": (_IP_PATTERN, _is_ip),
    "card": (_CARD_PATTERN, _is_card),
    "phone": (_PHONE_PATTERN, _is_phone),
}
PATTERN_KINDS = tuple(_RULES)
# Every valid match contains a digit or "@", so texts with neither can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that validate, by kind, then start."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
