"""Regex detection of fixed-format PII: email and IPv4 addresses, card and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped
without retrying its substrings. The patterns are written to run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The lookbehind prevents a failed search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def is_ip(found: str) -> bool:
    return all(octet.lstrip("0").zfill(4) <= "0255" for octet in found.split("."))


def is_card(found: str) -> bool:
    """Return whether the number has 12 to 19 digits and a valid Luhn checksum."""
    if not 12 <= len(digits := _extract_digits(found)) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid regex matches, grouped by kind. Spans of different kinds may overlap."""
    detectors = (
        ("ip", _IP, is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, is_phone),
    )
    first_digit_pos = min(
        (pos for pos in map(text.find, string.digits) if pos >= 0), default=len(text)
    )
    return [*_find_email_spans(text)] + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text, first_digit_pos - 1)
        if is_valid(match.group())
    ]


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by matching the domain, then scanning back from the @ sign for the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
