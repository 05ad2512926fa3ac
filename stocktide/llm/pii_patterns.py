"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A pattern that fails at the start of one of these character runs fails at every position in it.
# Skipping the whole run keeps the search linear.
SKIP_PATTERNS = {"email": r"|[A-Za-z0-9._%+-]+", "ip": r"|[0-9]+"}


class Span(NamedTuple):
    """A labelled text span with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, kind: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for ``kind`` that pass validation.

    Substrings of a rejected match are not retried.
    """
    for match in re.finditer(f"({PATTERNS[kind]}){SKIP_PATTERNS.get(kind, '')}", text):
        if match[1] and _is_plausible(kind, match[1]):
            yield Span(kind, *match.span())


def _is_plausible(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in candidate.split(".")
        )
    digits = [int(char) for char in candidate if char.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
