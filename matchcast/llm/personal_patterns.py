"""Regex detection of fixed-format personal data: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

from matchcast.llm.spans import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTER = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHARACTER}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds do not affect the matches; they avoid retrying at every character of a long word.
_EMAIL_FROM_WORD_START = re.compile(f"(?<!{_EMAIL_LOCAL_CHARACTER}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    if any(digit in text for digit in "0123456789"):
        detectors = (
            ("ip", _IP, _is_valid_ip),
            ("card", _CARD, _is_valid_card),
            ("phone", _PHONE, _is_valid_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[re.Match]:
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign:
        match = _EMAIL.match(text, position) or _EMAIL_FROM_WORD_START.search(
            text, position
        )
        if match is None:
            return
        yield match
        position = match.end()


def _is_valid_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 10 <= len(_DIGIT.findall(found)) <= 15
