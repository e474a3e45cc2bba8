"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

# The email and IP suffixes are optional so that a prefix without one is still consumed. Otherwise the engine would
# retry and fail at every position within the prefix, which takes quadratic time on long inputs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Standard formats. A card is one run of digits or exactly four groups of four, and is not part of a decimal number.
# A phone number is a country code, an area code and a subscriber number.
_FORMATTED_CARD = re.compile(
    r"[0-9](?<!\w.)(?<![0-9][.,-].)"
    r"(?:[0-9]{12,18}|(?<!\b[0-9]{4} .)[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?! [0-9]{4}\b))"
    r"(?!\w|[.,-][0-9])"
)
_FORMATTED_PHONE = re.compile(
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
)

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span with zero-based code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and then start.

    IP octets must be at most 255, a card needs 13 to 19 digits and a valid Luhn checksum, and a phone number needs
    a plus sign and 9 to 15 digits. Invalid matches are not searched for shorter ones. Different kinds may overlap.
    """
    spans = (
        [Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    return spans + _find_valid_number_spans(text, ip=_IP, card=_CARD, phone=_PHONE)


def find_formatted_spans(text: str) -> list[Span]:
    """Find valid card and phone numbers in a standard format, even when they are adjacent to other numbers.

    `pattern_spans` includes an adjacent number, such as a card's expiry date, in its match, which then fails validation.
    """
    return _find_valid_number_spans(text, card=_FORMATTED_CARD, phone=_FORMATTED_PHONE)


def _find_valid_number_spans(text: str, **patterns: re.Pattern) -> list[Span]:
    if not any(digit in text for digit in "0123456789"):
        return []
    validators = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}
    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in pattern.finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if validators[kind](match[0])
    ]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found))]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15
