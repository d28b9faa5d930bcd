"""Regex patterns for standard PII formats, and the validators that every reported span must pass."""

import ipaddress
import re
from collections.abc import Callable, Iterator

# Most texts contain no digit or at sign, so pattern matching can be skipped for them.
_PII_PREFILTER = re.compile(r"[0-9@]")

_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Anchoring at the start of a character run keeps these searches linear-time without missing any matches.
_EMAIL_AT_RUN_START = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_AT = re.compile(r" ?(?:@|[\[(]?\bat\b[\])]?) ?", re.IGNORECASE)
_OBFUSCATED_DOT = re.compile(r" ?[\[(]?\bdot\b[\])]? ?", re.IGNORECASE)
# Lookup table for the Luhn check: the digit sum of each doubled digit.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdecimal()]


def _is_email(value: str) -> bool:
    return bool(
        _EMAIL.fullmatch(value)
        or _EMAIL.fullmatch(_OBFUSCATED_DOT.sub(".", _OBFUSCATED_AT.sub("@", value)))
    )


def _is_ip(value: str) -> bool:
    if _IP.fullmatch(value):
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    try:
        return bool(ipaddress.IPv6Address(value)) and value.count(":") > 2
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[-2::-2]))
        % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": _is_email,
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
}
PII_KINDS = tuple(VALIDATORS)


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield match
        position = match.end()


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass its validator."""
    if not _PII_PREFILTER.search(text):
        return []
    matchers = zip(
        PII_KINDS, (_find_emails, _IP.finditer, _CARD.finditer, _PHONE.finditer)
    )
    return [
        (kind, *match.span())
        for kind, matcher in matchers
        for match in matcher(text)
        if VALIDATORS[kind](match[0])
    ]
