"""Detect identifiers in text: PII recognizable by its format, and candidates that must be classified by context.

All searches run in linear time. Patterns that would rescan a long alphanumeric run from every position are
anchored on the ``@`` or the start of the run instead, which produces the same matches.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")
# Marks the position of the identifier in a context pattern.
PLACEHOLDER = "_"
# Prefilter: every mention contains a digit, an @, an underscore, or a dot followed by a letter. These are rare in prose.
PII_HINT_PATTERN = r"[0-9@_.](?:(?<=[0-9@_])|(?=[A-Za-z]))"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE_TAIL_PATTERN = re.compile(
    PII_HINT_PATTERN + r"[\w@.+/-]*(?:(?<=[0-9])(?:\) ?| )[0-9][\w@.+/-]*)*", re.ASCII
)
_LETTER_PATTERN = re.compile("[A-Za-z]")
_WORD_PATTERN = re.compile(r"[A-Za-z\x80-\U0010ffff]+")

_CANDIDATE_LENGTHS = range(6, 65)
_MIN_CANDIDATE_DIGITS = 3
_CONTEXT_CHARACTERS = 80

Span = tuple[int, int]


def find_mentions(text: str) -> list[dict]:
    """Return each mention's ``kind`` (null for a candidate), ``start``, ``end``, ``value`` and context ``patterns``."""
    mentions: list[tuple[str | None, int, int]] = [
        ("email", *span) for span in _find_emails(text)
    ]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        mentions += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]

    matched_mask = bytearray(len(text))
    for _, start, end in mentions:
        matched_mask[start:end] = b"\x01" * (end - start)
    mentions += [
        (None, start, end)
        for start, end in _find_candidates(text)
        if 1 not in matched_mask[start:end]
    ]
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "value": text[start:end],
            "patterns": _extract_context_patterns(text, start, end),
        }
        for kind, start, end in mentions
    ]


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in string.digits]


def _find_candidates(text: str) -> Iterator[Span]:
    """Yield the spans of usernames such as ``j.doe`` or ``jdoe_7``, codes, and numbers with optional digit grouping."""
    min_start = 0
    for tail in _CANDIDATE_TAIL_PATTERN.finditer(text):
        prefix_chars = _EMAIL_LOCAL_PART_CHARS + "(" * (")" in tail[0])
        token = text[
            min_start
            + len(text[min_start : tail.start()].rstrip(prefix_chars)) : tail.end()
        ].lstrip(".-")
        start = tail.end() - len(token)
        token = token.rstrip(".+/-")
        min_start = tail.end()
        if len(token) in _CANDIDATE_LENGTHS and (
            _LETTER_PATTERN.search(token)
            or len(_extract_digits(token)) >= _MIN_CANDIDATE_DIGITS
        ):
            yield start, start + len(token)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns for the previous word, previous two words and next word, with ``PLACEHOLDER`` for the mention."""
    words_before = _WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    words_after = _WORD_PATTERN.findall(
        text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    left_patterns = [
        " ".join([*words_before[-count:], PLACEHOLDER])
        for count in (1, 2)
        if len(words_before) >= count
    ]
    return left_patterns + [f"{PLACEHOLDER} {word}" for word in words_after[:1]]
