"""Extract personal identifiers (PII) and candidate identifiers from a text, along with their context words.

The patterns are designed to scan in linear time, even when the text is a single very long word or number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
# Kind assigned to numbers that look like an IP address or card number but fail validation.
REFUTED = "refuted"
CONTEXT_CHARS = 60

# Patterns for the base kinds.
EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
OCTET_PATTERN = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")

# Other potential identifiers: obfuscated email addresses, digit groups, and codes or handles.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@.:/+-])(?:[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|[(+]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+(?![\w@:])"
    r"|(?=[\w.:/-]*?[0-9@_])(?=[\w@.:/-]{5})@?\w++(?:[@.:/-]++\w++)*+)"
)
# Texts that do not match this pattern cannot contain a mention.
PREFILTER_PATTERN = r"[0-9@_]|[\[(]at[\])]"
DIGIT_PATTERN = re.compile(r"[0-9]")

Span = tuple[str | None, int, int]


def find_mentions(
    text: str,
) -> Iterator[tuple[str | None, int, int, str, str, str, str]]:
    """Yield each mention's kind, start, end, value, two preceding words and next word. Candidates have kind None."""
    matched_mask = bytearray(len(text))
    spans = list(_find_base_spans(text))
    for _, start, end in spans:
        matched_mask[start:end] = b"\1" * (end - start)
    spans += [
        (None, *match.span())
        for match in CANDIDATE_PATTERN.finditer(text)
        if matched_mask.find(1, *match.span()) < 0
    ]
    for kind, start, end in spans:
        words_before = [
            "",
            "",
            *DIGIT_PATTERN.sub(
                "0", text[max(start - CONTEXT_CHARS, 0) : start].lower()
            ).split(),
        ]
        words_after = [
            *DIGIT_PATTERN.sub("0", text[end : end + CONTEXT_CHARS].lower()).split(),
            "",
        ]
        yield kind, start, end, text[start:end], words_before[-2], words_before[
            -1
        ], words_after[0]


def _find_base_spans(text: str) -> Iterator[Span]:
    search_start = 0
    for match in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield "email", start, match.end()
        search_start = match.end() if start < match.start() else match.start()
    for match in IP_PATTERN.finditer(text):
        yield (
            "ip" if all(map(OCTET_PATTERN.fullmatch, match[0].split("."))) else REFUTED
        ), *match.span()
    for match in CARD_PATTERN.finditer(text):
        if 16 <= len(digits := DIGIT_PATTERN.findall(match[0])) <= 19:
            yield "card" if _passes_luhn(digits) else REFUTED, *match.span()
    for match in PHONE_PATTERN.finditer(text):
        if 8 <= len(DIGIT_PATTERN.findall(match[0])) <= 15:
            yield "phone", *match.span()


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
