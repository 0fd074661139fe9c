"""Detect personal identifiers in text: known formats, and candidates to classify by context.

Offsets are in code points, with the end exclusive. Every search is linear in the text length.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Label for years, amounts, dates, etc., which indicate a context is not specific to identifiers.
PLAIN = "plain"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE = re.compile(
    r"""(?<![\w@./+-])(?:
        [0-9a-fA-F]{1,4}(?::{1,2}[0-9a-fA-F]{1,4}\b){3,}                  # groups between colons
      | [(+]?[0-9]++(?:(?:\)\ ?|[\ .,-]\(?)[0-9]++(?![\w@]))++            # groups of digits
      | (?=[\w./+-]*?[0-9@])[@+]?\w++(?:[@./+-]\w++)*+                    # a word with a digit or @
    )""",
    re.VERBOSE,
)
_PLAIN = re.compile(
    r"""\W?.{1,5}                                                         # too short to identify
      | [0-9]{1,3}(?:,[0-9]{3})*(?:\.[0-9]+)? | [0-9]+[.,][0-9]{1,2}      # amounts
      | (?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}                   # dates
      | (?:[0-9]{1,2}[./-][0-9]{1,2}|(?:19|20)[0-9]{2})[./-](?:19|20)[0-9]{2}""",
    re.VERBOSE,
)

# Context window size on each side of a mention, limited to the same line.
_CONTEXT_CHARS = 60
_WORD_THEN_MARKS = re.compile(r"\w+\W*")
_MARKS_THEN_WORD = re.compile(r"\W*\w+")
_DIGITS = re.compile(r"[0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Mention(NamedTuple):
    """A candidate identifier. ``kind`` is one of `IDENTIFIER_KINDS`, `PLAIN`, or None if unknown."""

    kind: str | None
    start: int
    end: int
    instance: str
    patterns: list[str]


def find_known_spans(text: str) -> list[Span]:
    """Find emails, IP addresses, card numbers and international phone numbers, in that order.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is
    discarded entirely.
    """
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [*_find_emails(text)] + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_mentions(text: str) -> list[Mention]:
    """Return `find_known_spans` matches and other tokens with a digit or @, with their contexts."""
    known_spans = find_known_spans(text)
    masked_text = _replace(
        text,
        ((span, "\0" * (span.end - span.start)) for span in _merge_spans(known_spans)),
    )
    candidate_spans = [
        Span(PLAIN if _PLAIN.fullmatch(match[0]) else None, *match.span())
        for match in _CANDIDATE.finditer(masked_text)
    ]
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in known_spans + candidate_spans
    ]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Numbers that failed validation only because of an adjacent span are masked as well.
    """
    while spans := _merge_spans(spans):
        text = _replace(text, ((span, f"[{span.kind.upper()}]") for span in spans))
        spans = find_known_spans(text)
    return text


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = "".join(_DIGITS.findall(match))
    if not 13 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(len, _DIGITS.findall(match))) <= 15


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the preceding unigram and bigram and the following bigram, with ``*`` as the mention."""
    before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    before = _WORD_THEN_MARKS.findall(_DIGITS.sub("0", before.lower()))
    after = _MARKS_THEN_WORD.findall(_DIGITS.sub("0", after.lower()))
    patterns = ["".join(before[-n:]) + "*" for n in (1, 2) if len(before) >= n]
    return patterns + ["*" + "".join(after[:2])] * (len(after) >= 2)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _replace(text: str, replacements: Iterable[tuple[Span, str]]) -> str:
    parts, cursor = [], 0
    for span, replacement in replacements:
        parts += [text[cursor : span.start], replacement]
        cursor = span.end
    return "".join([*parts, text[cursor:]])
