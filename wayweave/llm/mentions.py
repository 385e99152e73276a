"""Detect PII in a single text: seed entities validated by format, and candidate identifiers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

DISCOVERED_KIND = "identifier"

# Seed entity formats. An alternative outside the capture group consumes a run that cannot match
# from any later start either, which keeps the search linear on very long runs.
_SEED_REGEXES = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
SEED_KINDS = tuple(_SEED_REGEXES)
# Every seed entity and candidate contains at least one of these characters.
IDENTIFIER_MARKERS = b"0123456789@_"

_IDENTIFIER_MARKER_RE = re.compile(f"[{IDENTIFIER_MARKERS.decode()}]")
_NON_DIGITS_RE = re.compile("[^0-9]+")
_CANDIDATE_RE = re.compile(r"(?<![\w.+/@-])(?:[^\W0-9_]|[.+/-])*+[0-9@_][\w.+/@-]*+")
_WORD_RE = re.compile(r"[\w.+/@-]+")
_DIGIT_GROUP_RE = re.compile(r"\+?[0-9][0-9-]*")
_CONNECTOR_CHARS = ".+/@-"
_TRIM_CHARS = "./-"
_CONTEXT_TOKEN_RE = re.compile(r"\w+|\S")
_CONTEXT_CHARS = 48
# Matches lines where the token prefilter is unreliable: a context window may end mid-word or
# lowercase differently from the full line, or a word may have many tokens.
_IRREGULAR_CONTEXT_RE = re.compile(r"(?<![\w.+/@-])[\w.+/@-]{20}|\s{4}|[İΣ]")
_MIN_CANDIDATE_LENGTH = 6


class Mention(NamedTuple):
    """A text span and the lexical ``patterns`` that match its context.

    ``kind`` is a seed kind, :data:`DISCOVERED_KIND` for an unconfirmed candidate, or None for a candidate
    that matches a seed format but fails validation, such as a card number with a wrong check digit.
    """

    kind: str | None
    start: int
    end: int
    instance: str
    patterns: list[str]


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield all seed entities (leftmost, non-overlapping per kind) and the candidates that overlap none of them.

    A candidate is a word or a sequence of digit groups that has at least six characters and contains
    ``@``, ``_`` or a digit. Mentions never span lines.
    """
    line_start = 0
    for line in text.split("\n"):
        if _IDENTIFIER_MARKER_RE.search(line):
            for kind, start, end in _find_line_spans(line):
                yield Mention(
                    kind,
                    line_start + start,
                    line_start + end,
                    line[start:end],
                    _extract_context_patterns(line, start, end),
                )
        line_start += len(line) + 1


def find_plain_words(text: str, is_cue: Callable[[str], bool]) -> Iterator[Mention]:
    """Yield words skipped by :func:`find_mentions` if ``is_cue`` accepts the word or one of its context patterns."""
    line_start = 0
    for line in text.split("\n"):
        prefixes = (
            ("",)
            if _IRREGULAR_CONTEXT_RE.search(line)
            else tuple(set(_iter_leading_tokens(line, is_cue)))
        )
        for kind, start, end in _find_line_spans(line, plain=True) if prefixes else ():
            if (word := line[start:end]).lower().startswith(prefixes):
                patterns = _extract_context_patterns(line, start, end)
                if is_cue(word) or any(map(is_cue, patterns)):
                    yield Mention(
                        kind, line_start + start, line_start + end, word, patterns
                    )
        line_start += len(line) + 1


def pattern_cues(pattern: str) -> list[str]:
    """Return the cues (lookup keys) for a pattern: the pattern itself and the token before its slot."""
    return [
        pattern,
        *(
            f"{token} "
            for token, next_token in pairwise(pattern.split())
            if next_token == "_"
        ),
    ]


def instance_cues(instance: str) -> list[str]:
    """Return the cues (lookup keys) for an instance: the instance itself and two keys for its first token."""
    first_token = "".join(_CONTEXT_TOKEN_RE.findall(instance.lower())[:1])
    return [instance, f"{first_token} ", f"= {first_token}"]


def _iter_leading_tokens(line: str, is_cue: Callable[[str], bool]) -> Iterator[str]:
    """Yield the first token of each word that may match a cue."""
    tokens = [*_CONTEXT_TOKEN_RE.findall(line.lower()), "", ""]
    for idx in -1, *(
        idx for idx, token in enumerate(tokens[:-2]) if is_cue(f"{token} ")
    ):
        left_pattern = f"{tokens[idx]} _".lstrip()
        right_idx = idx + 2
        patterns = [
            left_pattern,
            f"{tokens[idx - 1]} {left_pattern}",
            f"{left_pattern} {tokens[right_idx]}",
        ]
        while tokens[right_idx] and (
            tokens[right_idx] in _CONNECTOR_CHARS
            or tokens[right_idx - 1] in _CONNECTOR_CHARS
        ):
            right_idx += 1
            patterns.append(f"{left_pattern} {tokens[right_idx]}")
        if tokens[idx + 1] and any(map(is_cue, patterns)):
            yield tokens[idx + 1]
        if is_cue(f"= {tokens[idx]}"):
            yield tokens[idx]


def _find_line_spans(
    line: str, plain: bool = False
) -> Iterator[tuple[str | None, int, int]]:
    seed_mask = bytearray(len(line))
    invalid_spans = set()
    for kind, pattern in _SEED_REGEXES.items():
        for match in pattern.finditer(line) if kind != "email" or "@" in line else ():
            is_valid = match[1] and _validate_match(kind, match[1])
            if is_valid:
                seed_mask[match.start() : match.end()] = b"\1" * len(match[1])
                yield kind, *match.span()
            elif is_valid is False:
                invalid_spans.add(match.span())
    for start, end in _words(line, _WORD_RE if plain else _CANDIDATE_RE, seed_mask):
        if plain != bool(
            end - start >= _MIN_CANDIDATE_LENGTH
            and _IDENTIFIER_MARKER_RE.search(line, start, end)
        ):
            yield None if (start, end) in invalid_spans else DISCOVERED_KIND, start, end


def _words(
    line: str, word_regex: re.Pattern, seed_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Yield the spans of words outside seed entities.

    Digit groups separated by one space are merged into one word. Long groups are also yielded individually.
    """
    span_groups, digits_end = [], None
    for match in word_regex.finditer(line):
        start, end = match.end() - len(
            match[0].lstrip(_TRIM_CHARS)
        ), match.start() + len(match[0].rstrip(_TRIM_CHARS))
        if start < end and seed_mask.find(1, start, end) < 0:
            is_digits = _DIGIT_GROUP_RE.fullmatch(line, start, end)
            if not (is_digits and digits_end == start - 1 and line[digits_end] == " "):
                span_groups.append([])
            span_groups[-1].append((start, end))
            digits_end = end if is_digits else None
    for spans in span_groups:
        yield spans[0][0], spans[-1][1]
        if len(spans) > 1:
            yield from (
                (start, end)
                for start, end in spans
                if end - start >= _MIN_CANDIDATE_LENGTH
            )


def _validate_match(kind: str, value: str) -> bool | None:
    """Return whether a match is valid for its kind, or None if its digit count is out of range."""
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = _NON_DIGITS_RE.sub("", value)
    if kind == "card":
        return _passes_luhn(digits) if 13 <= len(digits) <= 19 else None
    return True if kind == "email" or 9 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << idx % 2, 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, with ``_`` as the placeholder for the span.

    Patterns use one preceding token, two preceding tokens, or one token on each side.
    """
    before = _CONTEXT_TOKEN_RE.findall(
        line[max(start - _CONTEXT_CHARS, 0) : start].lower()
    )[-2:]
    after = _CONTEXT_TOKEN_RE.findall(line[end : end + _CONTEXT_CHARS].lower())[:1]
    contexts = [*before[-1:], "_"], [*before, "_"], [*before[-1:], "_", *after]
    # Require an alphabetic token: punctuation and numbers alone are too weak a signal.
    return sorted(
        {
            " ".join(tokens)
            for tokens in contexts
            if any(token.isalpha() for token in tokens)
        }
    )
