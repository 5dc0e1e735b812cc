"""PII pattern matching: strict patterns, loose candidate patterns, and feature extraction for candidate spans."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "address",
    "secret",
)
# Size of the feature context window on each side of a span, in characters.
CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A half-open text range ``[start, end)`` in code points."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A detection rule for one PII kind. ``cue`` is a cheap prefilter regex that a text must match first."""

    kind: str
    cue: str
    expression: str
    valid: Callable[[str], bool] = bool


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return regex.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Return whether ``text`` passes the IBAN mod-97 checksum."""
    compact = regex.sub("[^A-Z0-9]", "", text)
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]) or 0) % 97
        == 1
    )


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


# (*SKIP) resumes after a run that failed to match. Results are unchanged, but matching stays linear on long runs.
STRICT_PATTERNS = (
    Pattern(
        "email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    Pattern("ip", "[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip),
    Pattern("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Pattern("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
_KEY_PREFIX = "AKIA|ASIA|AIza|ghp_|sk_live_|xox[bp]-"
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"(?i)@|[\[({]at[\])}]| at [a-z0-9-]+(\.[a-z0-9-]| ?[\[({ ]dot)",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?@ ?| ?[\[({]at[\])}] ?| at )[a-z0-9-]{1,63}"
        r"(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[a-z0-9-]{1,63}){1,6}",
    ),
    Pattern(
        "ip",
        "[0-9]",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b|\b\d{1,3}(?:\[\.\]\d{1,3}){3}\b",
    ),
    Pattern("card", "[0-9]", r"\b\d(?:[ ./-]?\d){12,18}\b"),
    Pattern("phone", "[0-9]", r"(?<![\w+(])[+(]?\d[\d ()./-]{5,20}\d\b"),
    Pattern("national_id", "[0-9]", r"\b\d{3}[ -]?\d{2}[ -]?\d{4}\b"),
    Pattern("iban", "[0-9]", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"),
    Pattern("birth_date", "[0-9]", r"\b\d{1,4}([./-])\d{1,2}\1\d{2,4}\b"),
    Pattern("address", "[0-9]", r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2}\b"),
    Pattern("address", "[0-9]", r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){3}\b"),
    Pattern(
        "secret",
        f"[0-9]|{_KEY_PREFIX}",
        rf"(?<![\w-])(?={_KEY_PREFIX}|[A-Za-z_-]{{0,99}}\d)[\w-]{{16,200}}+\b",
    ),
    Pattern(
        "secret",
        "[:=]",
        r"""(?i)(?<=(?:password|passwd|pwd|secret|token|key) ?[:=] ?["']?)[^\s"',;]{6,200}""",
    ),
)

# Keywords that typically precede each PII kind. Those under None precede non-personal numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|client|host|login|connected",
    "card": "card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|dial|telefon",
    "national_id": "ssn|social security|tax id|passport",
    "iban": "iban|account|bank|transfer|konto",
    "birth_date": "born|birth|birthday|dob|geboren",
    "address": "address|lives|resides|ship|deliver",
    "secret": "password|passwd|pwd|secret|token|key|bearer",
    None: "order|invoice|isbn|sku|serial|version|build|commit|checksum|ticket|tracking|total|page|published|updated",
}
_KEYWORD_REGEXES = {
    kind: regex.compile(rf"(?ri)(?<![a-z])(?:{words})(?![a-z])")
    for kind, words in _CONTEXT_KEYWORDS.items()
}
# Patterns used as binary features of a span, its left context and its right context.
_SPAN_PATTERNS = (
    r"^\+",
    r"^\(",
    "^0",
    f"^(?:{_KEY_PREFIX})",
    r"(?i)\bdot\b",
    "::",
    r"\b(?:19|20)\d\d\b",
    "^[0-9a-f]+$",
)
_STREET_SUFFIX_PATTERN = (
    " (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court|Place)$"
)
_LEFT_CONTEXT_PATTERNS = (r"\d[ ()./:-]{0,2}$", r"[:=] ?[\"']?$", r"[/#$]$")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[ ()./:-]{0,2}\d",
    r"^ ?(?:%|km|kg|ms|USD|EUR|units|people)",
)
_FEATURE_REGEXES = [
    list(map(regex.compile, patterns))
    for patterns in (
        (*_SPAN_PATTERNS, _STREET_SUFFIX_PATTERN),
        _LEFT_CONTEXT_PATTERNS,
        _RIGHT_CONTEXT_PATTERNS,
    )
]


def find_spans(
    texts: pa.Array, patterns: Sequence[Pattern], overlapped: bool
) -> dict[int, list[Span]]:
    """Return validated matches keyed by row index, omitting texts with no matches."""
    rows_by_prefilter = {
        prefilter: pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
        for prefilter in {pattern.cue for pattern in patterns}
    }
    spans: dict[int, list[Span]] = {}
    for kind, prefilter, expression, is_valid in patterns:
        compiled = regex.compile(expression, regex.ASCII)
        for row in rows_by_prefilter[prefilter].to_pylist():
            for match in compiled.finditer(texts[row].as_py(), overlapped=overlapped):
                if is_valid(match[0]):
                    spans.setdefault(row, []).append(Span(kind, *match.span()))
    return spans


def extract_span_features(text: str, span: Span) -> np.ndarray:
    """Encode a candidate span's kind, format and context as a feature vector."""
    span_text = text[span.start : span.end]
    left = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    right = text[span.end : span.end + CONTEXT_CHARS]
    digit_counts = [len(group) for group in regex.findall("[0-9]+", span_text)] or [0]
    pii_distance, non_pii_distance = (
        _keyword_distance(_KEYWORD_REGEXES[kind], left) for kind in (span.kind, None)
    )
    entropy = -sum(
        count * math.log2(count / len(span_text))
        for count in Counter(span_text).values()
    ) / len(span_text)
    features = [
        *(span.kind == kind for kind in PII_KINDS),
        *(
            len(span_text),
            sum(map(str.islower, span_text)),
            sum(map(str.isupper, span_text)),
            entropy,
        ),
        *(
            sum(digit_counts),
            len(digit_counts),
            max(digit_counts),
            digit_counts[0],
            digit_counts[-1],
        ),
        *map(span_text.count, " .-/:()@["),
        *(passes_luhn(extract_digits(span_text)), passes_mod_97(span_text)),
        *(pii_distance, non_pii_distance, pii_distance - non_pii_distance),
        *(
            bool(pattern.search(part))
            for part, patterns in zip((span_text, left, right), _FEATURE_REGEXES)
            for pattern in patterns
        ),
    ]
    return np.array(features, np.float32)


def _keyword_distance(keyword_regex: regex.Pattern, left_context: str) -> int:
    last_match = keyword_regex.search(left_context)
    return len(left_context) - last_match.end() if last_match else CONTEXT_CHARS
