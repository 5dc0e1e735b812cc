"""Test PII detection and redaction. Every address, number and key in this file is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.pii import PiiDetector, fit_pii_detector, redact
from tablewright.llm.pii_candidates import (
    STRICT_PATTERNS,
    CANDIDATE_PATTERNS,
    find_spans,
)
from tablewright.llm.queries import build_pii_report
from tablewright.llm.symmetric_trees import BoostedTrees
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words
from tests.support import evaluate_expression, records

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
FRAGMENTS = [
    *"a1.@-+ (é_",
    "255",
    "256",
    "007",
    "a@b.c",
    "1.2.3.4",
    "4111111111111111",
    "+1 (555) 010-0199",
]


def reference_spans(text: str) -> list[tuple]:
    def is_luhn_valid(digits: str) -> bool:
        return (
            sum(
                int("0246813579"[int(d)] if i % 2 else d)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


def make_annotated_examples(seed: int, count: int) -> list[tuple]:
    """Generate annotated texts in which only the preceding keyword determines whether a number or date is PII."""
    rng, rows = random.Random(seed), []
    kind_by_keyword = {
        "call": "phone",
        "order": None,
        "born": "birth_date",
        "published": None,
    }
    for keyword in rng.choices(list(kind_by_keyword), k=count):
        date = f"{rng.randint(1950, 2020)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}"
        value = (
            str(rng.randrange(10**9, 10**10)) if keyword in ("call", "order") else date
        )
        prefix = " ".join([*words(rng, 5), keyword, ""])
        spans = (
            [(kind_by_keyword[keyword], len(prefix), len(prefix + value))]
            if kind_by_keyword[keyword]
            else []
        )
        rows.append((" ".join([prefix + value, *words(rng, 4)]), spans))
    return rows


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return fit_pii_detector(
        table(
            spark,
            [
                *make_annotated_examples(1, 500),
                (None, None),
                ("order 5550100123", None),
            ],
            ANNOTATED_SCHEMA,
        )
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert find_spans(pa.array([text]), STRICT_PATTERNS, overlapped=False).get(
        0, []
    ) == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "before", "value"),
    [
        ("email", "to ", "jo.doe [at] example [dot] org"),
        ("ip", "from ", "2001:db8::8a2e:7334"),
        ("card", "", "4111.1111.1111.1111"),
        ("phone", "7 ", "(555) 010-0199"),
        ("national_id", "", "000-12-3456"),
        ("iban", "", "DE00 1234 5678 9012 3456 78"),
        ("birth_date", "", "3/14/89"),
        ("address", "at ", "12 Example Street"),
        ("secret", "password: ", "swordfish"),
    ],
)
def test_candidate_patterns_cover_every_pii_type(kind, before, value):
    candidates = find_spans(
        pa.array([f"{before}{value} Then"]), CANDIDATE_PATTERNS, overlapped=True
    )[0]
    assert (kind, len(before), len(before + value)) in candidates


def test_detector_uses_context_on_held_out_texts(spark, detector):
    texts, expected = zip(*make_annotated_examples(2, 200))
    actual = evaluate_expression(spark, detector.spans("x"), texts, "string")
    assert (
        np.mean(
            [
                [span[:3] for span in spans] == expected_spans
                for spans, expected_spans in zip(actual, expected)
            ]
        )
        >= 0.98
    )
    assert 0.5 <= detector.thresholds["phone"] < 1 < detector.thresholds["iban"]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(3).integers(0, 10, (2_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 2) ^ (features[:, 3] > 6)
    trees = BoostedTrees.fit(features[:1_000], labels[:1_000], rounds=20, depth=2)
    assert ((trees.logits(features[1_000:]) > 0) == labels[1_000:]).all()


def test_report_uses_code_point_offsets_and_keeps_overlapping_strict_spans(
    spark, detector
):
    documents_df = table(spark, [(1, "😀 1.2.3.4@example.org, call 5550100123")])
    digest = hashlib.sha256(b"email:2:21,ip:2:9").hexdigest()
    (report,) = build_pii_report(documents_df, detector).collect()
    assert report == (1, 1, 1, 0, 0, digest, "email:2:21,ip:2:9,phone:28:38")


def test_redaction_handles_edge_cases_and_preserves_other_columns(spark, detector):
    clean_rows = [(doc_id, text, 7) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [*clean_rows, *[(None, "😀 1.2.3.4@example.org, call 5550100123.", 8)] * 2]
    redacted_df = redact(
        table(spark, rows, "doc_id bigint, text string, spans int"), detector
    ).drop("pii_spans")
    assert records(redacted_df) == Counter(
        [*clean_rows, *[(None, "😀 [EMAIL], call [PHONE].", 8)] * 2]
    )


def test_long_repetitive_inputs_take_linear_time():
    texts = pa.array(
        [fragment * 200_000 + " jo@example.org" for fragment in ("a", "1", "a-")]
        + ["0" * 9_000 + "1.2.3.4"]
    )
    start_time = time.process_time()
    strict_spans = find_spans(texts, STRICT_PATTERNS, overlapped=False)
    find_spans(texts, CANDIDATE_PATTERNS, overlapped=True)
    assert time.process_time() - start_time < 10
    assert [[span.kind for span in strict_spans[idx]] for idx in range(4)] == [
        ["email"]
    ] * 3 + [["ip"]]


def test_empty_tables(spark, detector):
    assert build_pii_report(table(spark, []), detector).isEmpty()
    with pytest.raises(ValueError, match="right and wrong proposals"):
        fit_pii_detector(table(spark, [], ANNOTATED_SCHEMA))
