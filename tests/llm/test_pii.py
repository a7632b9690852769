"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmarket.llm import pii, queries
from tests.llm.texts import by_id, documents, with_colliding_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in reversed(candidate) if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn_sum = sum(
                2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits)
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in pii.scan_text(text)]


FRAGMENTS = [
    *"@@...++  -(0a_é",
    "b.c",
    "1.2.",
    "255",
    "256",
    "00000",
    "4111 1111 1111 1111",
    "+1",
]


@settings(max_examples=2_000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_spans_match_reference_patterns(text):
    base_spans = [
        span[:3] for span in pii.scan_text(text) if span.kind in pii.BASE_KINDS
    ]
    assert base_spans == brute_force(text)


def test_checksums_validate_candidates():
    assert find_pii("pay 4111-1111-1111-1111") == [("card", "4111-1111-1111-1111")]
    assert find_pii("pay 4111-1111-1111-1112") == []
    assert find_pii("to GB82 WEST 1234 5698 7654 32") == [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ]
    assert find_pii("to BE68 5390 0754 7034 ASAP") == [("iban", "BE68 5390 0754 7034")]
    assert find_pii("to GB83 WEST 1234 5698 7654 32") == []
    assert find_pii("at 12:30:45 from 2001:db8::7") == [("ipv6", "2001:db8::7")]


@pytest.mark.parametrize(
    ("kind", "context", "value"),
    [
        ("ssn", "SSN", "078-05-1120"),
        ("local_number", "Call", "(202) 555-0143"),
        ("secret", "api_key", "0123456789abcdefghijklmn"),
    ],
)
def test_weak_patterns_require_supporting_context(kind, context, value):
    assert find_pii(f"{context}: {value}") == [(kind, value)]
    assert find_pii(f"see: {value}") == []
    assert find_pii(f"{context} for order: {value}") == []


def test_context_adjusts_base_span_score_without_dropping_span():
    scores = [
        pii.scan_text(f"{word} 10.2.3.4")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [0.25, 0.6, 0.95]


@pytest.mark.parametrize("unit", "a|1|1.|1 |a@|+1|+1 (|@a-|=a|f:|AB12".split("|"))
def test_scan_runs_in_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    pii.scan_text(unit * 200_000 + "@")
    assert time.process_time() - start_time < 10


def test_sample_counts_and_digests_match_brute_force(spark, sample, sample_texts):
    actual = by_id(queries.personal_data(spark, sample))
    assert len(actual) == len(sample_texts)
    for doc_id, text in sample_texts.items():
        spans = brute_force(text)
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized).encode()).hexdigest(),
        )
        assert set(serialized) <= set(actual[doc_id].spans.split(","))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@1.2.3.4"),
        *[(3, "x")] * 2,
        (4, f"{long_text}a@b.example"),
    ]
    actual = pii.find_personal_data(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert [row.text for row in actual] == [
        None,
        "",
        "😀 <EMAIL>",
        "x",
        "x",
        f"{long_text}<EMAIL>",
    ]
    assert [span[:3] for span in actual[2].spans] == [("email", 2, 11), ("ip", 4, 11)]
    assert pii.find_personal_data(documents(spark, [])).collect() == []
