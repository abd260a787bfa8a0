"""Secrets are detected and redacted without changing other text. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from loadlens.llm.queries import secret_spans
from loadlens.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    ALPHABETS,
    SECRET_PATTERNS,
    find_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.reading import get_query_plan, rows

HEX = "3f9a0c7be41d85f2a6b09e7c"
BASE64 = "q7Zk2LmX9vRt4BwN8cYh3JpD6sFg1UeA"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def find_secret_matches(text, allowlist=ALLOWLIST_PATTERNS):
    spans = find_secrets(text, SECRET_PATTERNS, ALPHABETS, allowlist)
    return [(kind, text[start:end]) for kind, start, end in spans]


def find_reference_spans(text):
    """Return spans for the known secret patterns by matching first, then filtering by length."""
    patterns = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*patterns, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é API_KEY' = 'abc.12' x", [("assign", "API_KEY' = 'abc.12")]),
        ("token=abc12 ſecret=abc123 toKen=abc123 token\t=abc123", []),
        (f"{'AKIA' + 'X' * 15} x{'AKIA' + 'X' * 16}y", [("access", "AKIA" + "X" * 16)]),
        (f"passwd:{HEX}", [("assign", f"passwd:{HEX}"), ("hex", HEX)]),
        ("a" * 23 + " " + "a" * 24, [("hex", "a" * 24)]),
        (
            f"see {BASE64}, or {HEX.upper()}.",
            [("entropy", BASE64), ("entropy", HEX.upper())],
        ),
        (
            "550e8400-e29b-41d4-a716-4c6f55d4b3a9 /usr/lib/jvm/QuickBrownFoxJumps-2024",
            [],
        ),
    ],
)
def test_detects_only_expected_secrets(text, expected):
    assert find_secret_matches(text) == expected


def test_allowlist_suppresses_entropy_matches_but_not_known_patterns():
    assert find_secret_matches(f"{BASE64} {HEX}", [".*"]) == [("hex", HEX)]


def test_detects_secret_inside_long_low_entropy_string():
    [(kind, span)] = find_secret_matches("x" * 500 + BASE64 + "x" * 500)
    assert kind == "entropy" and BASE64 in span and len(span) < 120


def test_incremental_entropy_matches_per_window_recomputation():
    text = "".join(random.Random(0).choices("aaabbcdefg", k=300))
    expected = [
        -sum(
            count / 20 * math.log2(count / 20)
            for count in Counter(text[i : i + 20]).values()
        )
        for i in range(281)
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


def test_detects_nearly_all_random_keys():
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(500)
    ]
    assert (
        sum(find_secret_matches(f"a {key} b") == [("entropy", key)] for key in keys)
        >= 495
    )


def test_scans_edge_case_rows_in_full_and_redacts_only_secrets(spark):
    long_text = generate_text(1, 700_000)
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"😀 token={HEX} {long_text} {BASE64}")] * 2,
    ]
    scanned_df = scan_secrets(documents(spark, corpus))
    redacted_row = (
        None,
        f"😀 [SECRET] {long_text} [SECRET]",
        [2, 8, len(long_text) + 34],
        "mine",
    )
    expected = [
        redacted_row,
        redacted_row,
        *((i, text, [], "mine") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    assert (
        rows(scanned_df.select("doc_id", "redacted", "secrets.start", "score"))
        == expected
    )
    assert rows(scan_secrets(documents(spark, []))) == []


def test_corpus_spans_match_reference_patterns(spark, fleet_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(fleet_dir, "documents")
    }
    result_df = secret_spans(spark, fleet_dir)
    for doc_id, *counts, digest, serialized_spans, _ in rows(result_df):
        spans = find_reference_spans(texts.pop(doc_id))
        span_strings = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == pattern.kind for span in spans)
            for pattern in SECRET_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        assert serialized_spans == ",".join(span_strings)
    assert not texts and result_df.filter("n_assign > 0").count() > 0
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count(") ArrowEvalPython") == 1
    )
