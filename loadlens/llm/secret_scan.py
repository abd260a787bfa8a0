"""Detect and redact credentials in text using known patterns and entropy thresholds."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from loadlens.llm.batches import annotate


class SecretPattern(NamedTuple):
    """A detection rule: ``pattern`` must capture at least ``shortest`` characters in ``group``."""

    kind: str
    pattern: str
    group: int
    shortest: int


class Alphabet(NamedTuple):
    """A character class with its ``window`` size and entropy threshold in bits per character."""

    characters: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+))",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)

# Hexadecimal, base32 and base64 with its URL-safe variant.
ALPHABETS = (
    Alphabet("0-9A-Fa-f", 20, 3.1),
    Alphabet("A-Z0-9", 20, 3.7),
    Alphabet("A-Za-z0-9+/_-", 24, 4.05),
)

# Common high-entropy false positives: UUIDs, numbers, words and paths made of words, uppercase
# words, Subresource Integrity hashes, sequential characters and example values.
ALLOWLIST_PATTERNS = (
    "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "[0-9]+",
    "(?:[A-Z]?[a-z]{2,}+|[0-9]++(?![A-Za-z])|[+/_-])++",
    "[A-Z_-]+",
    "sha(256|384|512)-.*",
    "(?i:.*(abcdefgh|01234567|example).*)",
)

ENTROPY_KIND = "entropy"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long>>, redacted string"
)


def scan_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Scan each ``text`` in full and add the ``secrets`` found and the ``redacted`` text.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points.
    Secrets are sorted by start, with ties in the order of ``rules``. Each rule reports its leftmost
    non-overlapping matches. High-entropy windows in a run of an alphabet's characters produce spans
    of kind ``entropy``, unless the whole run matches a pattern in ``allowlist`` or rule matches
    already cover the span. The allowlist never suppresses a rule match.

    Rows are processed independently and without a shuffle, so duplicate rows get identical results.
    A null or empty text has no secrets and is unchanged. Other columns are preserved, except that
    existing ``secrets`` and ``redacted`` columns are replaced.
    """
    prefilter_regex = "|".join(
        [*(rule.pattern for rule in rules), *map(_run_pattern, alphabets)]
    )

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter_regex).fill_null(False)
        ):
            text = texts[row_index].as_py()
            if spans := find_secrets(text, rules, alphabets, allowlist):
                secrets[row_index], redacted[row_index] = spans, _redact(
                    text, spans, placeholder
                )
        columns = [
            pa.array(secrets, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["secrets", "redacted"])

    scanned_df = annotate(docs_df, _FINDINGS_SCHEMA, lambda: scan_batch)
    return scanned_df.withColumn("redacted", coalesce("redacted", "text"))


def find_secrets(
    text: str,
    rules: Sequence[SecretPattern],
    alphabets: Sequence[Alphabet],
    allowlist: Sequence[str],
) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each secret in ``text``."""
    pattern_spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.shortest
    ]
    candidate_spans = [
        (run.start() + start, run.start() + end)
        for alphabet in alphabets
        for run in re.finditer(_run_pattern(alphabet), text)
        if not any(re.fullmatch(pattern, run[0]) for pattern in allowlist)
        for start, end in _find_high_entropy_spans(run[0], alphabet)
    ]
    is_covered = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        is_covered[start:end] = True
    entropy_spans = [
        (ENTROPY_KIND, start, end)
        for start, end in _merge_spans(candidate_spans)
        if not is_covered[start:end].all()
    ]
    return sorted(pattern_spans + entropy_spans, key=lambda span: span[1])


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, computed incrementally."""
    entropy_terms = [
        count * math.log2(count or 1) / window_size for count in range(window_size + 1)
    ]
    counts = Counter()
    entropy = math.log2(window_size)
    for position, incoming_char in enumerate(text):
        if position >= window_size:
            count = counts[outgoing_char := text[position - window_size]]
            entropy += entropy_terms[count] - entropy_terms[count - 1]
            counts[outgoing_char] = count - 1
        count = counts[incoming_char]
        entropy += entropy_terms[count] - entropy_terms[count + 1]
        counts[incoming_char] = count + 1
        if position + 1 >= window_size:
            yield entropy


def _run_pattern(alphabet: Alphabet) -> str:
    return f"[{alphabet.characters}]{{{alphabet.window},}}"


def _find_high_entropy_spans(text: str, alphabet: Alphabet) -> list[tuple[int, int]]:
    """Return high-entropy spans, padded by one window on each side to avoid partial redaction."""
    window_size = alphabet.window
    return _merge_spans(
        (max(start - window_size, 0), min(start + 2 * window_size, len(text)))
        for start, entropy in enumerate(window_entropies(text, window_size))
        if entropy >= alphabet.bits
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _redact(text: str, spans: list[tuple[str, int, int]], placeholder: str) -> str:
    starts, ends = zip(*_merge_spans(span[1:] for span in spans), strict=True)
    unredacted_spans = zip((0, *ends), (*starts, len(text)), strict=True)
    return placeholder.join(text[start:end] for start, end in unredacted_spans)
