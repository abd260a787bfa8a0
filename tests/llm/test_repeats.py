"""Passage deduplication matches brute force, and recompression hashes equal passages equally."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm.queries import repeated_passages
from loadlens.llm.recompression import find_window_anchors
from loadlens.llm.repeats import remove_repeated_passages
from loadlens.llm.words import WORD_PATTERN, mix64, split_words, word_names
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.reading import get_query_plan, rows


def remove_repeats_brute_force(corpus, width):
    texts = [re.findall(WORD_PATTERN, text or "") for _, text in corpus]
    windows = [
        [" ".join(doc[i : i + width]) for i in range(len(doc) - width + 1)]
        for doc in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(corpus, texts, windows, strict=True):
        removed = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(width)
        }
        yield doc_id, len(words), len(removed), *(
            word for i, word in enumerate(words) if i not in removed
        )


def repetitive_sequence(rng, alphabet_size, min_length):
    """Generate a sequence with runs, periodic patterns and copies of earlier subsequences."""
    sequence = [0]
    while len(sequence) < min_length:
        chunk = rng.choices(range(alphabet_size), k=rng.randint(1, 40))
        start = rng.randrange(len(sequence))
        periodic = chunk[: rng.randint(1, 5)] * rng.randint(2, 12)
        sequence += rng.choice(
            [chunk, chunk, periodic, sequence[start : start + rng.randint(1, 80)]]
        )
    return sequence


def test_words_differing_in_any_byte_get_distinct_hashes():
    words = [
        "a",
        "a\0",
        "\0a",
        "\0",
        "abcdefgh",
        "abcdefgh\0",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    hashes = word_names(
        split_words(pa.array([" ".join(words), None, "\n".join(words)]))[0]
    ).tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )


@pytest.mark.parametrize("letters", [1, 2, 3, 1000])
@pytest.mark.parametrize("width", [1, 2, 7, 35])
def test_equal_windows_share_anchor_hash_at_distinct_positions(letters, width):
    words = repetitive_sequence(random.Random(letters), letters, 20_000)
    hashes, anchors = find_window_anchors(mix64(np.array(words, np.uint64)), width)
    anchors_by_window = defaultdict(list)
    for i in range(len(words) - width + 1):
        anchors_by_window[tuple(words[i : i + width])].append(anchors[i])
    assert all(
        len(set(hashes[group])) == 1 and len(set(group)) == len(group)
        for group in anchors_by_window.values()
    )


def test_anchors_are_sparse_and_mostly_unique_in_non_repetitive_text():
    hashes, anchors = find_window_anchors(
        word_names(split_words(pa.array([generate_text(1, 100_000)]))[0]), 35
    )
    distinct_anchors = np.unique(anchors)
    assert len(distinct_anchors) < 10_000 and len(
        np.unique(hashes[distinct_anchors])
    ) > 0.99 * len(distinct_anchors)


@pytest.mark.parametrize("width", [1, 6, 35])
def test_edge_case_rows_match_brute_force(spark, width):
    rng = random.Random(width)
    words = list(
        map(
            str,
            repetitive_sequence(rng, 3, 5000) + repetitive_sequence(rng, 5000, 15_000),
        )
    )
    bounds = sorted(rng.sample(range(len(words)), 120))
    texts = [
        rng.choice(" \n").join(words[a:b])
        for a, b in zip(bounds, bounds[1:], strict=False)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 200_000)} {generate_text(3, 35)}",
        generate_text(3, 35),
        "la " * 36,
    ]
    corpus = [
        *enumerate(texts),
        *[(None, generate_text(4, 50))] * 2,
        (None, generate_text(5, 50)),
        (0, generate_text(6, 50)),
    ]
    cleaned = rows(
        remove_repeated_passages(documents(spark, corpus), width).drop("removed")
    )
    actual = [(*row[:3], *re.findall(WORD_PATTERN, row[3] or "")) for row in cleaned]
    assert Counter(actual) == Counter(remove_repeats_brute_force(corpus, width))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    corpus = [(1, " x\ta b\nc  y\n\nz a b"), (2, "a b c"), (3, None), (4, "A b c")]
    assert rows(
        remove_repeated_passages(documents(spark, corpus), 3).drop(
            "n_words", "n_removed"
        )
    ) == [
        (1, [{"start": 1, "end": 4}], " x\ty\n\nz a b"),
        (2, [{"start": 0, "end": 3}], ""),
        (3, [], None),
        (4, [], "A b c"),
    ]
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_reference_sql_and_shuffles_text_once(cramped, fleet_dir):
    result_df = repeated_passages(cramped, fleet_dir)
    assert_same_table(
        result_df.toArrow(), run_reference_sql("repeated_passages", fleet_dir)
    )
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    # Texts are shuffled once. Anchors and candidates are each shuffled by hash, then by document.
    assert (final_plan.count("Scan parquet"), final_plan.count("- Exchange")) == (2, 5)
