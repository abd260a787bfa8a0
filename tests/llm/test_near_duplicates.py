"""Test that near-duplicate groups match an all-pairs comparison, regardless of partitioning."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from loadlens.llm.batches import sizes_to_offsets
from loadlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from loadlens.llm.queries import near_duplicate_groups
from loadlens.llm.sketches import fast_sketches
from loadlens.llm.words import WORD_PATTERN, mix64
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.reading import rows

SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def deduplicate_brute_force(corpus):
    shingles = {}
    for doc_id, text in corpus:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }

    def is_similar(left, right):
        return (
            100 * len(shingles[left] & shingles[right])
            >= 85 * len(shingles[left] | shingles[right])
            > 0
        )

    components = connected_components(list(shingles), is_similar)
    return sorted(
        (node, len(shingles[node]), components[node], components[node] == node)
        for node in shingles
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 5, 100, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    starts = np.arange(100)[:, None] * 10 * size + [0, size]
    elements = mix64(
        (starts.reshape(-1, 1) + np.arange(3 * size)).astype(np.uint64).ravel()
    )
    sketches = fast_sketches(elements, sizes_to_offsets([3 * size] * 200), 256)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert (
        abs(estimates.mean() - 0.5) < 0.012
        and estimates.std() < 1.2 * (0.25 / 256) ** 0.5
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [
        make_range_text(0, 22),
        make_range_text(0, 19),
        make_range_text(100, 202),
        make_range_text(100, 186),
    ]
    texts += [
        make_range_text(1000 + 5 * step, 1102 + 5 * step)
        for step in reversed(range(12))
    ]
    actual = rows(find_near_duplicates(documents(spark, enumerate(texts)), SIMILARITY))
    assert [row[2] for row in actual] == [0, 0, 2, 3, *[4] * 12]


@pytest.mark.parametrize("block_weight", [1_000_000, 12_000])
def test_skewed_group_with_outliers_and_boilerplate_matches_brute_force(
    spark, block_weight
):
    rng = random.Random(0)
    base_text = generate_text(1, 90)
    texts = [
        apply_random_edits(base_text, rng.choice([1, 2, 2, 3, 4]), rng)
        for _ in range(130)
    ]
    texts += [
        apply_random_edits(text, rng.randint(0, 2), rng)
        for text in rng.choices(texts, k=90)
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + i, rng.randint(4, 30))}"
        for i in range(60)
    ]
    corpus = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    result_df = find_near_duplicates(
        documents(spark, corpus), replace(SIMILARITY, block_weight=block_weight)
    )
    assert rows(result_df) == deduplicate_brute_force(corpus)


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(1, 150_000)
    texts = [*EDGE_CASE_TEXTS * 2, "X", "a b", "A\n b", "b a", "a b c", "É", "é"]
    corpus = list(
        enumerate(
            [
                *texts,
                long_text,
                f"new {long_text}",
                f"{long_text} {generate_text(2, 60_000)}",
            ]
        )
    )
    assert rows(
        find_near_duplicates(documents(spark, corpus), SIMILARITY)
    ) == deduplicate_brute_force(corpus)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    corpus = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (5, f"{text_a} end"),
        (5, text_b),
        (7, text_b),
        (8, None),
    ]
    docs_df = documents(spark, corpus)
    groups = rows(find_near_duplicates(docs_df).select("doc_id", "component_id"))
    assert groups == [(None, None), (1, 1), (1, 1), (5, 1), (5, 1), (7, 1), (8, 8)]
    assert rows(drop_near_duplicates(docs_df)) == rows(
        documents(spark, [*corpus[:3], corpus[-1]])
    )
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_corpus_groups_match_reference_sql(spark, fleet_dir):
    expected = run_reference_sql("near_duplicate_groups", fleet_dir)
    assert_same_table(near_duplicate_groups(spark, fleet_dir).toArrow(), expected)
