"""Test the forward algorithm against brute force, and language identification on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm.language import fit_languages, identify_languages, read_pieces
from loadlens.llm.lattice import SEGMENT_LENGTH, Lattice, Vocabulary
from loadlens.llm.presets import LANGUAGE_VOCAB_FILE
from loadlens.llm.queries import document_languages
from loadlens.llm.tokenizing import vocabulary_file
from tests.building import make_df
from tests.llm.corpora import SYLLABLES, documents, generate_text, read_table_rows
from tests.reading import rows

PIECES = ["a", "b", "ab", "ba", "aba", "bab", "aaaa"]
WORDS = ["abab", "", "aaaaaba", "b", "bababaab"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [i for i, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[i]) :])
    ]


def fit_model(spark, labelled, **options):
    pieces = read_pieces(vocabulary_file(LANGUAGE_VOCAB_FILE))
    return fit_languages(
        make_df(spark, labelled, "text string, lang string"), pieces, **options
    )


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    piece_probs = np.random.default_rng(0).uniform(0.01, 0.3, (vocabulary.size, 2))
    likelihoods = []
    counts = np.zeros(vocabulary.size)
    for frequency, word in enumerate(WORDS, 1):
        paths = [
            (path, piece_probs[path].prod(axis=0))
            for path in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, frequency * prob[0] / likelihoods[-1][0])
    lattice = Lattice(vocabulary, pa.array(WORDS))
    np.testing.assert_allclose(
        lattice.log_likelihoods(piece_probs), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(piece_probs[:, 0], np.arange(1, 6)), counts
    )


def test_log_likelihood_includes_every_character_of_long_unknown_word():
    vocabulary = Vocabulary(PIECES)
    length = 1000 * SEGMENT_LENGTH + 5
    lattice = Lattice(vocabulary, pa.array(["漢" * length]))
    [[log_likelihood]] = lattice.log_likelihoods(np.full((vocabulary.size, 1), 1e-7))
    assert log_likelihood == pytest.approx(length * math.log(1e-7))


def test_predicts_language_or_undetermined_for_edge_case_rows(spark):
    labelled = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    model = fit_model(
        spark, [*labelled, (None, "xx"), ("text", None)], docs_per_language=15
    )
    assert model.languages == ["de", "en", "ru"]
    mixed_language_text = (
        f"{generate_text(50, 200_000)} {generate_text(51, 600_000, 'de')}"
    )
    cases = {
        None: "und",
        "": "und",
        "12 ?! 😀": "und",
        mixed_language_text: "de",
        "ПРИВЕТ,,что": "ru",
    }
    cases["schung" * 5000] = "de"
    docs_df = documents(spark, [*enumerate(cases), *[(None, generate_text(52, 9))] * 2])
    predictions = rows(
        identify_languages(docs_df, model).select(
            "doc_id", "lang_pred", "score", "kept"
        )
    )
    assert [row[1] for row in predictions] == ["en", "en", *cases.values()]
    assert [(round(row[2]), row[3]) for row in predictions] == [
        (row[1] != "und", "mine") for row in predictions
    ]
    assert rows(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0)), ([("same", "b"), ("same", "a"), ("", "c")], ("a", 0.5))],
)
def test_handles_ties_and_empty_training_data(spark, labelled, expected):
    predictions_df = identify_languages(
        documents(spark, [(1, "same")]), fit_model(spark, labelled)
    )
    assert rows(predictions_df.selectExpr("lang_pred", "round(score, 3)")) == [expected]


def test_unseen_language_scores_low(spark):
    model = fit_model(
        spark,
        [
            (generate_text(seed, 60, lang), lang)
            for lang in ("de", "en")
            for seed in range(20)
        ],
    )
    docs_df = documents(
        spark,
        enumerate(
            [generate_text(50, 40, "ru"), "qxjv zkqw vvxq " * 9, generate_text(50, 40)]
        ),
    )
    scores_df = identify_languages(docs_df, model).selectExpr(
        "doc_id", "round(score, 3)"
    )
    assert rows(scores_df) == [(0, 0), (1, 0), (2, 1)]


def test_accuracy_on_held_out_documents(spark, fleet_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(fleet_dir, "documents")
    }
    predictions = rows(document_languages(spark, fleet_dir))
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert np.mean(is_correct) > 0.99
