"""Language identification using one subword unigram model per language.

All languages share a fixed public vocabulary and differ only in their piece probabilities.
Instead of using a single tokenization, the forward algorithm sums a text's likelihood over all
segmentations. The probabilities are trained by expectation maximisation (EM) over the same sums.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    pmod,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from loadlens.llm.batches import (
    CHUNK_BYTES,
    Batches,
    annotate,
    rebatch_by_text_size,
    text_chunks,
)
from loadlens.llm.lattice import Lattice, Vocabulary
from loadlens.llm.words import WordCache, split_words
from loadlens.storage import materialize

UNDETERMINED = "und"

# SentencePiece's start-of-word marker.
_WORD_START = "▁"

# Weight of the uniform distribution in each model, so an unseen piece cannot rule out a language.
_SMOOTHING = 0.01

# Prior for an unknown language, which is modelled as a uniform distribution over pieces.
_UNKNOWN_PRIOR = 0.01

# Bounds the size of the model sent to each task, which has a probability per piece and language.
_MAX_LANGUAGES = 500

# Size limit for one lattice, in characters times languages.
_LATTICE_CELLS = 1 << 19


class LanguageModel(NamedTuple):
    """Unigram models. ``probabilities`` has one row per piece and one column per language."""

    languages: list[str]
    priors: np.ndarray
    vocabulary: Vocabulary
    probabilities: np.ndarray


def read_pieces(path: str) -> list[str]:
    """Read the lowercase text pieces from a SentencePiece model, ignoring its scores."""
    model = SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return [piece for piece in map(model.id_to_piece, ids) if piece == piece.lower()]


def fit_languages(
    labelled_docs: DataFrame,
    pieces: Sequence[str],
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang``, skipping rows where either is null.

    Languages with more than ``docs_per_language`` distinct texts are downsampled to about that
    many by hashing the text. Empty input produces a model with no languages.
    """
    vocabulary = Vocabulary(pieces)
    docs = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    count_rows = (
        docs.groupBy("lang").agg(approx_count_distinct("text")).take(_MAX_LANGUAGES + 1)
    )
    if len(count_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    doc_counts = dict(sorted(count_rows))
    uniform_probs = np.full((vocabulary.size, len(doc_counts)), 1 / vocabulary.size)
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    model = LanguageModel(list(doc_counts), priors, vocabulary, uniform_probs)
    if not doc_counts:
        return model
    lang_idx = (array_position(lit(model.languages), col("lang")) - 1).cast("int")
    is_sampled = (
        pmod(xxhash64("text"), lit(list(doc_counts.values()))[lang_idx])
        < docs_per_language
    )
    sample = (
        docs.filter(is_sampled).select(lang_idx.alias("language"), "text").distinct()
    )
    word_counts = sample.mapInArrow(
        _count_words, "language int, word string, repeats long"
    )
    word_counts = materialize(
        word_counts.groupBy("language", "word").agg(F.sum("repeats").alias("repeats"))
    )
    for _ in range(iterations):
        model = _run_em_step(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with its ``score``.

    The score is the posterior probability over all known languages plus an unknown class, so it
    is low for gibberish and unseen scripts. Only lowercased letters and combining marks are used.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language sort order.

    Rows are classified independently without a shuffle, so duplicate rows get identical results.
    Existing ``lang_pred`` and ``score`` columns are replaced; other columns are preserved.
    """
    max_bytes = CHUNK_BYTES * 4 // max(len(model.languages), 4)
    return annotate(
        docs,
        "lang_pred string, score double",
        lambda: _build_classifier(model),
        max_bytes,
    )


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Convert words to vocabulary form: lowercase letter runs, each prefixed with the marker."""
    prefixed = pc.binary_join_element_wise(" ", pc.utf8_lower(words), "")
    normalized = pc.replace_substring_regex(prefixed, r"[^\pL\pM]+", _WORD_START)
    return pc.utf8_rtrim(normalized, _WORD_START)


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words, offsets = split_words(batch["text"])
        lang_idx = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        grouped = pa.table({"language": lang_idx, "word": words}).group_by(
            ["language", "word"], use_threads=False
        )
        counts = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "repeats"}
        )
        yield from counts.to_batches()


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting only one sum per piece and language to the driver."""
    vocabulary = model.vocabulary
    probabilities = np.asfortranarray(model.probabilities)

    def compute_expected_counts(batches: Batches) -> Batches:
        counts = np.zeros(probabilities.shape)
        for batch in batches:
            for lang_idx in pc.unique(batch["language"]).to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_idx))
                lattice = Lattice(vocabulary, _normalize_words(lang_batch["word"]))
                frequencies = lang_batch["repeats"]
                counts[:, lang_idx] += lattice.expected_counts(
                    probabilities[:, lang_idx], frequencies.to_numpy()
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": counts.ravel()[flat_indices]}
        )

    totals = (
        word_counts.mapInArrow(compute_expected_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, expected_counts = totals.toArrow().columns
    counts = np.zeros(model.probabilities.shape)
    counts.flat[flat_indices.to_numpy()] = expected_counts.to_numpy()
    unsmoothed = counts / np.maximum(counts.sum(axis=0), 1)
    return model._replace(
        probabilities=(1 - _SMOOTHING) * unsmoothed + _SMOOTHING / len(counts)
    )


def _build_classifier(model: LanguageModel) -> Callable[[pa.Array], pa.StructArray]:
    """Build a classifier that sums per-word log-likelihoods, since no piece spans two words."""
    labels = pa.array([*model.languages, UNDETERMINED])
    vocab_size = model.vocabulary.size
    probabilities = np.column_stack(
        [model.probabilities, np.full(vocab_size, 1 / vocab_size)]
    )
    log_priors = np.log([*model.priors, _UNKNOWN_PRIOR])
    num_classes = len(labels)

    def score_words(words: pa.StringArray) -> pa.Array:
        log_likelihoods = np.zeros((len(words), num_classes))
        for chunk in text_chunks(words, _LATTICE_CELLS // num_classes):
            lattice = Lattice(model.vocabulary, _normalize_words(words[chunk]))
            log_likelihoods[chunk] = lattice.log_likelihoods(probabilities)
        return pa.FixedSizeListArray.from_arrays(log_likelihoods.ravel(), num_classes)

    word_cache = WordCache(score_words)

    def classify(texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if model.languages and len(valid_rows):
            words, offsets = split_words(texts.take(valid_rows))
            word_scores = (
                word_cache.look_up(words).flatten().to_numpy().reshape(-1, num_classes)
            )
            log_joint = np.add.reduceat(word_scores, offsets[:-1]) + log_priors
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            predictions[valid_rows] = log_joint[:, :-1].argmax(axis=1)
            scores[valid_rows] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang_pred", "score"]
        )

    return classify
