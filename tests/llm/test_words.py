"""WordCache returns the same results as the function it wraps, regardless of cache capacity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from loadlens.llm import words
from tests.llm.corpora import generate_text

WORD_BATCHES = [
    [],
    *(generate_text(i % 4, 300).split() for i in range(8)),
    ["\x00", "é" * 500],
]


def get_computed_words():
    """Look up all ``WORD_BATCHES``, check the results, and return the cache misses."""
    computed = []
    cache = words.WordCache(
        lambda misses: computed.extend(misses.to_pylist()) or pc.utf8_reverse(misses)
    )
    for batch in WORD_BATCHES:
        actual = cache.look_up(pa.array(batch, pa.string()))
        assert actual.to_pylist() == [word[::-1] for word in batch]
    return computed


def test_each_word_is_computed_once():
    computed = get_computed_words()
    assert len(computed) == len(set(computed))


@pytest.mark.parametrize("room", [0, 1000])
def test_recomputes_words_when_cache_is_full(monkeypatch, room):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", room)
    computed = get_computed_words()
    assert len(computed) > len(set(computed))


def test_distinguishes_words_with_colliding_hashes(monkeypatch):
    hash_words = words.word_names
    monkeypatch.setattr(
        words, "word_names", lambda batch: hash_words(batch) | ~np.uint64(7)
    )
    computed = get_computed_words()
    assert len(computed) > len(set(computed))
