"""Word tokenization, and 64-bit hashes of words and n-grams that are consistent across tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from loadlens.llm.batches import (
    get_string_buffers,
    list_offsets,
    sizes_to_offsets,
    ranges,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_REMEMBERED_BYTES = 24 << 20


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened words of ``texts`` and each text's offsets. Nulls have no words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), sizes_to_offsets(is_word)[list_offsets(parts)]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in ``data``, whose texts are delimited by ``offsets``."""
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_boundary = np.concatenate([[True], is_whitespace])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_whitespace)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = values + _GOLDEN
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash."""
    return mix64(mix64(left) + right)


def word_names(words: pa.StringArray) -> np.ndarray:
    """Hash all bytes of each non-empty word in eight-byte chunks."""
    data, offsets = get_string_buffers(words)
    sizes = np.diff(offsets)
    chunk_counts = (sizes + 7) // 8
    chunk_offsets = 8 * ranges(0, chunk_counts)
    bytes_left = (np.repeat(sizes, chunk_counts) - chunk_offsets).astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunks = uint64_view[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    return np.add.reduceat(
        hash_pairs(bytes_left, chunks), sizes_to_offsets(chunk_counts)[:-1]
    )


def hash_windows(names: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` hashes in ``names``, using prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        names = hash_pairs(names[:-step], names[step:])
        current_width += step
    return names


class WordCache:
    """Memoizes an expensive function per distinct word, in bounded memory.

    The first words seen, which are mostly the frequent ones, are cached between calls. Lookups
    binary-search the sorted hashes and then compare the words, so hash collisions are harmless and
    the cost of a call depends on its input rather than on the cache size.
    """

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        # Sentinel: an empty word with the maximum hash keeps every search in bounds.
        self._words = pa.array([""])
        self._results = compute(self._words)
        self._names = ~np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def look_up(self, words: pa.StringArray) -> pa.Array:
        """Return the result for each of the non-empty ``words``, computing any cache misses."""
        encoded = words.cast(pa.string()).dictionary_encode()
        distinct = encoded.dictionary
        hashes = word_names(encoded.dictionary)
        hash_order = np.argsort(hashes)
        cache_indices = self._places[np.searchsorted(self._names, hashes[hash_order])]
        is_cached = np.array(
            pc.equal(self._words.take(cache_indices), distinct.take(hash_order)), bool
        )
        hits = hash_order[is_cached]
        misses = hash_order[~is_cached]
        computed = self._compute(uncached_words := distinct.take(misses))
        results = pa.concat_arrays(
            [self._results.take(cache_indices[is_cached]), computed]
        )
        self._remember(hashes[misses], uncached_words, computed)
        result_indices = np.empty(len(distinct), np.int32)
        result_indices[np.concatenate([hits, misses])] = np.arange(len(distinct))
        return results.take(result_indices[encoded.indices.to_numpy()])

    def _remember(
        self, names: np.ndarray, words: pa.StringArray, results: pa.Array
    ) -> None:
        """Cache as many entries as fit. The hashes in ``names`` must be sorted."""
        free_bytes = _REMEMBERED_BYTES - self._words.nbytes - self._results.nbytes
        num_entries = min(
            len(words), len(words) * free_bytes // max(words.nbytes + results.nbytes, 1)
        )
        if num_entries > 0:
            positions = np.searchsorted(self._names, names[:num_entries])
            self._names = np.insert(self._names, positions, names[:num_entries])
            self._places = np.insert(
                self._places, positions, len(self._words) + np.arange(num_entries)
            )
            self._words = pa.concat_arrays([self._words, words[:num_entries]])
            self._results = pa.concat_arrays([self._results, results[:num_entries]])
