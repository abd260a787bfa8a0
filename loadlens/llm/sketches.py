"""Word shingle sets and fast similarity sketches (Dahlgaard et al., 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadlens.llm.batches import sizes_to_offsets, ranges
from loadlens.llm.words import hash_pairs, mix64, split_words, hash_windows, word_names

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, along with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_names(words), np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingles = hash_windows(word_hashes, width)[
        ranges(sizes_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence[:-1])[offsets],
    )


def fast_sketches(
    elements: np.ndarray, offsets: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Compute one sketch per set. The fraction of matching bins estimates Jaccard similarity.

    Each pass hashes every element into a bin, which keeps its minimum value; earlier passes take
    precedence. A set is complete once all its bins are filled, so a long text needs only one hash
    per shingle. After ``sketch_size`` passes, another ``sketch_size`` passes target one bin each so
    that no bin stays empty.
    """
    sketches = np.full((len(offsets) - 1, sketch_size), _EMPTY_BIN, np.uint64)
    set_indices = np.repeat(np.arange(len(sketches)), np.diff(offsets))
    is_incomplete = np.diff(offsets) > 0
    pass_bits = (2 * sketch_size).bit_length()
    for pass_index, seed in enumerate(
        mix64(np.arange(2 * sketch_size, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            (hashes % sketch_size).astype(np.int64)
            if pass_index < sketch_size
            else pass_index - sketch_size
        )
        values = hashes >> pass_bits | np.uint64(pass_index << 64 - pass_bits)
        np.minimum.at(sketches.ravel(), set_indices * sketch_size + bins, values)
        is_incomplete[is_incomplete] = sketches[is_incomplete].max(axis=1) == _EMPTY_BIN
        is_active = is_incomplete[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def rows_per_band(
    sketch_size: int, threshold: float, max_false_negative_rate: float
) -> int:
    """Return the largest LSH band size within the false negative limit at ``threshold``."""
    valid_sizes = (
        n
        for n in range(1, sketch_size + 1)
        if (1 - threshold**n) ** (sketch_size // n) <= max_false_negative_rate
    )
    return max(valid_sizes, default=1)


def hash_bands(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each sketch's LSH bands, seeding with the band index to keep bands distinct."""
    num_bands = sketches.shape[1] // band_size
    hashes = np.arange(num_bands, dtype=np.uint64)
    for row in range(band_size):
        hashes = hash_pairs(
            hashes, sketches[:, row : num_bands * band_size : band_size]
        )
    return hashes
