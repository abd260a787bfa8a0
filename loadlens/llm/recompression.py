"""Recompression (Jeż, 2016): parse word sequences so that equal passages get equal symbols.

Two steps alternate. Run compression replaces every run of a symbol with a new symbol. Pair
compression partitions the symbols into left and right sets and replaces each adjacent left-right
pair with a new symbol. A new symbol is identified by a hash of its children, and one bit of that
hash determines its side. All tasks therefore compute the same hashes, and no dictionary has to be
shuffled or broadcast.

Only the boundaries of a passage are parsed differently depending on context, so each symbol
records the range of words it depends on. A symbol is *interior* to a window that contains this
whole range. Every copy of that window then has the same symbol at the same offset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loadlens.llm.batches import run_bounds
from loadlens.llm.words import hash_pairs

# Each pairing round uses a different bit of the 64-bit hash to assign sides.
_MAX_PAIRING_ROUNDS = 64


class Symbols(NamedTuple):
    """Symbols that span the words ``[start, end)`` and depend on the words ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_window_anchors(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate symbol hashes and, for each window position, the index of its anchor.

    The anchor is a high-level interior symbol determined only by the window's own words, so a
    window is unique if its anchor is selected only once. Among the symbols long enough to be rare,
    the one interior to the most windows is selected, which keeps the number of anchors low.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    leaves = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    symbols = Symbols(
        *map(np.concatenate, zip(*_iter_new_symbols(leaves, width), strict=True))
    )
    rarity = np.minimum(symbols.end - symbols.start, width // 4 + 1).astype(np.int64)
    scores = rarity * width + width - (symbols.high - symbols.low)
    hashes = np.concatenate([word_hashes, symbols.name])
    ranks = scores * len(hashes) + np.arange(len(word_hashes), len(hashes))
    max_ranks = _max_covering_rank(
        np.maximum(symbols.high - width, 0), symbols.low + 1, ranks, len(word_hashes)
    )
    return hashes, np.maximum(max_ranks, positions) % len(hashes)


def _iter_new_symbols(level: Symbols, width: int) -> Iterator[Symbols]:
    """Yield each compression step's new symbols that are interior to at least one window."""
    word_hashes = level.name
    for step in range(2 * _MAX_PAIRING_ROUNDS):
        level, is_new = (
            _compress_pairs(level, step // 2)
            if step % 2
            else _compress_runs(level, word_hashes)
        )
        is_interior = (
            (level.high - level.low <= width)
            & (level.low >= 0)
            & (level.high <= len(word_hashes))
        )
        indices = np.flatnonzero(is_new & is_interior)
        yield Symbols(*(column[indices] for column in level))
        if not is_interior.any():
            return


def _compress_runs(
    level: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    bounds = run_bounds(level.name)
    first, last = bounds[:-1], bounds[1:] - 1
    hashes, is_new = level.name[first], last > first
    hashes[is_new] = hash_pairs(
        np.diff(bounds)[is_new].astype(np.uint64), hashes[is_new]
    )
    # The word adjacent to a run is usually enough to show that the run cannot be extended.
    start, end = level.start[first], level.end[last]
    is_start_fixed = word_hashes[start - 1] != word_hashes[end - 1]
    is_end_fixed = word_hashes.take(end, mode="clip") != word_hashes[start]
    low, high = _dependency_bounds(level, first, last, is_start_fixed, is_end_fixed)
    return (
        Symbols(
            hashes, start, end, np.minimum(low, start - 1), np.maximum(high, end + 1)
        ),
        is_new,
    )


def _compress_pairs(level: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    is_left = level.name & np.uint64(1 << bit) != 0
    bounds = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    first, last = bounds[:-1], bounds[1:] - 1
    hashes, is_new = level.name[first], last > first
    pair_indices = np.flatnonzero(is_new)
    hashes[pair_indices] = hash_pairs(
        hashes[pair_indices], level.name[last[pair_indices]]
    )
    low, high = _dependency_bounds(level, first, last, is_left[first], ~is_left[last])
    return Symbols(hashes, level.start[first], level.end[last], low, high), is_new


def _dependency_bounds(
    level: Symbols,
    first: np.ndarray,
    last: np.ndarray,
    is_start_fixed: np.ndarray,
    is_end_fixed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the dependency ranges of a symbol's children and its neighbours on unfixed sides."""
    low = level.low[first - ~is_start_fixed]
    high = level.high.take(last + ~is_end_fixed, mode="clip")
    low[0], high[-1] = -1, level.end[-1] + 1
    return low, high


def _max_covering_rank(
    starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum rank of the ranges covering each position, via a reverse sparse table."""
    max_ranks = np.zeros(size, np.int64)
    log_lengths = np.frexp(ends - starts)[1] - 1
    for power in range(log_lengths.max(initial=0), -1, -1):
        indices = np.flatnonzero(log_lengths == power)
        length = 1 << power
        max_ranks[length:] = np.maximum(max_ranks[length:], max_ranks[:-length])
        np.maximum.at(max_ranks, starts[indices], ranks[indices])
        np.maximum.at(max_ranks, ends[indices] - length, ranks[indices])
    return max_ranks
