"""Spherical locality-sensitive filters based on random product codes (Becker et al., 2016).

A filter is a spherical cap: a vector passes if its inner product with the filter's direction is at
least ``height``. Each direction concatenates one codeword from each of a few small codebooks. A
code therefore has millions of filters, but list decoding needs only a few hundred inner products to
find all those a vector passes. Similar vectors are likely to share a filter; others rarely collide.
"""

import math
from typing import NamedTuple

import numpy as np

from loadlens.llm.batches import sizes_to_offsets, ranges
from loadlens.llm.vectors import random_rotation, beta_upper_quantile, normalize_rows

# Average number of filters a vector passes per code, and the maximum codebook size.
_TARGET_FILTERS_PASSED = 3
_MAX_CODEWORDS = 256

# Filters per code for each vector, chosen to keep random collisions rare.
_FILTERS_PER_VECTOR = 256

# Lower-dimensional vectors are rotated into this many dimensions so that caps are wide enough.
_MIN_DIMENSION = 64

_TRIAL_PAIRS = 4000
_MIN_HIT_RATE = 0.1


class CapFilters(NamedTuple):
    """Spherical cap filters defined by a set of product codes.

    Code ``c`` scores the rotated coordinates ``orders[c, b]`` against codebook ``books[c, b]``.
    """

    rotation: np.ndarray
    orders: np.ndarray
    books: np.ndarray
    height: float

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the filters each vector passes, as a flat array with offsets."""
        rotated = (normalize_rows(vectors) @ self.rotation).astype(np.float32)
        matches = [
            _list_decode(
                rotated[:, order].swapaxes(0, 1) @ codebooks.mT, self.height, code_id
            )
            for code_id, (order, codebooks) in enumerate(
                zip(self.orders, self.books, strict=True)
            )
        ]
        rows, filter_ids = map(np.concatenate, zip(*matches, strict=True))
        return filter_ids[np.argsort(rows)], sizes_to_offsets(
            np.bincount(rows, minlength=len(vectors))
        )


def design_filters(
    dimension: int, num_vectors: int, threshold: float, miss_rate: float, seed: int
) -> CapFilters:
    """Build enough codes to miss a pair at cosine ``threshold`` with probability ``miss_rate``.

    A single code's hit rate depends only on the angle, so it is estimated from random pairs. Code
    size grows with ``num_vectors`` as long as the hit rate stays at or above ``_MIN_HIT_RATE``.
    """
    rng = np.random.default_rng(seed)
    num_filters = _FILTERS_PER_VECTOR * max(num_vectors, 1)
    while True:
        num_codebooks = max(math.ceil(math.log(num_filters, _MAX_CODEWORDS)), 2)
        subspace_dim = math.ceil(max(dimension, _MIN_DIMENSION) / num_codebooks)
        shape = (
            num_codebooks,
            math.ceil(num_filters ** (1 / num_codebooks)),
            subspace_dim,
        )
        hit_rate = _estimate_hit_rate(_sample_filters(1, shape, rng), threshold, rng)
        if hit_rate >= _MIN_HIT_RATE or num_filters <= 16:
            break
        num_filters //= 4
    filters = _sample_filters(
        math.ceil(math.log(miss_rate, 1 - min(hit_rate, 0.99))), shape, rng
    )
    return filters._replace(rotation=filters.rotation[:dimension])


def _sample_filters(
    num_codes: int, shape: tuple[int, int, int], rng: np.random.Generator
) -> CapFilters:
    num_codebooks, num_codewords, subspace_dim = shape
    dim = num_codebooks * subspace_dim
    orders = np.stack(
        [
            rng.permutation(dim).reshape(num_codebooks, subspace_dim)
            for _ in range(num_codes)
        ]
    )
    codebooks = normalize_rows(rng.standard_normal((num_codes, *shape))) / math.sqrt(
        num_codebooks
    )
    height = math.sqrt(
        beta_upper_quantile(
            1, dim, 2 * _TARGET_FILTERS_PASSED / num_codewords**num_codebooks
        )
    )
    return CapFilters(
        random_rotation(dim, rng), orders, codebooks.astype(np.float32), height
    )


def _estimate_hit_rate(
    filters: CapFilters, cosine: float, rng: np.random.Generator
) -> float:
    base, orthogonal = normalize_rows(
        rng.standard_normal((2, _TRIAL_PAIRS, len(filters.rotation)))
    )
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    matches = [
        set(
            zip(
                np.repeat(np.arange(_TRIAL_PAIRS), np.diff(offsets)),
                filter_ids,
                strict=True,
            )
        )
        for filter_ids, offsets in map(
            filters.passed,
            (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal),
        )
    ]
    return len({pair_id for pair_id, _ in set.intersection(*matches)}) / _TRIAL_PAIRS


def _list_decode(
    scores: np.ndarray, height: float, code_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and filter ID of every codeword combination scoring at least ``height``.

    A combination takes one codeword per codebook and sums ``scores[codebook, row, codeword]``. It
    is extended one codebook at a time and pruned once the best remaining codewords cannot bring it
    up to ``height``.
    """
    max_scores = scores.max(axis=2)
    row_slack = max_scores.sum(axis=0) - height
    rows = np.flatnonzero(row_slack >= 0)
    filter_ids, slack = np.full(len(rows), code_id), row_slack[rows]
    for codebook_scores, row_max in zip(scores, max_scores, strict=True):
        match_rows, codewords = np.nonzero(
            codebook_scores >= (row_max - row_slack)[:, None]
        )
        counts = np.bincount(match_rows, minlength=len(row_slack))
        parents = np.repeat(np.arange(len(rows)), counts[rows])
        codewords, rows = (
            codewords[ranges(sizes_to_offsets(counts)[rows], counts[rows])],
            rows[parents],
        )
        slack = slack[parents] - (row_max[rows] - codebook_scores[rows, codewords])
        filter_ids = filter_ids[parents] * codebook_scores.shape[1] + codewords
        rows, filter_ids, slack = (
            column[slack >= 0] for column in (rows, filter_ids, slack)
        )
    return rows, filter_ids
