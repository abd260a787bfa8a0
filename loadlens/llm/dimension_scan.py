"""Maximum inner product search over a candidate list, with early pruning on partial distances.

After a random rotation, the leading dimensions of a difference vector are a random sample of all
its dimensions (Gao and Long, 2023). To enter a query's top k, a candidate's unit vector must be
within a given distance of the query's. A hypothesis test prunes the candidate as soon as its
partial distance is implausibly large for a vector within that bound.
"""

from collections.abc import Sequence

import numpy as np

from loadlens.llm.vectors import beta_upper_quantile, normalize_rows

_DIMENSIONS_PER_BLOCK = 16
_CANDIDATE_BATCH_SIZE = 512
_CELLS_PER_BATCH = 1 << 20

# Above this fraction of unpruned pairs, a dense matrix product is faster than indexing each pair.
_DENSITY_THRESHOLD = 0.1

# Upper bound on the float32 rounding error in the squared distance between two unit vectors.
_TOLERANCE = 1e-5

Test = tuple[slice, float]


def build_block_tests(dimension: int, significance: float) -> list[Test]:
    """Pair each dimension block with the maximum plausible fraction of squared distance so far."""
    starts = range(0, dimension, _DIMENSIONS_PER_BLOCK)
    blocks = [slice(start, start + _DIMENSIONS_PER_BLOCK) for start in starts]
    return [
        (block, beta_upper_quantile(block.stop, dimension, significance))
        for block in blocks
    ]


class TopKCandidates:
    """Running top ``k`` candidates for each query. Empty slots score negative infinity."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self._floors = min_scores
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def bar(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter the top k of each query in ``query_idx``."""
        return np.maximum(self._floors[query_idx], self.scores[query_idx, -1])

    def offer(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Compute exact scores for the ``(query_idx, row_idx)`` pairs and update the top k."""
        batches = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * vectors.shape[1] // _CELLS_PER_BATCH + 1,
        )
        scores = np.concatenate(
            [
                (self.queries[query_idx[batch]] * vectors[row_idx[batch]]).sum(axis=1)
                for batch in batches
            ]
        )
        is_eligible = (scores >= self.bar(query_idx)) & (
            ids[row_idx] != self.query_ids[query_idx]
        )
        updated_idx = np.unique(query_idx[is_eligible])
        k = self.ids.shape[1]
        query_idx = np.concatenate([query_idx[is_eligible], np.repeat(updated_idx, k)])
        scores = np.concatenate([scores[is_eligible], self.scores[updated_idx].ravel()])
        candidate_ids = np.concatenate(
            [ids[row_idx[is_eligible]], self.ids[updated_idx].ravel()]
        )
        order = np.lexsort((candidate_ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k],
            candidate_ids[top_k],
        )


def scan_list(
    board: TopKCandidates,
    asking: np.ndarray,
    members: tuple[np.ndarray, np.ndarray, np.ndarray],
    rotation: np.ndarray,
    tests: Sequence[Test],
) -> None:
    """Update the top k of each query in ``asking`` with the ``members`` that pass all tests."""
    ids, vectors, columns = members
    unit_queries = (normalize_rows(board.queries[asking]) @ rotation).astype(np.float32)
    query_norms, norms = (
        np.linalg.norm(x, axis=1) for x in (board.queries[asking], vectors)
    )
    for start in range(0, len(ids), _CANDIDATE_BATCH_SIZE):
        batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
        min_cosine = (board.bar(asking) / query_norms)[:, None] / norms[batch]
        max_sq_dist = 2 - 2 * min_cosine.clip(-np.inf, 2).astype(np.float32)
        query_idx, row_idx = prune_candidates(
            unit_queries, columns[:, batch], max_sq_dist, tests
        )
        board.offer(asking[query_idx], start + row_idx, ids, vectors)


def prune_candidates(
    unit_queries: np.ndarray,
    columns: np.ndarray,
    max_sq_dist: np.ndarray,
    tests: Sequence[Test],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may be within ``max_sq_dist``."""
    sq_dist = np.zeros_like(max_sq_dist)
    is_active = np.ones(max_sq_dist.shape, bool)
    remaining = iter(tests)
    for block, max_fraction in remaining:
        left = unit_queries[:, block]
        right = columns[block]
        sq_dist += (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=0) - 2 * left @ right
        )
        is_active &= sq_dist <= max_fraction * max_sq_dist + _TOLERANCE
        if np.count_nonzero(is_active) < _DENSITY_THRESHOLD * is_active.size:
            break
    query_idx, row_idx = np.nonzero(is_active)
    sq_dist = sq_dist[query_idx, row_idx]
    for block, max_fraction in remaining:
        sq_dist += (
            (unit_queries[query_idx, block] - columns[block].T[row_idx]) ** 2
        ).sum(axis=1)
        is_active = (
            sq_dist <= max_fraction * max_sq_dist[query_idx, row_idx] + _TOLERANCE
        )
        query_idx = query_idx[is_active]
        row_idx = row_idx[is_active]
        sq_dist = sq_dist[is_active]
    return query_idx, row_idx
