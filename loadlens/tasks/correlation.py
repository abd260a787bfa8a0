"""Pearson correlations between two blocks of time series, as matrix products summed over time."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

TILE_KEYS = ("db", "first_block", "second_block")

# A variance this small relative to the sum of squares is rounding error: the series is constant.
_VARIANCE_EPSILON = 1e-12


def link_tiles(
    min_shared: int, min_correlation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each host's degree and connected component in a tile's correlation graph.

    ``links`` is the degree, and ``first`` is the component's first host in sort order.

    A tile compares time series either within one block or across two blocks. Its rows must be
    sorted by ``span``, and only one span is held in memory at a time. Host pairs are never emitted
    from the task.
    """
    segments = (
        dict(zip(batch.column_names, row, strict=True))
        for batch in batches
        for row in zip(
            *(col.to_numpy(zero_copy_only=False) for col in batch.columns), strict=True
        )
    )
    for (db, first_block, second_block), tile in groupby(
        segments, itemgetter(*TILE_KEYS)
    ):
        hosts, blocks, sums = _compute_pair_sums(tile)
        shared_counts = sums[0]
        group_ids = np.arange(len(blocks)) if first_block == second_block else blocks
        adjacency = (group_ids[:, None] != group_ids) & (shared_counts >= min_shared)
        adjacency &= _compute_correlations(*sums) >= min_correlation
        root_hosts = hosts.take(_connected_components(adjacency))
        degrees = adjacency.sum(axis=1)
        result = {
            "db": pa.repeat(db, len(hosts)),
            "host": hosts,
            "links": degrees,
            "first": root_hosts,
        }
        yield pa.record_batch(result).filter(shared_counts.diagonal() >= min_shared)


def _compute_pair_sums(tile: Iterable[dict]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted hosts, their blocks, and pairwise statistics over shared time buckets.

    The statistics are the count, sum, sum of squares and sum of products.
    """
    hosts, sums = {}, np.zeros((4, 0, 0))
    for _, segments in groupby(tile, itemgetter("span")):
        row_indices, buckets, values = [], [], []
        for segment in segments:
            new_entry = (len(hosts), segment["block"], np.median(segment["levels"]))
            row_idx, _, centre = hosts.setdefault(segment["host"], new_entry)
            row_indices.append(np.full(len(segment["buckets"]), row_idx))
            buckets.append(segment["buckets"])
            values.append(segment["levels"] - centre)
        unique_buckets, col_indices = np.unique(
            np.concatenate(buckets), return_inverse=True
        )
        mask, series = np.zeros((2, len(hosts), len(unique_buckets)))
        indices = (np.concatenate(row_indices), col_indices)
        mask[indices], series[indices] = 1, np.concatenate(values)
        padded_sums = np.pad(sums, [(0, 0), *[(0, len(hosts) - sums.shape[1])] * 2])
        sums = padded_sums + [
            *(np.stack([mask, series, series**2]) @ mask.T),
            series @ series.T,
        ]
    order, blocks, _ = map(np.array, zip(*map(hosts.get, sorted(hosts)), strict=True))
    return pa.array(sorted(hosts)), blocks, sums[:, order[:, None], order]


def _compute_correlations(
    count: np.ndarray, sum_x: np.ndarray, sum_xx: np.ndarray, sum_xy: np.ndarray
) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        variance = sum_xx - sum_x**2 / count
        deviation = np.sqrt(
            np.where(variance > _VARIANCE_EPSILON * sum_xx, variance, np.nan)
        )
        return (sum_xy - sum_x * sum_x.T / count) / (deviation * deviation.T)


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels[None, :], labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
