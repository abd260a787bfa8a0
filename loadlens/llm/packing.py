"""Pack documents into full training sequences with balanced compute cost.

With attention confined to each piece of a sequence, a piece of ``n`` tokens has a linear cost for
the dense layers and a quadratic cost for attention. Balancing cost across sequences avoids
stragglers among the workers in a training step.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadlens.llm.batches import (
    Batches,
    to_list_array,
    to_string_array,
    rebatch_by_text_size,
    list_offsets,
    sizes_to_offsets,
    ranges,
    run_bounds,
)
from loadlens.llm.tokenizing import ID, Encoder, broadcast_encoder

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, padding and the per-piece cost model ``linear * n + quadratic * n ** 2``.

    The default cost models a transformer with hidden size 1024, where attention costs as much as
    the other layers at 6 * 1024 tokens.
    """

    max_tokens: int = 2048
    pad_id: int = 0
    linear: float = 1.0
    quadratic: float = 1 / 6144

    def cost(self, num_tokens: np.ndarray | int) -> np.ndarray | float:
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    pool_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and pack the token ids into sequences.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens``, ``cost``, binary
    ``ids`` (read with ``numpy.frombuffer(ids, "<u4")``) and ``pieces``. A piece holds ``length``
    ids from position ``start`` in its document, placed at ``offset`` in the sequence. ``ids`` is
    padded to ``max_tokens`` unless ``n_tokens`` is a power of two.

    No shuffle is needed. Each task packs its rows in pools of about ``pool_tokens``, wasting less
    than one sequence of capacity per pool. The output is deterministic for the same partitions.

    A null or empty text yields only ``end_id``. Duplicate rows are each packed, a null ``doc_id``
    stays null, and ties go to the earlier row and sequence. Empty input returns no sequences.
    Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(batches, get_encoder(), pool_tokens):
            sequences = _pack_pool(pool, config, first_id)
            first_id += len(sequences)
            yield sequences

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def place_pieces(sizes: np.ndarray, config: PackingConfig) -> np.ndarray:
    """Bin-pack documents into the fewest sequences, as (sequence, document, start, length) rows.

    Long documents first fill dedicated sequences. Remainders are assigned, longest first, to the
    lowest-cost sequence with enough space. A remainder that fits nowhere is split: it fills the
    sequence with the most free space, and its tail is requeued.
    """
    capacity = config.max_tokens
    full_counts, remainders = np.divmod(sizes, capacity)
    num_shared = -(-int(remainders.sum()) // capacity)
    free_space = np.full(num_shared, capacity)
    costs = np.zeros(num_shared)
    heap = [
        (-int(remainders[doc_idx]), int(doc_idx))
        for doc_idx in np.flatnonzero(remainders)
    ]
    heapq.heapify(heap)
    placements = []
    while heap:
        neg_length, doc_idx = heapq.heappop(heap)
        fits = free_space >= -neg_length
        seq_idx = (
            np.where(fits, costs, np.inf).argmin()
            if fits.any()
            else free_space.argmax()
        )
        length = min(-neg_length, int(free_space[seq_idx]))
        placements.append((seq_idx, doc_idx, sizes[doc_idx] + neg_length, length))
        free_space[seq_idx] -= length
        costs[seq_idx] += config.cost(length)
        if length < -neg_length:
            heapq.heappush(heap, (neg_length + length, doc_idx))
    doc_indices = np.repeat(np.arange(len(sizes)), full_counts)
    full_pieces = (
        num_shared + np.arange(len(doc_indices)),
        doc_indices,
        capacity * ranges(0, full_counts),
        capacity,
    )
    placements = np.array(
        sorted(placements, key=lambda piece: piece[0]), np.int64
    ).reshape(-1, 4)
    return np.vstack([placements, np.column_stack(np.broadcast_arrays(*full_pieces))])


def _iter_token_pools(
    batches: Batches, encoder: Encoder, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder.encode(batch["text"])
        buffer.append(
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
            )
        )
        num_tokens += len(ids)
        if num_tokens >= pool_tokens:
            yield pa.concat_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pool: pa.RecordBatch, config: PackingConfig, first_id: int
) -> pa.RecordBatch:
    doc_offsets = list_offsets(pool["ids"])
    sizes = np.diff(doc_offsets)
    seq_idx, doc_idx, start, length = place_pieces(sizes, config).T.copy()
    bounds = run_bounds(seq_idx)
    cum_lengths = sizes_to_offsets(length)
    offset = cum_lengths[:-1] - cum_lengths[bounds][seq_idx]
    seq_lengths = np.diff(cum_lengths[bounds])
    seq_offsets = sizes_to_offsets(
        np.where(seq_lengths & (seq_lengths - 1), config.max_tokens, seq_lengths)
    )
    ids = np.full(seq_offsets[-1], config.pad_id, ID)
    source_ids = pool["ids"].flatten().to_numpy()
    for dst, src, n in zip(
        seq_offsets[seq_idx] + offset, doc_offsets[doc_idx] + start, length, strict=True
    ):
        ids[dst : dst + n] = source_ids[src : src + n]
    pieces = pa.StructArray.from_arrays(
        [pool["doc_id"].take(doc_idx), start, length, sizes[doc_idx], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(seq_lengths)),
            "n_tokens": seq_lengths,
            "cost": np.bincount(seq_idx, config.cost(length)),
            "ids": to_string_array(ids, seq_offsets, pa.binary()),
            "pieces": to_list_array(pieces, bounds),
        }
    )
