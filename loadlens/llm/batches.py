"""Helpers for size-bounded Arrow batches and lists stored as flat values with offsets."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Approximate amount of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 4 << 20


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices covering ``texts``, each with about ``chunk_bytes`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for bounds in pairwise(run_bounds(sizes_to_offsets(sizes)[1:] // chunk_bytes)):
        yield slice(*bounds)
        # Arrow would retain the previous chunk's memory, and workers live as long as the executor.
        pa.default_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds about ``chunk_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_chunks(batch["text"], chunk_bytes)
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their offsets. Input must be sorted by ``keys``."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = reduce(np.union1d, (run_bounds(batch[key].to_numpy()) for key in keys))
        if len(bounds) > 2:
            yield batch[: bounds[-2]], bounds[:-1]
        pending = [batch[bounds[-2] :]]
    yield from ((batch, np.array([0, len(batch)])) for batch in pending)


def annotate(
    docs: DataFrame,
    schema: str,
    annotator_factory: Callable[[], Callable[[pa.Array], pa.StructArray]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns of ``schema``, computed from ``text`` without a shuffle.

    Each task creates one annotator and applies it chunk by chunk. Only ``text`` is sent to Python.
    """

    def annotate_chunks(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        for texts in text_batches:
            yield from (
                annotator(texts[rows]) for rows in text_chunks(texts, chunk_bytes)
            )

    return_type = StructType.fromDDL(schema)
    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    annotate_udf = arrow_udf(annotate_chunks, return_type).asNondeterministic()
    struct_col = return_type.names[0]
    annotated_df = docs.withColumn(struct_col, annotate_udf(col("text").cast("string")))
    return annotated_df.withColumns(
        {name: col(struct_col)[name] for name in return_type.names}
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array of type ``dtype`` from ``data`` and its ``offsets``."""
    offsets_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, offsets_buf, pa.py_buffer(data)]
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``strings``, treating null strings as empty."""
    strings = strings.fill_null("").cast(pa.string())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buf, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
