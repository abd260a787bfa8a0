"""Pack many narrow rows into one row of arrays, which is far cheaper to shuffle."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 16 << 20


def bundle_rows(
    together: list[str], totals: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each chunk by the ``together`` columns and collect every other column into an array.

    Rows that differ only in the ``totals`` columns are pre-aggregated with the functions given in
    that mapping. Only one chunk is held in memory at a time.
    """
    for chunk in _iter_chunks(batches):
        yield from _collect_lists(_merge_totals(chunk, totals), together).to_batches()


def bundle_named_rows(
    together: list[str],
    name: str,
    totals: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like ``bundle_rows``, but sort by and run-length encode the ``name`` column.

    Each bundle lists a value once, with its run length in ``_repeats``.
    """
    for chunk in _iter_chunks(batches):
        names = pc.unique(chunk[name]).sort()
        name_idx = chunk.column_names.index(name)
        merged = _merge_totals(
            chunk.set_column(name_idx, name, pc.index_in(chunk[name], names)), totals
        )
        bundles = _collect_lists(merged.sort_by(name), together)
        codes, run_lengths = _run_length_encode(bundles[name].combine_chunks())
        decoded = pa.ListArray.from_arrays(codes.offsets, names.take(codes.values))
        bundles = bundles.set_column(name_idx, name, decoded).append_column(
            "_repeats", run_lengths
        )
        yield from bundles.to_batches()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _run_length_encode(lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the run values and run lengths for each non-empty list of numbers."""
    flat_values = lists.values.to_numpy()
    list_offsets = lists.offsets.to_numpy()
    run_starts = np.union1d(
        list_offsets, np.flatnonzero(np.diff(flat_values)) + 1
    ).astype(np.int32)
    offsets = pa.array(np.searchsorted(run_starts, list_offsets), pa.int32())
    values = flat_values[run_starts[:-1]]
    lengths = np.diff(run_starts)
    return pa.ListArray.from_arrays(offsets, values), pa.ListArray.from_arrays(
        offsets, lengths
    )


def _merge_totals(table: pa.Table, totals: Mapping[str, str]) -> pa.Table:
    return _aggregate_by(
        table, [col for col in table.column_names if col not in totals], totals
    )


def _collect_lists(table: pa.Table, together: list[str]) -> pa.Table:
    return _aggregate_by(
        table,
        together,
        {col: "list" for col in table.column_names if col not in together},
    )


def _aggregate_by(
    table: pa.Table, keys: list[str], aggregates: Mapping[str, str]
) -> pa.Table:
    aggregated = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.items())
    )
    agg_columns = [f"{name}_{func}" for name, func in aggregates.items()]
    renamed = aggregated.select([*keys, *agg_columns]).rename_columns(
        [*keys, *aggregates]
    )
    return renamed.select(table.column_names)
