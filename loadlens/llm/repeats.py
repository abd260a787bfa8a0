"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

1. Assign each word window an anchor symbol by recompression. About a dozen windows share an anchor.
2. Count anchors across the corpus. If an anchor occurs once, all of its windows are unique.
3. Hash and count only the windows of repeated anchors to eliminate false positives.
4. Treat all remaining windows as duplicates.

Both aggregations select *unique* keys, which avoids join skew. Even a passage found in a third of
all documents is pre-aggregated before the shuffle and then dropped, so it is never a join key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    struct,
    xxhash64,
)

from loadlens.llm.batches import (
    Batches,
    to_list_array,
    to_string_array,
    rebatch_by_text_size,
    get_string_buffers,
    range_coverage_mask,
    list_offsets,
    sizes_to_offsets,
    ranges,
    run_bounds,
)
from loadlens.llm.recompression import find_window_anchors
from loadlens.llm.words import split_words, hash_windows, word_names, word_starts
from loadlens.settings import num_shuffle_partitions

_WINDOW_SCHEMA = "key {}, name long, checksum int, first int, windows int"

# Recompression makes many passes over the words, so it is fastest when they fit in the CPU cache.
_CHUNK_BYTES = 1 << 20


def remove_repeated_passages(docs_df: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs elsewhere.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared without normalization.
    Windows are compared by a 96-bit hash.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word
    offsets (``start`` and exclusive ``end``), and the remaining ``text``. A word is removed along
    with its trailing whitespace; all other formatting is preserved.

    Null texts and texts shorter than a window are unchanged. Duplicate rows count as repeats of
    each other, ids may be null or non-unique, and empty input returns no rows. Other columns are
    ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts_df = texts_df.withColumn("key", _row_key(texts_df))
    schema = _WINDOW_SCHEMA.format(dict(texts_df.dtypes)["key"])
    anchors_df = texts_df.mapInArrow(partial(_extract_anchors, window_words), schema)
    # Repartition by the join key so that both joins reuse a single shuffle of the texts.
    partitioned_df = texts_df.repartition(
        num_shuffle_partitions(docs_df.sparkSession), "key"
    )
    screened_df = partitioned_df.join(
        _find_unique_windows(anchors_df, "cleared"), "key", "left"
    )
    candidates_df = screened_df.mapInArrow(
        partial(_extract_candidate_windows, window_words), schema
    )
    return screened_df.join(
        _find_unique_windows(candidates_df, "verified"), "key", "left"
    ).mapInArrow(
        partial(_remove_passages, window_words),
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string",
    )


def _row_key(df: DataFrame) -> Column:
    """Build the row key. It is shuffled with every anchor, so the id alone is used when unique."""
    doc_id = coalesce("doc_id", lit(0))
    if df.groupBy(doc_id).count().filter(col("count") > 1).isEmpty():
        return doc_id
    return concat_ws("/", doc_id, xxhash64("text"))


def _find_unique_windows(windows_df: DataFrame, output_col: str) -> DataFrame:
    """For each row key, collect the runs of windows whose hash occurs only once in the corpus."""
    location_aggs = (
        F.min(col_name).alias(col_name) for col_name in ("first", "windows", "key")
    )
    counts_df = windows_df.groupBy("name", "checksum").agg(
        *location_aggs, count("*").alias("count")
    )
    unique_df = counts_df.filter(col("count") == 1)
    grouped = unique_df.repartition(
        num_shuffle_partitions(windows_df.sparkSession), "key"
    ).groupBy("key")
    return grouped.agg(collect_list(struct("first", "windows")).alias(output_col))


def _extract_anchors(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        words, offsets = split_words(batch["text"])
        if len(starts := _window_starts(offsets, width)):
            hashes, anchor_indices = find_window_anchors(word_names(words), width)
            bounds = run_bounds(anchor_indices[starts])
            run_starts = starts[bounds[:-1]]
            yield _build_window_batch(
                batch,
                offsets,
                run_starts,
                hashes[anchor_indices[run_starts]],
                0,
                np.diff(bounds),
            )


def _extract_candidate_windows(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        words, offsets = split_words(batch["text"])
        if len(starts := _window_starts(offsets, width, batch["cleared"])):
            is_needed = range_coverage_mask(starts, starts + width, len(words))
            hashes = word_names(words.filter(is_needed))
            positions = sizes_to_offsets(is_needed)[starts]
            prefix_sums = sizes_to_offsets(hashes.view(np.int64))
            checksums = prefix_sums[positions + width] - prefix_sums[positions]
            yield _build_window_batch(
                batch,
                offsets,
                starts,
                hash_windows(hashes, width)[positions],
                checksums,
                1,
            )


def _remove_passages(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        data, text_offsets = get_string_buffers(batch["text"])
        word_byte_offsets = word_starts(data, text_offsets)
        offsets = np.searchsorted(word_byte_offsets, text_offsets)
        duplicate_starts = _window_starts(
            offsets, width, batch["cleared"], batch["verified"]
        )
        row_indices, starts, ends = _merge_windows_into_passages(
            duplicate_starts, offsets, width
        )
        byte_ends = np.minimum(
            np.append(word_byte_offsets, len(data))[ends], text_offsets[row_indices + 1]
        )
        remaining_bytes = data[
            ~range_coverage_mask(word_byte_offsets[starts], byte_ends, len(data))
        ]
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        text = to_string_array(
            remaining_bytes,
            text_offsets
            - sizes_to_offsets(byte_ends - word_byte_offsets[starts])[span_offsets],
            pa.string(),
        )
        removed_spans = [starts - offsets[row_indices], ends - offsets[row_indices]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(removed_spans, ["start", "end"]),
                    span_offsets,
                ),
                "text": pc.if_else(batch["text"].is_valid(), text, None),
            }
        )


def _window_starts(
    offsets: np.ndarray, width: int, *excluded_runs: pa.ListArray
) -> np.ndarray:
    """Return the batch-level word offset of every window that is not in ``excluded_runs``."""
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    for runs in excluded_runs:
        run_starts, run_lengths = (
            column.to_numpy() for column in runs.flatten().flatten()
        )
        run_starts = run_starts + np.repeat(offsets[:-1], np.diff(list_offsets(runs)))
        starts = starts[
            ~range_coverage_mask(run_starts, run_starts + run_lengths, offsets[-1])[
                starts
            ]
        ]
    return starts


def _build_window_batch(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    run_starts: np.ndarray,
    hashes: np.ndarray,
    checksums: np.ndarray | int,
    run_lengths: np.ndarray | int,
) -> pa.RecordBatch:
    """Build one ``_WINDOW_SCHEMA`` row per window run, given batch-level word offsets."""
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    int_columns = np.array(
        np.broadcast_arrays(checksums, run_starts - offsets[row_indices], run_lengths)
    ).astype(np.int32)
    columns = [batch["key"].take(row_indices), hashes.view(np.int64), *int_columns]
    return pa.record_batch(columns, ["key", "name", "checksum", "first", "windows"])


def _merge_windows_into_passages(
    starts: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows and return each passage's row index, start and end."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(row_indices) > 0)
    return (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )
