"""An inverted-file (IVF) index of embeddings, laid out for scanning a few dimensions at a time.

Every vector belongs to the inverted list of its nearest centroid. A list stores its normalized,
randomly rotated vectors in dimension-major order, alongside the originals. Lists are packed into
*segments* of bounded size: small lists share a segment, and a large list is split across several.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from loadlens.llm.batches import run_bounds
from loadlens.llm.vectors import (
    to_matrix,
    most_common_dimension,
    is_valid_vector,
    random_rotation,
    normalize_rows,
)
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import materialize

_SAMPLE_PER_LIST = 32
_LLOYD_STEPS = 10
_ROWS_PER_BATCH = 1024
_PART_ROWS = 256


class VectorIndex(NamedTuple):
    """An IVF index: list ``n`` has ``sizes[n]`` vectors in ``spans[n]`` segments from ``firsts[n]``.

    Each row of ``lists`` holds the ``ids``, ``vectors`` and ``columns`` of a few hundred members
    of one ``list`` in one ``segment``.
    """

    lists: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with an id and a finite, non-zero ``embedding``."""
    df = embeddings.select(col("vec_id").cast("long"), "embedding").toDF("id", "vector")
    return df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))


def sample_by_hash(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Return a deterministic sample of up to ``sample_size`` of the ``row_count`` rows."""
    bucket = pmod(xxhash64("id"), lit(max(row_count, 1)))
    sample = (
        df.filter(bucket < 2 * sample_size)
        .orderBy(bucket, *df.columns)
        .limit(sample_size)
        .toArrow()
    )
    return (
        sample if len(sample) else df.orderBy(*df.columns).limit(sample_size).toArrow()
    )


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 65_536,
    segment_rows: int = 8192,
    seed: int = 0,
) -> VectorIndex:
    """Index each ``embedding`` by its ``vec_id``, using about sqrt(n) lists for n vectors.

    The centroids are fitted by k-means on at most ``sample_rows`` vectors, 32 per list. A row is
    skipped if its id is null, or if its vector is null, zero, non-finite or not of the table's
    most common dimension. Duplicate rows are all indexed. An empty table produces an empty index.
    """
    df = select_valid_vectors(embeddings)
    rng = np.random.default_rng(seed)
    dimension, count = most_common_dimension(df)
    df = df.filter(F.size("vector") == dimension)
    sample = sample_by_hash(
        df, count, min(_SAMPLE_PER_LIST * math.isqrt(count), sample_rows)
    )
    centroids = (
        _fit_kmeans(to_matrix(sample["vector"])) if count else np.zeros((1, dimension))
    )
    rotation = random_rotation(dimension, rng)

    def assign_lists(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(to_matrix(vectors), centroids), pa.int32()
        )

    assigned = materialize(
        df.withColumn("list", arrow_udf(assign_lists, "int")("vector"))
    )
    counts = dict(assigned.groupBy("list").count().collect())
    sizes = np.array([counts.get(list_id, 0) for list_id in range(len(centroids))])
    first_segments, spans = _assign_segments(sizes, segment_rows)
    part_counts = spans * -(-np.minimum(sizes, segment_rows) // _PART_ROWS)
    first_segment, span, num_parts = (
        lit(values)[col("list")] for values in (first_segments, spans, part_counts)
    )
    part = pmod(F.hash("id"), num_parts)
    keys = ("segment", "list", "part")
    segmented = assigned.withColumns(
        {"part": part, "segment": first_segment + part % span}
    )
    grouped = segmented.repartition(
        num_shuffle_partitions(df.sparkSession), *keys
    ).groupBy(*keys)
    lists = grouped.applyInArrow(
        lambda members: _encode_inverted_list(members, rotation),
        "segment long, list int, ids binary, vectors binary, columns binary",
    )
    return VectorIndex(
        materialize(lists), centroids, rotation, sizes, first_segments, spans
    )


def decode_inverted_list(encoded: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a list into sorted ids, vectors as rows, and rotated unit vectors as columns."""
    ids = np.frombuffer(encoded["ids"], np.int64)
    vectors = np.frombuffer(encoded["vectors"], np.float64).reshape(len(ids), -1)
    return (
        ids,
        vectors,
        np.frombuffer(encoded["columns"], np.float32).reshape(-1, len(ids)),
    )


def _encode_inverted_list(members: pa.Table, rotation: np.ndarray) -> pa.Table:
    members = members.sort_by("id")
    vectors = to_matrix(members["vector"])
    columns = (normalize_rows(vectors) @ rotation).astype(np.float32).T
    encoded = members.select(["segment", "list"])[:1]
    arrays = {"ids": members["id"].to_numpy(), "vectors": vectors, "columns": columns}
    for name, array in arrays.items():
        encoded = encoded.append_column(name, pa.array([array.tobytes()]))
    return encoded


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(sample: np.ndarray) -> np.ndarray:
    centroids = sample[::_SAMPLE_PER_LIST]
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(sample, centroids)
        order = np.argsort(labels, kind="stable")
        bounds = pairwise(run_bounds(labels[order]))
        centroids = np.stack(
            [sample[order[start:end]].mean(axis=0) for start, end in bounds]
        )
    return centroids


def _assign_segments(
    sizes: np.ndarray, segment_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first segment and the number of segments it spans."""
    spans = -(-sizes // segment_rows)
    first_segments = np.zeros_like(sizes)
    num_segments, free_rows = 0, 0
    for list_id, size in enumerate(sizes):
        if size > free_rows:
            num_segments = num_segments + spans[list_id]
            free_rows = segment_rows
        first_segments[list_id], free_rows = num_segments - spans[list_id], max(
            free_rows - size, 0
        )
    return first_segments, spans
