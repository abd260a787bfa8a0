"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated first. Spherical-cap filters then generate candidates, and every
link is verified by cosine similarity. Vectors within half the threshold angle of one leader form a
*core*: every pair in a core is linked, so those links are counted without pairwise comparison. See
``linking`` for how the remaining candidates are paired.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from loadlens.llm import linking
from loadlens.llm.batches import Batches, to_list_array, list_offsets, rebatch_by_group
from loadlens.llm.cap_filters import CapFilters, design_filters
from loadlens.llm.linking import TILE_KEYS, find_component_roots
from loadlens.llm.vectors import (
    to_matrix,
    most_common_dimension,
    is_valid_vector,
    normalize_rows,
)
from loadlens.operators.components import find_connected_components
from loadlens.operators.skew import find_hot_key_hashes, salted_join
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import materialize

# Well above the rounding error of a cosine, so a core never contains a pair below the threshold.
_ROUNDING_TOLERANCE = 1e-9


def find_vector_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    within: str | None = None,
    miss_probability: float = 1e-5,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``
    in double precision, and if the ``within`` column, when given, is equal and not null. A pair at
    the threshold is missed with about ``miss_probability``, and a more similar pair far less
    often. Each connected component is identified by its smallest id, and that row is kept.

    A row has no links if its id is null, or if its vector is null, zero, non-finite or not of the
    table's most common dimension. Duplicate rows are linked to each other, and rows with the same
    id share a component. An empty table returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    group = col(within) if within else lit(0)
    vector = col("embedding")
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        xxhash64(group).alias("group"),
        array(*(xxhash64(lit(salt), group, vector) for salt in (1, 2))).alias(
            "fingerprint"
        ),
        (is_valid_vector(vector) & group.isNotNull() & col("vec_id").isNotNull()).alias(
            "is_usable"
        ),
    )
    dimension, count = most_common_dimension(rows.filter("is_usable"))
    is_eligible = col("is_usable") & (size("vector") == dimension)
    eligible = rows.filter(is_eligible)
    num_partitions = num_shuffle_partitions(rows.sparkSession)

    filters = design_filters(dimension, count, threshold, miss_probability, seed)
    distinct = linking.deduplicate_by_fingerprint(
        eligible, "group", "vector"
    ).repartition(num_partitions, "id")
    distinct = materialize(
        _with_buckets(distinct, filters).withColumn("weight", lit(1))
    )
    candidates = materialize(_with_cores(distinct, threshold))
    capacity = linking.compute_block_capacity(
        rows, count, block_vectors // 16 + 1, block_vectors
    )
    matches = materialize(
        _link_within_cores(candidates).union(
            _link_across_cores(candidates, threshold, capacity)
        )
    )

    components = find_connected_components(
        linking.to_edges(matches).union(
            linking.build_duplicate_edges(eligible, distinct)
        )
    )
    duplicate_links = distinct.select("fingerprint", (col("count") - 1).alias("links"))
    links = duplicate_links.union(matches.select("fingerprint", "links")).filter(
        col("links") > 0
    )
    link_counts = links.groupBy("fingerprint").agg(F.sum("links").alias("n_links"))
    hot_key_hashes = find_hot_key_hashes(distinct, ["fingerprint"])
    with_counts = salted_join(
        eligible, link_counts, ["fingerprint"], "id", hot_key_hashes, "left"
    )
    all_rows = with_counts.unionByName(
        rows.filter(~is_eligible), allowMissingColumns=True
    )
    links_per_row = all_rows.select("id", coalesce("n_links", lit(0)).alias("n_links"))
    return linking.with_components(links_per_row, components).withColumnRenamed(
        "id", "vec_id"
    )


def _with_buckets(distinct: DataFrame, filters: CapFilters) -> DataFrame:
    def compute_buckets(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        filter_ids, offsets = filters.passed(to_matrix(vectors))
        return to_list_array(
            filter_ids ^ np.repeat(groups.to_numpy(), np.diff(offsets)), offsets
        )

    return distinct.withColumn(
        "buckets", arrow_udf(compute_buckets, "array<long>")("vector", "group")
    )


def _with_cores(distinct: DataFrame, threshold: float) -> DataFrame:
    """Return the vectors that share a filter, with their ``leaders`` and their ``core`` centre."""
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    def is_close(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        cosines = (
            normalize_rows(to_matrix(vectors)) * normalize_rows(to_matrix(centres))
        ).sum(axis=1)
        return pa.array(cosines >= core_threshold)

    neighbourhoods_by_id = linking.build_neighbourhoods(distinct).groupBy("id")
    leaders = collect_list("leader").alias("leaders")
    own_core = struct("id", "fingerprint")
    candidates = materialize(
        distinct.drop("buckets").join(neighbourhoods_by_id.agg(leaders), "id")
    )
    centres = candidates.filter(array_contains("leaders", col("id"))).select(
        col("id").alias("leader"),
        "group",
        own_core.alias("core"),
        col("vector").alias("centre"),
    )
    exploded = candidates.withColumn("leader", explode("leaders"))
    pairs = salted_join(exploded, centres, ["leader", "group"], "id")
    close_pairs = pairs.filter(arrow_udf(is_close, "boolean")("vector", "centre"))
    cores = close_pairs.groupBy("fingerprint").agg(F.min("core").alias("core"))
    return candidates.join(cores, "fingerprint", "left").withColumn(
        "core", coalesce("core", own_core)
    )


def _link_within_cores(candidates: DataFrame) -> DataFrame:
    sizes = candidates.groupBy("core").agg(F.sum("count").alias("size"))
    with_sizes = salted_join(
        candidates, sizes, ["core"], "id", find_hot_key_hashes(sizes, ["core"], "size")
    )
    links = (col("size") - col("count")).alias("links")
    return with_sizes.select("id", "fingerprint", col("core.id").alias("low"), links)


def _link_across_cores(
    candidates: DataFrame, threshold: float, capacity: int
) -> DataFrame:
    earlier_leaders = F.filter("leaders", lambda other: other < col("leader"))
    members = candidates.withColumn("leader", explode("leaders")).withColumns(
        {"earlier": earlier_leaders, "core": xxhash64("core")}
    )
    with_blocks = linking.assign_blocks_by_dominant_part(
        members.drop("leaders"), "core", capacity
    )
    return linking.deal_tiles(with_blocks, col("partners")).mapInArrow(
        partial(_compare_tiles, threshold),
        "id long, fingerprint array<long>, low long, links long",
    )


def _compare_tiles(threshold: float, batches: Batches) -> Batches:
    """Yield each tile's linked rows with their lowest reachable id (``low``) and ``links`` count.

    A pair may occur in several neighbourhoods. It is counted only in the first, in a single tile.
    """
    for batch, bounds in rebatch_by_group(batches, *TILE_KEYS):
        unit_vectors = normalize_rows(to_matrix(batch["vector"]))
        columns = ("group", "core", "block", "count")
        group, core, block, counts = (batch[name].to_numpy() for name in columns)
        is_diagonal = (
            batch["first_block"].to_numpy() == batch["second_block"].to_numpy()
        )
        roots = np.arange(len(batch))
        links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(bounds):
            tile = slice(start, end)
            side = np.arange(end - start) if is_diagonal[start] else block[tile]
            adjacency = (unit_vectors[tile] @ unit_vectors[tile].T >= threshold) & (
                side[:, None] < side
            )
            adjacency &= (group[tile, None] == group[tile]) & (
                core[tile, None] != core[tile]
            )
            if adjacency.any():
                adjacency |= adjacency.T
                roots[tile] = start + find_component_roots(
                    end - start, lambda *idx, matrix=adjacency: matrix[idx]
                )
                links[tile] = (
                    adjacency & ~_overlap_matrix(batch["earlier"][tile])
                ) @ counts[tile]
        result = batch.select(["id", "fingerprint"]).append_column(
            "low", batch["id"].take(roots)
        )
        should_emit = (links > 0) | (roots != np.arange(len(batch)))
        yield result.append_column("links", pa.array(links)).filter(should_emit)


def _overlap_matrix(lists: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking which pairs of ``lists`` share a value."""
    values, value_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(lists), len(values)), np.float32)
    incidence[
        np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists))), value_indices
    ] = 1
    return incidence @ incidence.T > 0
