"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. LSH bands of a fast similarity sketch then generate
candidates, and each match is verified on the full sets. See ``linking`` for how large groups are
split.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    when,
)

from loadlens.llm import linking
from loadlens.llm.batches import (
    Batches,
    to_list_array,
    to_string_array,
    rebatch_by_text_size,
    rebatch_by_group,
)
from loadlens.llm.linking import TILE_KEYS, find_component_roots
from loadlens.llm.sketches import hash_bands, fast_sketches, rows_per_band, shingle_sets
from loadlens.llm.words import mix64
from loadlens.operators.components import find_connected_components
from loadlens.operators.skew import salted_join
from loadlens.storage import materialize, materialize_with_metrics

# Fixed overhead added to a document's shingle count to get its weight in a block.
_DOCUMENT_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``threshold``.

    A sketch of ``sketch_size`` is banded so that the false negative rate is about ``miss_chance``
    at the threshold and far lower for more similar pairs. A task holds at most about twice
    ``block_weight`` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 256
    miss_chance: float = 1e-5
    block_weight: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its smallest id, and that document is kept. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    forms one shingle. Null or blank texts have no shingles and are never linked.

    Rows with the same id count as one document, linked through any of its texts. Rows with a null
    id are never linked and are always kept. Empty input returns no rows. Other columns are
    ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    sketches = materialize(
        texts.mapInArrow(
            partial(_sketch_batches, similarity),
            "id long, n_shingles long, fingerprint binary, buckets array<long>",
        )
    )
    linkable = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    weighted = linkable.withColumn("weight", col("n_shingles") + _DOCUMENT_WEIGHT)
    deduplicated, metrics = materialize_with_metrics(
        linking.deduplicate_by_fingerprint(weighted, "weight", "buckets"),
        weight=F.sum("weight"),
    )
    max_capacity = similarity.block_weight
    capacity = linking.compute_block_capacity(
        docs, metrics["weight"], max_capacity // 10, max_capacity
    )
    members = linking.assign_blocks(
        linking.build_neighbourhoods(deduplicated), capacity
    )
    block_matches = _link_within_blocks(
        members.join(texts, "id").distinct(), similarity
    )
    edges = linking.to_edges(block_matches).union(
        linking.build_duplicate_edges(linkable, deduplicated)
    )
    components = _link_across_blocks(
        block_matches, find_connected_components(edges), capacity, similarity
    )
    clustered = linking.with_components(sketches.select("id", "n_shingles"), components)
    return clustered.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _link_within_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare documents within each block, adding the leader to every block. The cost is linear.

    The result retains ``text`` only for neighbourhoods with multiple blocks.
    """
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_blocks = when(col("id") == col("leader"), all_blocks).otherwise(
        array("block")
    )
    tiles = linking.deal_tiles(
        members.withColumn("block", explode(assigned_blocks)), array("block")
    )
    text = when(col("blocks") > 1, col("text")).alias("text")
    return materialize(
        _compare_tiles(tiles, similarity).select("leader", "id", "low", "weight", text)
    )


def _link_across_blocks(
    block_matches: DataFrame,
    components: DataFrame,
    capacity: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge components that are connected by links between different blocks.

    Members of a neighbourhood's dominant component need not be compared with each other. All other
    documents are compared with every member, so the cost of a large near-duplicate cluster scales
    with the number of documents outside it.
    """
    candidates = block_matches.filter(col("text").isNotNull())
    if candidates.isEmpty():
        return components
    docs = candidates.groupBy("id", "text").agg(
        F.max("weight").alias("weight"), collect_set("leader").alias("leaders")
    )
    docs = linking.with_components(
        _prune_unmatchable_docs(materialize(docs), similarity), components
    )
    candidates = (
        materialize(docs).withColumn("leader", explode("leaders")).drop("leaders")
    )
    assigned = linking.assign_blocks_by_dominant_part(
        candidates, "component_id", capacity
    )
    # Use component ids from here on. Skip self-pairs: two-block tiles also compare within blocks.
    other_blocks = array_remove("partners", col("block"))
    tiles = linking.deal_tiles(
        assigned.withColumn("id", col("component_id")), other_blocks
    )
    merges = find_connected_components(
        linking.to_edges(_compare_tiles(tiles, similarity))
    )
    root_mapping = merges.select(col("node").alias("low"), col("low").alias("lowest"))
    remapped = salted_join(components, root_mapping, ["low"], "node", how="left")
    return remapped.select("node", coalesce("lowest", "low").alias("low")).union(merges)


def _prune_unmatchable_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop documents with too many shingles unique to them to reach the similarity threshold.

    These documents share only boilerplate and would otherwise need an all-pairs comparison.
    """

    def count_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            hashes, first_idx, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            row_idx = np.searchsorted(offsets, first_idx, "right") - 1
            columns = [hashes.view(np.int64), counts, batch["id"].take(row_idx)]
            yield pa.record_batch(columns, ["shingle", "count", "id"])

    partial_counts = docs.select("id", "text").mapInArrow(
        count_shingles, "shingle long, count long, id long"
    )
    doc_freqs = partial_counts.groupBy("shingle").agg(
        F.sum("count").alias("count"), F.min("id").alias("id")
    )
    unique_counts = (
        doc_freqs.filter(col("count") == 1)
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    numerator, denominator = _threshold_ratio(similarity)
    num_shingles = col("weight") - _DOCUMENT_WEIGHT
    has_one_text = count("*").over(Window.partitionBy("id")) == 1
    is_unmatchable = has_one_text & (
        (num_shingles - col("private")) * denominator < num_shingles * numerator
    )
    flagged = docs.join(unique_counts, "id", "left").withColumn(
        "is_loner", is_unmatchable
    )
    return flagged.filter(~col("is_loner").eqNullSafe(True)).select(docs.columns)


def _compare_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``low``, the smallest id reachable from each row through verified links in its tile."""

    def compare_batches(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(
            rebatch_by_text_size(batches), *TILE_KEYS
        ):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            roots = [
                start
                + _link_by_jaccard(shingles, offsets[start : end + 1], *threshold_ratio)
                for start, end in pairwise(bounds)
            ]
            yield batch.append_column("low", batch["id"].take(np.concatenate(roots)))

    threshold_ratio = _threshold_ratio(similarity)
    return tiles.mapInArrow(
        compare_batches, tiles.withColumn("low", col("id")).schema.toNullable()
    )


def _threshold_ratio(similarity: SimilarityConfig) -> tuple[int, int]:
    return Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()


def _link_by_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, numerator: int, denominator: int
) -> np.ndarray:
    """Find component roots by exact Jaccard similarity, using bitsets of the shared shingles."""
    sizes = np.diff(offsets)
    tile_shingles = shingles[offsets[0] : offsets[-1]]
    _, inverse, counts = np.unique(
        tile_shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bit_idx = np.cumsum(counts > 1, dtype=np.uint64)[inverse[is_shared]]
    bitsets = np.zeros((len(sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(bitsets, (row_idx, bit_idx // 64), np.uint64(1) << bit_idx % 64)

    def meets_threshold(doc: int, others: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[others] & bitsets[doc]).sum(
            axis=1, dtype=np.int64
        )
        return (
            intersection * denominator
            >= (sizes[others] + sizes[doc] - intersection) * numerator
        )

    return find_component_roots(len(sizes), meets_threshold)


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    band_size = rows_per_band(
        similarity.sketch_size, similarity.threshold, similarity.miss_chance
    )
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        bands = hash_bands(
            fast_sketches(shingles, offsets, similarity.sketch_size), band_size
        )
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        np.cumsum(
            np.column_stack([shingles, mix64(shingles)]), axis=0, out=prefix_sums[1:]
        )
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": to_string_array(
                    np.diff(prefix_sums[offsets], axis=0), 2 * row_offsets, pa.binary()
                ),
                "buckets": to_list_array(
                    bands.ravel().view(np.int64), bands.shape[1] * row_offsets
                ),
            }
        )
