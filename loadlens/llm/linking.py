"""Cluster duplicates from shared buckets without enumerating all pairs in a bucket.

A bucket's smallest id is its *leader*, and buckets with the same leader form a *neighbourhood*.
Similar rows share many buckets but few leaders, so each is sent to only a few neighbourhoods. Large
neighbourhoods are split into *blocks* of bounded weight, and a task compares a *tile* of one or
two blocks. It emits at most one edge per row, which is enough to preserve connectivity.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from loadlens.operators.skew import find_hot_key_hashes, salted_join
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import materialize

TILE_KEYS = ("leader", "first_block", "second_block")


def deduplicate_by_fingerprint(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the minimum ``id``, row ``count`` and ``extra_cols`` for each ``fingerprint``."""
    aggs = (F.min("id").alias("id"), count("*").alias("count"))
    return rows.groupBy("fingerprint").agg(
        *aggs, *(first(c).alias(c) for c in extra_cols)
    )


def build_duplicate_edges(rows: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Build an edge from each duplicate in ``rows`` to its canonical row in ``deduplicated``."""
    join_keys = ["fingerprint"]
    canonical = deduplicated.filter(col("count") > 1).select(
        *join_keys, "count", col("id").alias("low")
    )
    return to_edges(
        salted_join(
            rows, canonical, join_keys, "id", find_hot_key_hashes(canonical, join_keys)
        )
    )


def to_edges(matches: DataFrame) -> DataFrame:
    return matches.filter(col("id") != col("low")).select(
        col("id").alias("node"), "low"
    )


def build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return each ``id`` and its ``weight`` once per ``leader`` of its shared ``buckets``."""
    exploded = entries.select("id", "weight", explode("buckets").alias("bucket"))
    buckets = exploded.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("count")
    )
    shared = materialize(buckets.filter(col("count") > 1))
    # Force a sort-merge join: Spark's size estimates ignore explode and may broadcast either side.
    joined = salted_join(
        exploded,
        shared.hint("merge"),
        ["bucket"],
        "id",
        find_hot_key_hashes(shared, ["bucket"]),
    )
    return materialize(
        joined.groupBy("leader", "id").agg(F.max("weight").alias("weight"))
    )


def compute_block_capacity(
    df: DataFrame, total_weight: int | None, min_capacity: int, max_capacity: int
) -> int:
    """Return the clamped weight per shuffle partition, so a skewed group spans many tasks."""
    return min(
        max(
            (total_weight or 0) // num_shuffle_partitions(df.sparkSession), min_capacity
        ),
        max_capacity,
    )


def assign_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Add each row's ``block`` and its neighbourhood's count of ``blocks`` of about ``capacity``."""
    num_blocks = _num_blocks(F.sum("weight"), count("*"), capacity).alias("blocks")
    sizes = members.groupBy("leader").agg(count("*").alias("count"), num_blocks)
    joined = salted_join(
        members, sizes, ["leader"], "id", find_hot_key_hashes(sizes, ["leader"])
    )
    return joined.drop("count").withColumn("block", _block_index(col("blocks")))


def assign_blocks_by_dominant_part(
    members: DataFrame, part: str, capacity: int
) -> DataFrame:
    """Add a ``block`` and its ``partners``, assuming rows with equal ``part`` need no comparison.

    A neighbourhood's highest-weight part goes to *inner* blocks and the minority parts to *outer*
    blocks. Only outer blocks are compared with all blocks, so the cost of a huge part scales with
    the minority rows. A neighbourhood with no minority rows produces no output.
    """
    part_sizes = members.groupBy("leader", part).agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    dominant = F.max(struct("weight", "rows", part))
    size_cols = ("weight", "rows")
    plans = part_sizes.groupBy("leader").agg(
        dominant[part].alias("main"),
        _num_blocks(*(dominant[c] for c in size_cols), capacity).alias("inner"),
        _num_blocks(*(F.sum(c) - dominant[c] for c in size_cols), capacity).alias(
            "outer"
        ),
        F.sum("rows").alias("rows"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    is_minority = col(part) != col("main")
    hot_key_hashes = find_hot_key_hashes(
        plans := materialize(plans), ["leader"], "rows"
    )
    joined = salted_join(
        members, plans.filter(num_outer > 0), ["leader"], "id", hot_key_hashes
    )
    block = when(is_minority, _block_index(num_outer)).otherwise(
        num_outer + _block_index(num_inner)
    )
    partners = sequence(
        lit(0), when(is_minority, num_outer + num_inner).otherwise(num_outer) - 1
    )
    return joined.select(
        *members.columns, block.alias("block"), partners.alias("partners")
    )


def deal_tiles(members: DataFrame, partners: Column) -> DataFrame:
    """Pair each row's ``block`` with every block in ``partners``, then repartition by tile."""
    paired = members.withColumn("partners", explode(partners))
    block_cols = ("block", "partners")
    tile_cols = {
        "first_block": least(*block_cols),
        "second_block": greatest(*block_cols),
    }
    tiles = paired.withColumns(tile_cols).drop("partners")
    partitioned = tiles.repartition(
        num_shuffle_partitions(members.sparkSession), *TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*TILE_KEYS, "id")


def find_component_roots(
    size: int, links: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within a tile.

    ``links(row, others)`` returns a mask of the ``others`` linked to ``row``. Rows already known
    to be connected are not compared again.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_linked = links(frontier.pop(), unvisited)
            roots[unvisited[is_linked]] = root
            frontier.extend(unvisited[is_linked])
            unvisited = unvisited[~is_linked]
    return roots


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag for each ``id``. Null ids are always kept."""
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    new_cols = {"component_id": coalesce("low", "id"), "kept": col("low").isNull()}
    return joined.withColumns(new_cols).drop("low")


def _num_blocks(weight: Column, rows: Column, capacity: int) -> Column:
    """Return the block count for ``weight``, capped so a few huge rows don't add empty blocks."""
    return ceil(least(weight / capacity, rows / 2)).cast("int")


def _block_index(num_blocks: Column) -> Column:
    """Hash rows to blocks differently per neighbourhood, so the blocks overlap and connect."""
    return pmod(F.hash("leader", "id"), num_blocks)
