"""Detect and handle skewed keys, whose groups have too many rows for one task.

A key is hot if it has more than half the average number of rows per task. There are fewer than
two such keys per task, so they are collected and then selected with a filter instead of a join.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loadlens.settings import GROUP_ROWS, HOT_ROWS, num_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]


class KeyStats(NamedTuple):
    rows: int
    hot: list


def compute_key_stats(
    df: DataFrame, key: Column, floor: int, cap: float = math.inf
) -> KeyStats:
    """Return the row count and the hot values of a non-null ``key``, largest group first.

    A group of up to ``floor`` rows is never hot, and one of more than ``cap`` rows always is. The
    list can only reach its limit of two keys per task with a ``cap``, and may then be truncated.
    """
    max_hot_keys = _max_hot_keys(df)
    key_counts = df.select(key.alias("key")).rollup("key").count()
    top_counts = dict(key_counts.orderBy(desc("count"), "key").take(max_hot_keys + 1))
    total_rows = top_counts.pop(None, 0)
    threshold = min(max(total_rows / max_hot_keys, floor), cap)
    return KeyStats(
        total_rows, [value for value, count in top_counts.items() if count > threshold]
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot ``keys`` of ``df``, or None if there are none."""
    key_hash = xxhash64(*keys)
    hot_hashes = compute_key_stats(df, key_hash, HOT_ROWS.of(df.sparkSession)).hot
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task's memory without causing skew, and the rest."""
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    hot_hashes = compute_key_stats(
        df, key_hash, HOT_ROWS.of(spark), GROUP_ROWS.of(spark)
    ).hot
    if not hot_hashes:
        return df, None
    is_large = (
        key_hash.isin(hot_hashes) if len(hot_hashes) < _max_hot_keys(df) else lit(True)
    )
    return df.filter(~is_large), df.filter(is_large)


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply the faster ``small_fn`` to small groups and ``large_fn`` to the rest, then union them."""
    small_df, large_df = split_by_group_size(df, keys)
    return (
        small_fn(small_df)
        if large_df is None
        else small_fn(small_df).unionByName(large_fn(large_df))
    )


def find_hot_key_hashes(
    key_counts: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> list[int]:
    """Return the hashes of the ``keys`` to salt, given one row per group with its ``count_col``.

    Any other group has at most half the average rows per task, or at most one row per task.
    """
    candidates = key_counts.filter(
        col(count_col) > num_shuffle_partitions(key_counts.sparkSession)
    )
    top_rows = (
        candidates.select(xxhash64(*keys), count_col)
        .orderBy(desc(count_col))
        .take(_max_hot_keys(key_counts))
    )
    return [row[0] for row in top_rows]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    hot_hashes: Sequence[int] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` to a ``right`` of any size, salting hot keys with a hash of ``salt_by``.

    ``hot_hashes`` comes from ``find_hot_key_hashes``; if omitted, it is computed from ``left``.
    """
    hot_hashes = (
        find_hot_key_hashes(left.groupBy(*keys).count(), keys)
        if hot_hashes is None
        else hot_hashes
    )
    if not hot_hashes:
        return left.join(right, list(keys), how)
    num_salts = when(
        xxhash64(*keys).isin(hot_hashes), num_shuffle_partitions(left.sparkSession)
    ).otherwise(1)
    salted = left.withColumn("_lane", pmod(F.hash(salt_by), num_salts))
    replicated = right.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def _max_hot_keys(df: DataFrame) -> int:
    return 2 * num_shuffle_partitions(df.sparkSession)
