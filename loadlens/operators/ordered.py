"""Running aggregates and row numbers for groups of any size.

A window function sorts each group in a single task, which works well except for hot keys. Those
groups are range-partitioned into ordered slices that are processed in parallel. A summary with
one row per slice supplies the carry from the preceding slices.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from loadlens.operators.skew import apply_by_group_size
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import materialize

_SLICE_COLUMN = "_slice"

# Slices are hash-partitioned across tasks, which only balances if there are several per task.
_SLICES_PER_TASK = 4


class RunningAggregate(NamedTuple):
    """An aggregate over a group's rows up to the current row.

    ``within`` computes it inside a slice, and ``total`` is the slice's partial aggregate.
    ``fold`` reduces the totals of all preceding slices to a carry, and ``join`` combines the
    within-slice value with that carry.
    """

    within: Callable[[WindowSpec], Column]
    total: Column
    fold: Callable[[str], Column]
    join: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return the running sum of a non-null ``value``, including the current row."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_cumulative_window(window)),
        F.sum(value),
        F.sum,
        _add_carry,
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of ``value``, including the current row and ignoring nulls."""
    return RunningAggregate(
        lambda window: F.max(value).over(_cumulative_window(window)),
        F.max(value),
        F.max,
        greatest,
    )


def running_lag(column: str, order_by: str) -> RunningAggregate:
    """Return the previous row's value of a non-null ``column``, or null for a group's first row."""
    return RunningAggregate(lag(column).over, max_by(column, order_by), last, coalesce)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    merge: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per group of non-null ``keys``. A pass may use earlier results.

    ``order_by`` must be unique within a group, unless ``merge`` provides aggregates that collapse
    tied rows into one.
    """

    def aggregate_unsliced(subset: DataFrame) -> DataFrame:
        if merge:
            subset = _merge_sorted_ties(
                subset.repartition(*keys), [*keys, *order_by], merge
            )
        window = Window.partitionBy(*keys).orderBy(*order_by)
        for aggregates in passes:
            subset = subset.withColumns(
                {name: agg.within(window) for name, agg in aggregates.items()}
            )
        return subset

    def aggregate_sliced(subset: DataFrame) -> DataFrame:
        if merge:
            subset = subset.groupBy(*keys, *order_by).agg(
                *(merge[name].alias(name) for name in merge)
            )
        return with_sliced_running_aggregates(subset, keys, order_by, *passes)

    return apply_by_group_size(df, keys, aggregate_unsliced, aggregate_sliced)


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like ``with_running_aggregates`` for known skew: slice all groups without counting rows."""
    num_slices = _SLICES_PER_TASK * num_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    # Range boundaries are sampled, so materialize to give every consumer the same slices.
    df = materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))
    for aggregates in passes:
        df = _accumulate_across_slices(df, keys, order_by, aggregates)
    return df.drop(_SLICE_COLUMN)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. ``order_by`` must be unique within a group."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: running_sum(lit(1))}
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort all rows across the cluster and number them from 1."""
    position_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        output_col: row_index_in_partition(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    sizes = dict(sorted_df.groupBy(_SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        col(_SLICE_COLUMN)
    ]
    return sorted_df.withColumn(output_col, offset + col(output_col)).drop(
        _SLICE_COLUMN
    )


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the lower 33 bits of its monotonic ID."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def _merge_sorted_ties(
    df: DataFrame, keys: list[str], merge: Mapping[str, Column]
) -> DataFrame:
    """Compute ``groupBy(keys).agg(merge)`` using the downstream sort instead of a hash table."""
    tie_window = Window.partitionBy(*keys).orderBy(keys[-1])
    full_window = tie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = (
        aggregate.over(full_window).alias(name) for name, aggregate in merge.items()
    )
    is_first = lag(keys[-1]).over(tie_window).isNull().alias("_first")
    return df.select(*keys, *merged, is_first).filter("_first").drop("_first")


def _accumulate_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (agg.total.alias(name) for name, agg in aggregates.items())
    carry_cols = (
        agg.fold(name).over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    )
    summaries = sliced.groupBy(*keys, _SLICE_COLUMN).agg(*totals)
    carries = summaries.select(
        *keys, _SLICE_COLUMN, struct(*carry_cols).alias("_before")
    )
    results = {
        name: agg.join(agg.within(slice_window), col("_before")[name])
        for name, agg in aggregates.items()
    }
    repartitioned = sliced.repartition(
        num_shuffle_partitions(sliced.sparkSession), *keys, _SLICE_COLUMN
    )
    joined = repartitioned.join(carries.hint("shuffle_hash"), [*keys, _SLICE_COLUMN])
    return joined.withColumns(results).drop("_before")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _add_carry(within: Column, before: Column) -> Column:
    return within + coalesce(before, lit(0))
