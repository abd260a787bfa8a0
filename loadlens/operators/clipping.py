"""Sigma clipping: a mean that is robust to outliers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from loadlens.functions.arrays import evaluate_once
from loadlens.functions.numbers import row_sum
from loadlens.operators.lookups import Lookup, estimate_row_bytes
from loadlens.operators.skew import apply_by_group_size
from loadlens.storage import materialize, materialize_with_metrics


def compute_clipped_means(
    samples: DataFrame, keys: Sequence[str], deviations: float, max_passes: int
) -> DataFrame:
    """Iteratively drop values over ``deviations`` sample standard deviations from the group mean.

    Returns ``point_count``, ``kept_count``, ``clipped_mean`` and ``rounds``, the number of passes
    that dropped at least one value.
    """
    kwargs = {"keys": keys, "deviations": deviations, "max_passes": max_passes}
    values = samples.select(*keys, "value")
    return apply_by_group_size(
        values,
        keys,
        partial(_clip_in_array, **kwargs),
        partial(_clip_distributed, **kwargs),
    )


def _clip_in_array(
    values: DataFrame, keys: Sequence[str], deviations: float, max_passes: int
) -> DataFrame:
    """Collect each small group into an array with one shuffle, then run all passes on the array."""

    def drop_outliers(kept: Column, mean: Column) -> Column:
        sum_squares = aggregate(
            kept, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        threshold = deviations * sqrt(sum_squares / (size(kept) - 1))
        return evaluate_once(
            threshold, lambda limit: F.filter(kept, lambda x: F.abs(x - mean) <= limit)
        )

    def run_pass(state: Column, pass_index: Column) -> Column:
        kept, rounds = state["kept"], state["drops"]

        def update_state(inliers: Column) -> Column:
            return _clip_state(
                inliers, rounds + (size(inliers) < size(kept)).cast("int")
            )

        is_active = (rounds == pass_index) & (array_min(kept) < array_max(kept))
        inliers = evaluate_once(
            _array_mean(kept), lambda mean: drop_outliers(kept, mean)
        )
        return when(is_active, evaluate_once(inliers, update_state)).otherwise(state)

    passes = lit(list(range(max_passes))).cast("array<int>")
    final_state = aggregate(passes, _clip_state(col("values"), lit(0)), run_pass)
    groups = values.groupBy(*keys).agg(collect_list("value").alias("values"))
    return groups.select("*", inline(array(final_state))).select(
        *keys,
        size("values").cast("long").alias("point_count"),
        size("kept").cast("long").alias("kept_count"),
        _array_mean(col("kept")).alias("clipped_mean"),
        col("drops").alias("rounds"),
    )


def _clip_distributed(
    values: DataFrame, keys: Sequence[str], deviations: float, max_passes: int
) -> DataFrame:
    """Run each pass as a distributed filtered aggregation, since kept values form an interval."""
    mean = col("clipped_mean")
    threshold = deviations * col("deviation")
    min_value = col("least")
    max_value = col("most")
    value = col("value")
    is_active = when(
        min_value < max_value, greatest(max_value - mean, mean - min_value) > threshold
    ).otherwise(False)
    kept = when(
        value.between(min_value, max_value) & (F.abs(value - mean) <= threshold), value
    )

    values = materialize(values)
    state = values.groupBy(*keys).agg(
        count("*").alias("point_count"), *_clip_aggregates(value, 0)
    )
    for pass_number in range(1, max_passes + 1):
        state, metrics = materialize_with_metrics(
            state, size=F.sum(when(is_active, estimate_row_bytes(state)))
        )
        active_groups = Lookup(state.filter(is_active), metrics["size"])
        if active_groups.is_empty:
            break
        groups = active_groups.attach(values, keys).groupBy(*keys, "point_count")
        state = groups.agg(*_clip_aggregates(kept, pass_number)).unionByName(
            state.filter(~is_active)
        )
    return state.select(*keys, "point_count", "kept_count", "clipped_mean", "rounds")


def _clip_state(kept: Column, rounds: Column) -> Column:
    return struct(kept.alias("kept"), rounds.alias("drops"))


def _array_mean(values: Column) -> Column:
    return try_divide(row_sum(values), size(values))


def _clip_aggregates(kept: Column, rounds: int) -> list[Column]:
    return [
        count(kept).alias("kept_count"),
        avg(kept).alias("clipped_mean"),
        stddev_samp(kept).alias("deviation"),
        F.min(kept).alias("least"),
        F.max(kept).alias("most"),
        lit(rounds).alias("rounds"),
    ]
