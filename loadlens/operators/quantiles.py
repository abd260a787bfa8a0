"""Exact medians and percentiles for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from loadlens.functions.numbers import midpoint
from loadlens.operators.lookups import Lookup
from loadlens.operators.skew import apply_by_group_size
from loadlens.settings import HOT_ROWS
from loadlens.storage import materialize

# Maps a group's size to the two 1-based ranks, equal or adjacent, whose values are averaged.
RankFunction = Callable[[Column], tuple[Column, Column]]

_NUM_BINS = 4096


def median_ranks(size: Column) -> tuple[Column, Column]:
    return shiftright(size + 1, 1), shiftright(size + 2, 1)


def percentile_ranks(percent: int) -> RankFunction:
    """Return a rank function for the nearest-rank percentile: ``ceil(size * percent / 100)``."""

    def compute_ranks(size: Column) -> tuple[Column, Column]:
        rank = call_function("div", size * percent + 99, lit(100))
        return rank, rank

    return compute_ranks


def build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct ``value`` per group as ``weight``, and materialize for reuse."""
    return materialize(df.groupBy(*keys, "value").agg(count("*").alias("weight")))


def quantile(
    histogram: DataFrame, keys: Sequence[str], rank_fn: RankFunction, output_col: str
) -> DataFrame:
    """Return one row per histogram group, with the exact quantile in ``output_col``.

    A group is sorted only once it is small. Large groups are first shrunk by clamping their values
    to a narrow range containing the target ranks, which collapses the values outside it into two
    rows without changing any rank.
    """
    reduced = apply_by_group_size(
        histogram, keys, lambda df: df, lambda df: _shrink_histogram(df, keys, rank_fn)
    )
    reaches_low, reaches_high = _reaches_ranks(keys, rank_fn, "value")
    flagged = reduced.select(
        *keys, "value", reaches_low.alias("_low"), reaches_high.alias("_high")
    )
    lower, upper = (F.min(when(col(flag), col("value"))) for flag in ("_low", "_high"))
    return flagged.groupBy(*keys).agg(midpoint(lower, upper).alias(output_col))


def _reaches_ranks(
    keys: Sequence[str], rank_fn: RankFunction, order_by: str
) -> tuple[Column, Column]:
    window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    low_rank, high_rank = rank_fn(F.sum("weight").over(full_window))
    return cumulative_weight >= low_rank, cumulative_weight >= high_rank


def _shrink_histogram(
    histogram: DataFrame, keys: Sequence[str], rank_fn: RankFunction
) -> DataFrame:
    max_rows = max(HOT_ROWS.of(histogram.sparkSession), 2)
    clamped = least(greatest("value", "_floor"), "_ceiling").alias("value")
    while True:
        group_stats = histogram.groupBy(*keys).agg(
            count("*").alias("_rows"), *_min_max_aggregates()
        )
        large_groups = Lookup.of(
            group_stats.filter(col("_rows") > max_rows).drop("_rows")
        )
        if large_groups.is_empty:
            return histogram
        bounds = Lookup.of(
            _find_rank_bounds(large_groups.attach(histogram, keys), keys, rank_fn)
        )
        with_bounds = bounds.attach(histogram, keys, "left")
        histogram = materialize(
            with_bounds.groupBy(*keys, clamped).agg(F.sum("weight").alias("weight"))
        )


def _find_rank_bounds(
    histogram: DataFrame, keys: Sequence[str], rank_fn: RankFunction
) -> DataFrame:
    """Return each group's ``_floor`` and ``_ceiling``, given rows with its ``_min`` and ``_max``."""
    value = col("value")
    min_value = col("_min")
    max_value = col("_max")
    # Scaling first keeps the differences finite for any two doubles.
    scale = greatest(F.abs(min_value), F.abs(max_value))
    scaled, scaled_min, scaled_max = (
        try_divide(x, scale) for x in (value, min_value, max_value)
    )
    bin_index = floor(
        try_divide(scaled - scaled_min, scaled_max - scaled_min) * _NUM_BINS
    ).alias("_band")
    bins = histogram.groupBy(*keys, bin_index).agg(
        F.sum("weight").alias("weight"), *_min_max_aggregates()
    )
    reaches_low, reaches_high = _reaches_ranks(keys, rank_fn, "_band")
    flagged = bins.withColumns({"_low": reaches_low, "_high": reaches_high})
    low_bin, high_bin = (
        F.min(when(col(flag), struct(min_value, max_value)))
        for flag in ("_low", "_high")
    )
    # If the ranks fall in different bins, they are at the low bin's max and the high bin's min.
    return flagged.groupBy(*keys).agg(
        when(low_bin == high_bin, low_bin["_min"])
        .otherwise(low_bin["_max"])
        .alias("_floor"),
        when(low_bin == high_bin, low_bin["_max"])
        .otherwise(high_bin["_min"])
        .alias("_ceiling"),
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("_min"), F.max("value").alias("_max")]
