"""Detect spikes: values far above their group's median, in median absolute deviations (MAD)."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, size, transform, when

from loadlens.functions.numbers import row_median
from loadlens.operators.lookups import Lookup
from loadlens.operators.quantiles import build_histogram, median_ranks, quantile
from loadlens.operators.skew import apply_by_group_size

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
_MAD_FACTOR = 0.6745
_SPIKE_Z_THRESHOLD = 3.5


def compute_spike_stats(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median_value`` and ``mad``, and its spike statistics.

    These are ``point_count``, ``spike_count``, ``max_value`` and ``max_without_spikes``.
    """
    values = samples.select(*keys, "value")
    return apply_by_group_size(
        values,
        keys,
        partial(_spike_stats_in_memory, keys=keys),
        partial(_spike_stats_multi_pass, keys=keys),
    )


def _spike_stats_in_memory(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    abs_deviations = transform(
        "values", lambda value: F.abs(value - col("median_value"))
    )
    return (
        values.groupBy(*keys)
        .agg(collect_list("value").alias("values"))
        .withColumn("median_value", row_median(col("values")))
        .withColumn("mad", row_median(abs_deviations))
        .withColumn("calm", F.filter("values", lambda value: ~_is_spike(value)))
        .select(
            *keys,
            "median_value",
            "mad",
            size("values").cast("long").alias("point_count"),
            (size("values") - size("calm")).cast("long").alias("spike_count"),
            array_max("values").alias("max_value"),
            array_max("calm").alias("max_without_spikes"),
        )
    )


def _spike_stats_multi_pass(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = col("value")
    weight = col("weight")
    median = col("median_value")
    histogram = build_histogram(values, keys)
    median_lookup = Lookup.of(quantile(histogram, keys, median_ranks, "median_value"))
    abs_deviations = median_lookup.attach(histogram, keys).withColumn(
        "value", F.abs(value - median)
    )
    mad_lookup = Lookup.of(
        quantile(abs_deviations, [*keys, "median_value"], median_ranks, "mad")
    )
    return (
        mad_lookup.attach(histogram, keys)
        .groupBy(*keys, "median_value", "mad")
        .agg(
            F.sum(weight).alias("point_count"),
            F.sum(when(_is_spike(value), weight).otherwise(0)).alias("spike_count"),
            F.max(value).alias("max_value"),
            F.max(when(~_is_spike(value), value)).alias("max_without_spikes"),
        )
    )


def _is_spike(value: Column) -> Column:
    mad = col("mad")
    return (mad > 0) & (
        _MAD_FACTOR * (value - col("median_value")) > _SPIKE_Z_THRESHOLD * mad
    )
