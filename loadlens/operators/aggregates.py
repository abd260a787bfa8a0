"""Aggregates available to metric lists. Each output column is named after its aggregate."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev_samp, struct, unix_micros, when

from loadlens.operators.lookups import Lookup, MeasurementFilter
from loadlens.operators.matching import (
    compute_per_pattern,
    join_targets,
    map_hosts_to_targets,
)
from loadlens.operators.quantiles import build_histogram, median_ranks, quantile
from loadlens.operators.summaries import (
    SUMMARY_AGGS,
    merge_summaries,
    summary_agg_columns,
)
from loadlens.operators.windows import WindowIndex
from loadlens.settings import SERIES_KEYS

EXTRA_AGGS = ("min", "count", "median", "stddev", "spread", "first", "last", "mode")
SUPPORTED_AGGS = (*SUMMARY_AGGS, *EXTRA_AGGS)


def figures(
    get_samples: Callable[[Sequence[str]], DataFrame],
    keys: Sequence[str],
    aggs: Sequence[str],
) -> DataFrame:
    """Return one row per group, with a column for each of ``aggs``.

    Some aggregates cost far more than others, so each aggregator runs only on the samples that
    ``get_samples`` returns for its names. An aggregate not requested for a group may be null.
    """
    if not aggs or not set(aggs) <= set(SUPPORTED_AGGS):
        raise ValueError(
            f"aggregates must be among {', '.join(SUPPORTED_AGGS)}, not {list(aggs)}"
        )
    results = [
        aggregator(get_samples(requested), keys)
        for agg_names, aggregator in _AGGREGATORS.items()
        if (requested := [name for name in agg_names if name in aggs])
    ]
    if len(results) == 1:
        return results[0].select(*keys, *aggs)
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in aggs))


def get_agg_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in SUPPORTED_AGGS]


def aggregate_target_metrics(
    samples: DataFrame,
    targets: DataFrame,
    windows: WindowIndex,
    metrics: DataFrame,
    aggs: Sequence[str] = SUMMARY_AGGS,
) -> DataFrame:
    """Compute the aggregates in ``metrics`` per target, window and measurement with samples."""
    keys = ["target_id", windows.identity, "measurement"]

    def build_filter(agg_names: Sequence[str]) -> MeasurementFilter:
        return MeasurementFilter(metrics.filter(col("agg").isin(*agg_names)))

    def aggregate_samples(target_subset: DataFrame) -> DataFrame:
        hosts = Lookup.of(map_hosts_to_targets(windows.near(samples), target_subset))

        def get_samples(agg_names: Sequence[str]) -> DataFrame:
            return hosts.attach(
                windows.inside(build_filter(agg_names).keep(samples)), ["db", "host"]
            )

        return figures(get_samples, keys, aggs)

    if not set(aggs) <= set(SUMMARY_AGGS):
        return compute_per_pattern(targets, aggregate_samples)
    summaries = summarise_targets(samples, targets, windows, build_filter(aggs))
    return summaries.select(*keys, *summary_agg_columns(aggs))


def summarise_targets(
    samples: DataFrame,
    targets: DataFrame,
    windows: WindowIndex,
    measurement_filter: MeasurementFilter,
) -> DataFrame:
    """Summarise the samples per target, window and selected measurement.

    The samples are read once and pre-aggregated to one row per series and window before any
    shuffle. Targets, which grow with the fleet, are joined only to those rows.
    """
    if measurement_filter.is_small:
        series = windows.summaries(
            measurement_filter.keep(samples), *SERIES_KEYS, windows.identity
        )
    else:
        series = measurement_filter.keep(
            windows.summaries(samples, *SERIES_KEYS, windows.identity)
        )
    matched = join_targets(series, targets)
    return merge_summaries(matched, "target_id", windows.identity, "measurement")


def _aggregate_basic_stats(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    count = F.count("*")
    spread = F.max("value") - F.min("value")
    return samples.groupBy(*keys).agg(
        (F.sum("value") / count).alias("mean"),
        F.sum("value").alias("sum"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
        count.cast("double").alias("count"),
        when((count > 1) & (spread == 0), 0.0)
        .otherwise(stddev_samp("value"))
        .alias("stddev"),
        spread.alias("spread"),
    )


def _aggregate_first_last(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    micros = unix_micros("ts")
    return samples.groupBy(*keys).agg(
        F.max(struct(-micros, "value"))["value"].alias("first"),
        F.max(struct(micros, "value"))["value"].alias("last"),
    )


def _aggregate_median_mode(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram = build_histogram(samples, keys)
    mode = F.min(struct(-col("weight"), "value"))["value"]
    modes = histogram.groupBy(*keys).agg(mode.alias("mode"))
    return quantile(histogram, keys, median_ranks, "median").join(modes, list(keys))


_AGGREGATORS = {
    ("mean", "sum", "max", "min", "count", "stddev", "spread"): _aggregate_basic_stats,
    ("first", "last"): _aggregate_first_last,
    ("median", "mode"): _aggregate_median_mode,
}
