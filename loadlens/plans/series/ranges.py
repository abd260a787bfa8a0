"""Statistics per time range that supplement the report's basic aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
)

from loadlens.functions.patterns import is_wildcard
from loadlens.functions.times import bucket_index, seconds_between
from loadlens.operators.clipping import compute_clipped_means
from loadlens.operators.coverage import build_bucket_bitmaps, summarise_coverage
from loadlens.operators.lookups import Lookup, cross_join_settings, filter_measurements
from loadlens.operators.matching import (
    compute_per_pattern,
    join_targets,
    map_hosts_to_targets,
)
from loadlens.operators.ordered import with_running_aggregates, running_lag, running_sum
from loadlens.operators.skew import Transform
from loadlens.plans.inputs import read_metric_list, read_ranges
from loadlens.settings import DEFAULT_TIME_CONFIG, SERIES_KEYS, TimeConfig
from loadlens.sources.tables import read_samples, read_table

LATENCY_FAMILY = "netdata.proxy.latency."
WRITE_LATENCY = "netdata.proxy.latency.put"

_CELL_KEYS = ("target_id", "range_id", "measurement")

# The sketch's rank error is 1 / accuracy, a fifth of the documented 0.005 bound.
_PERCENTILE_ACCURACY = 1000


def range_integrals(
    spark: SparkSession, data_dir: str, *, clock: TimeConfig = DEFAULT_TIME_CONFIG
) -> DataFrame:
    """Integrate each series over each time range using the trapezoidal rule.

    Converts rates to totals and gives a time-weighted mean that is unbiased by uneven sampling.
    Samples with the same timestamp are averaged. Gaps are linearly interpolated, but values
    are not extrapolated to the range bounds.
    """
    keys, ts = ["range_id", *SERIES_KEYS], col("ts")
    samples = read_samples(spark, data_dir).dropna(subset="host")
    windowed = read_ranges(spark, data_dir, clock).inside(samples)
    lag_exprs = {
        "ts_before": running_lag("ts", "ts"),
        "value_before": running_lag("value", "ts"),
    }
    lagged = with_running_aggregates(
        windowed, keys, ["ts"], lag_exprs, merge={"value": avg("value")}
    )
    height = (col("value") + col("value_before")) / 2
    area = F.sum(height * seconds_between(col("ts_before"), ts))
    integrals = lagged.groupBy(*keys).agg(
        coalesce(area, lit(0.0)).alias("area"),
        seconds_between(F.min(ts), F.max(ts)).alias("covered_seconds"),
    )
    return integrals.withColumn("weighted_mean", try_divide("area", "covered_seconds"))


def range_running_totals(
    spark: SparkSession, data_dir: str, *, clock: TimeConfig = DEFAULT_TIME_CONFIG
) -> DataFrame:
    """Compute running totals and counts per target and range for metrics on the ``sum`` list."""
    metric_samples = filter_measurements(
        read_samples(spark, data_dir), read_metric_list(spark, data_dir, "sum")
    )
    timestamp_aggs = {"total": F.sum("value"), "count": count("*")}
    sums = {f"running_{name}": running_sum(col(name)) for name in timestamp_aggs}

    def compute_running_totals(samples: DataFrame) -> DataFrame:
        return with_running_aggregates(
            samples, _CELL_KEYS, ["ts"], sums, merge=timestamp_aggs
        ).select(*_CELL_KEYS, "ts", *sums)

    return _compute_by_target(data_dir, metric_samples, clock, compute_running_totals)


def report_coverage(
    spark: SparkSession, data_dir: str, *, clock: TimeConfig = DEFAULT_TIME_CONFIG
) -> DataFrame:
    """Count the non-empty 10-second buckets and find the longest gap for each reported maximum.

    Leading and trailing gaps in the window are included.
    """
    metrics = read_metric_list(spark, data_dir, "max").filter(
        ~is_wildcard(col("measurement"))
    )
    targets = read_table(spark, data_dir, "targets")
    ranges = read_ranges(spark, data_dir, clock)
    windowed = ranges.inside(
        filter_measurements(read_samples(spark, data_dir), metrics)
    )
    bitmaps = join_targets(
        build_bucket_bitmaps(windowed, [*SERIES_KEYS, "range_id"]), targets
    )
    coverage = summarise_coverage(bitmaps, _CELL_KEYS)

    start, end = col("start_utc"), col("end_utc")
    first_bucket = bucket_index(start)
    last_bucket = bucket_index(end)
    target_ranges = cross_join_settings(
        targets.select("target_id"), ranges.windows.filter(start <= end)
    )
    cells = cross_join_settings(target_ranges, metrics.select("measurement").distinct())
    longest_gap = greatest(
        "hole", col("first_filled") - first_bucket, last_bucket - col("last_filled")
    )
    return cells.join(coverage, list(_CELL_KEYS), "left").select(
        *_CELL_KEYS,
        (last_bucket - first_bucket + 1).alias("bucket_count"),
        coalesce("filled", lit(0)).alias("filled_buckets"),
        coalesce(longest_gap, last_bucket - first_bucket + 1).alias("longest_hole"),
    )


def busiest_hosts(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Rank the fleet's top ``places`` hosts by peak, per range and metric on the ``max`` list.

    Spark applies the top-N limit within each task before shuffling for the final ranking.
    """
    keys = ["range_id", "measurement"]
    samples = read_samples(spark, data_dir).dropna(subset="host")
    metric_samples = filter_measurements(
        samples, read_metric_list(spark, data_dir, "max")
    )
    windowed = read_ranges(spark, data_dir, clock).inside(metric_samples)
    peak_ts = min_by("ts", struct(-col("value"), "ts")).alias("peak_ts")
    peaks = windowed.groupBy(*keys, "db", "host").agg(
        F.max("value").alias("peak"), peak_ts
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("peak"), "db", "host")
    )
    ranked = peaks.withColumn("place", rank).filter(col("place") <= places)
    return ranked.select(*keys, "place", "db", "host", "peak", "peak_ts")


def clipped_range_means(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = WRITE_LATENCY,
    deviations: float = 3.0,
    max_passes: int = 10,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Compute mean write latency per target and range with iterative sigma clipping of outliers."""

    def sigma_clip(samples: DataFrame) -> DataFrame:
        return compute_clipped_means(
            samples, ["target_id", "range_id"], deviations, max_passes
        )

    return _compute_by_target(
        data_dir, read_samples(spark, data_dir, measurement), clock, sigma_clip
    )


def approx_range_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    family: str = LATENCY_FAMILY,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Estimate p50, p95 and p99 of each latency per target and range, within 0.005 rank error.

    Each task shuffles a sketch of bounded size, regardless of a target's sample count.
    """
    latencies = read_samples(spark, data_dir).filter(
        col("measurement").startswith(family)
    )
    percentiles = percentile_approx("value", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    percentile_columns = [
        percentiles[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])
    ]

    def estimate_percentiles(samples: DataFrame) -> DataFrame:
        return samples.groupBy(*_CELL_KEYS).agg(
            count("*").alias("point_count"), *percentile_columns
        )

    return _compute_by_target(
        data_dir, latencies, clock, estimate_percentiles, one_pass=True
    )


def _compute_by_target(
    data_dir: str,
    samples: DataFrame,
    clock: TimeConfig,
    transform: Transform,
    one_pass: bool = False,
) -> DataFrame:
    """Join samples to each matching ``range_id`` and ``target_id``, then apply ``transform``."""
    spark = samples.sparkSession
    ranges = read_ranges(spark, data_dir, clock)

    def compute_for_targets(targets: DataFrame) -> DataFrame:
        hosts = Lookup.of(map_hosts_to_targets(ranges.near(samples), targets))
        matched = hosts.attach(ranges.inside(samples), ["db", "host"]).select(
            *_CELL_KEYS, "ts", "value"
        )
        return transform(matched if one_pass else hosts.rereadable(matched))

    return compute_per_pattern(
        read_table(spark, data_dir, "targets"), compute_for_targets
    )
