"""CPU usage analyses for load tests.

A run's *period* is the interval recorded in its log; its *window* is that period after trimming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    least,
    lit,
    try_divide,
    try_sum,
    unix_micros,
    unix_seconds,
    when,
)

from loadlens.operators.lookups import filter_measurements
from loadlens.operators.spikes import compute_spike_stats
from loadlens.operators.summaries import mean_value
from loadlens.operators.windows import WindowIndex
from loadlens.plans.inputs import (
    read_metric_list,
    read_measured_runs,
    build_run_windows,
)
from loadlens.settings import CPU_USER, CPU_WAIT, DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sources.logs import parse_stages
from loadlens.sources.tables import read_samples, read_table
from loadlens.storage import materialize

TRIM_SECONDS = (0, 30, 60, 90, 120)

_MIN_POINTS_FOR_LEVEL = 5
_MIN_POINTS_FOR_SPIKES = 10
_TIE_TOLERANCE = 1e-9


def stage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = CPU_USER,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Report each host's CPU usage in every stage of a run, including preparation and cleanup.

    A stage spans the earliest launch to the latest completion in its log lines, untrimmed.
    """
    log_lines = parse_stages(read_table(spark, data_dir, "stage_logs"), clock.zone)
    stages = (
        log_lines.dropna(subset=["launched_at", "completed_at"])
        .groupBy("run_id", "stage")
        .agg(
            F.min("launched_at").alias("start_utc"),
            F.max("completed_at").alias("end_utc"),
        )
        .join(read_table(spark, data_dir, "runs").select("run_id", "db"), "run_id")
    )
    samples = read_samples(spark, data_dir, measurement)
    return _compute_host_levels(samples, WindowIndex(stages, "run_id"), "stage").select(
        "run_id",
        "stage",
        "host",
        "point_count",
        col("level").alias("mean_cpu"),
        col("max_value").alias("max_cpu"),
    )


def repeat_run_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = CPU_USER,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Measure per-host variation across repeated runs of the same workload on the same db."""
    runs = build_run_windows(
        read_measured_runs(spark, data_dir, clock, "workload"), clock
    )
    host_means = _compute_host_levels(
        read_samples(spark, data_dir, measurement), runs, "db", "workload"
    )
    spread = host_means.groupBy("db", "workload", "host").agg(
        F.count("*").alias("run_count"),
        avg("level").alias("mean_level"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )
    repeated = spread.filter(col("run_count") >= 2)
    return repeated.withColumn("max_to_min", try_divide("max_level", "min_level"))


def run_versus_idle(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = CPU_USER,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Compare each host's CPU usage in a run's window with that outside all periods of its db."""
    samples = read_samples(spark, data_dir, measurement)
    periods = WindowIndex(read_measured_runs(spark, data_dir, clock), "run_id")
    host_means = _compute_host_levels(
        samples, build_run_windows(periods.windows, clock), "db"
    )
    idle_means = (
        periods.outside(samples)
        .groupBy("db", "host")
        .agg(avg("value").alias("idle_mean"))
    )
    return host_means.join(idle_means, ["db", "host"], "left").select(
        "run_id",
        "host",
        col("level").alias("run_mean"),
        "idle_mean",
        try_divide("level", "idle_mean").alias("ratio"),
    )


def trim_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    trims: Sequence[int] = TRIM_SECONDS,
    measurement: str = CPU_USER,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Show how each run's mean CPU usage varies with the seconds trimmed from both ends.

    A sample is retained by every trim up to its distance from the nearest boundary, so a single
    join covers all trim values.
    """
    if min(trims, default=-1) < 0:
        raise ValueError("give at least one trim, and none below 0")
    periods = WindowIndex(read_measured_runs(spark, data_dir, clock), "run_id")
    ts_us, start_us, end_us = (
        unix_micros(name) for name in ("ts", "start_utc", "end_utc")
    )
    margin_us = least(ts_us - start_us, end_us - ts_us)
    eligible_trims = (
        when(margin_us >= trim * 1_000_000, trim)
        for trim in sorted(trims, reverse=True)
    )
    samples = read_samples(spark, data_dir, measurement)
    trim_summaries = periods.summaries(
        samples, "run_id", coalesce(*eligible_trims).alias("longest_trim")
    )

    is_retained = col("longest_trim") >= col("trim_seconds")
    count, total = (
        F.sum(when(is_retained, col(name))) for name in ("point_count", "sum_value")
    )
    return (
        periods.windows.join(trim_summaries, "run_id", "left")
        .withColumn("trim_seconds", explode(lit(sorted(set(trims)))))
        .groupBy("run_id", "trim_seconds")
        .agg(
            coalesce(count, lit(0)).alias("point_count"),
            (total / count).alias("mean_cpu"),
        )
    )


def workload_efficiency(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = CPU_USER,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Compute each run's logged throughput relative to the sum of its hosts' mean CPU usage."""
    duration = unix_seconds("end_utc") - unix_seconds("start_utc")
    periods = read_measured_runs(spark, data_dir, clock).withColumn("seconds", duration)
    runs = build_run_windows(periods, clock)
    log_lines = parse_stages(
        read_table(spark, data_dir, "stage_logs"), clock.zone
    ).filter("is_main")
    op_counts = log_lines.groupBy("run_id").agg(try_sum("op_count").alias("operations"))
    host_means = _compute_host_levels(read_samples(spark, data_dir, measurement), runs)
    cluster_cpu = host_means.groupBy("run_id").agg(F.sum("level").alias("cluster_cpu"))
    throughput = when(col("seconds") > 0, try_divide("operations", "seconds"))
    return (
        runs.windows.join(op_counts, "run_id", "left")
        .join(cluster_cpu, "run_id", "left")
        .select(
            "run_id",
            "operations",
            throughput.alias("ops_per_second"),
            "cluster_cpu",
            try_divide(throughput, "cluster_cpu").alias("ops_per_cpu"),
        )
    )


def run_host_imbalance(
    spark: SparkSession,
    data_dir: str,
    *,
    measurements: Sequence[str] = (CPU_USER, CPU_WAIT),
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Find each run's most loaded host and compare its mean with that of the other hosts.

    Requires at least five samples per host and two such hosts per run. Means that differ only
    by floating-point error are tied, and ties are broken by ascending host name.
    """
    keys = ["run_id", "measurement"]
    level = col("level")
    runs = build_run_windows(read_measured_runs(spark, data_dir, clock), clock)
    host_means = _compute_host_levels(
        read_samples(spark, data_dir, *measurements), runs, "measurement"
    )
    eligible_hosts = materialize(
        host_means.filter(col("point_count") >= _MIN_POINTS_FOR_LEVEL)
    )
    peaks = eligible_hosts.groupBy(*keys).agg(F.max(level).alias("peak"))
    tied_hosts = eligible_hosts.join(peaks, keys).filter(
        col("peak") - level <= _TIE_TOLERANCE * F.abs("peak")
    )
    top_hosts = tied_hosts.groupBy(*keys).agg(F.min("host").alias("top_host"))
    is_top = col("host") == col("top_host")
    run_stats = (
        eligible_hosts.join(top_hosts, keys)
        .groupBy(*keys, "top_host")
        .agg(
            F.count("*").alias("host_count"),
            F.max(when(is_top, level)).alias("top_level"),
            avg(when(~is_top, level)).alias("others_level"),
        )
    )
    ratio = try_divide("top_level", "others_level").alias("ratio")
    multi_host_runs = run_stats.filter(col("host_count") >= 2)
    return multi_host_runs.select(
        *keys, "host_count", "top_host", "top_level", "others_level", ratio
    )


def run_spikes(
    spark: SparkSession, data_dir: str, *, clock: TimeConfig = DEFAULT_TIME_CONFIG
) -> DataFrame:
    """Check whether a run's reported maxima are isolated spikes.

    For each series on the ``max`` list with at least ten samples in the window, counts values
    with a modified z-score above 3.5. The median and the median absolute deviation are exact.
    """
    samples = read_samples(spark, data_dir).dropna(subset="host")
    metric_samples = filter_measurements(
        samples, read_metric_list(spark, data_dir, "max")
    )
    runs = build_run_windows(read_measured_runs(spark, data_dir, clock), clock)
    keys = ["run_id", "host", "measurement"]
    spike_stats = compute_spike_stats(
        runs.slots.rereadable(runs.inside(metric_samples).select(*keys, "value")), keys
    )
    return spike_stats.filter(col("point_count") >= _MIN_POINTS_FOR_SPIKES).drop(
        "point_count"
    )


def _compute_host_levels(
    samples: DataFrame, runs: WindowIndex, *keys: str
) -> DataFrame:
    """Aggregate samples by run, host and any extra ``keys``, with the mean as ``level``."""
    summaries = runs.summaries(samples.dropna(subset="host"), "run_id", "host", *keys)
    return summaries.withColumn("level", mean_value())
