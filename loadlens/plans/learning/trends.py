"""Least-squares fits per run or host, computed using only aggregations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    desc,
    greatest,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from loadlens.functions.times import timestamp_literal, seconds_between
from loadlens.operators.summaries import mean_value
from loadlens.operators.windows import WindowIndex
from loadlens.plans.inputs import read_measured_runs
from loadlens.settings import BUCKET_SECONDS, CPU_USER, DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sources.tables import read_samples

VOLUME_FILL = "netdata.volume.data.fill"
FORECAST_AT = datetime(2022, 9, 24, tzinfo=UTC)

_MIN_LEVELS = 6
_MIN_TIMESTAMPS = 12
_MIN_GROWTH_PER_HOUR = 0.001
_EPSILON = 1e-12


def learn_warmup_trim(
    spark: SparkSession, data_dir: str, *, clock: TimeConfig = DEFAULT_TIME_CONFIG
) -> DataFrame:
    """Estimate each run's warm-up duration and check that the start trim covers it.

    Finds the change point in the first half of the run's 10-second CPU means that minimizes
    the within-segment squared error. Ties resolve to the earliest split.
    """
    periods = WindowIndex(read_measured_runs(spark, data_dir, clock), "run_id")
    elapsed = unix_seconds("ts") - unix_seconds("start_utc")
    offset = (elapsed - elapsed % BUCKET_SECONDS).alias("offset")
    buckets = periods.summaries(
        read_samples(spark, data_dir, CPU_USER), "run_id", offset
    )
    levels = buckets.withColumn("level", mean_value())

    # Each run has at most one row per time bucket, so a single task can sort its partition.
    run_window = Window.partitionBy("run_id")
    cumulative_window = run_window.orderBy("offset")
    following_window = run_window.orderBy(desc("offset")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = levels.select(
        "run_id",
        count("*").over(run_window).alias("size"),
        row_number().over(cumulative_window).alias("head"),
        F.min("offset").over(following_window).alias("warmup_seconds"),
        avg("level").over(cumulative_window).alias("warm_level"),
        avg("level").over(following_window).alias("steady_level"),
    )
    n_total, n_warmup, warmup_mean, steady_mean = (
        col(c) for c in ("size", "head", "warm_level", "steady_level")
    )
    # Maximizing the weighted difference in means minimizes the within-segment squared error.
    score = sqrt(n_warmup * (n_total - n_warmup) / n_total) * F.abs(
        warmup_mean - steady_mean
    )
    tolerance = (
        _EPSILON * sqrt(n_total) * greatest(F.abs(warmup_mean), F.abs(steady_mean))
    )
    fit = struct("warmup_seconds", warmup_mean, steady_mean)
    best_splits = (
        splits.filter((n_total >= _MIN_LEVELS) & (n_warmup * 2 <= n_total))
        .withColumn("is_best", score >= F.max(score).over(run_window) - tolerance)
        .filter("is_best")
        .groupBy("run_id")
        .agg(F.min(fit).alias("fit"))
    )
    is_trim_sufficient = (col("fit.warmup_seconds") <= clock.trim_start).alias(
        "trim_enough"
    )
    return best_splits.select("run_id", "fit.*", is_trim_sufficient)


def forecast_volume_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = FORECAST_AT,
    measurement: str = VOLUME_FILL,
) -> DataFrame:
    """Forecast each host's disk usage at timestamp ``at`` using linear regression.

    Hosts with fewer than 12 distinct timestamps are excluded. ``hours_to_full`` is relative to
    ``at``, and is null when usage is not growing.
    """
    samples = read_samples(spark, data_dir, measurement).dropna(subset="host")
    hours = seconds_between(timestamp_literal(at), col("ts")) / 3600
    fits = samples.groupBy("db", "host").agg(
        countDistinct("ts").alias("instants"),
        count("*").alias("point_count"),
        regr_slope("value", hours).alias("slope_per_hour"),
        regr_intercept("value", hours).alias("forecast_fill"),
    )
    slope = col("slope_per_hour")
    hours_to_full = when(
        slope > _MIN_GROWTH_PER_HOUR, (100 - col("forecast_fill")) / slope
    )
    valid_fits = fits.filter(col("instants") >= _MIN_TIMESTAMPS).drop("instants")
    return valid_fits.withColumn("hours_to_full", hours_to_full)
