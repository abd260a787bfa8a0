"""Fleet-wide statistics over all samples, independent of targets and time ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, when

from loadlens.functions.times import (
    bucket_index,
    bucket_start,
    seconds_between,
    utc_day,
)
from loadlens.operators.correlation import find_correlated_groups
from loadlens.operators.lookups import filter_measurements
from loadlens.operators.ordered import with_running_aggregates, running_lag
from loadlens.operators.quantiles import build_histogram, percentile_ranks, quantile
from loadlens.settings import CPU_USER, SERIES_KEYS
from loadlens.sources.tables import read_samples, read_table

# The sketch's rank error is 1 / accuracy, a tenth of the documented 0.01 bound.
_BAND_ACCURACY = 1000


def series_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta and per-second rate between consecutive samples of each series.

    Samples with the same timestamp are deduplicated to their maximum.
    ``non_negative_per_second`` is null at a counter reset.
    """
    samples = read_samples(spark, data_dir).dropna(subset="host")
    lag_exprs = {
        "ts_before": running_lag("ts", "ts"),
        "value_before": running_lag("value", "ts"),
    }
    lagged = with_running_aggregates(
        samples, SERIES_KEYS, ["ts"], lag_exprs, merge={"value": F.max("value")}
    )
    difference = col("value") - col("value_before")
    rate = difference / seconds_between(col("ts_before"), col("ts"))
    return lagged.dropna(subset="ts_before").select(
        *SERIES_KEYS,
        "ts",
        difference.alias("difference"),
        rate.alias("per_second"),
        when(rate >= 0, rate).alias("non_negative_per_second"),
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per db and UTC day, to help choose a threshold for late data.

    All rows are included, regardless of value. The 99th percentile is exact.
    """
    keys = ["db", "day"]
    lag = col("value")
    weight = col("weight")
    lags = read_table(spark, data_dir, "points").select(
        "db",
        utc_day(col("ts")).alias("day"),
        seconds_between(col("ts"), col("received_at")).alias("value"),
    )
    histogram = build_histogram(lags, keys)
    conditions = {
        "early_count": lag < 0,
        "after_10s": lag > 10,
        "after_120s": lag > 120,
    }
    totals = histogram.groupBy(*keys).agg(
        F.sum(weight).alias("row_count"),
        *(
            F.sum(when(condition, weight).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.max(lag).alias("max_lag"),
    )
    p99_lags = quantile(histogram, keys, percentile_ranks(99), "p99_lag")
    return totals.join(p99_lags, keys).select(
        *keys, "row_count", *conditions, "p99_lag", "max_lag"
    )


def approx_fleet_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p05, p50 and p95 across hosts for each listed metric and minute.

    Each host contributes its maximum for the minute, so all hosts are weighted equally.
    The rank error is at most 0.01.
    """
    samples = read_samples(spark, data_dir).dropna(subset="host")
    metric_samples = filter_measurements(
        samples, read_table(spark, data_dir, "metric_lists")
    )
    minute = bucket_start(col("ts"), 60).alias("minute_start")
    host_peaks = metric_samples.groupBy(*SERIES_KEYS, minute).agg(
        F.max("value").alias("level")
    )
    percentiles = percentile_approx("level", [0.05, 0.5, 0.95], _BAND_ACCURACY)
    percentile_columns = (
        percentiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])
    )
    by_minute = host_peaks.groupBy("measurement", "minute_start")
    return by_minute.agg(count("*").alias("host_count"), *percentile_columns)


def correlated_host_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = CPU_USER,
    min_buckets: int = 30,
    min_correlation: float = 0.95,
) -> DataFrame:
    """Group each db's hosts by correlated CPU usage, to identify outlier hosts.

    Two hosts are linked if their 10-second means correlate over enough shared buckets. Each
    group is a connected component, named after its first host.
    """
    samples = read_samples(spark, data_dir, measurement).dropna(subset="host")
    bucket = bucket_index(col("ts")).alias("bucket")
    bucket_means = samples.groupBy("db", "host", bucket).agg(
        avg("value").alias("level")
    )
    return find_correlated_groups(bucket_means, min_buckets, min_correlation)
