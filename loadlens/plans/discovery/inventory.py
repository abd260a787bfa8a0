"""Validate the configuration against the data before running a report."""

import string
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    substring_index,
    translate,
    when,
    xxhash64,
)

from loadlens.functions.numbers import finite_or_null
from loadlens.functions.patterns import full_match_regex
from loadlens.functions.text import empty_string_array, trim_blanks
from loadlens.functions.times import seconds_between, utc_day
from loadlens.operators.discovery import is_recent, now_or
from loadlens.operators.matching import match_hosts, match_measurements, join_targets
from loadlens.operators.ordered import with_running_aggregates, running_lag
from loadlens.settings import SERIES_KEYS, SNAPSHOT
from loadlens.sinks.tables import write_table
from loadlens.sources.tables import read_samples, read_table
from loadlens.storage import materialize, resolve_output_folder

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def resolve_target_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hosts each target matches, and flag ``invalid`` and ``dead`` (unmatched) patterns."""
    targets = read_table(spark, data_dir, "targets")
    matched_hosts = join_targets(_compute_host_activity(spark, data_dir), targets)
    target_stats = matched_hosts.groupBy("target_id").agg(
        sort_array(collect_list("host")).alias("hosts"),
        F.sum("point_count").alias("point_count"),
    )
    status = (
        when(full_match_regex(col("host_pattern")).isNull(), "invalid")
        .when(col("hosts").isNull(), "dead")
        .otherwise("ok")
    )
    return targets.join(target_stats, "target_id", "left").select(
        "target_id",
        status.alias("status"),
        coalesce("hosts", empty_string_array()).alias("hosts"),
        coalesce("point_count", lit(0)).alias("point_count"),
    )


def unlisted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts that send samples but appear in no report because no target matches them.

    ``near_miss`` flags a host that would match if its name were trimmed and lowercased.
    """
    patterns = (
        read_table(spark, data_dir, "targets").select("db", "host_pattern").distinct()
    )
    normalized_host = translate(
        trim_blanks(col("host")), string.ascii_uppercase, string.ascii_lowercase
    )
    host_variants = materialize(_compute_host_activity(spark, data_dir)).select(
        "db",
        col("host").alias("sent_as"),
        "point_count",
        "last_ts",
        explode(array_distinct(array("host", normalized_host))).alias("host"),
    )
    joined = host_variants.join(
        match_hosts(host_variants, patterns), ["db", "host"], "left"
    )
    is_matched = col("host_pattern").isNotNull()
    match_flags = joined.groupBy("db", "sent_as", "point_count", "last_ts").agg(
        bool_or(is_matched & (col("host") == col("sent_as"))).alias("listed"),
        bool_or(is_matched).alias("near_miss"),
    )
    return (
        match_flags.filter(~col("listed"))
        .drop("listed")
        .withColumnRenamed("sent_as", "host")
    )


def resolve_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measurements each metric line matches when it is treated as a pattern.

    Rows that are not ``is_exact`` appear in charts but not in the report.
    """
    points = read_table(spark, data_dir, "points")
    series_counts = points.groupBy(*SERIES_KEYS).agg(count("*").alias("point_count"))
    measurement_stats = series_counts.groupBy("measurement").agg(
        F.sum("point_count").alias("point_count"), count("host").alias("host_count")
    )
    metric_lists = read_table(spark, data_dir, "metric_lists")
    patterns = metric_lists.select("metric_id", col("measurement").alias("pattern"))
    is_exact = (col("measurement") == col("pattern")).alias("is_exact")
    matches = match_measurements(measurement_stats, patterns)
    return matches.select(
        "metric_id", "measurement", is_exact, "point_count", "host_count"
    )


def target_liveness(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Classify each target as ``live``, ``silent`` or ``never`` seen.

    A target is live if it has a sample in the 10 seconds up to ``as_of``, which defaults to now.
    """
    as_of_ts = now_or(as_of)
    targets = read_table(spark, data_dir, "targets")
    samples = read_samples(spark, data_dir).filter(
        (col("ts") <= as_of_ts) & (col("measurement") != "")
    )
    live_name = when(is_recent(as_of_ts), col("measurement")).alias("live_name")
    last_seen = samples.groupBy("db", "host", live_name).agg(
        F.max("ts").alias("last_ts")
    )
    matched_hosts = join_targets(last_seen, targets)
    target_stats = matched_hosts.groupBy("target_id").agg(
        F.max("last_ts").alias("last_ts"), countDistinct("live_name").alias("live")
    )
    live_count = coalesce("live", lit(0))
    state = (
        when(live_count > 0, "live")
        .when(col("last_ts").isNull(), "never")
        .otherwise("silent")
    )
    return targets.join(target_stats, "target_id", "left").select(
        "target_id",
        state.alias("state"),
        "last_ts",
        live_count.alias("live_measurements"),
    )


def target_liveness_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``target_liveness`` as of the fixed ``SNAPSHOT`` timestamp."""
    return target_liveness(spark, data_dir, as_of=SNAPSHOT)


def series_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every series with its row counts, time range and longest gap. Writes ``catalog``."""
    points = read_table(spark, data_dir, "points").dropna(subset="host")
    count_aggs = {"rows": count("*"), "finite": count(finite_or_null(col("value")))}
    with_prev_ts = with_running_aggregates(
        points,
        SERIES_KEYS,
        ["ts"],
        {"ts_before": running_lag("ts", "ts")},
        merge=count_aggs,
    )
    catalog = with_prev_ts.groupBy(*SERIES_KEYS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("finite").alias("finite_count"),
        count("*").alias("instant_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(seconds_between(col("ts_before"), col("ts"))).alias(
            "longest_gap_seconds"
        ),
    )
    return write_table(
        catalog, f"{resolve_output_folder(spark, out_dir, 'series_catalog')}/catalog"
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series and name cardinality per metric family, by UTC day and over ``all`` days.

    A family is a measurement's prefix before its second dot. The overall estimates are unions of
    the daily HLL sketches, so the samples are read once and only sketches are shuffled.
    """
    points = read_table(spark, data_dir, "points").dropna(subset="host")
    family = substring_index("measurement", ".", 2).alias("family")
    daily_sketches = points.groupBy(family, utc_day(col("ts")).alias("day")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*SERIES_KEYS), _SKETCH_BITS).alias("series"),
        hll_sketch_agg(xxhash64("measurement"), _SKETCH_BITS).alias("names"),
    )
    period_labels = array(col("day").cast("string"), lit("all"))
    period_sketches = daily_sketches.withColumn("period", explode(period_labels))
    return period_sketches.groupBy("family", "period").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("series")).alias("series_estimate"),
        hll_sketch_estimate(hll_union_agg("names")).alias("name_estimate"),
    )


def _compute_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "points").dropna(subset="host")
    activity_aggs = (count("*").alias("point_count"), F.max("ts").alias("last_ts"))
    return points.groupBy("db", "host").agg(*activity_aggs)
