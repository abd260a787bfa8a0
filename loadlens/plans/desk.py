"""End-to-end job for one desk: discovery, report and charts from an operator's config files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from loadlens.operators import discovery
from loadlens.operators.aggregates import SUPPORTED_AGGS
from loadlens.operators.lookups import single_row_df
from loadlens.operators.windows import WindowIndex
from loadlens.plans.charts.images import publish_images
from loadlens.plans.inputs import ReportInputs
from loadlens.plans.reports.desks import rejected_lines
from loadlens.plans.reports.hosts import publish_report
from loadlens.session import run_concurrently
from loadlens.settings import DEFAULT_TIME_CONFIG, HOSTS_FILE, TimeConfig
from loadlens.sinks.lists import write_metric_lists
from loadlens.sinks.tables import write_table
from loadlens.sources import config
from loadlens.sources.files import read_files
from loadlens.sources.tables import read_samples
from loadlens.storage import materialize


def report_desk(
    spark: SparkSession,
    data_dir: str,
    metric_files: Sequence[str],
    time_files: Sequence[str],
    out_dir: str = ".",
    *,
    hosts_file: str = HOSTS_FILE,
    discover: bool = True,
    as_of: datetime | None = None,
    images: bool = True,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Build the report and charts for the points in ``data_dir`` from config files on disk.

    Rows and columns follow file and line order, and a metric list may be named after any
    supported aggregate. With ``discover``, wildcards are first expanded to the measurements live
    at ``as_of``, and the lists are written to ``expanded_lists``. Writes
    ``query_results/all_hosts_output.csv``, the ``images`` beside it, and ``rejected_lines``.
    Returns the report's cells.
    """
    targets = materialize(config.parse_targets(read_files(spark, [hosts_file])))
    ranges = materialize(config.parse_time_ranges(read_files(spark, time_files), clock))
    metrics = materialize(config.parse_metric_lists(read_files(spark, metric_files)))
    write_table(rejected_lines(targets, ranges, metrics), f"{out_dir}/rejected_lines")

    is_valid = col("status") == config.OK
    alias = col("host_alias").alias("alias")
    windows = ranges.filter(is_valid).select(
        _line_id("range_id"), "start_utc", "end_utc"
    )
    inputs = ReportInputs(
        read_samples(spark, data_dir),
        targets.filter(is_valid).select(
            _line_id("target_id"), "db", "host_pattern", alias
        ),
        WindowIndex(windows, "range_id"),
        metrics.filter("known_agg").select(_line_id("metric_id"), "agg", "measurement"),
        clock,
    )
    aggs = discovery.listed_aggs(inputs.metric_lists, SUPPORTED_AGGS)
    if not aggs:
        raise ValueError(
            "no metrics: name each list after an aggregate, like max_metric_list.txt"
        )
    if discover:
        expanded = _publish_expanded_metrics(inputs, as_of, out_dir)
        inputs = replace(inputs, metric_lists=discovery.as_metric_lines(expanded, aggs))
    steps = [publish_report, publish_images] if images else [publish_report]
    return run_concurrently(
        spark, *(partial(step, inputs, out_dir, aggs) for step in steps)
    )[0]


def _line_id(name: str) -> Column:
    return (shiftleft("file_no", 32) + col("line_no")).alias(name)


def _publish_expanded_metrics(
    inputs: ReportInputs, as_of: datetime | None, out_dir: str
) -> DataFrame:
    """Expand and write the metric lists, pooling live names across dbs as a desk has one report."""
    metric_lists = inputs.metric_lists
    placeholder_db = lit("")
    dbs = single_row_df(metric_lists.sparkSession).select(placeholder_db.alias("db"))
    live_names = discovery.live_measurements(inputs.samples, inputs.targets, as_of)
    expanded = materialize(
        discovery.expand_lists(
            metric_lists, dbs, live_names.withColumn("db", placeholder_db)
        )
    )
    write_metric_lists(out_dir, lit("expanded_lists"), dbs, metric_lists, expanded)
    return expanded
