"""Discovery, reports and charts for all desks in a single job."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, rlike

from loadlens.functions.names import metric_column
from loadlens.functions.patterns import partial_match_regex, is_wildcard
from loadlens.operators.discovery import live_series
from loadlens.operators.lookups import Lookup
from loadlens.operators.matching import join_targets
from loadlens.operators.rollups import Rollup, chart_records
from loadlens.operators.summaries import SUMMARY_AGGS
from loadlens.plans.charts.records import bucket_chart_columns
from loadlens.plans.reports.desks import (
    ROW_ORDER,
    WINDOW_KEY,
    Desks,
    desk_output_path,
    read_desk_files,
)
from loadlens.session import run_concurrently
from loadlens.settings import (
    DEFAULT_TIME_CONFIG,
    METRIC_LIST_SUFFIX,
    SNAPSHOT,
    TimeConfig,
)
from loadlens.sinks.files import write_text_files
from loadlens.sinks.reports import LABELS
from loadlens.sinks.tables import write_clustered
from loadlens.sources import config
from loadlens.sources.tables import read_samples
from loadlens.storage import materialize, resolve_output_folder

_METRIC_KEYS = ["desk", "agg", "measurement"]
_LIST_ORDER = ["discovered", "metric_line", "measurement"]


def discover_and_report_desks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    desks_dir: str | None = None,
    as_of: datetime | None = None,
    aggs: Sequence[str] = SUMMARY_AGGS,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Expand every desk's wildcards as of ``as_of``, then report and chart its expanded lists.

    Config is read from ``config_files`` or the folders in ``desks_dir``, and is not modified.
    Writes ``AGG_metric_list.txt`` and ``query_results/all_hosts_output.csv`` into ``desks/DESK``,
    and the tables ``charts`` and ``rejected_lines``.
    """
    output_path = resolve_output_folder(spark, out_dir, "discover_and_report_desks")
    files = read_desk_files(spark, data_dir, desks_dir)
    samples = read_samples(spark, data_dir)
    desks = Desks.load(files, output_path, clock, aggs)
    metrics, windows = run_concurrently(
        spark, lambda: _expand_metric_lists(desks, samples, as_of), desks.windows
    )
    desks = replace(desks, metrics=metrics)
    metrics_by_db = Lookup.of(desks.lines.select("desk", "db").distinct()).attach(
        metrics, ["desk"]
    )
    rollup = Rollup(samples, desks.targets(), windows, metrics_by_db, aggs, exact=True)
    report, *_ = run_concurrently(
        spark,
        lambda: desks.publish(output_path, rollup.figures(), ["agg", *_LIST_ORDER]),
        lambda: _write_charts(output_path, desks, rollup, clock),
        lambda: _write_metric_lists(output_path, files, metrics, aggs),
    )
    metric_cols = ("agg", "measurement", "discovered")
    return report.cells().select(
        "desk", *ROW_ORDER, *metric_cols, *LABELS, "column_name", "value"
    )


def discover_and_report_desks_at_snapshot(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``discover_and_report_desks`` as of the fixed ``SNAPSHOT`` timestamp."""
    return discover_and_report_desks(spark, data_dir, as_of=SNAPSHOT)


def _expand_metric_lists(
    desks: Desks, samples: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return each desk's literal metrics plus its targets' live measurements matching a wildcard."""
    measurement = col("measurement")
    target_series = join_targets(live_series(samples, as_of), desks.targets())
    desk_lookup = Lookup.of(desks.lines.select("target_id", "desk").distinct())
    live_names = (
        desk_lookup.attach(target_series, ["target_id"])
        .select("desk", "measurement")
        .distinct()
    )
    wildcards = desks.metrics.filter(is_wildcard(measurement))
    patterns = Lookup.of(
        wildcards.select("desk", "agg", partial_match_regex(measurement).alias("regex"))
    )
    discovered = patterns.attach(live_names, ["desk"]).filter(
        rlike(measurement, col("regex"))
    )
    expanded = (
        desks.metrics.filter(~is_wildcard(measurement))
        .unionByName(discovered, allowMissingColumns=True)
        .groupBy(*_METRIC_KEYS)
        .agg(F.min("metric_line").alias("metric_line"))
        .withColumn("discovered", isnull("metric_line"))
    )
    return materialize(
        expanded.withColumn("column_name", metric_column(col("agg"), measurement))
    )


def _write_metric_lists(
    out_dir: str, files: DataFrame, metrics: DataFrame, aggs: Sequence[str]
) -> None:
    """Write the expanded metric lists, including empty ones so that stale files are overwritten."""
    path = desk_output_path(concat("agg", lit(METRIC_LIST_SUFFIX))).alias("path")
    metric_files = config.with_list_aggregate(config.filter_metric_files(files)).filter(
        col("agg").isin(*aggs)
    )
    headers = metric_files.select(path, lit(None).cast("string").alias("line"))
    lines = metrics.select(path, col("measurement").alias("line"), *_LIST_ORDER)
    write_text_files(out_dir, headers, lines, _LIST_ORDER)


def _write_charts(
    out_dir: str, desks: Desks, rollup: Rollup, clock: TimeConfig
) -> None:
    desk_curves = Lookup.of(desks.rows).attach(
        rollup.curves(), ["target_id", WINDOW_KEY]
    )
    requested_curves = Lookup.of(desks.metrics.select(_METRIC_KEYS)).attach(
        desk_curves, _METRIC_KEYS
    )
    records = chart_records(requested_curves, col("agg"), clock.zone)
    charts = records.select("desk", "server", *ROW_ORDER, *bucket_chart_columns())
    write_clustered(charts, f"{out_dir}/charts", ["desk", "server"], "target_line")
