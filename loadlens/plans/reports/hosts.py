"""Build the host report in long and wide formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadlens.functions.names import exact_col
from loadlens.operators.aggregates import (
    EXTRA_AGGS,
    SUPPORTED_AGGS,
    aggregate_target_metrics,
)
from loadlens.operators.ordered import with_global_row_number
from loadlens.operators.reports import (
    Metric,
    Report,
    fill_rows,
    report_metrics,
    report_rows,
)
from loadlens.operators.rules import Rule, apply_rules
from loadlens.operators.summaries import SUMMARY_AGGS
from loadlens.plans.inputs import ReportInputs
from loadlens.settings import (
    CPU_SYSTEM,
    CPU_USER,
    DEFAULT_TIME_CONFIG,
    REPORT_FILE,
    TimeConfig,
)
from loadlens.sinks.reports import LABELS, write_reports, write_wide_reports
from loadlens.sinks.tables import write_table
from loadlens.storage import materialize, resolve_output_folder

ROW_KEYS = ("target_id", "range_id")

OVERVIEW_METRICS = (
    Metric("max_cpu_usr", "max", CPU_USER),
    Metric("mean_cpu_usr", "mean", CPU_USER),
    Metric("max_cpu_sys", "max", CPU_SYSTEM),
    Metric("mean_link_rx", "mean", "netdata.link.bond0.rx"),
    Metric("sum_errors", "sum", "netdata.proxy.errors"),
    Metric("sum_swap", "sum", "netdata.node.swap.taken"),
)

LOAD_METRICS = (
    Metric("max_cpu_usr", "max", CPU_USER),
    Metric("mean_cpu_usr", "mean", CPU_USER),
    Metric("max_cpu_sys", "max", CPU_SYSTEM),
    Metric("max_vdb_busy", "max", "netdata.drive.vdb.busy"),
    Metric("max_vdc_busy", "max", "netdata.drive.vdc.busy"),
    Metric("mean_link_rx", "mean", "netdata.link.bond0.rx"),
)

LOAD_RULES = (
    Rule("avg", "cpu.peak", ("max_cpu_usr", "max_cpu_sys")),
    Rule("sum", "cpu.peak", ("max_cpu_usr", "max_cpu_sys")),
    Rule("sum", "drives", ("max_vdb_busy", "max_vdc_busy")),
    Rule("avg", "cpu.blend", ("sum.cpu.peak", "mean_cpu_usr", "mean_cpu_usr")),
)


def host_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
    aggs: Sequence[str] = SUMMARY_AGGS,
) -> DataFrame:
    """Report each listed metric's mean, sum or maximum for every target and time range.

    Returns one row per cell. A cell without samples is null, never 0. Metrics are matched by
    exact name, not as patterns. Writes ``query_results/all_hosts_output.csv`` with one line
    per target and range.
    """
    inputs = ReportInputs.read(spark, data_dir, clock)
    return publish_report(
        inputs, resolve_output_folder(spark, out_dir, "host_report"), aggs
    )


def publish_report(inputs: ReportInputs, out: str, aggs: Sequence[str]) -> DataFrame:
    """Write the report for metrics whose aggregate is in ``aggs``, and return its cells."""
    report = _build_range_report(
        inputs, report_metrics(inputs.metric_lists, aggs), aggs
    )
    write_reports(out, lit(REPORT_FILE), report, ROW_KEYS)
    return report.cells().select(
        *ROW_KEYS, "metric_id", *LABELS, "column_name", "value"
    )


def report_named_aggregates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Report the min, count, median, stddev, spread, first, last and mode metric lists.

    All aggregates are exact, and null when there are no samples. Ties resolve to the greatest
    value for first and last, and to the smallest for mode. Lines with an unsupported aggregate
    are written to ``unknown_aggregates``.
    """
    inputs = ReportInputs.read(spark, data_dir, clock)
    out = resolve_output_folder(spark, out_dir, "report_named_aggregates")
    metric_lists = inputs.metric_lists
    agg = col("agg")
    write_table(
        metric_lists.filter(~agg.isin(*SUPPORTED_AGGS)), f"{out}/unknown_aggregates"
    )
    report = _build_range_report(
        inputs, metric_lists.filter(agg.isin(*EXTRA_AGGS)), EXTRA_AGGS
    )
    return report.cells().select(*ROW_KEYS, "metric_id", "agg", "value")


def host_report_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[Metric] = OVERVIEW_METRICS,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Return the report with one column per metric and ``row_no`` in configuration order.

    Raises ``ValueError`` if two metrics have the same column name.
    """
    report = _build_wide_report(ReportInputs.read(spark, data_dir, clock), metrics)
    metric_columns = (exact_col(metric.column) for metric in metrics)
    return with_global_row_number(report, ROW_KEYS, "row_no").select(
        *ROW_KEYS, "row_no", *LABELS, *metric_columns
    )


def report_then_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metrics: Sequence[Metric] = LOAD_METRICS,
    rules: Sequence[Rule] = LOAD_RULES,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Build the wide report and apply row-wise aggregation rules in a single job.

    Writes the report and ``all_hosts_output-derived.csv`` to the same directory. Returns the
    derived report, with dots in the derived column names replaced by underscores.
    """
    out = resolve_output_folder(spark, out_dir, "report_then_transform")
    report = materialize(
        _build_wide_report(ReportInputs.read(spark, data_dir, clock), metrics)
    )
    derived = apply_rules(report, rules)
    derived_file = REPORT_FILE.removesuffix(".csv") + "-derived.csv"
    write_wide_reports(out, {REPORT_FILE: report, derived_file: derived}, ROW_KEYS)
    column_renames = {rule.column: rule.column.replace(".", "_") for rule in rules}
    return derived.drop("start_time", "end_time").withColumnsRenamed(column_renames)


def _build_range_report(
    inputs: ReportInputs, metrics: DataFrame, aggs: Sequence[str]
) -> Report:
    rows = report_rows(inputs.targets, inputs.ranges.windows, inputs.clock).drop("db")
    metric_lists = inputs.metric_lists
    aggregates = aggregate_target_metrics(
        inputs.samples, inputs.targets, inputs.ranges, metric_lists, aggs
    )
    return Report(rows, aggregates, metrics, ["metric_id"])


def _build_wide_report(inputs: ReportInputs, metrics: Sequence[Metric]) -> DataFrame:
    rows = report_rows(inputs.targets, inputs.ranges.windows, inputs.clock).drop("db")
    return fill_rows(rows, inputs.samples, inputs.targets, inputs.ranges, metrics)
