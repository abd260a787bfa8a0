"""Build cluster metric reports from load test logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loadlens.functions.names import exact_col, folder_attributes, has_attributes
from loadlens.operators.aggregates import aggregate_target_metrics
from loadlens.operators.lookups import Lookup
from loadlens.operators.reports import (
    Metric,
    Report,
    fill_rows,
    labelled_targets,
    report_metrics,
)
from loadlens.operators.runs import base_name, format_period_line
from loadlens.operators.windows import with_local_time_labels
from loadlens.plans.inputs import (
    read_measured_runs,
    read_periods,
    read_workload_ids,
    build_run_windows,
)
from loadlens.plans.workloads.folders import (
    STAGE_LOG_FILE,
    TIME_FILE,
    in_run_folder,
    with_folders,
)
from loadlens.session import run_concurrently
from loadlens.settings import (
    CPU_SYSTEM,
    CPU_USER,
    DEFAULT_TIME_CONFIG,
    WORKLOAD_PARAMETERS,
    REPORT_FILE,
    TimeConfig,
)
from loadlens.sinks.files import write_text_files
from loadlens.sinks.incremental import IncrementalTable
from loadlens.sinks.reports import data_line, header_line
from loadlens.sinks.tables import write_table
from loadlens.sources.tables import read_samples, read_table
from loadlens.storage import materialize, resolve_output_folder

PEAK_METRICS = (
    Metric("max_cpu_usr", "max", CPU_USER),
    Metric("max_cpu_sys", "max", CPU_SYSTEM),
    Metric("max_mem_taken", "max", "netdata.node.mem.taken"),
)

_CELL_SCHEMA = (
    "run_id bigint, target_id bigint, metric_id bigint, result_dir string, "
    "host_alias string, start_time string, end_time string, column_name string, value double"
)


def workload_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    aggs: Sequence[str] = ("max",),
    first_stage_only: bool = False,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Resolve each load test's ID, folder and period, and report its db's peaks over that period.

    Each run with a workload ID gets its own ``runs/DB/RESULT_DIR`` folder containing its stage log.
    The folder takes the first available name of ``NAME``, ``NAME_1_`` and so on. Runs with a period
    also get ``time.txt`` and the wide report. Other runs are listed in ``skipped_runs``.

    Folder names are persisted before any file is written, and a run's cells after all of its
    files. Rerunning with the same ``out_dir`` resumes unfinished work and keeps the folder names.
    """
    output_dir = resolve_output_folder(spark, out_dir, "workload_report")
    cells_table = IncrementalTable(spark, f"{output_dir}/cells", _CELL_SCHEMA)
    status = when(col("workload_id").isNull(), "no_id").otherwise(col("status"))
    pending_runs = materialize(
        read_periods(spark, data_dir, clock, first_stage_only)
        .join(read_workload_ids(spark, data_dir), "run_id", "left")
        .join(cells_table.read().select("run_id").distinct(), "run_id", "left_anti")
        .withColumn("status", status)
    )
    skipped_runs = pending_runs.filter(col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    skipped_summary = skipped_runs.select("run_id", "db", "workload", "reason")
    runs_with_folders, _ = run_concurrently(
        spark,
        lambda: materialize(
            with_folders(pending_runs.dropna(subset="workload_id"), output_dir)
        ),
        lambda: write_table(skipped_summary, f"{output_dir}/skipped_runs"),
    )
    report = _build_run_report(
        spark, data_dir, runs_with_folders.filter(col("status") == "ok"), aggs, clock
    )
    _write_run_folders(
        output_dir, runs_with_folders, read_table(spark, data_dir, "stage_logs"), report
    )
    cells_table.append(report.cells())
    return cells_table.read().dropna(subset="target_id")


def workload_report_merged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metrics: Sequence[Metric] = PEAK_METRICS,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Compare load tests by peak metrics per target, alongside each run's op, size and workers.

    Builds the ``merged`` table directly from logs and samples, with no intermediate files.
    """
    # A repeated run's suffix has no '#' or ':', so the base name has the folder's attributes.
    name = base_name(col("workload"))
    parameter_cols = (col("attributes")[key].alias(key) for key in WORKLOAD_PARAMETERS)
    runs = (
        read_measured_runs(spark, data_dir, clock, "workload")
        .filter(has_attributes(name))
        .join(read_workload_ids(spark, data_dir), "run_id", "left_semi")
        .withColumn("attributes", folder_attributes(name))
        .select("run_id", "db", "start_utc", "end_utc", *parameter_cols)
    )
    window_index = build_run_windows(runs, clock)
    targets = read_table(spark, data_dir, "targets")
    report_rows = Lookup.of(labelled_targets(targets)).attach(
        window_index.windows, ["db"]
    )
    merged = fill_rows(
        report_rows, read_samples(spark, data_dir), targets, window_index, metrics
    ).select(
        "run_id",
        "target_id",
        *WORKLOAD_PARAMETERS,
        "host_alias",
        *(exact_col(metric.column) for metric in metrics),
    )
    return write_table(
        merged,
        f"{resolve_output_folder(spark, out_dir, 'workload_report_merged')}/merged",
    )


def _build_run_report(
    spark: SparkSession,
    data_dir: str,
    runs: DataFrame,
    aggs: Sequence[str],
    clock: TimeConfig,
) -> Report:
    """Build one row per run and target. Runs without targets keep a row to mark them complete."""
    targets, metric_lists = (
        read_table(spark, data_dir, name) for name in ("targets", "metric_lists")
    )
    window_index = build_run_windows(
        runs.select("run_id", "db", "result_dir", "start_utc", "end_utc"), clock
    )
    target_lookup = Lookup.of(labelled_targets(targets))
    report_rows = target_lookup.attach(
        with_local_time_labels(window_index.windows, clock), ["db"], "left"
    )
    aggregates = aggregate_target_metrics(
        read_samples(spark, data_dir), targets, window_index, metric_lists, aggs
    )
    return Report(
        report_rows, aggregates, report_metrics(metric_lists, aggs), ["metric_id"]
    )


def _write_run_folders(
    output_dir: str, runs: DataFrame, stage_logs: DataFrame, report: Report
) -> None:
    report_path, time_path, log_path = (
        in_run_folder(name).alias("path")
        for name in (REPORT_FILE, TIME_FILE, STAGE_LOG_FILE)
    )
    measured_runs = runs.filter(col("status") == "ok")
    report_columns = report.with_columns(measured_runs.select(report_path))
    report_rows = report.lines.dropna(subset="target_id")
    log_lines = Lookup.of(runs.select("run_id", log_path)).attach(
        stage_logs.distinct(), ["run_id"]
    )
    period_lines = measured_runs.select(
        time_path, "run_id", format_period_line().alias("line")
    )
    lines = (
        report_rows.select(report_path, "run_id", "target_id", data_line(col("values")))
        .unionByName(period_lines, allowMissingColumns=True)
        .unionByName(log_lines, allowMissingColumns=True)
    )
    report_headers = report_columns.select(
        "path", header_line(col("columns.column_name"))
    )
    file_headers = report_headers.unionByName(
        runs.select(log_path), allowMissingColumns=True
    )
    write_text_files(
        output_dir, file_headers, lines, ["run_id", "target_id", "line_no"]
    )
