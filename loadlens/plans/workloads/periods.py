"""Determine the measured period and result folder of each load test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from loadlens.functions.names import path_of
from loadlens.operators.intervals import overlaps
from loadlens.operators.ordered import with_row_number
from loadlens.operators.runs import format_period_line, assign_result_dirs
from loadlens.plans.inputs import read_measured_runs, read_periods, read_workload_ids
from loadlens.plans.workloads.folders import TIME_FILE
from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig, num_partitions_for_rows
from loadlens.sinks.files import write_whole_files
from loadlens.sinks.tables import write_table
from loadlens.sources.tables import read_table
from loadlens.storage import materialize, resolve_output_folder

_FILES_PER_TASK = 10_000


def workload_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_stage_only: bool = False,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Find each run's measured period, from its first main stage's launch to the last one's end.

    With ``first_stage_only`` the period ends with the first main stage. An invalid log gives the
    status ``no_main`` or ``bad_time``. Writes ``periods``, and ``runs/RUN_ID/time.txt`` for each
    run with status ``ok``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "workload_windows")
    parsed_periods = read_periods(spark, data_dir, clock, first_stage_only)
    periods = write_table(
        parsed_periods.drop("db", "workload", "submitted_at"),
        f"{output_folder}/periods",
    )
    write_time_files(output_folder, periods)
    return periods


def write_time_files(output_folder: str, periods: DataFrame) -> None:
    """Write ``runs/RUN_ID/time.txt`` for each of the stored ``periods`` with status ``ok``."""
    path = path_of("runs", col("run_id"), TIME_FILE).alias("path")
    files = periods.filter(col("status") == "ok").select(
        path, format_period_line().alias("line")
    )
    num_partitions = num_partitions_for_rows(
        periods.sparkSession, periods.count(), _FILES_PER_TASK
    )
    write_whole_files(output_folder, files.repartition(num_partitions, "path"))


def workload_result_dirs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read workload ids from the submit logs and assign result folders, numbering repeated runs.

    A run without a workload id was rejected: it gets no folder and is listed in ``skipped_runs``.
    ``name_order`` is the run's row number within its db, ordered by workload name.
    """
    workload_ids = read_workload_ids(spark, data_dir)
    runs = materialize(
        read_table(spark, data_dir, "runs").join(workload_ids, "run_id", "left")
    )
    is_rejected = col("workload_id").isNull()
    output_folder = resolve_output_folder(spark, out_dir, "workload_result_dirs")
    write_table(
        runs.filter(is_rejected).drop("workload_id"), f"{output_folder}/skipped_runs"
    )
    folders = assign_result_dirs(runs.filter(~is_rejected)).select(
        "run_id", "result_dir"
    )
    ranked_runs = with_row_number(runs, ["db"], ["workload", "run_id"], "name_order")
    return ranked_runs.join(folders, "run_id", "left").select(
        "run_id", "db", "workload_id", "result_dir", col("name_order").cast("int")
    )


def overlapping_runs(
    spark: SparkSession, data_dir: str, *, clock: TimeConfig = DEFAULT_TIME_CONFIG
) -> DataFrame:
    """Find load tests that ran concurrently on the same db and so distort each other's reports.

    Periods are untrimmed, and those that only share an endpoint do not overlap. ``group_id`` is
    the lowest ``run_id`` in a group of transitively overlapping runs.
    """
    runs = read_measured_runs(spark, data_dir, clock).select(
        "run_id",
        "db",
        unix_seconds("start_utc").alias("start"),
        unix_seconds("end_utc").alias("end"),
    )
    run_overlaps = overlaps(runs.filter(col("end") > col("start")), "db", "run_id")
    return run_overlaps.withColumnRenamed("shared_length", "shared_seconds")
