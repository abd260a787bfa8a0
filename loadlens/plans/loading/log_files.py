"""Ingest the load-test tool's raw result logs from a directory tree."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    when,
)

from loadlens.functions.text import split_lines
from loadlens.operators.lookups import Lookup
from loadlens.operators.runs import compute_run_periods
from loadlens.plans.workloads.periods import write_time_files
from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.tables import write_table
from loadlens.sources.files import require_folder, read_file_splits, list_files
from loadlens.sources.logs import parse_main_lines
from loadlens.storage import StoragePath, materialize

# Captures the leading number in a log's parent directory name, e.g. 17 in ``w17-soak/stages.csv``.
RUN_ID_PATTERN = r"/w?(-?\d+)[^/]*/[^/]*\z"

_LINES = "stage_logs.parquet"
_PERIODS = "periods"
_BAD_LOGS = "bad_logs"


def ingest_log_files(
    spark: SparkSession,
    root: str,
    out_dir: str,
    *,
    name: str = "*.csv",
    run_id: str = RUN_ID_PATTERN,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Ingest result logs matching ``name`` under ``root`` and compute their measured periods.

    The ``run_id`` regex extracts the run ID from each path. Lines are written to
    ``stage_logs.parquet``, the input of the load-test jobs, and ``runs/RUN_ID/time.txt`` is
    written for each log with status ``ok``. ``bad_logs`` lists logs that have any other status,
    cannot be read as UTF-8, have no run ID or duplicate an earlier path's run ID. Empty files are
    skipped. A rerun overwrites the tables and excludes the job's own output from its input.
    """
    files = list_files(spark, require_folder(spark, root), name=name).drop(
        "modified_at"
    )
    out = StoragePath(spark, out_dir).qualified
    for output_name in (_LINES, _PERIODS, _BAD_LOGS, "runs"):
        files = files.filter(~col("path").startswith(f"{out}/{output_name}/"))
    splits = materialize(_with_lines(read_file_splits(files)))
    logs = materialize(_validate_logs(splits, run_id))
    valid_logs = logs.filter(isnull("reason")).drop("reason")
    lines = write_table(_number_lines(splits, valid_logs), f"{out_dir}/{_LINES}")

    main_lines = parse_main_lines(lines)
    line_bounds = main_lines.groupBy("run_id").agg(
        F.min("line_no").alias("first_main_line"),
        F.max("line_no").alias("last_main_line"),
    )
    run_periods = compute_run_periods(valid_logs, main_lines, clock.zone).join(
        line_bounds, "run_id", "left"
    )
    periods = write_table(run_periods, f"{out_dir}/{_PERIODS}")
    write_time_files(out_dir, periods)
    statuses = logs.select("path", "reason").union(periods.select("path", "status"))
    write_table(statuses.filter(col("reason") != "ok"), f"{out_dir}/{_BAD_LOGS}")
    time_columns = ("start_local", "end_local", "start_utc", "end_utc")
    return periods.select(
        "run_id",
        "line_count",
        "main_lines",
        *line_bounds.columns[1:],
        "status",
        *time_columns,
    )


def _with_lines(splits: DataFrame) -> DataFrame:
    text = col("content").cast("string")
    lines = col("lines")
    reason = when(~is_valid_utf8(text), "not UTF-8").otherwise(col("error"))
    parsed = splits.select(
        "path", "start", reason.alias("reason"), split_lines(text).alias("lines")
    )
    line_count = size(lines) - (element_at(lines, -1) == "").cast("int")
    return parsed.withColumns(
        {"lines": F.slice(lines, 1, line_count), "count": line_count}
    )


def _validate_logs(splits: DataFrame, run_id: str) -> DataFrame:
    """Return one row per log with its ``run_id``, ``line_count`` and any rejection ``reason``."""
    logs = splits.groupBy("path").agg(
        regexp_extract("path", run_id, 1).try_cast("bigint").alias("run_id"),
        F.sum("count").cast("int").alias("line_count"),
        concat(lit("unreadable: "), F.min("reason")).alias("reason"),
    )
    first_paths = (
        logs.filter(isnull("reason")).groupBy("run_id").agg(F.min("path").alias("path"))
    )
    flagged = logs.join(
        first_paths.select("path", lit(True).alias("is_first")), "path", "left"
    )
    run_id_error = when(isnull("run_id"), "no_run_id").when(
        isnull("is_first"), "repeated_run_id"
    )
    return flagged.withColumn("reason", coalesce("reason", run_id_error)).drop(
        "is_first"
    )


def _number_lines(splits: DataFrame, logs: DataFrame) -> DataFrame:
    line_offset = F.sum("count").over(
        Window.partitionBy("path").orderBy("start")
    ) - col("count")
    offsets = splits.select("path", "start", line_offset.alias("before")).join(
        logs, "path"
    )
    with_offsets = Lookup.of(offsets).attach(splits, ["path", "start"])
    lines = with_offsets.select(
        "run_id", "before", posexplode("lines").alias("place", "line")
    )
    line_no = (col("before") + col("place") + 1).cast("int").alias("line_no")
    return lines.select("run_id", line_no, "line")
