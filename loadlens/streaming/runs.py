"""Streaming jobs that update tables as load test logs and report files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, lit, shiftright, size

from loadlens.operators.merging import merged_column_names, merged_cells
from loadlens.operators.runs import compute_run_periods
from loadlens.operators.windows import WindowIndex
from loadlens.plans.inputs import build_run_windows
from loadlens.settings import CPU_USER, DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.incremental import Batch, IncrementalTable
from loadlens.sources.logs import parse_main_lines
from loadlens.sources.results import explode_data_lines, get_run_reports
from loadlens.sources.tables import read_samples, read_table
from loadlens.storage import resolve_output_folder
from loadlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_foreach_batch,
    run_stream,
)

_LINE_SCHEMA = (
    "run_id bigint, line_no int, launched timestamp_ntz, completed timestamp_ntz"
)
_REPORT_SCHEMA = (
    "run_id bigint, host string, window_start timestamp, window_end timestamp, "
    "point_count bigint, max_cpu double"
)

# Each partition holds 65,536 run IDs, so logs for new runs do not rewrite older partitions.
_PART_BITS = 16


def stream_workload_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report each host's peak CPU usage in a load test as the test's result log arrives.

    Lines may be out of order or duplicated. They are persisted in the ``main_lines`` table, and a
    run's rows in ``report`` are replaced whenever one of its main lines arrives.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_workload_report")
    partition_key = shiftright("run_id", _PART_BITS)
    main_lines = IncrementalTable(
        spark, f"{out_path}/main_lines", _LINE_SCHEMA, partition_key
    )
    report = IncrementalTable(
        spark, f"{out_path}/report", _REPORT_SCHEMA, partition_key
    )

    def process_batch(stage_logs: DataFrame, batch: Batch) -> None:
        new_lines, partitions = main_lines.with_parts(
            parse_main_lines(stage_logs).distinct()
        )
        main_lines.replace(
            partitions,
            main_lines.read(partitions).unionByName(new_lines).distinct(),
            batch,
        )
        updated_run_ids = new_lines.select("run_id").distinct()
        runs = read_table(spark, data_dir, "runs").join(updated_run_ids, "run_id")
        periods = compute_run_periods(
            runs, main_lines.read(partitions), clock.zone
        ).filter(col("status") == "ok")
        windows = build_run_windows(
            periods.select("run_id", "db", "start_utc", "end_utc"), clock
        )
        updated_rows = _compute_host_peaks(
            read_samples(spark, data_dir, CPU_USER), windows
        )
        unchanged_rows = report.read(partitions).join(
            updated_run_ids, "run_id", "left_anti"
        )
        report.replace(partitions, unchanged_rows.unionByName(updated_rows), batch)

    run_foreach_batch(
        read_stream(spark, data_dir, "stage_logs", pace), process_batch, out_path, pace
    )
    return report.read()


def stream_merge_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each run's report to the ``merged`` table as it arrives, exactly once.

    Every row has its own ``column_names``, attribute keys first, and a ``cells`` array of the same
    length. The output does not depend on earlier runs, so they are never reread.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_merge_runs")
    reports = get_run_reports(read_stream(spark, data_dir, "result_files", pace))
    num_columns = size("column_names")
    padding = array_repeat(lit(None).cast("string"), size("header") - size("fields"))
    cells = F.slice(concat(merged_cells(), padding), 1, num_columns).alias("cells")
    lines = explode_data_lines(
        reports.withColumn("column_names", merged_column_names())
    )
    merged = lines.select("path", "line_no", "column_names", cells)
    run_stream(
        merged.writeStream.format("parquet").option("path", f"{out_path}/merged"),
        out_path,
        pace,
    )
    return spark.read.schema(merged.schema).parquet(f"{out_path}/merged")


def _compute_host_peaks(samples: DataFrame, windows: WindowIndex) -> DataFrame:
    bounds = (
        col("start_utc").alias("window_start"),
        col("end_utc").alias("window_end"),
    )
    host_summaries = windows.summaries(
        samples.dropna(subset="host"), "run_id", "host", *bounds
    )
    return host_summaries.drop("sum_value").withColumnRenamed("max_value", "max_cpu")
