"""Readers for the inputs shared by multiple jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.operators.rollups import Rollup
from loadlens.operators.runs import compute_run_periods
from loadlens.operators.windows import WindowIndex, ranges_to_windows, trim_periods
from loadlens.settings import BUCKET_SECONDS, TimeConfig
from loadlens.sources.logs import parse_main_lines, parse_workload_ids
from loadlens.sources.tables import read_samples, read_table


@dataclass(frozen=True)
class ReportInputs:
    """Finite samples, and the targets, time ranges and metric lines to report on."""

    samples: DataFrame
    targets: DataFrame
    ranges: WindowIndex
    metric_lists: DataFrame
    clock: TimeConfig

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, time_config: TimeConfig
    ) -> "ReportInputs":
        return cls(
            read_samples(spark, data_dir),
            read_table(spark, data_dir, "targets"),
            read_ranges(spark, data_dir, time_config),
            read_table(spark, data_dir, "metric_lists"),
            time_config,
        )

    def rollup(
        self, aggs: Sequence[str], bucket_seconds: int = BUCKET_SECONDS
    ) -> Rollup:
        return Rollup(
            self.samples,
            self.targets,
            self.ranges,
            self.metric_lists,
            aggs,
            bucket_seconds,
        )


def read_ranges(
    spark: SparkSession, data_dir: str, time_config: TimeConfig
) -> WindowIndex:
    """Read the time ranges as an index of ``range_id`` and trimmed ``start_utc`` and ``end_utc``."""
    return WindowIndex(
        ranges_to_windows(read_table(spark, data_dir, "time_ranges"), time_config),
        "range_id",
    )


def read_metric_list(spark: SparkSession, data_dir: str, agg: str) -> DataFrame:
    """Read the lines of the metric list for ``agg``."""
    return read_table(spark, data_dir, "metric_lists").filter(col("agg") == agg)


def read_workload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``run_id`` and ``workload_id`` for every run whose submit log has a workload ID."""
    return parse_workload_ids(read_table(spark, data_dir, "submit_logs"))


def read_periods(
    spark: SparkSession,
    data_dir: str,
    time_config: TimeConfig,
    first_stage_only: bool = False,
) -> DataFrame:
    """Read every run with the status and untrimmed bounds of its measured period."""
    runs, stage_logs = (
        read_table(spark, data_dir, name) for name in ("runs", "stage_logs")
    )
    return compute_run_periods(
        runs, parse_main_lines(stage_logs), time_config.zone, first_stage_only
    )


def read_measured_runs(
    spark: SparkSession, data_dir: str, time_config: TimeConfig, *extra_cols: str
) -> DataFrame:
    """Read the runs with a valid period: ``run_id``, ``db``, untrimmed bounds and ``extra_cols``."""
    measured_runs = read_periods(spark, data_dir, time_config).filter(
        col("status") == "ok"
    )
    return measured_runs.select("run_id", "db", "start_utc", "end_utc", *extra_cols)


def build_run_windows(runs: DataFrame, time_config: TimeConfig) -> WindowIndex:
    """Index the runs' trimmed periods. Each window only matches samples from its own db."""
    return WindowIndex(trim_periods(runs, time_config), "run_id")
