"""Build reports for multiple desks, where a desk is one operator's set of config files.

All desks share a single scan of the samples, and common aggregates are computed once. Settings
are read from the ``config_files`` table or from ``desks_dir``, which has a subdirectory per desk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split, unix_seconds

from loadlens.functions.names import path_of
from loadlens.operators.aggregates import aggregate_target_metrics
from loadlens.operators.lookups import Lookup
from loadlens.operators.reports import Report
from loadlens.operators.summaries import SUMMARY_AGGS
from loadlens.operators.windows import WindowIndex
from loadlens.session import run_concurrently
from loadlens.settings import DEFAULT_TIME_CONFIG, REPORT_FILE, TimeConfig
from loadlens.sinks.reports import LABELS, write_reports
from loadlens.sinks.tables import write_table
from loadlens.sources import config
from loadlens.sources.files import read_files_recursive
from loadlens.sources.tables import read_samples, read_table
from loadlens.storage import materialize, resolve_output_folder

ROW_ORDER = ("target_line", "range_path", "range_line")
WINDOW_KEY = "window_id"

_COLUMN_ORDER = ("metric_path", "metric_line")
_BOUND_COLUMNS = ("start_utc", "end_utc")
_PATTERN_KEYS = ("db", "host_pattern")


@dataclass(frozen=True)
class Desks:
    """Valid target ``lines``, ``metrics`` and report ``rows`` for all desks.

    Target and window IDs are derived from their values, so they deduplicate across desks.
    """

    lines: DataFrame
    metrics: DataFrame
    rows: DataFrame

    @classmethod
    def load(
        cls, files: DataFrame, out: str, clock: TimeConfig, aggs: Sequence[str]
    ) -> "Desks":
        """Parse the config ``files`` and write the ``rejected_lines`` table."""
        target_lines, range_lines, metric_lines = run_concurrently(
            files.sparkSession,
            lambda: materialize(config.parse_targets(config.filter_host_files(files))),
            lambda: materialize(
                config.parse_time_ranges(config.filter_time_files(files), clock)
            ),
            lambda: materialize(
                config.parse_metric_lists(config.filter_metric_files(files))
            ),
        )
        rejected = rejected_lines(target_lines, range_lines, metric_lines)
        write_table(rejected, f"{out}/rejected_lines")

        is_valid = col("status") == config.OK
        target_id = concat_ws(",", *_PATTERN_KEYS).alias("target_id")
        lines = target_lines.filter(is_valid).select(
            "desk",
            col("line_no").alias("target_line"),
            target_id,
            *_PATTERN_KEYS,
            "host_alias",
        )
        keyed_ranges = range_lines.withColumn(
            WINDOW_KEY, concat_ws(",", *map(unix_seconds, _BOUND_COLUMNS))
        )
        ranges = _select_with_position(
            keyed_ranges.filter(is_valid),
            "range",
            WINDOW_KEY,
            *_BOUND_COLUMNS,
            "start_time",
            "end_time",
        )
        selected_metrics = metric_lines.filter(
            ~col("is_repeat") & col("agg").isin(*aggs)
        )
        metrics = _select_with_position(
            selected_metrics, "metric", "agg", "measurement", "column_name"
        )
        return cls(lines, metrics, Lookup.of(ranges).attach(lines, ["desk"]))

    def targets(self) -> DataFrame:
        return self.lines.select("target_id", *_PATTERN_KEYS).distinct()

    def windows(self) -> WindowIndex:
        return WindowIndex(
            self.rows.select("db", WINDOW_KEY, *_BOUND_COLUMNS).distinct(), WINDOW_KEY
        )

    def publish(
        self,
        out: str,
        aggregates: DataFrame,
        column_order: Sequence[str] = _COLUMN_ORDER,
    ) -> Report:
        """Write each desk's report, with metrics sorted by ``column_order``."""
        report = Report(self.rows, aggregates, self.metrics, column_order, by=["desk"])
        write_reports(out, desk_output_path(REPORT_FILE), report, ROW_ORDER)
        return report

    def report_on(self, samples: DataFrame, out: str, aggs: Sequence[str]) -> Report:
        aggregates = aggregate_target_metrics(
            samples, self.targets(), self.windows(), self.metrics, aggs
        )
        return self.publish(out, aggregates)


def host_report_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    desks_dir: str | None = None,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
    aggs: Sequence[str] = SUMMARY_AGGS,
) -> DataFrame:
    """Build the report for every desk in ``config_files`` from its raw settings.

    Writes ``desks/DESK/query_results/all_hosts_output.csv`` and the ``rejected_lines`` table.
    To pass a single desk's files explicitly, see ``loadlens.plans.desk.report_desk``.
    """
    out = resolve_output_folder(spark, out_dir, "host_report_from_files")
    desks = Desks.load(read_desk_files(spark, data_dir, desks_dir), out, clock, aggs)
    cells = desks.report_on(read_samples(spark, data_dir), out, aggs).cells()
    return cells.select(
        "desk", *ROW_ORDER, *_COLUMN_ORDER, *LABELS, "column_name", "value"
    )


def read_desk_files(
    spark: SparkSession, data_dir: str, desks_dir: str | None
) -> DataFrame:
    """Read each config file's ``content`` and ``path``. Paths start with the desk name."""
    if desks_dir is None:
        return read_table(spark, data_dir, "config_files")
    files = read_files_recursive(spark, desks_dir, "*.{conf,txt}")
    return files.select(split("path", "/", 2)[1].alias("path"), "content")


def desk_output_path(name: Column | str) -> Column:
    """Build an output file path for the row's ``desk``."""
    return path_of("desks", col("desk"), name)


def rejected_lines(
    targets: DataFrame, ranges: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return invalid config lines as ``path``, ``line_no``, ``line`` and ``reason``."""
    unknown_aggs = metrics.filter(~col("known_agg")).withColumn(
        "status", lit("unknown_aggregate")
    )
    target_lines, range_lines, metric_lines = (
        lines.select("path", "line_no", "line", col("status").alias("reason"))
        for lines in (targets, ranges, unknown_aggs)
    )
    return (
        target_lines.union(range_lines)
        .union(metric_lines)
        .filter(col("reason") != config.OK)
    )


def _select_with_position(lines: DataFrame, prefix: str, *columns: str) -> DataFrame:
    position_columns = (
        col("path").alias(f"{prefix}_path"),
        col("line_no").alias(f"{prefix}_line"),
    )
    return lines.select("desk", *position_columns, *columns)
