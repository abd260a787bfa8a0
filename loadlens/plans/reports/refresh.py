"""Incrementally refresh a stored report with late-arriving samples, without rereading old ones."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from loadlens.functions.times import timestamp_literal
from loadlens.operators.aggregates import summarise_targets
from loadlens.operators.combining import SUMMARY_TOTALS, Totals
from loadlens.operators.lookups import Lookup, MeasurementFilter
from loadlens.operators.reports import report_metrics
from loadlens.operators.summaries import SUMMARY_COLUMNS, SUMMARY_SCHEMA, summary_value
from loadlens.plans.inputs import ReportInputs
from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.incremental import IncrementalTable
from loadlens.sources.files import list_files
from loadlens.sources.tables import points_path, table_path
from loadlens.storage import resolve_output_folder

FIRST_REPORT_AT = datetime(2022, 9, 23, tzinfo=UTC)

CELL_KEYS = ("target_id", "range_id", "metric_id")
CELL_SCHEMA = (
    f"target_id bigint, range_id bigint, metric_id bigint, agg string, {SUMMARY_SCHEMA}"
)

_FILES = "files"
_SETTINGS_TABLES = ("targets", "time_ranges", "metric_lists")


def refresh_report_late_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_report_at: datetime = FIRST_REPORT_AT,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Refresh the stored report and return the cells affected by late-arriving samples.

    If no report exists, it is initialized from samples received by ``first_report_at``, which are
    the baseline for ``old_value`` and ``added_points``. The table tracks processed files with a
    modification-time watermark. A refresh reads only newer files, regardless of row timestamps,
    and writes only the affected cells. A change to an older file or to the settings triggers a
    full rebuild. The result always matches a full run, and refreshes are idempotent.
    """
    out = resolve_output_folder(spark, out_dir, "refresh_report_late_points")
    table = _cell_table(spark, out)
    watermark, stored_digest = table.last_mark(_FILES) or (0, None)
    # List files before reading so that any arriving in between are picked up by the next refresh.
    latest_mtime, digest, watermark_digest = _compute_input_digests(
        spark, data_dir, watermark, repr((first_report_at, clock))
    )
    inputs = ReportInputs.read(spark, data_dir, clock)
    aggregator = CellAggregator(inputs)
    checkpoint = (_FILES, [latest_mtime, digest])
    file_mtime = unix_micros("_metadata.file_modification_time")

    def aggregate_cells(is_late: bool, modified_after: int = -1) -> DataFrame:
        samples = inputs.samples.filter(
            (file_mtime > modified_after) & (file_mtime <= latest_mtime)
        )
        arrived_late = col("received_at") > timestamp_literal(first_report_at)
        summaries = aggregator(
            samples.filter(arrived_late if is_late else ~arrived_late)
        )
        return summaries.withColumn("is_late", lit(is_late))

    if stored_digest is None:
        table.replace(table.parts, aggregate_cells(False), None)
        table.append(aggregate_cells(True), checkpoint)
    elif stored_digest != watermark_digest:
        table.replace(
            table.parts, aggregate_cells(False).union(aggregate_cells(True)), checkpoint
        )
    elif latest_mtime > watermark:
        table.append(
            aggregate_cells(False, watermark).union(aggregate_cells(True, watermark)),
            checkpoint,
        )

    affected_cells = read_stored_report(spark, out).filter(col("added_points") > 0)
    new_value = col("value").alias("new_value")
    return affected_cells.select(*CELL_KEYS, "old_value", new_value, "added_points")


def read_stored_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the refreshed report: one row per cell that has samples, with its current ``value``."""
    is_late = col("is_late")
    value = summary_value(col("agg"))
    change_columns = {
        "old_value": when(~is_late, value),
        "added_points": when(is_late, col("point_count")).otherwise(0),
    }
    merge = Totals(
        [*CELL_KEYS, "agg"], SUMMARY_TOTALS | dict.fromkeys(change_columns, "max")
    )
    return merge(
        _cell_table(spark, out_dir).read().withColumns(change_columns)
    ).withColumn("value", value)


class CellAggregator:
    """Aggregates a batch of samples into one summary per affected report cell."""

    def __init__(self, inputs: ReportInputs):
        self._targets = inputs.targets
        self._ranges = inputs.ranges
        self._metrics = Lookup.of(report_metrics(inputs.metric_lists))
        self._names = MeasurementFilter(self._metrics.frame)

    def __call__(self, samples: DataFrame) -> DataFrame:
        summaries = summarise_targets(samples, self._targets, self._ranges, self._names)
        return self._metrics.attach(summaries, ["measurement"]).select(
            *CELL_KEYS, "agg", *SUMMARY_COLUMNS
        )


def _cell_table(spark: SparkSession, out: str) -> IncrementalTable:
    schema = f"{CELL_SCHEMA}, is_late boolean"
    combine = Totals([*CELL_KEYS, "agg", "is_late"], SUMMARY_TOTALS)
    return IncrementalTable(spark, f"{out}/report", schema, combine=combine)


def _compute_input_digests(
    spark: SparkSession, data_dir: str, watermark: int, options: str
) -> tuple[int, int, int]:
    """Return the latest points mtime, and digests of all inputs and those up to ``watermark``."""
    point_files = list_files(spark, points_path(spark, data_dir))
    settings_files = list_files(
        spark, *(table_path(data_dir, name) for name in _SETTINGS_TABLES)
    )
    with_mtime = point_files.withColumn("at", unix_micros("modified_at"))
    files = with_mtime.union(settings_files.withColumn("at", lit(0)))
    file_hash = xxhash64("path", "length", "modified_at", lit(options))

    def compute_digest(condition: Column) -> Column:
        return coalesce(bit_xor(when(condition, file_hash)), lit(0))

    latest_mtime = coalesce(F.max("at"), lit(0))
    return files.agg(
        latest_mtime, compute_digest(lit(True)), compute_digest(col("at") <= watermark)
    ).first()
