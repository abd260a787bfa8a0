"""Streaming jobs that update tables from samples, regardless of arrival order or batching.

Each job returns its table once the stream has caught up. When restarted with the same
``out_dir``, it resumes with the unprocessed files. A micro-batch appends only its own partial
aggregates, as a new layer of the table, regardless of how much data is already stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadlens.functions.numbers import is_finite
from loadlens.functions.times import bucket_index, add_seconds
from loadlens.operators.combining import SUMMARY_TOTALS, Greatest, Sessions, Totals
from loadlens.operators.discovery import wildcard_lines
from loadlens.operators.matching import match_measurements, filter_by_targets
from loadlens.operators.summaries import (
    SUMMARY_SCHEMA,
    summarize_by_bucket,
    summary_columns,
    summary_value,
)
from loadlens.plans.inputs import ReportInputs
from loadlens.plans.reports.refresh import CELL_KEYS, CELL_SCHEMA, CellAggregator
from loadlens.settings import CPU_USER, DEFAULT_TIME_CONFIG, SERIES_KEYS, TimeConfig
from loadlens.sinks.incremental import Batch, IncrementalTable
from loadlens.sinks.tables import write_table
from loadlens.sources.tables import read_table
from loadlens.storage import materialize, resolve_output_folder
from loadlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_foreach_batch,
)

_SERIES_SCHEMA = "db string, host string, measurement string"
_TIMESTAMP_AGGS = {"first_ts": "min", "last_ts": "max", "first_received_at": "min"}


def stream_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_lag_seconds: int = 600,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a 10-second rollup of every series in the ``rollup`` table.

    Rows received more than ``max_lag_seconds`` after their event time are written to ``too_late``.
    Lateness depends only on the row itself, so the result is independent of batching.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_rollup")
    schema = f"{_SERIES_SCHEMA}, bucket_start timestamp, {SUMMARY_SCHEMA}"
    combiner = Totals([*SERIES_KEYS, "bucket_start"], SUMMARY_TOTALS)
    table = IncrementalTable(spark, f"{out_path}/rollup", schema, combine=combiner)
    is_too_late = col("received_at") > add_seconds(col("ts"), max_lag_seconds)

    def process_batch(points: DataFrame, batch: Batch) -> None:
        write_table(points.filter(is_too_late), f"{out_path}/too_late/batch={batch[1]}")
        table.append(
            summarize_by_bucket(_filter_finite(points).filter(~is_too_late)), batch
        )

    run_foreach_batch(
        read_stream(spark, data_dir, "points", pace), process_batch, out_path, pace
    )
    return table.read().select(*SERIES_KEYS, "bucket_start", *summary_columns())


def stream_host_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the host report's non-empty cells in the ``report`` table."""
    out_path = resolve_output_folder(spark, out_dir, "stream_host_report")
    combiner = Totals([*CELL_KEYS, "agg"], SUMMARY_TOTALS)
    table = IncrementalTable(spark, f"{out_path}/report", CELL_SCHEMA, combine=combiner)
    aggregate_cells = CellAggregator(ReportInputs.read(spark, data_dir, clock))

    def process_batch(points: DataFrame, batch: Batch) -> None:
        table.append(aggregate_cells(_filter_finite(points)), batch)

    run_foreach_batch(
        read_stream(spark, data_dir, "points", pace), process_batch, out_path, pace
    )
    value = summary_value(col("agg")).alias("value")
    return table.read().select(*CELL_KEYS, "point_count", value)


def stream_metric_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record each target's measurements that match a wildcard in the ``names`` table.

    This includes short-lived measurements that a 10-second lookback would miss.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_metric_discovery")
    timestamp_schema = (
        "first_ts timestamp, last_ts timestamp, first_received_at timestamp"
    )
    schema = f"db string, agg string, measurement string, {timestamp_schema}"
    combiner = Totals(["db", "agg", "measurement"], _TIMESTAMP_AGGS)
    table = IncrementalTable(spark, f"{out_path}/names", schema, combine=combiner)
    targets = read_table(spark, data_dir, "targets")
    wildcards = wildcard_lines(read_table(spark, data_dir, "metric_lists"))

    def process_batch(points: DataFrame, batch: Batch) -> None:
        valid_points = _filter_finite(points).filter(col("measurement") != "")
        ts = col("ts")
        received_at = col("received_at")
        timestamped = valid_points.withColumns(
            {"first_ts": ts, "last_ts": ts, "first_received_at": received_at}
        )
        series = Totals(SERIES_KEYS, _TIMESTAMP_AGGS)(timestamped)
        measurements = Totals(["db", "measurement"], _TIMESTAMP_AGGS)(
            filter_by_targets(series, targets)
        )
        table.append(match_measurements(measurements, wildcards), batch)

    run_foreach_batch(
        read_stream(spark, data_dir, "points", pace), process_batch, out_path, pace
    )
    return table.read()


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest value of every series in the ``latest`` table, for status monitoring.

    A late sample never overwrites a newer one, but a correction to the latest sample is applied.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_latest_values")
    schema = f"{_SERIES_SCHEMA}, ts timestamp, value double, received_at timestamp"
    combiner = Greatest(SERIES_KEYS, ["ts", "received_at", "value"])
    table = IncrementalTable(spark, f"{out_path}/latest", schema, combine=combiner)

    def process_batch(points: DataFrame, batch: Batch) -> None:
        table.append(_filter_finite(points).dropna(subset="host"), batch)

    run_foreach_batch(
        read_stream(spark, data_dir, "points", pace), process_batch, out_path, pace
    )
    return table.read()


def stream_host_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = 30,
    measurement: str = CPU_USER,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each host's samples (CPU usage by default) into the ``sessions`` table.

    A gap longer than ``gap_seconds`` ends a session, and a late sample can merge two sessions.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_host_sessions")
    bounds_schema = "session_start timestamp, session_end timestamp"
    schema = f"db string, host string, {bounds_schema}, point_count bigint"
    combiner = Sessions(["db", "host"], gap_seconds)
    table = IncrementalTable(spark, f"{out_path}/sessions", schema, combine=combiner)

    def process_batch(points: DataFrame, batch: Batch) -> None:
        samples = (
            _filter_finite(points)
            .filter(col("measurement") == measurement)
            .dropna(subset="host")
        )
        # Pre-aggregate into buckets of gap_seconds, since all samples in one share a session.
        bucket = bucket_index(col("ts"), gap_seconds).alias("cell")
        partial_sessions = samples.groupBy("db", "host", bucket).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("point_count"),
        )
        table.append(materialize(partial_sessions.drop("cell")), batch)

    run_foreach_batch(
        read_stream(spark, data_dir, "points", pace), process_batch, out_path, pace
    )
    return table.read()


def _filter_finite(points: DataFrame) -> DataFrame:
    return points.filter(is_finite(col("value")))
