"""Build the host report from time-series server responses, for users without raw samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, struct, when

from loadlens.functions.arrays import collect_in_order
from loadlens.operators.lookups import cross_join_settings
from loadlens.operators.reports import report_metrics, report_rows
from loadlens.operators.windows import ranges_to_windows
from loadlens.plans.reports.hosts import ROW_KEYS
from loadlens.session import run_concurrently
from loadlens.settings import DEFAULT_TIME_CONFIG, REPORT_FILE, TimeConfig
from loadlens.sinks.files import write_text_files
from loadlens.sinks.reports import LABELS, data_line, header_line
from loadlens.sinks.tables import write_table
from loadlens.sources.remote import (
    REQUEST_KEYS,
    fetch_missing_responses,
    build_requests,
)
from loadlens.sources.responses import parse_scalar_responses
from loadlens.sources.tables import read_documents, read_table
from loadlens.storage import ScratchFolder, materialize, resolve_output_folder
from loadlens.tasks.fetching import Transport, http_get

_REQUEST_KEYS = [
    "endpoint",
    "db",
    "host_pattern",
    "agg",
    "measurement",
    "start_utc",
    "end_utc",
]


def report_from_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ask_servers: bool = False,
    connections: int = 4,
    transport: Transport = http_get,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Build the host report from server responses, with one aggregate value per request.

    Uses each request's latest successful response in ``recorded_answers``, or queries the targets'
    servers if ``ask_servers`` is set. Cell status is ``ok``, ``empty``, ``failed`` or
    ``unanswered``. Writes ``query_results/all_hosts_output.csv``, and ``missing_answers`` with the
    reason for each ``failed`` or ``unanswered`` cell.
    """
    out = resolve_output_folder(spark, out_dir, "report_from_answers")
    targets = read_table(spark, data_dir, "targets")
    windows = ranges_to_windows(read_table(spark, data_dir, "time_ranges"), clock)
    metrics = report_metrics(read_table(spark, data_dir, "metric_lists"))
    rows = report_rows(
        targets, windows, clock, "endpoint", "host_pattern", "start_utc", "end_utc"
    )
    if ask_servers:
        requests = build_requests(targets, windows, metrics, bucketed=False)
        outcomes = _fetch_live_outcomes(out, requests, transport, connections)
        join_keys = list(REQUEST_KEYS)
    else:
        outcomes = _select_best_attempts(
            read_documents(spark, data_dir, "recorded_answers")
        )
        join_keys = _REQUEST_KEYS
    cells = materialize(
        cross_join_settings(rows, metrics)
        .join(outcomes, join_keys, "left")
        .select(
            *REQUEST_KEYS,
            *LABELS,
            "column_name",
            _status(),
            "answer_id",
            "value",
            "problem",
        )
    )

    missing = cells.filter(col("answer_id").isNull())
    reason = coalesce("problem", lit("never asked")).alias("reason")
    run_concurrently(
        spark,
        lambda: write_table(
            missing.select(*REQUEST_KEYS, "status", reason), f"{out}/missing_answers"
        ),
        lambda: _write_report(out, rows, metrics, cells),
    )
    return cells.drop("problem")


def _select_best_attempts(responses: DataFrame) -> DataFrame:
    """Return each request's latest success, else its latest failure, without shuffling bodies."""
    attempts = parse_scalar_responses(responses.filter(col("step_seconds") == 0))
    sort_key = struct(isnull("problem"), "fetched_at", "answer_id", "value", "problem")
    best_attempts = attempts.groupBy(*_REQUEST_KEYS).agg(F.max(sort_key).alias("best"))
    return _select_outcomes(
        best_attempts.select(*_REQUEST_KEYS, "best.*"), _REQUEST_KEYS
    )


def _fetch_live_outcomes(
    out: str, requests: DataFrame, transport: Transport, connections: int
) -> DataFrame:
    """Refetch responses, since new samples change aggregates, and store them with the report."""
    spark = requests.sparkSession
    responses_dir = ScratchFolder(spark, out, "answers").path
    results = fetch_missing_responses(responses_dir, requests, transport, connections)
    responses = parse_scalar_responses(read_table(spark, responses_dir, "responses"))
    failed = results.filter(col("status") == "failed").withColumn(
        "problem", col("error")
    )
    attempts = results.join(responses, "response_id").unionByName(
        failed, allowMissingColumns=True
    )
    return _select_outcomes(
        attempts.withColumnRenamed("response_id", "answer_id"), list(REQUEST_KEYS)
    )


def _select_outcomes(attempts: DataFrame, keys: list[str]) -> DataFrame:
    successful_response_id = when(isnull("problem"), col("answer_id")).alias(
        "answer_id"
    )
    return attempts.select(*keys, successful_response_id, "value", "problem")


def _status() -> Column:
    return (
        when(col("problem").isNotNull(), "failed")
        .when(isnull("answer_id"), "unanswered")
        .when(isnull("value"), "empty")
        .otherwise("ok")
        .alias("status")
    )


def _write_report(
    out: str, rows: DataFrame, metrics: DataFrame, cells: DataFrame
) -> None:
    path = lit(REPORT_FILE).alias("path")
    sort_keys = ["metric_id"]
    header = metrics.agg(
        path, header_line(collect_in_order(col("column_name"), sort_keys))
    )
    values = cells.groupBy(*ROW_KEYS).agg(
        collect_in_order(col("value"), sort_keys).alias("values")
    )
    rows_with_values = rows.join(values, list(ROW_KEYS), "left")
    line = data_line(coalesce("values", array()))
    write_text_files(
        out, header, rows_with_values.select(path, line, *ROW_KEYS), ROW_KEYS
    )
