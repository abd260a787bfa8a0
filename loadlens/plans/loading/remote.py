"""Fetch series from each target's time-series server."""

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators.windows import ranges_to_windows
from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.tables import write_table
from loadlens.sources.remote import fetch_missing_responses, build_requests
from loadlens.sources.tables import read_table
from loadlens.storage import resolve_output_folder
from loadlens.tasks.fetching import Transport, http_get


def fetch_remote_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connections: int = 4,
    transport: Transport = http_get,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Fetch each listed metric's 10-second series for every target and time range.

    Responses are appended to ``responses.parquet`` as they arrive, so ``out_dir`` can serve as the
    ``data_dir`` of jobs that read responses. Requests are deduplicated, and a rerun sends only
    those without a stored response. Returns the ``requests`` table with one row per target, range
    and metric line, with status ``stored``, ``failed`` (with the error) or ``invalid``. Server
    errors do not fail the job.
    """
    out = resolve_output_folder(spark, out_dir, "fetch_remote_series")
    targets, metrics = (
        read_table(spark, data_dir, name) for name in ("targets", "metric_lists")
    )
    windows = ranges_to_windows(read_table(spark, data_dir, "time_ranges"), clock)
    requests = build_requests(targets, windows, metrics, bucketed=True)
    return write_table(
        fetch_missing_responses(out, requests, transport, connections),
        f"{out}/requests",
    )
