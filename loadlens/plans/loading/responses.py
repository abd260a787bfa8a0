"""Jobs that parse stored JSON responses from the time-series server into sample tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, year

from loadlens.functions.times import utc_day
from loadlens.operators.combining import Greatest
from loadlens.operators.upserts import upsert_in_batches
from loadlens.sinks.incremental import IncrementalTable
from loadlens.sinks.tables import ACCEPTED, QUARANTINED, write_table
from loadlens.sources.responses import parse_response_samples
from loadlens.sources.tables import read_documents
from loadlens.storage import materialize, resolve_output_folder, staged

_POSITION_COLUMNS = ("response_id", "result_no", "series_no", "pair_no")
_SAMPLE_KEYS = ("server", "measurement", "fn", "ts")
_SERIES_SCHEMA = (
    "server string, measurement string, fn string, ts timestamp, value double, "
    "fetched_at timestamp, response_id bigint, result_no int, series_no int, pair_no int"
)


def load_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten responses into one row per sample. Non-numeric and non-finite values become null.

    A single pass writes ``samples/outcome=accepted`` and ``samples/outcome=quarantined``. The
    latter holds malformed bodies, error responses and samples with invalid timestamps, described
    by ``problem`` and ``detail``.
    """
    samples = parse_response_samples(read_documents(spark, data_dir, "responses"))
    outcome = when(isnull("ts"), QUARANTINED).otherwise(ACCEPTED).alias("outcome")
    sample_columns = [*_POSITION_COLUMNS, *_SAMPLE_KEYS, "value"]
    validated = samples.select(*sample_columns, "problem", "detail", outcome)
    out = resolve_output_folder(spark, out_dir, "load_responses")
    stored = write_table(validated, f"{out}/samples", "outcome")
    return stored.filter(col("outcome") == ACCEPTED).select(*sample_columns)


def upsert_response_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert samples from repeated fetches into the ``series`` table, batched by fetch year.

    Keeps the latest fetch per series and timestamp, breaking ties by last position in the
    responses. Nulls never overwrite values, and a timestamp missing from a newer response keeps
    its existing value.
    """
    samples = parse_response_samples(read_documents(spark, data_dir, "responses"))
    valid_samples = materialize(samples.drop("problem", "detail")).dropna(
        subset=["ts", "value"]
    )
    out = resolve_output_folder(spark, out_dir, "upsert_response_series")
    keep_latest = Greatest(_SAMPLE_KEYS, ["fetched_at", *_POSITION_COLUMNS, "value"])
    table = IncrementalTable(
        spark, f"{out}/series", _SERIES_SCHEMA, combine=keep_latest
    )
    fetch_year = year(utc_day(col("fetched_at"))).cast("string")
    with staged(valid_samples.withColumn("batch", fetch_year), "batch") as batches:
        upsert_in_batches(table, batches)
    return table.read().select(*_SAMPLE_KEYS, "value", "response_id", "fetched_at")
