"""Schemas and readers for the input tables, each a Parquet file or folder ``NAME.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadlens.functions.numbers import is_finite
from loadlens.settings import FILE_BYTES
from loadlens.storage import StoragePath, materialize

SCHEMAS = {
    "points": (
        "host string, db string, measurement string, ts timestamp, value double, "
        "received_at timestamp"
    ),
    "targets": "target_id bigint, endpoint string, db string, host_pattern string, alias string",
    "time_ranges": "range_id bigint, start_local timestamp_ntz, end_local timestamp_ntz",
    "metric_lists": "metric_id bigint, agg string, measurement string",
    "transform_specs": (
        "spec_id bigint, spec_dir string, op string, new_name string, inputs array<string>"
    ),
    "config_files": "path string, content string",
    "result_files": "path string, modified_at timestamp, content string",
    "runs": "run_id bigint, db string, workload string, submitted_at timestamp",
    "submit_logs": "run_id bigint, line_no int, line string",
    "stage_logs": "run_id bigint, line_no int, line string",
    "responses": "response_id bigint, server string, fetched_at timestamp, body string",
    "rule_files": "path string, content string",
    "recorded_answers": (
        "answer_id bigint, endpoint string, db string, host_pattern string, agg string, "
        "measurement string, start_utc timestamp, end_utc timestamp, step_seconds int, "
        "fetched_at timestamp, body string"
    ),
}

# Multiplied by the default FILE_BYTES, this gives 128 MB, the typical Parquet row group size.
_UNSPLIT_FILES = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def points_path(spark: SparkSession, data_dir: str) -> str:
    """Locate ``points``, falling back to the ``day``-partitioned output of ``ingest_points``."""
    default_path = table_path(data_dir, "points")
    ingested_path = f"{data_dir}/points/outcome=accepted"
    return next(
        (
            path
            for path in (default_path, ingested_path)
            if StoragePath(spark, path).exists()
        ),
        default_path,
    )


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = spark.read.schema(SCHEMAS["points"]).parquet(points_path(spark, data_dir))
    return points.drop("delivery")


def read_samples(spark: SparkSession, data_dir: str, *measurements: str) -> DataFrame:
    """Read the points with a finite value, optionally filtered to the given measurements."""
    samples = read_points(spark, data_dir).filter(is_finite(col("value")))
    return (
        samples.filter(col("measurement").isin(*measurements))
        if measurements
        else samples
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of whole files or responses, whose rows cost far more to parse than to read.

    Tables too small for Spark to split are first repartitioned across all cores.
    """
    table = read_table(spark, data_dir, name)
    if StoragePath(
        spark, table_path(data_dir, name)
    ).size() > _UNSPLIT_FILES * FILE_BYTES.of(spark):
        return table
    return materialize(table.repartition(spark.sparkContext.defaultParallelism))


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the stored table lacks a declared column, which Spark would fill with nulls."""
    stored_columns = spark.read.parquet(table_path(data_dir, name)).columns
    missing = [
        column
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in stored_columns
    ]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table as a file stream. ``options`` are passed to Spark's file source."""
    path = table_path(data_dir, name)
    if not StoragePath(spark, path).is_folder():
        # The file source only accepts a single file if its path is a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**(options or {})).parquet(path)
    )
