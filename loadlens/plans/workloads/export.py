"""Back up and restore the raw points of completed load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    lit,
    shiftright,
    spark_partition_id,
)

from loadlens.operators.windows import WindowIndex
from loadlens.plans.inputs import read_measured_runs
from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.incremental import IncrementalTable
from loadlens.sinks.tables import write_table
from loadlens.sources.tables import SCHEMAS, read_table
from loadlens.storage import resolve_output_folder

# Partitioning by run would create millions of small files, so 256 consecutive ids share a bucket.
_BUCKET_BITS = 8

_MANIFEST_SCHEMA = (
    "run_id bigint, point_count bigint, host_count bigint, measurement_count bigint, "
    "first_ts timestamp, last_ts timestamp"
)


def export_run_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Back up every measured run's raw points, unchanged, and return the manifest.

    An export contains all rows of the run's db in its untrimmed period. Exports are clustered by
    run, so ``restore_run`` can read one without a full scan. Manifest statistics are computed
    from the written data. A rerun exports only the runs missing from the manifest.
    """
    output_folder = resolve_output_folder(spark, out_dir, "export_run_points")
    manifest = _manifest_table(spark, output_folder)
    pending_runs = read_measured_runs(spark, data_dir, clock).join(
        manifest.read(), "run_id", "left_anti"
    )
    periods = WindowIndex(pending_runs, "run_id")
    points = read_table(spark, data_dir, "points")
    if not periods.windows.isEmpty():
        # An interrupted attempt is never committed to the manifest, so a retry reuses its number
        # and overwrites its output.
        attempt = (manifest.last_mark("attempt") or 0) + 1
        clustered = _cluster_by_run(
            periods.inside(points).select("run_id", *points.columns)
        )
        exported = write_table(
            clustered, f"{output_folder}/points/attempt={attempt}", "shelf"
        )
        entries = periods.windows.join(
            _summarize_exports(exported), "run_id", "left"
        ).fillna(0)
        manifest.append(
            entries.withColumn("attempt", lit(attempt)), ("attempt", attempt)
        )
    return manifest.read().drop("attempt")


def restore_run(spark: SparkSession, out_dir: str, run_id: int) -> DataFrame:
    """Read one run's exported points. Raises ``KeyError`` if the run is not in the manifest."""
    entry = (
        _manifest_table(spark, out_dir).read().filter(col("run_id") == run_id).first()
    )
    if entry is None:
        raise KeyError(f"run {run_id} has not been exported to {out_dir}")
    if entry["point_count"] == 0:
        return spark.createDataFrame([], SCHEMAS["points"])
    partition_path = (
        f"{out_dir}/points/attempt={entry['attempt']}/shelf={run_id >> _BUCKET_BITS}"
    )
    points = spark.read.schema(f"run_id bigint, {SCHEMAS['points']}").parquet(
        partition_path
    )
    return points.filter(col("run_id") == run_id).drop("run_id")


def _manifest_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{out_dir}/manifest", f"{_MANIFEST_SCHEMA}, attempt int"
    )


def _cluster_by_run(points: DataFrame) -> DataFrame:
    """Range-partition and sort the points by run, splitting large runs by source partition."""
    partition_columns = {
        "shelf": shiftright("run_id", _BUCKET_BITS),
        "origin": spark_partition_id(),
    }
    repartitioned = points.withColumns(partition_columns).repartitionByRange(
        "run_id", "origin"
    )
    return repartitioned.drop("origin").sortWithinPartitions("shelf", "run_id")


def _summarize_exports(exports: DataFrame) -> DataFrame:
    series_stats = exports.groupBy("run_id", "host", "measurement").agg(
        count("*").alias("rows"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return series_stats.groupBy("run_id").agg(
        F.sum("rows").alias("point_count"),
        countDistinct("host").alias("host_count"),
        countDistinct("measurement").alias("measurement_count"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
