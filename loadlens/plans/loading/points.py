"""Jobs that ingest and upsert raw samples."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loadlens.functions.numbers import is_finite
from loadlens.functions.times import utc_day
from loadlens.operators.combining import GreatestSample
from loadlens.operators.upserts import upsert_in_batches
from loadlens.settings import SERIES_KEYS
from loadlens.sinks.incremental import IncrementalTable
from loadlens.sinks.tables import ACCEPTED, QUARANTINED, overwrite_partitions
from loadlens.sources.tables import SCHEMAS, read_table, require_columns
from loadlens.storage import StoragePath, resolve_output_folder, staged


def ingest_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Validate samples, write them partitioned by UTC day, and return an ingestion summary.

    A single pass with no shuffle writes ``points/outcome=accepted`` and
    ``points/outcome=quarantined``, the latter with a ``verdict`` of ``no_host``,
    ``no_measurement`` or ``bad_value``. Each day is subpartitioned by ``delivery``, which defaults
    to a name derived from ``data_dir``. A rerun overwrites only its own partitions, so late rows
    from another delivery are added to the same day. If it also contains the settings tables,
    ``out_dir`` can be the ``data_dir`` of reports and charts, which then prune day partitions
    outside their time windows.
    """
    require_columns(spark, data_dir, "points")
    delivery = delivery or _delivery_name(spark, data_dir)
    validation_status = (
        when(coalesce("host", lit("")) == "", "no_host")
        .when(col("measurement") == "", "no_measurement")
        .when(is_finite(col("value")), ACCEPTED)
        .otherwise("bad_value")
    )
    validated = read_table(spark, data_dir, "points").withColumns(
        {
            "verdict": validation_status,
            "outcome": when(validation_status == ACCEPTED, ACCEPTED).otherwise(
                QUARANTINED
            ),
            "day": utc_day(col("ts")),
            "delivery": lit(delivery),
        }
    )
    out = resolve_output_folder(spark, out_dir, "ingest_points")
    stored = overwrite_partitions(
        validated, f"{out}/points", "outcome", "day", "delivery"
    )
    return (
        stored.filter(col("delivery") == delivery)
        .groupBy("day", "db", "verdict")
        .agg(
            count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def upsert_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert samples into ``points``, batched by arrival day and keyed by series and timestamp.

    Keeps the latest ``received_at``, breaking ties by greatest value, so the upsert is idempotent
    and order-independent. Rows without a host or a finite value go to ``rejected_points`` and
    never overwrite valid data. The input is read once, and each batch is written without
    touching existing data.
    """
    out = resolve_output_folder(spark, out_dir, "upsert_points")
    points = read_table(spark, data_dir, "points")
    is_valid = col("host").isNotNull() & coalesce(is_finite(col("value")), lit(False))
    batch = when(is_valid, utc_day(col("received_at")).cast("string")).otherwise(
        QUARANTINED
    )
    keep_latest = GreatestSample(["received_at", "value"])
    table = IncrementalTable(
        spark, f"{out}/points", SCHEMAS["points"], combine=keep_latest
    )
    delivery = lit(_delivery_name(spark, data_dir))
    is_rejected = col("batch") == QUARANTINED
    with staged(points.withColumn("batch", batch), "batch") as batches:
        rejected = (
            batches.filter(is_rejected).drop("batch").withColumn("delivery", delivery)
        )
        overwrite_partitions(rejected, f"{out}/rejected_points", "delivery")
        upsert_in_batches(table, batches.filter(~is_rejected))
    return table.read().select(*SERIES_KEYS, "ts", "value", "received_at")


def _delivery_name(spark: SparkSession, data_dir: str) -> str:
    source = StoragePath(spark, data_dir).qualified
    return "from-" + hashlib.sha256(source.encode()).hexdigest()[:16]
