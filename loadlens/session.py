"""Spark session setup tuned for these jobs. Job results do not depend on these settings."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 type has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("loadlens").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    cores = cores or os.cpu_count()
    local_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(1 << 20),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    return build_session(f"local[{cores}]", {**local_conf, **(conf or {})})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
