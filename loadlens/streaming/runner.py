"""Helpers to start, trigger and resume streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loadlens.sinks.incremental import Batch
from loadlens.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    If ``every`` is set to an interval such as ``"30 seconds"``, the query runs until stopped.
    Otherwise it processes the available files and terminates.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, config: TriggerConfig
) -> DataFrame:
    options = (
        {"maxFilesPerTrigger": str(config.files_per_batch)}
        if config.files_per_batch
        else {}
    )
    return stream_table(spark, data_dir, table, options)


def run_stream(writer: DataStreamWriter, out_dir: str, config: TriggerConfig) -> None:
    """Run a streaming query, resuming from the checkpoint under ``out_dir`` if there is one."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    out_dir: str,
    config: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch, with an ID that lets tables detect replays."""

    def process_with_id(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, ("stream", batch_id))

    run_stream(stream.writeStream.foreachBatch(process_with_id), out_dir, config)
