"""Batched upserts into a table that keeps one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from loadlens.sinks.incremental import IncrementalTable


def upsert_in_batches(table: IncrementalTable, batched_df: DataFrame) -> None:
    """Upsert each ``batch`` of ``batched_df``, which is stored by batch, into ``table`` in order.

    The table records a fingerprint of every batch, so a rerun skips batches already applied
    unless their rows have changed. Upserting a row is idempotent.
    """
    checksum = F.sum(F.hash(*batched_df.drop("batch").columns))
    fingerprints = batched_df.groupBy("batch").agg(concat_ws("/", count("*"), checksum))
    for batch_id, fingerprint in sorted(fingerprints.collect()):
        table.append(
            batched_df.filter(col("batch") == batch_id), (batch_id, fingerprint)
        )
