"""Parquet writers. Each returns the table read back from storage to avoid recomputing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Writer options for large tables with roughly one row per sample.
ZSTD_OPTIONS = {"compression": "zstd"}

# Each chunk of a group spans 32 consecutive IDs.
_CHUNK_BITS = 5


def write_table(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite the table with ``df``. ``options`` are passed to Spark's Parquet writer."""
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )
    return _read_back(df, path)


def write_sorted(df: DataFrame, path: str, *order_by: str) -> DataFrame:
    """Write a table that is globally sorted by ``order_by`` when read in file name order."""
    return write_table(df.orderBy(*order_by), path)


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Write a table clustered by ``keys`` to enable data skipping for filters on them.

    Unlike partitioning by key, this produces few files even with many small groups.
    """
    return write_table(cluster_by_keys(df, keys, id_column), path)


def cluster_by_keys(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Cluster rows as ``write_clustered`` does, so large columns can be added after the shuffle.

    A group that spans many values of ``id_column`` is split into chunks across tasks.
    """
    chunked = df.withColumn("_piece", shiftright(id_column, _CHUNK_BITS))
    rebalanced = chunked.hint("rebalance", col(keys[0]), col("_piece")).drop("_piece")
    return rebalanced.sortWithinPartitions(*keys)


def overwrite_partitions(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df``, leaving the others unchanged."""
    return write_table(
        df, path, *partition_by, partitionOverwriteMode="dynamic", **options
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
