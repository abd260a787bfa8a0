"""Pack samples into arrays to shrink shuffles, as their keys are far larger than their values."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrays_zip, flatten, inline, zip_with

from loadlens.tasks.bundling import bundle_named_rows, bundle_rows


def repartition_packed(
    df: DataFrame,
    partition_keys: Sequence[str],
    num_partitions: int,
    totals: Mapping[str, str],
) -> DataFrame:
    """Repartition by ``partition_keys``, so groupings that include them need no further shuffle.

    Nearby rows of a group are shuffled as one row of arrays. Rows that differ only in the
    ``totals`` columns are partially aggregated map-side by ``sum``, ``min`` or ``max``, so a hot
    key shrinks before the shuffle. With empty ``totals``, this drops some exact duplicates.
    """
    packed = df.mapInArrow(
        partial(bundle_rows, list(partition_keys), totals),
        _packed_schema(df, partition_keys),
    )
    return unpack_rows(
        packed.repartition(num_partitions, *partition_keys),
        df.drop(*partition_keys).columns,
    )


def repartition_dict_encoded(
    df: DataFrame,
    partition_keys: Sequence[str],
    num_partitions: int,
    totals: Mapping[str, str],
    encoded_column: str,
    sort_order: Sequence[str | Column],
) -> DataFrame:
    """Like ``repartition_packed``, storing each wide ``encoded_column`` value once per packed row.

    Each partition sorts its packed rows by ``sort_order``, an ordering over ``partition_keys``.
    There are far fewer packed rows than input rows, and presorting them makes a later sort cheap.
    """
    pack = partial(bundle_named_rows, list(partition_keys), encoded_column, totals)
    packed = df.mapInArrow(
        pack, f"{_packed_schema(df, partition_keys)}, _repeats array<int>"
    )
    partitioned = packed.repartition(
        num_partitions, *partition_keys
    ).sortWithinPartitions(*sort_order)
    decoded = flatten(zip_with(encoded_column, "_repeats", array_repeat))
    return unpack_rows(
        partitioned.withColumn(encoded_column, decoded).drop("_repeats"),
        df.drop(*partition_keys).columns,
    )


def unpack_rows(packed: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Explode the equal-length ``array_columns`` into one row per position."""
    return packed.select(
        *packed.drop(*array_columns).columns, inline(arrays_zip(*array_columns))
    )


def _packed_schema(df: DataFrame, partition_keys: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {dtype}" if name in partition_keys else f"{name} array<{dtype}>"
        for name, dtype in df.dtypes
    )
