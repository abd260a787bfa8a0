"""Combiners that merge rows by key, with the same result regardless of how rows were batched."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from loadlens.functions.times import bucket_index
from loadlens.operators.bundles import repartition_packed
from loadlens.operators.intervals import merge_sessions
from loadlens.settings import SERIES_KEYS, num_partitions_for_rows

SUMMARY_TOTALS = {"point_count": "sum", "sum_value": "sum", "max_value": "max"}

_SAMPLE_KEYS = (*SERIES_KEYS, "ts")
_SAMPLES_PER_TASK = 1_000_000

# Size of the bitmap of sample key hashes, in 64-bit words.
_BITMAP_WORDS = 1 << 19


class Totals(NamedTuple):
    """Aggregates each column per key with the ``sum``, ``min`` or ``max`` given in ``columns``.

    Input that comes directly from a grouping by the keys is already aggregated and passes through.
    """

    keys: Sequence[str]
    columns: Mapping[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            call_function(agg, col(name)).alias(name)
            for name, agg in self.columns.items()
        )
        grouped = rows.groupBy(*self.keys).agg(*agg_exprs)
        return rows.to(grouped.schema) if _is_unique_by(rows, self.keys) else grouped


class Greatest(NamedTuple):
    """Keeps the greatest row per key, comparing the ``ranking`` columns in order.

    Using an aggregate drops lower-ranked rows before the shuffle, however many a key has.
    """

    keys: Sequence[str]
    ranking: Sequence[str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        top_rows = rows.groupBy(*self.keys).agg(
            F.max(struct(*self.ranking)).alias("best")
        )
        return top_rows.select(*self.keys, "best.*")


class GreatestSample(NamedTuple):
    """``Greatest`` per series and timestamp, for tables with few duplicate sample keys."""

    ranking: Sequence[str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        num_partitions = num_partitions_for_rows(
            rows.sparkSession, rows.count(), _SAMPLES_PER_TASK
        )
        with_minute = rows.select(
            *_SAMPLE_KEYS, *self.ranking, bucket_index(col("ts"), 60).alias("minute")
        )
        partitioned = repartition_packed(
            with_minute, ["db", "host", "minute"], num_partitions, totals={}
        )
        return Greatest([*_SAMPLE_KEYS, "minute"], self.ranking)(partitioned).drop(
            "minute"
        )

    def across(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge individually deduplicated ``layers``, shuffling only potential duplicates.

        An hour's *main* layer is the one with the most samples. A sample in two layers must appear
        outside its main layer, so keys from non-main layers are hashed into a bitmap, and rows
        whose bit is unset skip the shuffle. Both broadcasts are bounded: one by the number of
        hours, the other by the size of the bitmap.
        """
        hour = coalesce(bucket_index(col("ts"), 3600), lit(0))
        tagged_layers = (
            layer.withColumn("layer", lit(i)) for i, layer in enumerate(layers)
        )
        rows = reduce(DataFrame.union, tagged_layers).withColumn("hour", hour)
        counts = rows.groupBy("hour", "layer").count()
        main_layers = counts.groupBy("hour").agg(
            F.max(struct("count", "layer"))["layer"].alias("main")
        )
        hashed = rows.withColumn(
            "spot", xxhash64(*_SAMPLE_KEYS).bitwiseAND(64 * _BITMAP_WORDS - 1)
        )
        hashed = hashed.withColumn("word", shiftright("spot", 6))
        bit_mask = expr("shiftleft(1L, int(spot % 64))")
        non_main_rows = hashed.join(broadcast(main_layers), "hour").filter(
            col("layer") != col("main")
        )
        bitmap = non_main_rows.groupBy("word").agg(bit_or(bit_mask).alias("marks"))
        probed = hashed.join(broadcast(bitmap), "word", "left")
        columns = layers[0].columns
        is_candidate = coalesce("marks", lit(0)).bitwiseAND(bit_mask) != 0
        deduplicated = Greatest(_SAMPLE_KEYS, self.ranking)(probed.filter(is_candidate))
        return probed.filter(~is_candidate).select(columns).unionByName(deduplicated)


class Sessions(NamedTuple):
    """Merges intervals at most ``gap_seconds`` apart into sessions, per key."""

    keys: Sequence[str]
    gap_seconds: int

    def __call__(self, rows: DataFrame) -> DataFrame:
        return merge_sessions(rows, self.keys, self.gap_seconds)


Combiner = Totals | Greatest | GreatestSample | Sessions

COMBINERS = {cls.__name__: cls for cls in (Totals, Greatest, GreatestSample, Sessions)}


def _is_unique_by(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether Spark can infer from the query plan alone that ``keys`` are unique."""
    return rows.select(*keys)._jdf.queryExecution().analyzed().distinctKeys().nonEmpty()
