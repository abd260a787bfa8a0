"""Track which time buckets contain samples, using bitmaps with 64 buckets per word."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    call_function,
    col,
    greatest,
    lag,
    length,
    lit,
    shiftright,
    split,
)

from loadlens.functions.times import bucket_index


def build_bucket_bitmaps(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and non-empty ``word``, with ``bits`` marking filled buckets."""
    bucket = bucket_index(col("ts"))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), bucket.bitwiseAND(63).cast("int")
    )
    grouped = samples.groupBy(*keys, shiftright(bucket, 6).alias("word"))
    return grouped.agg(bit_or(bit_mask).alias("bits"))


def summarise_coverage(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``filled`` count, first and last bucket, and longest gap (``hole``).

    A group has at most one word per 11 minutes of its time window, so one task can sort it.
    """
    words = bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))
    bit_string = F.bin("bits")
    trimmed_bits = btrim(bit_string, lit("0"))
    last_bucket = col("word") * 64 + length(bit_string) - 1
    first_bucket = last_bucket - length(trimmed_bits) + 1
    gap_within_word = length(array_max(split(trimmed_bits, "1")))
    gap_between_words = (
        first_bucket
        - lag(last_bucket).over(Window.partitionBy(*keys).orderBy("word"))
        - 1
    )
    return (
        words.withColumn("hole", greatest(gap_within_word, gap_between_words))
        .groupBy(*keys)
        .agg(
            F.sum(bit_count("bits")).alias("filled"),
            F.min(first_bucket).alias("first_filled"),
            F.max(last_bucket).alias("last_filled"),
            F.max("hole").alias("hole"),
        )
    )
