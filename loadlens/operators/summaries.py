"""Partial aggregates (count, sum and max) that can be merged across hosts, buckets and batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loadlens.functions.arrays import select_by_name
from loadlens.functions.times import bucket_start
from loadlens.settings import BUCKET_SECONDS, SERIES_KEYS

SUMMARY_COLUMNS = ("point_count", "sum_value", "max_value")
SUMMARY_SCHEMA = "point_count bigint, sum_value double, max_value double"

# The aggregates that can be derived from a summary, and those that depend on each of its columns.
SUMMARY_AGGS = ("mean", "sum", "max")
AGGS_BY_SUMMARY_COLUMN = {
    "point_count": ["mean"],
    "sum_value": ["mean", "sum"],
    "max_value": ["max"],
}


def merge_summaries(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("point_count").alias("point_count"),
        F.sum("sum_value").alias("sum_value"),
        F.max("max_value").alias("max_value"),
    )


def summarize(samples: DataFrame, *keys: str | Column) -> DataFrame:
    """Summarize each group. Map-side aggregation reduces a hot key to one row per task."""
    return samples.groupBy(*keys).agg(
        count("*").alias("point_count"),
        F.sum("value").alias("sum_value"),
        F.max("value").alias("max_value"),
    )


def as_summaries(samples: DataFrame) -> DataFrame:
    """Convert each sample to a single-point summary."""
    value = col("value")
    point_count = lit(1).cast("long")
    return samples.withColumns(
        {"point_count": point_count, "sum_value": value, "max_value": value}
    )


def summarize_by_bucket(
    samples: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Summarize samples by series and ``bucket_start``. Empty buckets are omitted."""
    bucket = bucket_start(col("ts"), bucket_seconds).alias("bucket_start")
    return summarize(samples.filter(col("host").isNotNull()), *SERIES_KEYS, bucket)


def mean_value() -> Column:
    return col("sum_value") / col("point_count")


def summary_columns() -> list[Column]:
    """Return a summary's output columns, including the derived mean."""
    point_count, sum_value, max_value = map(col, SUMMARY_COLUMNS)
    return [point_count, sum_value, mean_value().alias("mean_value"), max_value]


def summary_agg_columns(aggs: Sequence[str]) -> list[Column]:
    """Return one column per aggregate in ``aggs``, aliased to its name."""
    return [_agg_expressions()[name].alias(name) for name in aggs]


def summary_value(agg: Column) -> Column:
    """Return the value of the aggregate named by ``agg``, or null for a missing summary."""
    return select_by_name(agg, _agg_expressions())


def _agg_expressions() -> dict[str, Column]:
    return {"mean": mean_value(), "sum": col("sum_value"), "max": col("max_value")}
