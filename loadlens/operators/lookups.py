"""Joins against lookup tables that are usually small. Measured size decides the join strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from loadlens.operators.skew import Transform, hot_key_condition
from loadlens.settings import BROADCAST_BYTES, INLINE_ROWS, num_shuffle_partitions
from loadlens.storage import materialize, materialize_with_metrics

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MAX_LITERAL_LENGTH = 32 << 10


def estimate_row_bytes(df: DataFrame) -> Column:
    """Conservatively estimate each row's size in bytes from its JSON encoding."""
    return octet_length(to_json(struct(*df.columns))).cast("long")


class Lookup:
    """The smaller side of a join whose other side may have hot keys.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys
    are salted: their rows are spread over one salt value per task, and the matching lookup rows
    are replicated for each salt.
    """

    def __init__(self, df: DataFrame, size_bytes: int | None):
        self.frame = df
        self.is_empty = not size_bytes
        self.is_small = self.is_empty or size_bytes <= BROADCAST_BYTES.of(
            df.sparkSession
        )

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by materializing ``df`` and estimating its size in the same pass."""
        materialized, metrics = materialize_with_metrics(
            df, size=F.sum(estimate_row_bytes(df))
        )
        return cls(materialized, metrics["size"])

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup on ``keys``; ``how`` is ``inner`` or ``left``."""
        left, right, join_keys = self._sides(df, keys)
        return left.join(right, join_keys, how).drop("_lane")

    def exclude(
        self, df: DataFrame, keys: Sequence[str], condition: Column
    ) -> DataFrame:
        """Anti-join ``df`` to the lookup, dropping rows that match on ``keys`` and ``condition``."""
        left, right, join_keys = self._sides(df, keys)
        right = right.withColumnsRenamed({key: f"_other_{key}" for key in join_keys})
        key_conditions = [col(key) == col(f"_other_{key}") for key in join_keys]
        return left.join(right, [*key_conditions, condition], "left_anti").drop("_lane")

    def rereadable(self, joined: DataFrame) -> DataFrame:
        """Materialize a result of ``attach`` if reusing it would otherwise repeat a shuffle."""
        return joined if self.is_small else materialize(joined)

    def _sides(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        if self.is_small:
            return df, broadcast(self.frame), list(keys)
        is_hot = hot_key_condition(df, keys)
        if is_hot is None:
            return df, self.frame.hint("merge"), list(keys)
        num_salts = when(is_hot, num_shuffle_partitions(df.sparkSession)).otherwise(1)
        return (
            _with_salt(df, num_salts),
            _explode_salts(self.frame, num_salts),
            [*keys, "_lane"],
        )


class MeasurementFilter:
    """Filter rows by an allowlist of measurements. A short list is pushed down to the scan.

    Unless ``is_small`` is true, filtering requires a shuffle, so aggregate first if possible.
    """

    def __init__(self, allowlist: DataFrame):
        names = allowlist.select("measurement")
        collected_names = collect_if_small(names)
        self._few = (
            collect_if_small(names.distinct())
            if collected_names is None
            else collected_names
        )
        self._many = Lookup.of(names.distinct()) if self._few is None else None
        self.is_small = self._many is None or self._many.is_small

    def keep(self, df: DataFrame) -> DataFrame:
        if self._many is None:
            return df.filter(col("measurement").isin(sorted(set(self._few))))
        return self._many.attach(df, ["measurement"])


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).drop("id")


def make_cross_join_step(settings: DataFrame) -> Transform:
    """Return a transform that cross joins its input with ``settings``.

    A small table is inlined as a literal and exploded, with no join or shuffle.
    A large one uses a salted join to spread the fan-out over all tasks.
    """
    json_rows = collect_if_small(
        settings.select(to_json(struct(*settings.columns), _JSON_TIMESTAMP_OPTIONS))
    )
    if json_rows is None:
        return lambda df: _salted_cross_join(df, settings)
    literal = from_json(
        lit(f"[{','.join(json_rows)}]"),
        ArrayType(settings.schema),
        _JSON_TIMESTAMP_OPTIONS,
    )
    return lambda df: df.select("*", inline(literal))


def cross_join_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``settings``; see ``make_cross_join_step``."""
    return make_cross_join_step(settings)(df)


def filter_measurements(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the rows whose measurement is in ``allowlist``."""
    return MeasurementFilter(allowlist).keep(df)


def collect_if_small(df: DataFrame) -> list[str] | None:
    """Collect a single column's non-null values, or return None if too many or too long to inline."""
    limit = INLINE_ROWS.of(df.sparkSession)
    text = col("text")
    short_text = when(octet_length(text) <= _MAX_LITERAL_LENGTH, text)
    values = [
        row[0] for row in df.toDF("text").dropna().select(short_text).take(limit + 1)
    ]
    return values if len(values) <= limit and None not in values else None


def _salted_cross_join(df: DataFrame, settings: DataFrame) -> DataFrame:
    num_partitions = num_shuffle_partitions(df.sparkSession)
    salted = _with_salt(
        df.repartition(num_partitions), lit(num_partitions)
    ).repartition(num_partitions, "_lane")
    return salted.join(_explode_salts(settings, lit(num_partitions)), "_lane").drop(
        "_lane"
    )


def _with_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    # Unlike a random salt, this is stable across task retries. Unlike a hash, it spreads duplicates.
    return df.withColumn("_lane", spark_partition_id() % num_salts)


def _explode_salts(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_lane", explode(sequence(lit(0), num_salts - 1))).hint(
        "merge"
    )
