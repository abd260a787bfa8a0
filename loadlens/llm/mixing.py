"""Upsample and downsample documents so that each source reaches its target share of a corpus."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from loadlens.llm.words import word_count
from loadlens.operators.lookups import Lookup
from loadlens.operators.ordered import with_global_row_number
from loadlens.storage import materialize


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a source mix of ``budget`` times the corpus size.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_repeats`` times its size, and the shortfall is redistributed to the others by weight.

    Sampling variance can leave a source with few documents far from its target, so each source
    tries ``draws`` consecutive seeds starting at ``seed`` and uses the one that comes closest.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    draws: int = 1

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_repeats, self.draws - 1) < 0
        ):
            raise ValueError(
                "a recipe needs weights and a draw, and no number may be negative"
            )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``allocate_copies``. Columns are unchanged."""
    return explode_copies(_with_copy_counts(docs, config, size)).select("row.*")


def allocate_copies(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``size`` defaults to the word count of ``text``; null counts as 0. A source's sampling rate is
    ``target / source_size``. Each document gets ``floor(rate)`` copies, plus one more with
    probability equal to the fractional part. Sampling hashes ``doc_id`` and the seed, so it is
    consistent across reruns, task retries and rows with the same or a null id.

    A null source is treated as a separate source. A source of size 0 gets target 0 and no copies.
    Duplicate rows are each counted, empty input returns no rows, and other columns are ignored.
    """
    metric_cols = ("size", "source_size", "target", "copies")
    return _with_copy_counts(docs, config, size).select(
        "doc_id", "source", *metric_cols
    )


def explode_copies(allocations: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return allocations.withColumn("copy", explode(copy_indices))


def _with_copy_counts(
    docs: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    # Unlike the source, this join key is never null. It sorts null sources last.
    join_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    keyed_docs = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "source",
        size.alias("size"),
        join_key.alias("key"),
    )
    doc_sizes = materialize(keyed_docs.select("doc_id", "key", "size"))
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(_with_weights(sources, config.weights), config)
    source_lookup = Lookup.of(_with_seeds(targets, doc_sizes, config))
    return source_lookup.attach(keyed_docs, ["key"]).withColumn(
        "copies", _copy_count(col("seed"))
    )


def _copy_count(seed: Column) -> Column:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    uniform = shiftrightunsigned(xxhash64(seed, "doc_id"), 11) / float(1 << 53)
    return floor(rate) + (uniform < rate - floor(rate)).cast("long")


def _with_seeds(
    targets: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    def score_seed(seed: Column) -> Column:
        return struct(
            F.abs(F.sum(col("size") * _copy_count(seed)) - col("target")), seed
        )

    seeds = [
        lit(config.seed + i).cast("long").alias("seed") for i in range(config.draws)
    ]
    if len(seeds) == 1:
        return targets.select("*", *seeds)
    best_seed = least(*map(score_seed, seeds))["seed"].alias("seed")
    return (
        Lookup.of(targets)
        .attach(doc_sizes, ["key"])
        .groupBy(targets.columns)
        .agg(best_seed)
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    """Add each source's ``weight``. The result is materialized for reuse in later passes."""
    if isinstance(weights, Mapping):
        keys = lit(["1" if source is None else f"0{source}" for source in weights])
        weight_by_key = map_from_arrays(keys, lit(list(map(float, weights.values()))))
        weight = coalesce(try_element_at(weight_by_key, "key"), lit(0.0))
        return materialize(sources.withColumn("weight", weight))
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    numbered = with_global_row_number(sources, ["key"], "place")
    return numbered.withColumn("weight", lit(list(map(float, weights)))[weight_idx])


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by raising the share per unit weight until no more sources hit their cap."""
    size = col("source_size")
    weight = col("weight")
    cap, share = size * float(config.max_repeats), 0.0
    while True:
        is_capped = cap <= weight * share
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_share = (
            (config.budget * total_size - config.max_repeats * capped_size)
            / uncapped_weight
            if uncapped_weight
            else share
        )
        if next_share <= share:
            return sources.select(
                "key", size, least(cap, weight * share).alias("target")
            )
        share = next_share
