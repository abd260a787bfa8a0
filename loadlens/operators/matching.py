"""Resolve host and measurement patterns once per distinct name rather than once per sample."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    pmod,
    rlike,
    sequence,
    split,
    transform,
    when,
)

from loadlens.functions.arrays import evaluate_once
from loadlens.functions.patterns import (
    partial_match_regex,
    is_literal_pattern,
    literal_prefix,
    full_match_regex,
)
from loadlens.operators.lookups import Lookup, cross_join_settings
from loadlens.operators.skew import Transform
from loadlens.settings import FAN_OUT, num_shuffle_partitions
from loadlens.storage import materialize

_PREFIX_LENGTHS = (16, 8, 4, 0)
_SALTS_PER_SQRT_TASKS = 4


def match_hosts(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each row of ``targets`` to every ``host`` in its ``db`` that matches ``host_pattern``.

    ``df`` is any DataFrame with ``db`` and ``host`` columns. A pattern must match the whole name,
    and an invalid one matches nothing.

    An equi-join on derived keys avoids testing every pattern against every host. Literal names
    join on the full host name, and other patterns on their literal prefix. Only a pattern with no
    usable prefix is tested against every host in its db. Prefix keys are salted, with more salts
    on a larger cluster, and non-literal patterns are replicated for each salt.
    """
    host = col("host")
    pattern = col("host_pattern")
    hosts = df.select("db", "host").filter(host.isNotNull()).distinct()
    num_salts = _SALTS_PER_SQRT_TASKS * math.isqrt(
        num_shuffle_partitions(df.sparkSession)
    )
    keyed_hosts = hosts.withColumn("_key", explode(_host_join_keys(host, num_salts)))
    keyed_targets = (
        targets.withColumn("_regex", full_match_regex(pattern))
        .filter(col("_regex").isNotNull())
        .withColumn("_key", explode(_pattern_join_keys(pattern, num_salts)))
    )
    candidates = keyed_hosts.join(keyed_targets, ["db", "_key"])
    return candidates.filter(rlike(host, col("_regex"))).select(
        *targets.columns, "host"
    )


def map_hosts_to_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Map each ``db`` and ``host`` in ``df`` to every matching ``target_id``."""
    return match_hosts(df, targets.select("target_id", "db", "host_pattern")).drop(
        "host_pattern"
    )


def with_host_counts(matches: DataFrame) -> DataFrame:
    """Add the target's host count to each target-host match as ``hosts``."""
    materialized = materialize(matches)
    counts = materialized.groupBy(col("target_id").alias("of")).agg(
        F.count("*").alias("hosts")
    )
    return materialized.join(counts, col("target_id").eqNullSafe(col("of"))).drop("of")


def join_targets(host_aggregates: DataFrame, targets: DataFrame) -> DataFrame:
    """Join rows already aggregated by host to every target that matches their host."""
    materialized = materialize(host_aggregates)
    return Lookup.of(map_hosts_to_targets(materialized, targets)).attach(
        materialized, ["db", "host"]
    )


def filter_by_targets(host_aggregates: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter rows already aggregated by host to the hosts that match at least one target."""
    materialized = materialize(host_aggregates)
    matches = match_hosts(materialized, targets.select("db", "host_pattern").distinct())
    return Lookup.of(matches.select("db", "host").distinct()).attach(
        materialized, ["db", "host"]
    )


def compute_per_pattern(targets: DataFrame, compute: Transform) -> DataFrame:
    """Return the result of ``compute(targets)``, whose rows must be keyed by ``target_id``.

    Heavily duplicated targets (same db and pattern) are deduplicated and computed once, so the
    result rows are replicated instead of the underlying samples.
    """
    pattern_keys = ["db", "host_pattern"]
    target_id = col("target_id")
    count = F.count("*").alias("_copies")
    min_id = F.min(target_id).alias("_first")
    pattern_counts = targets.groupBy(*pattern_keys).agg(count, min_id)
    hot_patterns = Lookup.of(
        pattern_counts.filter(col("_copies") > FAN_OUT.of(targets.sparkSession))
    )
    if hot_patterns.is_empty:
        return compute(targets)
    joined = hot_patterns.attach(targets, pattern_keys, "left")
    canonical_id = coalesce("_first", target_id)
    result = materialize(
        compute(joined.filter(target_id == canonical_id).select(*targets.columns))
    )
    id_mapping = Lookup.of(
        joined.select(canonical_id.alias("target_id"), target_id.alias("_copy"))
    )
    replicated = id_mapping.attach(result, ["target_id"]).withColumn(
        "target_id", col("_copy")
    )
    return replicated.select(*result.columns)


def match_measurements(measurements: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each ``measurement`` to every row of ``lines`` whose ``pattern`` is found in its name.

    ``measurements`` should have one row per measurement. Invalid patterns match nothing.
    """
    valid_patterns = lines.withColumn(
        "_regex", partial_match_regex(col("pattern"))
    ).dropna(subset="_regex")
    candidates = cross_join_settings(measurements, valid_patterns)
    return candidates.filter(rlike(col("measurement"), col("_regex"))).drop("_regex")


def _host_join_keys(host: Column, num_salts: int) -> Column:
    salt = pmod(F.hash(host), lit(num_salts))
    prefix_keys = (_prefix_key(host, lit(length), salt) for length in _PREFIX_LENGTHS)
    return array(_name_key(host), *prefix_keys)


def _pattern_join_keys(pattern: Column, num_salts: int) -> Column:
    """Return a pattern's join keys. Every matching host shares exactly one of them."""

    def salted_prefix_keys(prefix: Column) -> Column:
        length = coalesce(*(when(F.length(prefix) >= n, n) for n in _PREFIX_LENGTHS))
        salts = sequence(lit(0), lit(num_salts - 1))
        return transform(salts, lambda salt: _prefix_key(prefix, length, salt))

    name_keys = transform(array_distinct(split(pattern, r"\|")), _name_key)
    return when(is_literal_pattern(pattern), name_keys).otherwise(
        evaluate_once(literal_prefix(pattern), salted_prefix_keys)
    )


def _name_key(name: Column) -> Column:
    return concat(lit("name "), name)


def _prefix_key(text: Column, length: Column, salt: Column) -> Column:
    return concat_ws(" ", length, salt, left(text, length))
