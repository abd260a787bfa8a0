"""Match web captures against blocklists and allowlists as of each capture's fetch time.

An entry is a domain with an optional path, such as ``example.com/forum``. It also matches all
subdomains and subpaths, on label and segment boundaries. Scheme, user, port, query, fragment, host
case, and empty labels and segments are ignored.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from loadlens.operators.lookups import Lookup
from loadlens.operators.ordered import (
    with_running_aggregates,
    with_sliced_running_aggregates,
    running_max,
)
from loadlens.operators.skew import salted_join
from loadlens.storage import materialize_with_metrics

_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"  # scheme and user
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*"  # host and port
    r"([^?#\s]*)"  # path
)
_MAX_TIMESTAMP = (1 << 63) - 1
_LIST_ENTRY_KEYS = ["list_name", "rule"]
_CAPTURE_KEYS = ["url", "fetched_at"]


def build_validity_intervals(changes_df: DataFrame) -> DataFrame:
    """Convert a list change log into ``list_name``, ``rule``, ``valid_from`` and ``valid_to``.

    Each change has a ``list_name``, an ``entry``, an ``action`` (``add`` or ``remove``) and an
    ``effective_at`` timestamp. An entry is valid from its first addition until the next removal
    (exclusive); ``valid_to`` is null if there is none. A removal takes precedence over an addition
    with the same timestamp. Repeated changes have no effect, and changes with a null value, no host
    or an unknown action are ignored.
    """
    labels, segments = _parse_url(col("entry"))
    is_valid = (size(labels) > 0) & col("action").isin("add", "remove")
    # Negate timestamps to sort newest first, so each addition picks up the next removal.
    reversed_df = changes_df.filter(is_valid).select(
        "list_name",
        _format_rule(labels, segments).alias("rule"),
        (-unix_micros("effective_at")).alias("ago"),
        (col("action") == "remove").alias("removes"),
    )
    with_removal_df = with_running_aggregates(
        reversed_df.dropna(),
        _LIST_ENTRY_KEYS,
        ["ago"],
        {"removed_ago": running_max(when(col("removes"), col("ago")))},
        merge={"removes": F.max("removes")},
    )
    valid_to = timestamp_micros(-col("removed_ago")).alias("valid_to")
    grouped_additions = with_removal_df.filter(~col("removes")).groupBy(
        *_LIST_ENTRY_KEYS, valid_to
    )
    valid_from = timestamp_micros(-F.max("ago")).alias("valid_from")
    return grouped_additions.agg(valid_from).select(
        *_LIST_ENTRY_KEYS, "valid_from", "valid_to"
    )


def apply_url_lists(
    captures_df: DataFrame, changes_df: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Add the best-matching ``list_name`` and ``rule`` for each ``url`` as of ``fetched_at``.

    The most specific entry valid at that time is selected: most host labels, then most path
    segments. Ties prefer ``allow_lists``, then the first list by name. ``n_matches`` counts all
    valid matches, and ``blocked`` is true if the selected entry's list is not in ``allow_lists``.

    A capture with no valid match, no host or no timestamp is not blocked. Duplicate rows get
    identical results, and either input may be empty. Other columns are preserved unless they share
    a name with one of the four new columns. See ``build_validity_intervals`` for the schema of
    ``changes_df``.
    """
    labels, segments = _parse_url(col("rule"))
    intervals_df, max_depths = materialize_with_metrics(
        build_validity_intervals(changes_df),
        labels=F.max(size(labels)),
        segments=F.max(size(segments)),
    )
    candidates_df = _explode_candidate_rules(
        captures_df.select(*_CAPTURE_KEYS).dropna(), **max_depths
    )
    matches_df = Lookup.of(intervals_df.select(*_LIST_ENTRY_KEYS).distinct()).attach(
        candidates_df, ["rule"]
    )
    is_blocked = ~col("list_name").isin(list(allow_lists))
    rank = struct(
        -size(labels), -size(segments), is_blocked.alias("blocked"), *_LIST_ENTRY_KEYS
    )
    best_matches_df = (
        _filter_valid_as_of(matches_df.distinct(), intervals_df)
        .groupBy(*_CAPTURE_KEYS)
        .agg(F.min(rank).alias("best"), count("*").alias("n_matches"))
    )
    output_cols = {
        "blocked": coalesce("best.blocked", lit(False)),
        "list_name": col("best.list_name"),
        "rule": col("best.rule"),
        "n_matches": coalesce("n_matches", lit(0)),
    }
    keyed_df = captures_df.drop(*output_cols).select(
        struct("*").alias("row"), *_CAPTURE_KEYS, spark_partition_id().alias("part")
    )
    joined_df = salted_join(
        keyed_df, best_matches_df, _CAPTURE_KEYS, "part", how="left"
    )
    return joined_df.select(
        "row.*", *(column.alias(name) for name, column in output_cols.items())
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _explode_candidate_rules(
    captures_df: DataFrame, labels: int | None, segments: int | None
) -> DataFrame:
    """Emit one row per ``rule`` that could match a capture, up to the maximum listed rule depth."""
    parsed_df = captures_df.withColumns(
        dict(zip(("host", "path"), _parse_url(col("url")), strict=True))
    )
    host_suffix_lengths = sequence(lit(1), least(size("host"), lit(labels or 1)))
    path_prefix_lengths = sequence(lit(0), least(size("path"), lit(segments or 0)))
    rule = _format_rule(
        F.slice("host", -col("tail"), "tail"), F.slice("path", 1, "head")
    )
    return (
        parsed_df.filter(size("host") > 0)
        .withColumn("tail", explode(host_suffix_lengths))
        .withColumn("head", explode(path_prefix_lengths))
        .select(*_CAPTURE_KEYS, rule.alias("rule"))
    )


def _filter_valid_as_of(matches_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Keep the matches whose list entry was valid at ``fetched_at``.

    Matches and interval starts are unioned into one timeline per entry, which is sliced across
    tasks. This mitigates skew from hot hosts and checks each capture against only the latest
    interval to have started, instead of joining it to every interval of its entry.
    """
    valid_until = coalesce(unix_micros("valid_to"), lit(_MAX_TIMESTAMP)).alias("until")
    interval_starts_df = intervals_df.select(
        *_LIST_ENTRY_KEYS, col("valid_from").alias("fetched_at"), valid_until
    )
    timeline_df = matches_df.unionByName(interval_starts_df, allowMissingColumns=True)
    # Interval starts have a null url, so they sort before captures with the same timestamp.
    aggregates = {"until": running_max(col("until"))}
    forward_filled_df = with_sliced_running_aggregates(
        timeline_df, _LIST_ENTRY_KEYS, ["fetched_at", "url"], aggregates
    )
    return forward_filled_df.filter(
        col("url").isNotNull() & (unix_micros("fetched_at") < col("until"))
    )
