"""Query the targets' time-series servers for scalar aggregates and bucketed series."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    format_string,
    isnull,
    lit,
    pmod,
    regexp_replace,
    url_encode,
    when,
    xxhash64,
)

from loadlens.functions.patterns import partial_match_regex, full_match_regex
from loadlens.functions.times import format_utc_timestamp
from loadlens.operators.aggregates import SUPPORTED_AGGS
from loadlens.operators.lookups import cross_join_settings, single_row_df
from loadlens.settings import BUCKET_SECONDS, WAVE_REQUESTS, num_shuffle_partitions
from loadlens.sources.tables import read_table, table_path
from loadlens.storage import StoragePath, materialize_with_metrics, staged
from loadlens.tasks.fetching import Transport, fetch_all

REQUEST_KEYS = ("target_id", "range_id", "metric_id")

# Clause templates for the server's aggregate query, filled in from metrics, targets and windows.
_SELECT_BY_PATTERN = 'SELECT %s("value") FROM /%s/ '
_SELECT_BY_NAME = 'SELECT %s("value") FROM "%s" '
_HOST_FILTER = 'WHERE "host" =~ /^(?:%s)$/ '
_TIME_FILTER = "AND time >= '%s' AND time <= '%s'"
_GROUP_BY_BUCKET = f" GROUP BY time({BUCKET_SECONDS}s) fill(none)"

# Maximum batch size multiplier while no server responds.
_MAX_WAVE_GROWTH = 32

_ADDRESS_PATTERN = r"\A(?:[\w.-]+|\[[0-9A-Fa-f:]+\])(?::\d+)?\z"


def build_requests(
    targets: DataFrame, windows: DataFrame, metrics: DataFrame, bucketed: bool
) -> DataFrame:
    """Build a request ``url`` for each combination of target, window and metric.

    If ``bucketed``, query the bucketed series that match the measurement as a regex. Otherwise,
    query one aggregate of that exact measurement. The URL is null if the endpoint or a pattern is
    invalid, the aggregate is unsupported or the window is inverted.
    """
    agg, measurement, host_pattern, endpoint = map(
        col, ("agg", "measurement", "host_pattern", "endpoint")
    )
    start = col("start_utc")
    end = col("end_utc")
    is_supported = agg.isin(*SUPPORTED_AGGS)
    if bucketed:
        is_valid = is_supported & partial_match_regex(measurement).isNotNull()
        select_clause = _encode_query_part(
            is_valid, _SELECT_BY_PATTERN, agg, _escape_regex_literal(measurement)
        )
    else:
        select_clause = _encode_query_part(
            is_supported,
            _SELECT_BY_NAME,
            agg,
            regexp_replace(measurement, r'["\\]', r"\\$0"),
        )
    host_filter = _encode_query_part(
        full_match_regex(host_pattern).isNotNull(),
        _HOST_FILTER,
        _escape_regex_literal(host_pattern),
    )
    time_filter = _encode_query_part(
        start <= end,
        _TIME_FILTER + _GROUP_BY_BUCKET * bucketed,
        format_utc_timestamp(start),
        format_utc_timestamp(end),
    )
    base_url = format_string("http://%s/query?db=%s&q=", endpoint, url_encode("db"))

    repartitioned = targets.repartition(
        num_shuffle_partitions(targets.sparkSession), "target_id"
    )
    target_queries = repartitioned.withColumns(
        {"base": when(endpoint.rlike(_ADDRESS_PATTERN), base_url), "where": host_filter}
    )
    window_queries = cross_join_settings(
        target_queries, windows.select("range_id", time_filter.alias("when"))
    )
    requests = cross_join_settings(
        window_queries, metrics.select("metric_id", select_clause.alias("what"))
    )
    url = concat("base", "what", "where", "when").alias("url")
    return requests.select(*REQUEST_KEYS, endpoint, host_pattern.alias("server"), url)


def fetch_missing_responses(
    out: str, requests: DataFrame, transport: Transport, connections: int
) -> DataFrame:
    """Fetch missing responses into ``responses`` in ``out`` and return each request's status.

    Requests are deduplicated. Responses are persisted after each batch, so an interruption loses
    at most one batch. The batch size grows while there are no responses. A request's ``status`` is
    ``stored`` (with a ``response_id``), ``failed`` (with an ``error``) or ``invalid`` (never sent).
    """
    spark = requests.sparkSession
    url = col("url")
    responses_path = table_path(out, "responses")
    # Give invalid requests distinct IDs too, to avoid skew on the join key.
    response_id = when(url.isNull(), xxhash64(*REQUEST_KEYS)).otherwise(xxhash64(url))
    requests = requests.withColumn("response_id", response_id)
    pending = requests.dropna(subset="url").drop(*REQUEST_KEYS).distinct()
    if StoragePath(spark, responses_path).exists():
        pending = pending.join(
            read_table(spark, out, "responses"), "response_id", "left_anti"
        )
    pending, pending_stats = materialize_with_metrics(pending, requests=count("*"))
    num_waves = max(
        math.ceil(
            pending_stats["requests"]
            / WAVE_REQUESTS.of(spark)
            / num_shuffle_partitions(spark)
        ),
        1,
    )

    failures = (
        single_row_df(spark).selectExpr("0L AS response_id", "'' AS error").limit(0)
    )
    fetched_at = current_timestamp().alias("fetched_at")
    with staged(
        pending.withColumn("wave", pmod("response_id", lit(num_waves))), "wave"
    ) as staged_requests:
        wave, waves_per_batch = 0, 1
        while wave < num_waves:
            batch = staged_requests.filter(
                col("wave").between(wave, wave + waves_per_batch - 1)
            )
            fetched = _fetch(batch, transport, connections)
            results, batch_stats = materialize_with_metrics(
                fetched, answers=count("body")
            )
            responses = results.dropna(subset="body").select(
                "response_id", "server", fetched_at, "body"
            )
            responses.write.parquet(responses_path, "append")
            failures = failures.union(
                results.dropna(subset="error").select(failures.columns)
            )
            wave += waves_per_batch
            waves_per_batch = (
                1
                if batch_stats["answers"]
                else min(2 * waves_per_batch, _MAX_WAVE_GROWTH)
            )

    is_invalid = col("invalid")
    status = (
        when(is_invalid, "invalid").when(isnull("error"), "stored").otherwise("failed")
    )
    stored_response_id = when(status == "stored", col("response_id")).alias(
        "response_id"
    )
    flagged_requests = requests.select(
        *REQUEST_KEYS, "response_id", url.isNull().alias("invalid")
    )
    joined = flagged_requests.join(failures.hint("merge"), "response_id", "left")
    return joined.select(
        *REQUEST_KEYS, stored_response_id, status.alias("status"), "error"
    )


def _fetch(requests: DataFrame, transport: Transport, connections: int) -> DataFrame:
    """Send requests in parallel, with at most ``connections`` tasks per ``endpoint``."""
    salt = pmod(F.hash("url"), lit(connections))
    repartitioned = requests.repartition(
        num_shuffle_partitions(requests.sparkSession), "endpoint", salt
    )
    schema = f"{requests.drop('url').schema.toDDL()}, body string, error string"
    return repartitioned.sortWithinPartitions("endpoint").mapInArrow(
        partial(fetch_all, transport), schema
    )


def _encode_query_part(is_valid: Column, template: str, *values: Column) -> Column:
    return when(is_valid, url_encode(format_string(template, *values)))


def _escape_regex_literal(pattern: Column) -> Column:
    """Escape slashes in ``pattern`` so that they cannot terminate a ``/.../`` literal."""
    return regexp_replace(pattern, r"\G((?:[^\\/]|\\[^/])*+)\\?/", r"$1\\x2f")
