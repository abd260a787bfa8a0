"""Parsers for stored JSON responses from the time-series server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from loadlens.functions.arrays import evaluate_once
from loadlens.functions.numbers import finite_or_null
from loadlens.functions.times import parse_utc

# Keep timestamp/value pairs as variants to distinguish the number 2 from the string "2".
RESPONSE_SCHEMA = """struct<
    error: string,
    results: array<struct<
        error: variant,
        series: array<struct<name: string, columns: array<string>, values: array<array<variant>>>>
    >>
>"""

# Parse strict JSON: disable Spark's lenient defaults and lift its string length limit.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str((1 << 31) - 1),
}


def parse_response_samples(responses: DataFrame) -> DataFrame:
    """Return one row per sample, plus one per ``problem`` with its ``detail`` and a null ``ts``."""
    pair, problem = col("pair"), col("problem")
    exploded = _explode_series(responses).select(
        "*", posexplode_outer("pairs").alias("pair_no", "pair")
    )
    parsed = exploded.filter(
        col("pair_no").isNotNull() | problem.isNotNull()
    ).withColumns(
        {
            "pair_no": col("pair_no") + 1,
            "ts": _parse_timestamp(pair),
            "value": finite_or_null(_parse_value(pair)),
        }
    )
    has_invalid_ts = col("pair_no").isNotNull() & col("ts").isNull()
    error_cols = {
        "problem": when(has_invalid_ts, "bad_time").otherwise(problem),
        "detail": when(has_invalid_ts, pair.cast("string")).otherwise(col("detail")),
    }
    return parsed.withColumns(error_cols).drop("pairs", "pair")


def parse_response_series(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty series, with ``instants`` and ``values`` sorted by timestamp."""

    def parse_point(pair: Column, index: Column) -> Column:
        return struct(
            _parse_timestamp(pair).alias("ts"),
            index,
            _parse_value(pair).alias("reading"),
        )

    sorted_points = sort_array(
        F.filter(transform("pairs", parse_point), lambda point: point["ts"].isNotNull())
    )
    # A row filter on the size would be pushed down below the parsing and parse every pair twice.
    non_empty_points = explode(
        F.filter(array(sorted_points), lambda points: size(points) > 0)
    )
    series_with_points = _explode_series(responses).withColumn(
        "points", non_empty_points
    )
    values = transform("points.reading", finite_or_null)
    series = series_with_points.withColumns(
        {"instants": col("points.ts"), "values": values}
    )
    return series.drop("pairs", "points", "problem", "detail")


def parse_scalar_responses(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with its first ``value``, or with a ``problem`` describing the failure.

    A response succeeds if its first result is an object without an error, even if it has no value.
    """
    response = col("answer")
    result = get(response["results"], 0)
    pair = get(get(result["series"], 0)["values"], 0)
    problem = (
        when(isnull("body"), "no answer")
        .when(response.isNull(), "unreadable body")
        .when(result.isNull(), concat_ws(": ", lit("no result"), response["error"]))
        .otherwise(concat(lit("error: "), to_json(result["error"])))
    )
    parsed = responses.withColumn("answer", _parse_body(col("body")))
    extracted = parsed.withColumns({"problem": problem, "value": _parse_value(pair)})
    value = when(isnull("problem"), finite_or_null(col("value")))
    return extracted.withColumn("value", value).drop("answer", "body")


def _explode_series(responses: DataFrame) -> DataFrame:
    """Explode to one row per series with its ``pairs``. A body or result with none keeps a row."""
    response = col("answer")
    result = col("result")
    series = col("series")
    parsed = responses.withColumn("answer", _parse_body(col("body")))
    results = parsed.select(
        "response_id",
        "server",
        "fetched_at",
        response.isNull().alias("unreadable"),
        when(response.isNull(), col("body"))
        .otherwise(response["error"])
        .alias("detail"),
        posexplode_outer(response["results"]).alias("result_no", "result"),
    )
    series_cols = posexplode_outer(result["series"]).alias("series_no", "series")
    results_with_detail = results.withColumn(
        "detail", coalesce("detail", result["error"].try_cast("string"))
    )
    exploded = results_with_detail.select("*", series_cols)
    detail = col("detail")
    agg_name = get(series["columns"], 1)
    is_named = series["name"].isNotNull() & agg_name.isNotNull()
    problem = (
        when(col("unreadable"), "unreadable_body")
        .when(detail.isNotNull(), "error_answer")
        .when(col("series_no").isNotNull() & ~is_named, "unnamed_series")
    )
    return exploded.select(
        "response_id",
        (col("result_no") + 1).alias("result_no"),
        (col("series_no") + 1).alias("series_no"),
        "server",
        "fetched_at",
        series["name"].alias("measurement"),
        agg_name.alias("fn"),
        when(is_named, series["values"]).alias("pairs"),
        problem.alias("problem"),
        detail.alias("detail"),
    )


def _parse_body(body: Column) -> Column:
    """Parse the body as ``RESPONSE_SCHEMA``, or return null unless it is one complete JSON object.

    Spark's parsers stop after the first value, so a sentinel is appended to the body. It is only
    reached if there is no trailing content, and as a hash of the body it cannot be forged. The
    variant parser nulls only the fields with a type mismatch, but rejects duplicate keys and very
    large values. Well-formed bodies that it rejects fall back to ``from_json``.
    """
    sentinel = xxhash64(body).cast("string")
    schema = f"array<{RESPONSE_SCHEMA}>"
    wrapped_body = concat(lit("["), body, lit(',{"error":"'), sentinel, lit('"}]'))
    items = coalesce(
        try_variant_get(try_parse_json(wrapped_body), "$", schema),
        when(
            json_array_length(wrapped_body) == 2,
            from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS),
        ),
    )

    def unwrap_response(parsed: Column) -> Column:
        is_complete = (size(parsed) == 2) & (get(parsed, 1)["error"] == sentinel)
        return when(is_complete, get(parsed, 0))

    return evaluate_once(items, unwrap_response)


def _parse_timestamp(pair: Column) -> Column:
    return parse_utc(get(pair, 0).try_cast("string"))


def _parse_value(pair: Column) -> Column:
    raw_value = get(pair, 1)
    return when(
        ~schema_of_variant(raw_value).isin("STRING", "BOOLEAN"),
        raw_value.try_cast("double"),
    )
