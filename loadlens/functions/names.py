"""Build and parse the names of hosts, columns, charts and run folders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    element_at,
    left,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from loadlens.functions.arrays import evaluate_once
from loadlens.functions.times import format_filename_timestamp
from loadlens.settings import RESULTS_FOLDER

# Collector prefix to strip from report column names.
_COLLECTOR_PREFIX = r"\Anetdata\."

# Match the keys and values in a folder name such as ``soak#op:read#workers:16#``.
_ATTRIBUTE_KEY = "(?<=#)[^:]*(?=:)"
_ATTRIBUTE_VALUE = "(?<=:)[^#]*(?=#)"


def exact_col(name: str) -> Column:
    """Reference a column by its quoted name so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def host_alias(alias: Column, host_pattern: Column) -> Column:
    """Return a target's alias, falling back to its host pattern if the alias is null or empty."""
    return when(alias != "", alias).otherwise(host_pattern)


def metric_column(agg: Column, measurement: Column) -> Column:
    """A report column's name, such as ``max_node.cpu.usr``."""
    normalized = replace(measurement, lit(" "), lit(""))
    return concat(agg, lit("_"), regexp_replace(normalized, _COLLECTOR_PREFIX, ""))


def derived_column(op: Column, name: Column) -> Column:
    """Build the name of a rule's output column, such as ``avg.cpu.peak``."""
    return concat(op, lit("."), name)


def chart_title(measurement: Column, fn: Column, server: Column) -> Column:
    capitalised = concat(upper(left(fn, lit(1))), lower(substr(fn, lit(2))))
    return concat(measurement, lit(" ("), capitalised, lit(") - Server: "), server)


def chart_path(
    measurement: Column,
    fn: Column,
    server: Column,
    start: Column,
    end: Column,
    zone: str,
) -> Column:
    """Build a chart's image path, relative to the output folder."""
    timestamps = (
        format_filename_timestamp(start, zone),
        format_filename_timestamp(end, zone),
    )
    name = concat_ws("_", server, translate(measurement, ".", "_"), fn, *timestamps)
    folder = concat(lit(f"{RESULTS_FOLDER}/"), server, lit("-images/"))
    return concat(folder, name, lit("_graph.png"))


def has_attributes(folder: Column) -> Column:
    """Check whether ``folder_attributes`` would find any attributes, without extracting them."""
    return folder.rlike("#[^:]*+:") & folder.rlike(":[^#]*+#")


def folder_attributes(folder: Column) -> Column:
    """Parse the ``#key:value#`` parameters of a run folder name into a map, preserving order.

    Keys and values are paired by position. A duplicate key keeps its first position and last value.
    """
    pairs = zip_with(
        regexp_extract_all(folder, lit(_ATTRIBUTE_KEY), 0),
        regexp_extract_all(folder, lit(_ATTRIBUTE_VALUE), 0),
        lambda key, value: struct(key.alias("key"), value.alias("value")),
    )
    valid_pairs = F.filter(
        pairs, lambda pair: pair["key"].isNotNull() & pair["value"].isNotNull()
    )

    def deduplicate_keys(entries: Column) -> Column:
        return transform(
            array_distinct(entries["key"]),
            lambda key: element_at(
                F.filter(entries, lambda pair: pair["key"] == key), -1
            ),
        )

    return map_from_entries(evaluate_once(valid_pairs, deduplicate_keys))


def path_segment(name: Column) -> Column:
    """Escape slashes so that ``name`` forms a single segment of an output path."""
    return replace(name, lit("/"), lit("%2F"))


def path_of(*parts: Column | str) -> Column:
    """Join path parts with ``/``. Strings are treated as literals."""
    return concat_ws(
        "/", *(lit(part) if isinstance(part, str) else part for part in parts)
    )
