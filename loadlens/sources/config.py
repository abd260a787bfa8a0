"""Parsers for the hand-edited config files in each operator's desk folder.

Inputs have one row per file, with ``path`` and ``content``. Malformed lines get a status instead
of failing the job, so one operator's typo does not block the other desks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from loadlens.functions.names import derived_column, host_alias, metric_column
from loadlens.functions.patterns import is_wildcard
from loadlens.functions.text import is_config_line, split_lines, trim_blanks
from loadlens.functions.times import parse_local
from loadlens.operators.aggregates import SUPPORTED_AGGS
from loadlens.operators.rules import RULE_OPS
from loadlens.operators.windows import with_local_time_labels, ranges_to_windows
from loadlens.settings import HOSTS_FILE, METRIC_LIST_SUFFIX, TimeConfig

OK = "ok"

_DESK_FILE_PATTERN = r"\A([^/]+)/([^/]+)\z"
_RULE_FILE_PATTERN = r"\A([^/]+/[^/]+)/t[^/]*\.txt\z"
_RULE_HEADER_PATTERN = r"(?s)\A(\w+)[:-](.+)\z"


def filter_host_files(files: DataFrame) -> DataFrame:
    """Filter to ``desk/status.conf`` files and add the ``desk`` column."""
    return _filter_desk_files(files, _file_name() == HOSTS_FILE)


def filter_time_files(files: DataFrame) -> DataFrame:
    """Filter to ``desk/name`` files with ``time`` but not ``metric`` in the name; add ``desk``."""
    return _filter_desk_files(
        files, _file_name().contains("time") & ~_file_name().contains("metric")
    )


def filter_metric_files(files: DataFrame) -> DataFrame:
    """Filter to ``desk/AGG_metric_list.txt`` files and add the ``desk`` column."""
    return _filter_desk_files(files, _file_name().endswith(METRIC_LIST_SUFFIX))


def rule_files(files: DataFrame) -> DataFrame:
    """Filter to ``desk/folder/t*.txt`` files and add ``desk/folder`` as ``spec_dir``."""
    rule_files = files.filter(col("path").rlike(_RULE_FILE_PATTERN))
    return rule_files.withColumn(
        "spec_dir", regexp_extract("path", _RULE_FILE_PATTERN, 1)
    )


def parse_targets(files: DataFrame) -> DataFrame:
    """Parse each ``endpoint,db,host_pattern:alias`` line into a row.

    ``status`` is ``ok``, ``bad_fields`` or ``empty_host``. Patterns are not validated here.
    """
    raw_fields = split("line", ",")
    lines = _extract_config_lines(files).withColumn(
        "fields", when(size(raw_fields) == 3, raw_fields)
    )
    fields = col("fields")
    host_parts = split(fields[2], ":")
    status = (
        when(fields.isNull(), "bad_fields")
        .when(host_parts[0] == "", "empty_host")
        .otherwise(OK)
    )
    return lines.withColumns(
        {
            "status": status,
            "endpoint": fields[0],
            "db": fields[1],
            "host_pattern": host_parts[0],
            "host_alias": host_alias(get(host_parts, 1), host_parts[0]),
        }
    ).drop("fields")


def parse_time_ranges(files: DataFrame, clock: TimeConfig) -> DataFrame:
    """Parse each ``start,end`` line into a trimmed window. ``status`` is ``ok`` or ``bad``."""
    fields = split("line", ",")
    start, end = (parse_local(trim_blanks(get(fields, index))) for index in (0, 1))
    is_valid = (size(fields) == 2) & start.isNotNull() & end.isNotNull()
    lines = _extract_config_lines(files).withColumn(
        "status", when(is_valid, OK).otherwise("bad")
    )
    is_ok = col("status") == OK
    ranges = lines.withColumns(
        {"start_local": when(is_ok, start), "end_local": when(is_ok, end)}
    )
    windows = with_local_time_labels(ranges_to_windows(ranges, clock), clock)
    return windows.withColumn("inverted", col("start_utc") > col("end_utc"))


def parse_metric_lists(files: DataFrame) -> DataFrame:
    """Return one row per measurement or wildcard, with the aggregate taken from the file name.

    Users often escape backslashes as they would in a shell, so each pair is unescaped to one.
    """
    measurement = col("measurement")
    unescaped = replace(col("line"), lit("\\\\"), lit("\\"))
    lines = _extract_config_lines(with_list_aggregate(files)).withColumn(
        "measurement", unescaped
    )
    first_line_no = F.min("line_no").over(Window.partitionBy("path", "measurement"))
    return lines.withColumns(
        {
            "column_name": metric_column(col("agg"), measurement),
            "is_pattern": is_wildcard(measurement),
            "is_repeat": col("line_no") > first_line_no,
        }
    )


def with_list_aggregate(files: DataFrame) -> DataFrame:
    """Add ``agg`` from the metric list's file name, and flag supported ones in ``known_agg``."""
    name = _file_name()
    agg = left(name, length(name) - len(METRIC_LIST_SUFFIX))
    is_supported = name.endswith(METRIC_LIST_SUFFIX) & agg.isin(*SUPPORTED_AGGS)
    return files.withColumns({"agg": agg, "known_agg": is_supported})


def parse_rules(files: DataFrame) -> DataFrame:
    """Parse each rule file (``op:name`` or ``op-name``, then one input column per line) into a row.

    ``status`` is ``bad_header``, ``unknown_op``, ``no_inputs`` or ``ok``.
    """
    lines, op = col("lines"), col("op")
    files_with_lines = files.withColumn(
        "lines", transform(split_lines(col("content")), trim_blanks)
    )
    parsed = files_with_lines.withColumns(
        {
            "op": when(
                lines[0].rlike(_RULE_HEADER_PATTERN),
                regexp_extract(lines[0], _RULE_HEADER_PATTERN, 1),
            ),
            "inputs": F.filter(lines, lambda line, index: (index > 0) & (line != "")),
        }
    )
    status = (
        when(op.isNull(), "bad_header")
        .when(~op.isin(*RULE_OPS), "unknown_op")
        .when(size("inputs") == 0, "no_inputs")
        .otherwise(OK)
    )
    new_column = derived_column(op, regexp_extract(lines[0], _RULE_HEADER_PATTERN, 2))
    return parsed.withColumns({"status": status, "new_column": new_column}).drop(
        "lines"
    )


def _file_name() -> Column:
    return substring_index("path", "/", -1)


def _filter_desk_files(files: DataFrame, condition: Column) -> DataFrame:
    desk_files = files.filter(col("path").rlike(_DESK_FILE_PATTERN) & condition)
    return desk_files.withColumn("desk", substring_index("path", "/", 1))


def _extract_config_lines(files: DataFrame) -> DataFrame:
    """Return trimmed lines with their original line numbers, skipping blanks and comments."""
    exploded = files.select(
        "*", posexplode(split_lines(col("content"))).alias("line_no", "line")
    )
    lines = exploded.withColumns(
        {"line_no": col("line_no") + 1, "line": trim_blanks(col("line"))}
    )
    return lines.drop("content").filter(is_config_line(col("line")))
