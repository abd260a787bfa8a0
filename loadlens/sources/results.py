"""Parsers for result trees: ``root/dir/query_results/NAME.csv``, one ``dir`` per run.

Inputs have one row per file, with ``path`` and ``content``. Spark's CSV reader would apply one
header to all files, whereas each of these files has its own.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from loadlens.functions.names import folder_attributes, has_attributes
from loadlens.functions.text import csv_fields, split_lines
from loadlens.settings import REPORT_NAME, RESULTS_FOLDER

PART_FILES = "part-*"


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the fields of each file's first line."""
    return files.withColumn("header", csv_fields(split("content", r"\r?\n", 2)[0]))


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with ``line_no`` and ``fields``."""
    exploded = files.select(
        "*", posexplode(split_lines(col("content"))).alias("line_no", "line")
    )
    lines = exploded.filter((col("line_no") > 0) & (col("line") != ""))
    parsed_cols = {"line_no": col("line_no") + 1, "fields": csv_fields(col("line"))}
    return lines.withColumns(parsed_cols).drop("content", "line")


def data_lines_array() -> Column:
    """Return the same lines as ``explode_data_lines`` in an array, keeping one row per file."""

    def parse_line(line: Column, index: Column) -> Column:
        parsed = struct((index + 1).alias("line_no"), csv_fields(line).alias("fields"))
        return when((index > 0) & (line != ""), parsed)

    return array_compact(transform(split_lines(col("content")), parse_line))


def get_run_folders(files: DataFrame) -> DataFrame:
    """Return the distinct ``root`` and ``dir`` of folders that contain at least one file."""
    segments = split("path", "/")
    nested_files = files.filter(size(segments) >= 3)
    root = get(segments, 0).alias("root")
    folder = get(segments, 1).alias("dir")
    return nested_files.select(root, folder).distinct()


def get_run_reports(
    files: DataFrame, name_pattern: str = REPORT_NAME, with_parts: bool = False
) -> DataFrame:
    """Return the report files of runs that have attributes, adding ``attributes`` and ``header``.

    ``name_pattern`` is a file name glob supporting ``*`` and ``?``. If ``with_parts`` is set, also
    include the part files of large reports written as a folder with a matching name.
    """
    segments = split("path", "/")
    part_regex = f"(?:/{_glob_to_regex(PART_FILES)})?" if with_parts else ""
    path_regex = (
        rf"\A[^/]+/[^/]+/{RESULTS_FOLDER}/{_glob_to_regex(name_pattern)}{part_regex}\z"
    )
    reports = files.filter(col("path").rlike(path_regex)).select(
        "path", get(segments, 0).alias("root"), get(segments, 1).alias("dir"), "content"
    )
    reports_with_attributes = reports.filter(has_attributes(col("dir")))
    return with_header(
        reports_with_attributes.withColumn("attributes", folder_attributes(col("dir")))
    )


def _glob_to_regex(pattern: str) -> str:
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    return "".join(wildcards.get(char) or re.escape(char) for char in pattern)
