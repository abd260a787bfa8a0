"""Merge run reports into one table per result tree."""

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode, split

from loadlens.functions.names import has_attributes, path_of
from loadlens.functions.text import csv_line
from loadlens.operators import merging
from loadlens.operators.lookups import Lookup
from loadlens.session import run_concurrently
from loadlens.settings import REPORT_NAME
from loadlens.sinks.files import write_text_files
from loadlens.sinks.tables import write_table
from loadlens.sources.files import read_subfolders, read_files_recursive
from loadlens.sources.results import (
    PART_FILES,
    explode_data_lines,
    get_run_folders,
    get_run_reports,
)
from loadlens.sources.tables import read_documents
from loadlens.storage import materialize, resolve_output_folder


def merge_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = REPORT_NAME,
) -> DataFrame:
    """Union the report ``name`` of every run in ``result_files`` by column position.

    The ``#key:value#`` pairs of a run's folder become leading columns; folders without any are
    skipped. A root's header comes from its first non-empty report, and rows are not padded
    or realigned. Writes ``roots/ROOT/NAME-merge.csv``, and lists runs with a missing report or
    a header mismatch in ``merge_problems``.
    """
    files = read_documents(spark, data_dir, "result_files")
    output_folder = resolve_output_folder(spark, out_dir, "merge_runs")
    reports = materialize(get_run_reports(files, name))
    headers = Lookup.of(merging.get_root_headers(reports))
    with_root_header = headers.attach(reports, ["root"], "left")
    missing_reports = _find_missing_reports(reports, get_run_folders(files))
    problems = missing_reports.unionByName(
        _find_header_mismatches(with_root_header), allowMissingColumns=True
    )
    run_concurrently(
        spark,
        lambda: _merge_by_position(
            reports, headers, output_folder, root_output_path(merged_file_name(name))
        ),
        lambda: write_table(problems, f"{output_folder}/merge_problems"),
    )
    header = col("root_header").alias("header")
    cells = merging.merged_cells().alias("cells")
    return explode_data_lines(with_root_header).select(
        "path", "line_no", "root", header, cells
    )


def merge_runs_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "*.csv",
) -> DataFrame:
    """Merge the reports matching ``name``, aligning attributes and columns by name.

    Returns one row per line and column of its root, null where a run lacks the column.
    Writes one wide ``roots/ROOT/NAME-merge.csv`` per root, attribute columns first.
    """
    reports = get_run_reports(read_documents(spark, data_dir, "result_files"), name)
    output_folder = resolve_output_folder(spark, out_dir, "merge_runs_by_name")
    lines = _merge_by_name(
        reports, output_folder, root_output_path(merged_file_name(name))
    )
    return lines.select("*", posexplode("columns").alias("place", "column")).select(
        "path",
        "line_no",
        "column.is_attribute",
        col("column.name").alias("column_name"),
        get("cells", col("place")).alias("cell"),
    )


def merge_folder(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    *,
    name: str = REPORT_NAME,
    by_name: bool = False,
) -> DataFrame:
    """Merge the runs under the directory ``root`` into ``NAME-merge.csv``, by default in ``root``.

    A missing folder raises ``FileNotFoundError``. Only files two folders deep are inputs, so a
    rerun never reads its own output. Returns the ``path`` and ``status`` of runs with a missing
    report or, unless ``by_name`` is set, a header mismatch.
    """
    files = read_files_recursive(spark, root, f"{{{name},{PART_FILES}}}")
    reports = materialize(get_run_reports(files, name, with_parts=True))
    output_folder = out_dir or root
    file_path = lit(merged_file_name(name))
    missing_reports = _find_missing_reports(reports, read_subfolders(spark, root))
    if by_name:
        _merge_by_name(reports, output_folder, file_path)
        return missing_reports
    headers = Lookup.of(merging.get_root_headers(reports))
    _merge_by_position(reports, headers, output_folder, file_path)
    header_mismatches = _find_header_mismatches(
        headers.attach(reports, ["root"], "left")
    )
    return missing_reports.unionByName(header_mismatches, allowMissingColumns=True)


def merged_file_name(name: str) -> str:
    """Return the merged file's name, replacing wildcards with ``all``."""
    return re.sub(r"[*?]+", "all", posixpath.splitext(name)[0]) + "-merge.csv"


def root_output_path(name: str) -> Column:
    return path_of("roots", col("root"), name)


def write_merged(
    output_folder: str, file_path: Column, headers: DataFrame, lines: DataFrame
) -> None:
    """Write each root's ``header`` and ``cells`` as CSV, ordered by folder, file and line."""
    header_lines = headers.select(
        file_path.alias("path"), csv_line(col("header")).alias("line")
    )
    data_lines = lines.select(
        file_path.alias("path"),
        csv_line(col("cells")).alias("line"),
        "dir",
        split("path", "/", 4)[3].alias("name"),
        "line_no",
    )
    write_text_files(
        output_folder, header_lines, data_lines, ["dir", "name", "line_no"]
    )


def _merge_by_position(
    reports: DataFrame, headers: Lookup, output_folder: str, file_path: Column
) -> None:
    """Union the reports by column position and write them with their root's header."""
    lines = explode_data_lines(reports).withColumn("cells", merging.merged_cells())
    write_merged(
        output_folder,
        file_path,
        headers.frame.withColumnRenamed("root_header", "header"),
        lines,
    )


def _merge_by_name(
    reports: DataFrame, output_folder: str, file_path: Column
) -> DataFrame:
    """Write the reports aligned by name, and return their lines with ``columns`` and ``cells``."""
    columns = Lookup.of(merging.get_root_columns(reports))
    with_positions = merging.with_column_positions(reports, columns)
    lines = explode_data_lines(with_positions).withColumn(
        "cells", merging.aligned_cells()
    )
    write_merged(
        output_folder,
        file_path,
        columns.frame.withColumn("header", col("columns.name")),
        lines,
    )
    return lines


def _find_missing_reports(reports: DataFrame, folders: DataFrame) -> DataFrame:
    runs = folders.filter(has_attributes(col("dir")))
    runs_without_report = runs.join(reports, ["root", "dir"], "left_anti")
    path = path_of(col("root"), col("dir"))
    return runs_without_report.select(
        path.alias("path"), lit("no_file").alias("status")
    )


def _find_header_mismatches(reports: DataFrame) -> DataFrame:
    return reports.select("path", *merging.header_differences()).filter(
        col("status") != "same"
    )
