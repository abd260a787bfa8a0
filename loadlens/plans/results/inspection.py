"""Profile result trees and detect schema mismatches before merging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from loadlens.functions.arrays import index_of, evaluate_once
from loadlens.functions.names import folder_attributes
from loadlens.functions.numbers import parse_number, row_sum
from loadlens.operators import merging
from loadlens.operators.lookups import Lookup
from loadlens.settings import REPORT_LABELS
from loadlens.sources.results import (
    data_lines_array,
    get_run_folders,
    get_run_reports,
    with_header,
)
from loadlens.sources.tables import read_documents, read_table

# Strings that represent null in report files.
NULL_VALUES = ("", "None", "null")


def run_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``#key:value#`` test parameters from the name of every run folder."""
    folders = get_run_folders(read_table(spark, data_dir, "result_files"))
    entries = posexplode(folder_attributes(col("dir"))).alias(
        "place", "attr_key", "attr_value"
    )
    return folders.select("root", "dir", entries).select(
        "root", "dir", "attr_key", (col("place") + 1).alias("position"), "attr_value"
    )


def merge_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each report for columns that a positional merge would misalign.

    ``status`` is ``same``, ``reordered``, ``different`` or ``empty``. Also counts lines with
    fewer or more fields than their own header.
    """
    reports = get_run_reports(read_documents(spark, data_dir, "result_files"))
    with_root_header = Lookup.of(merging.get_root_headers(reports)).attach(
        reports, ["root"], "left"
    )
    field_count_diffs = transform(
        data_lines_array(), lambda line: size(line["fields"]) - size("header")
    )
    return with_root_header.withColumn("surplus", field_count_diffs).select(
        "path",
        *merging.header_differences(),
        size(F.filter("surplus", lambda diff: diff < 0))
        .cast("long")
        .alias("short_lines"),
        size(F.filter("surplus", lambda diff: diff > 0))
        .cast("long")
        .alias("long_lines"),
    )


def report_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file, to show which columns are valid rule inputs.

    A column is ``text`` if any cell is neither missing nor numeric. Otherwise it is ``empty``,
    ``integer`` or ``float``.
    """
    files = read_documents(spark, data_dir, "result_files").filter(
        col("path").endswith(".csv")
    )
    cell = col("cell")
    cell_type = (
        when(~col("in_line"), "none")
        .when(cell.isNull() | cell.isin(*NULL_VALUES), "missing")
        .when(parse_number(cell).isNull(), "text")
        .when(cell.rlike(r"\A[+-]?\d+\z"), "integer")
        .otherwise("float")
    )
    type_names = ("missing", "text", "integer", "float")
    counts = (
        _explode_cells(with_header(files))
        .withColumn("kind", cell_type)
        .groupBy("path", (col("place") + 1).alias("position"), "column_name")
        .agg(*(count_if(col("kind") == name).alias(name) for name in type_names))
    )
    observed_types = (
        when(col(name) > 0, name) for name in ("text", "float", "integer")
    )
    return counts.select(
        "path",
        "position",
        "column_name",
        coalesce(*observed_types, lit("empty")).alias("inferred_type"),
        col("missing").alias("missing_count"),
        (col("integer") + col("float")).alias("number_count"),
        col("text").alias("text_count"),
    )


def compare_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every metric column across runs, grouped by test parameter and value.

    Each file is pre-aggregated within its own row to one summary per column. This avoids a
    distinct count of files, and only the summaries are shuffled.
    """
    reports = get_run_reports(read_documents(spark, data_dir, "result_files"))
    return (
        reports.select(
            "attributes", inline(evaluate_once(data_lines_array(), _column_summaries))
        )
        .filter(col("cells") > 0)
        .select("*", explode("attributes").alias("attr_key", "attr_value"))
        .groupBy("attr_key", "attr_value", "column_name")
        .agg(
            count("*").alias("file_count"),
            F.sum("cells").alias("cell_count"),
            (F.sum("total") / F.sum("cells")).alias("mean_value"),
            F.min("least").alias("min_value"),
            F.max("most").alias("max_value"),
        )
    )


def _column_summaries(lines: Column) -> Column:
    """Summarise the numeric values in ``lines`` for each metric column in ``header``."""

    def get_numeric_values(position: Column) -> Column:
        cells = transform(lines, lambda line: get(line["fields"], position))
        return array_compact(transform(cells, parse_number))

    def summarise_column(name: Column) -> Column:
        return evaluate_once(
            evaluate_once(index_of(col("header"), name), get_numeric_values),
            lambda numbers: struct(
                name.alias("column_name"),
                size(numbers).alias("cells"),
                row_sum(numbers).alias("total"),
                array_min(numbers).alias("least"),
                array_max(numbers).alias("most"),
            ),
        )

    return transform(array_except("header", lit(list(REPORT_LABELS))), summarise_column)


def _explode_cells(files: DataFrame) -> DataFrame:
    """Explode to one row per column and data line. ``in_line`` is false for header-only files."""
    lines = files.select("path", "header", inline_outer(data_lines_array()))
    exploded = lines.select(
        "path", "fields", posexplode("header").alias("place", "column_name")
    )
    return exploded.withColumns(
        {"cell": get("fields", col("place")), "in_line": col("fields").isNotNull()}
    )
